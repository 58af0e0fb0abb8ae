"""Enrichment of ticket lines: time bands, business keys, measures, the lookup star, money and code mapping.

Every lookup is a left join, so a line without a match keeps one row with NULLs, and a lookup key held by several rows
multiplies the line (the stage counts make that visible). Small lookups are broadcast behind a row-count check, so the
fact is never shuffled for them.

Band lookups (day parts by weekday and minute, hour ranges by minute) are range joins. A minute of the day takes one of
1,440 values, so each band table is expanded once into one row per covered minute and joined on equality: a broadcast
hash join instead of a nested loop, with a table of at most ``rows * 1440`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.dates import day_of_key, iso_weekday, minute_of_day
from tallyhall.functions.quantity import qty_value
from tallyhall.functions.status import joined_key_text
from tallyhall.operators.key_filter import key_filter, may_match
from tallyhall.operators.lookup import DEFAULT_BROADCAST_ROWS, bounded_broadcast, is_small, with_match_ordinal

MINUTES_PER_DAY = 1440

# Ordinal columns left by each join, used to count rows as they were before that join.
DAY_PART_ORD = "_o_day_part"
HOUR_RANGE_ORD = "_o_hour_range"
STAR_ORDS = ["_o_loc", "_o_channel", "_o_main_hist", "_o_detail_hist", "_o_main_master", "_o_detail_master",
             "_o_order", "_o_rate"]


def _expand_minutes(bands: DataFrame) -> DataFrame:
    """One row per band and covered minute of the day; bands are half-open ``[from_minute, to_minute)``."""
    lo = F.greatest(F.col("from_minute"), F.lit(0))
    hi = F.least(F.col("to_minute"), F.lit(MINUTES_PER_DAY)) - 1
    return bands.withColumn("_minute", F.explode(F.when(lo <= hi, F.sequence(lo, hi)))).drop("from_minute", "to_minute")


def with_day_part_inputs(lines: DataFrame) -> DataFrame:
    """ISO weekday of the business day and minute of the sale time, which keeps its business day overnight."""
    return lines.withColumns(
        {"iso_weekday": iso_weekday(day_of_key(F.col("date_skey"))), "minute": minute_of_day(F.col("trans_ts"))}
    )


def _prepared(
    df: DataFrame, keys: list[str], ordinal: str, rows: int | None, max_rows: int, expansion: int = 1
) -> DataFrame:
    """A lookup numbered by join key and hinted for broadcast when its measured size (times ``expansion``, the most
    rows one source row can become) is within the bound."""
    if rows is None:
        rows = df.limit(max_rows + 1).count()
    numbered = with_match_ordinal(df, keys, ordinal, rows * expansion)
    return F.broadcast(numbered) if is_small(rows * expansion, max_rows) else numbered


def attach_day_part(
    lines: DataFrame, day_parts: DataFrame, rows: int | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Left join to day parts on weekday and minute band; adds ``day_part_no`` (and ``day_part_name``)."""
    lines = with_day_part_inputs(lines)
    src = day_parts.select(F.col("iso_weekday").alias("_wd"), "from_minute", "to_minute", "day_part_no", "day_part_name")
    if rows is None:
        rows = src.limit(max_rows + 1).count()
    bands = _prepared(_expand_minutes(src), ["_wd", "_minute"], DAY_PART_ORD, rows, max_rows, MINUTES_PER_DAY)
    cond = (F.col("iso_weekday") == F.col("_wd")) & (F.col("minute") == F.col("_minute"))
    return lines.join(bands, cond, "left").drop("_wd", "_minute")


def day_part_lookup(lines: DataFrame, day_parts: DataFrame) -> DataFrame:
    return attach_day_part(lines, day_parts).select("land_id", "date_skey", "iso_weekday", "minute", "day_part_no")


def attach_hour_range(
    lines: DataFrame, hour_ranges: DataFrame, rows: int | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Left join to hour ranges on the minute of the sale time; adds ``hour_range_skey``."""
    if "minute" not in lines.columns:
        lines = lines.withColumn("minute", minute_of_day(F.col("trans_ts")))
    src = hour_ranges.select("hour_range_skey", "from_minute", "to_minute")
    if rows is None:
        rows = src.limit(max_rows + 1).count()
    bands = _prepared(_expand_minutes(src), ["_minute"], HOUR_RANGE_ORD, rows, max_rows, MINUTES_PER_DAY)
    return lines.join(bands, F.col("minute") == F.col("_minute"), "left").drop("_minute")


def hour_range_lookup(lines: DataFrame, hour_ranges: DataFrame) -> DataFrame:
    return attach_hour_range(lines, hour_ranges).select("land_id", "minute", "hour_range_skey")


def derive_line_keys(lines: DataFrame) -> DataFrame:
    """Adds ``uniqu_ticket_number`` (store-day-ticket with '-') and ``item_sales_bkey`` (brand|day|store|ticket|seq|sub).

    A NULL part is written as empty text, so every separator is kept.
    """
    c = F.col
    return lines.withColumns({
        "uniqu_ticket_number": joined_key_text(c("loc_code"), c("date_skey"), c("ticket_id"), sep="-"),
        "item_sales_bkey": joined_key_text(
            c("brand"), c("date_skey"), c("loc_code"), c("ticket_id"), c("ticket_seq"), c("ticket_sub_seq")
        ),
    })


def derive_line_measures(lines: DataFrame) -> DataFrame:
    """Adds ``qty_value``, ``unit_price`` and the main/detail quantity split.

    The sold item itself (main code equal to detail code, both present) carries the quantity as ``main_item_qty``;
    a component carries it as ``detail_item_qty``; the other column is 0.0.
    """
    q = qty_value(F.col("qty"))
    same = F.coalesce(F.col("main_item_code") == F.col("detail_item_code"), F.lit(False))
    return lines.withColumns({
        "qty_value": q,
        "unit_price": F.when(q != 0, F.col("orig_sales_amt").cast("double") / q),
        "main_item_qty": F.when(same, q).otherwise(F.lit(0.0)),
        "detail_item_qty": F.when(same, F.lit(0.0)).otherwise(q),
    })


ORDER_STATUS_RANK = {"PLACED": 1, "ACCEPTED": 2, "COMPLETED": 3, "CANCELLED": 4}


def status_rank(status: Column) -> Column:
    """Rank of an order status; statuses outside PLACED < ACCEPTED < COMPLETED < CANCELLED and NULL rank lowest."""
    rank = F.lit(0)
    for name, r in ORDER_STATUS_RANK.items():
        rank = F.when(status == F.lit(name), F.lit(r)).otherwise(rank)
    return rank


#: What the lookup star and the choice of an order's current row read of the order feed.
ORDER_LOOKUP_COLUMNS = ["olo_order_id", "order_mode", "platform", "deliver_long", "deliver_lat", "order_status", "updated_at"]


def online_order_current(online_orders: DataFrame) -> DataFrame:
    """One current row per order: latest ``updated_at``, ties broken by the status rank.

    A grouped ``max_by`` is combined partially on the map side, so the repeated events of an order are reduced before
    they are shuffled.
    """
    cols = online_orders.columns
    ordering = F.struct(F.col("updated_at"), status_rank(F.col("order_status")))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")
    return online_orders.groupBy("olo_order_id").agg(best).select("_row.*")


def _lookup(
    df: DataFrame, keys: dict[str, str], payload: dict[str, str], ordinal: str, max_rows: int, rows: int | None = None
) -> DataFrame:
    """Project a lookup to renamed keys and payload plus a match ordinal, broadcast when small enough."""
    proj = df.select(*[F.col(k).alias(a) for k, a in keys.items()], *[F.col(p).alias(a) for p, a in payload.items()])
    return _prepared(proj, list(keys.values()), ordinal, rows, max_rows)


# Number of partitions NULL join keys are spread over when a lookup is joined by shuffle.
NULL_KEY_SPREAD = 1024


def null_spread_pairs(
    key: Column, lookup_key: str, lookup_null: str, lookup_salt: str, spread_by: tuple[str, ...] = ("land_id",)
) -> list[tuple[Column, str]]:
    """Join pairs for a mostly-NULL fact key against a lookup whose ``lookup_null`` is false and ``lookup_salt`` 0.

    A NULL key never matches (its null flag is true), exactly as a plain equality join; but instead of hashing every
    NULL row to one partition of a shuffle join, a hash of ``spread_by`` spreads them over ``NULL_KEY_SPREAD``
    partitions.
    """
    is_null = key.isNull()
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(NULL_KEY_SPREAD))
    salt = F.when(is_null, spread).otherwise(F.lit(0))
    return [(F.coalesce(key, F.lit(0).cast(T.LongType())), lookup_key), (is_null, lookup_null),
            (salt.cast("int"), lookup_salt)]


def _left(lines: DataFrame, lookup: DataFrame, pairs: list[tuple[Column, str]], drop_keys: bool = True) -> DataFrame:
    """Left join on renamed lookup keys; the key copies are dropped unless the caller drops them later in one go."""
    cond = None
    for fact_col, key_alias in pairs:
        e = fact_col == F.col(key_alias)
        cond = e if cond is None else cond & e
    joined = lines.join(lookup, cond, "left")
    return joined.drop(*[a for _, a in pairs]) if drop_keys else joined


def attach_channel(
    lines: DataFrame,
    sales_channels: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    rows: int | None = None,
    drop_keys: bool = True,
) -> DataFrame:
    """Left join to sales channels on the raw code: matched ``sales_channel_code``, description and method groups."""
    ch = _lookup(
        sales_channels,
        {"org_sales_channel_code": "_ch_key"},
        {"sales_channel_code": "sales_channel_code", "sales_channel_desc": "sales_channel_desc",
         "sales_method_group": "sales_method_group", "sales_method_sub_group": "sales_method_sub_group",
         "sales_method_type": "sales_method_type"},
        "_o_channel",
        max_rows,
        rows,
    )
    return _left(lines, ch, [(F.col("org_sales_channel_code"), "_ch_key")], drop_keys)


def apply_channel_mapping(enriched: DataFrame) -> DataFrame:
    """Conformed channel code: the matched code, or the raw code itself when unmatched; ``mapped`` tells which."""
    mapped = F.col("_o_channel").isNotNull()
    return enriched.withColumns({
        "mapped": mapped,
        "sales_channel_code": F.when(mapped, F.col("sales_channel_code")).otherwise(F.col("org_sales_channel_code")),
    })


def map_codes(lines: DataFrame, sales_channels: DataFrame) -> DataFrame:
    """Raw channel codes mapped to conformed codes, the original kept, unmapped codes passed through."""
    out = apply_channel_mapping(attach_channel(lines, sales_channels))
    return out.select("land_id", "org_sales_channel_code", "sales_channel_code", "sales_channel_desc", "mapped")


def attach_order(
    lines: DataFrame, orders_current: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None
) -> DataFrame:
    """Left join to the current online orders. If they are too many to broadcast, only lines that may have an order are shuffled."""
    if rows is None:
        rows = orders_current.limit(max_rows + 1).count()
    orders = _lookup(orders_current, {"olo_order_id": "_ord_key"},
                     {"order_mode": "order_mode", "platform": "order_platform",
                      "deliver_long": "deliver_long", "deliver_lat": "deliver_lat"}, "_o_order", max_rows, rows)
    on_order = [(F.col("order_ref"), "_ord_key")]
    if is_small(rows, max_rows):
        return _left(lines, orders, on_order)
    may = may_match(F.col("order_ref"), key_filter(orders_current, "olo_order_id"))
    return _left(lines.where(may), orders, on_order).unionByName(lines.where(~may), allowMissingColumns=True)


def star_enrich(
    lines: DataFrame,
    locations: DataFrame,
    sales_channels: DataFrame,
    item_history: DataFrame,
    item_master: DataFrame,
    orders_current: DataFrame,
    currency_rates: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Left-join lines to store, channel, item history and item master (main and detail item), online order and
    currency rate. ``item_history`` and ``item_master`` are the copies chosen by the source check for the brand.

    Every combination of matches is a row; each join leaves an ordinal column (``_o_*``) for stage counting.
    ``sizes`` holds measured row counts by lookup name (locations, sales_channels, item_history, item_master,
    orders, currency_rates); lookups without one are counted before planning.
    """
    n = max_broadcast_rows
    size = (sizes or {}).get
    loc = _lookup(locations, {"loc_code": "_loc_key"},
                  {"loc_skey": "loc_skey", "store_name": "store_name", "store_chi_name": "store_chi_name",
                   "currency_code": "currency_code"}, "_o_loc", n, size("locations"))
    out = _left(lines, loc, [(F.col("loc_code"), "_loc_key")], False)
    out = attach_channel(out, sales_channels, n, size("sales_channels"), drop_keys=False)
    for role in ("main", "detail"):
        code = F.col(f"{role}_item_code")
        hist = _lookup(item_history, {"brand": "_h_brand", "pos_fcode": "_h_code"},
                       {"scd_item_skey": f"{role}_scd_item_skey", "pos_item_desc": f"{role}_item_desc"},
                       f"_o_{role}_hist", n, size("item_history"))
        out = _left(out, hist.withColumnsRenamed({"_h_brand": f"_h_brand_{role}", "_h_code": f"_h_code_{role}"}),
                    [(F.col("brand"), f"_h_brand_{role}"), (code, f"_h_code_{role}")], False)
        master = _lookup(item_master, {"brand": "_m_brand", "pos_fcode": "_m_code"},
                         {"item_skey": f"{role}_item_skey", "food_type": f"{role}_food_type",
                          "non_food_type": f"{role}_non_food_type"},
                         f"_o_{role}_master", n, size("item_master"))
        out = _left(out, master.withColumnsRenamed({"_m_brand": f"_m_brand_{role}", "_m_code": f"_m_code_{role}"}),
                    [(F.col("brand"), f"_m_brand_{role}"), (code, f"_m_code_{role}")], False)
    out = attach_order(out, orders_current, n, size("orders"))
    rates = _lookup(currency_rates, {"currency_code": "_r_cur", "rate_date": "_r_date"},
                    {"rate_to_base": "rate_to_base"}, "_o_rate", n, size("currency_rates"))
    out = _left(out, rates, [(F.col("currency_code"), "_r_cur"), (day_of_key(F.col("date_skey")), "_r_date")], False)
    keys = ["_loc_key", "_ch_key", "_r_cur", "_r_date"]
    keys += [f"{k}_{role}" for role in ("main", "detail") for k in ("_h_brand", "_h_code", "_m_brand", "_m_code")]
    return out.drop(*keys)


def _cents(x: Column) -> Column:
    """Rounded to cents, halves away from zero, as DECIMAL(18,2)."""
    return F.round(x, 2).cast("decimal(18,2)")


def base_amounts(rate: Column) -> tuple[Column, Column, Column]:
    """Sales, discount (NULL as 0) and their difference in the base currency, each part rounded to cents first."""
    sales = _cents(F.col("orig_sales_amt") * rate)
    disc = _cents(F.coalesce(F.col("disc_amt"), F.lit(0).cast("decimal(18,2)")) * rate)
    return sales, disc, (sales - disc).cast("decimal(18,2)")


def derive_money_measures(enriched: DataFrame) -> DataFrame:
    """Base-currency money per line: sales, discount (NULL as 0) and cost times the rate, each rounded to cents;
    net = sales - discount; gross profit = net - cost. A NULL rate makes all of them NULL. Exact decimal."""
    rate = F.col("rate_to_base")
    sales, disc, net = base_amounts(rate)
    cost = _cents(F.col("cost_amt") * rate)
    return enriched.withColumns({
        "sales_base": sales,
        "disc_base": disc,
        "cost_base": cost,
        "net_sales_base": net,
        "gross_profit_base": (net - cost).cast("decimal(18,2)"),
    })


def unmatched_lookup_counts(
    lines: DataFrame,
    locations: DataFrame,
    sales_channels: DataFrame,
    item_master: DataFrame,
    online_orders: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per brand and day: lines, and lines whose store, channel, item or (non-NULL) online order finds no lookup row.

    Lookups are reduced to their distinct keys, so the left joins never multiply lines.
    """
    n = max_broadcast_rows

    def keys(df: DataFrame, cols: dict[str, str], flag: str) -> DataFrame:
        k = df.select(*[F.col(c).alias(a) for c, a in cols.items()]).distinct().withColumn(flag, F.lit(True))
        # The table's own rows bound its distinct keys, which are therefore not computed just to be counted.
        return bounded_broadcast(k, n, rows=df.limit(n + 1).count())

    out = _left(lines, keys(locations, {"loc_code": "_k_loc"}, "_has_store"), [(F.col("loc_code"), "_k_loc")])
    out = _left(out, keys(sales_channels, {"org_sales_channel_code": "_k_ch"}, "_has_channel"),
                [(F.col("org_sales_channel_code"), "_k_ch")])
    out = _left(out, keys(item_master, {"brand": "_k_b", "pos_fcode": "_k_item"}, "_has_item"),
                [(F.col("brand"), "_k_b"), (F.col("detail_item_code"), "_k_item")])
    orders = keys(online_orders, {"olo_order_id": "_k_ord"}, "_has_order")
    orders = orders.withColumns({"_k_ord_null": F.lit(False), "_k_ord_salt": F.lit(0)})
    out = _left(out, orders, null_spread_pairs(F.col("order_ref"), "_k_ord", "_k_ord_null", "_k_ord_salt"))
    def miss(flag: str) -> Column:
        return F.col(flag).isNull()

    return out.groupBy("brand", "date_skey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(miss("_has_store")).alias("no_store"),
        F.count_if(miss("_has_channel")).alias("no_channel"),
        F.count_if(miss("_has_item")).alias("no_item"),
        F.count_if(F.col("order_ref").isNotNull() & miss("_has_order")).alias("no_order"),
    )


def missing_currency_rates(lines: DataFrame, locations: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Store-days with sales whose store currency has no rate for that date.

    Lines are counted per store and day first (combined map-side), so the joins see one row per store-day.
    """
    per_day = lines.groupBy("loc_code", "date_skey").agg(F.count(F.lit(1)).alias("lines"))
    stores = bounded_broadcast(locations.select(F.col("loc_code").alias("_loc"), "currency_code").distinct())
    with_cur = per_day.join(stores, F.col("loc_code") == F.col("_loc"), "inner").drop("_loc")
    rates = currency_rates.select(F.col("currency_code").alias("_cur"), F.col("rate_date").alias("_date")).distinct()
    cond = (F.col("currency_code") == F.col("_cur")) & (day_of_key(F.col("date_skey")) == F.col("_date"))
    return with_cur.join(bounded_broadcast(rates), cond, "left_anti").select(
        "loc_code", "date_skey", "currency_code", "lines"
    )
