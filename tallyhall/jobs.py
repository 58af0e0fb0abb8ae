"""Ready-to-run jobs over a folder of input tables, with the daily validation's default parameters.

Every function takes a ``SparkSession`` and the folder holding the input tables (``<root>/<table>.parquet``) and returns
a DataFrame. Defaults: brand ``CRSP``, business days 2026-03-01 to 2026-03-31, single day 2026-03-12. Jobs that store
tables write them under a new folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.dates import date_spine
from tallyhall.operators import dimensions as dims
from tallyhall.operators import duplicates as dup
from tallyhall.operators import enrich, monitoring, quality, trace
from tallyhall.operators import reconcile as rec
from tallyhall.operators.conform import conform_schema
from tallyhall.plans import daily, reports, warehouse
from tallyhall.session import scratch_dir
from tallyhall.sources.published import store_days
from tallyhall.sources.tables import brand_days, day_batch_scan, read_lookups, read_table

BRAND = "CRSP"
FIRST_DAY, LAST_DAY = 20260301, 20260331
DAY = 20260312
PROBE_ITEM = "PKG02"
STATUS_LAST_DAY = 20260402


def _lines(spark: SparkSession, root: str, first: int = FIRST_DAY, last: int = LAST_DAY) -> DataFrame:
    return day_batch_scan(spark, root, BRAND, first, last)


def _legacy(spark: SparkSession, root: str, first: int = FIRST_DAY, last: int = LAST_DAY) -> DataFrame:
    return read_table(spark, root, "legacy_sales").where(brand_days(BRAND, first, last))


def _run(spark: SparkSession, root: str) -> daily.RunLookups:
    return daily.prepare_run(read_lookups(spark, root), BRAND)


def _diff(spark: SparkSession, root: str) -> DataFrame:
    """Item diff rows of the default range, as the range job stores them."""
    return rec.reconcile_items(_lines(spark, root), _legacy(spark, root))


def _ok_days(spark: SparkSession, failed: list[tuple[str, int]]) -> DataFrame:
    """Calendar days of the default range that did not fail."""
    days = date_spine(spark, FIRST_DAY, LAST_DAY).select(F.lit(BRAND).alias("brand"), "date_skey")
    return rec.without_days(days, failed)


# Dimensions and source checks


def current_dim_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return dims.current_dim_snapshot(read_table(spark, root, "item_history"), BRAND)


def brand_item_master(spark: SparkSession, root: str) -> DataFrame:
    return dims.brand_item_master(read_table(spark, root, "item_master"), BRAND)


def _item_copies(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    names = ("item_history", "item_history_primary", "item_master", "item_master_primary")
    hist, hist_p, master, master_p = (read_table(spark, root, n) for n in names)
    return hist, hist_p, master, master_p


def row_count_check(spark: SparkSession, root: str) -> DataFrame:
    hist, hist_p, master, master_p = _item_copies(spark, root)
    return dims.row_count_check(
        BRAND,
        dims.primary_for_brand(hist_p, BRAND, dims.ITEM_HISTORY_SNAPSHOT_COLUMNS),
        dims.current_dim_snapshot(hist, BRAND),
        dims.primary_for_brand(master_p, BRAND, dims.ITEM_MASTER_COLUMNS),
        dims.brand_item_master(master, BRAND),
    )


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    hist, hist_p, _, _ = _item_copies(spark, root)
    chosen, _ = dims.source_fallback(
        dims.primary_for_brand(hist_p, BRAND, dims.ITEM_HISTORY_SNAPSHOT_COLUMNS), dims.current_dim_snapshot(hist, BRAND)
    )
    return chosen


def checked_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Per role of the day job's input bundle: the source used and its row count, item copies checked once."""
    lk = read_lookups(spark, root)
    items = dims.checked_item_tables(BRAND, lk.item_history, lk.item_history_primary, lk.item_master,
                                     lk.item_master_primary)
    roles = [
        ("ticket_lines", "primary", day_batch_scan(spark, root, BRAND, DAY, DAY)),
        ("online_orders", "primary", lk.online_orders.where(F.col("brand") == BRAND)),
        ("locations", "primary", lk.locations),
        ("sales_channels", "primary", lk.sales_channels),
        ("currency_rates", "primary", lk.currency_rates),
        ("day_parts", "primary", lk.day_parts),
        ("hour_ranges", "primary", lk.hour_ranges),
        ("item_history", items.history_source, items.history),
        ("item_history_detail", items.history_source, items.history),
        ("item_master", items.master_source, items.master),
        ("item_master_detail", items.master_source, items.master),
    ]
    out = None
    for role, source, df in roles:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(role).alias("role"), F.lit(source).alias("source"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def item_dimension_diff(spark: SparkSession, root: str) -> DataFrame:
    hist, hist_p, master, master_p = _item_copies(spark, root)
    return dims.item_dimension_diff(BRAND, hist, hist_p, master, master_p)


def current_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dims.current_flag_conflicts(read_table(spark, root, "item_history"))


def duplicate_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    lk = read_lookups(spark, root)
    return dims.duplicate_lookup_keys(lk.locations, lk.sales_channels, lk.item_history, lk.item_master,
                                      lk.currency_rates, lk.day_parts)


def unmatched_lookup_counts(spark: SparkSession, root: str) -> DataFrame:
    lk = read_lookups(spark, root)
    return enrich.unmatched_lookup_counts(read_table(spark, root, "ticket_lines"), lk.locations, lk.sales_channels,
                                          lk.item_master, lk.online_orders)


def missing_currency_rates(spark: SparkSession, root: str) -> DataFrame:
    lk = read_lookups(spark, root)
    return enrich.missing_currency_rates(read_table(spark, root, "ticket_lines"), lk.locations, lk.currency_rates)


# Duplicate path


def split_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dup.split_duplicates(_lines(spark, root))


def duplicate_ratios(spark: SparkSession, root: str) -> DataFrame:
    return dup.duplicate_ratios(_lines(spark, root))


def sequence_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dup.sequence_duplicates(_lines(spark, root))


def flag_duplicate_branch(spark: SparkSession, root: str) -> DataFrame:
    return dup.flag_duplicate_branch(_lines(spark, root))


def merge_branches(spark: SparkSession, root: str) -> DataFrame:
    return dup.merge_branches(_lines(spark, root))


def drop_repeats(spark: SparkSession, root: str) -> DataFrame:
    return dup.drop_repeats(_lines(spark, root))


# Enrichment stages


def day_part_lookup(spark: SparkSession, root: str) -> DataFrame:
    return enrich.day_part_lookup(_lines(spark, root), read_table(spark, root, "day_parts"))


def hour_range_lookup(spark: SparkSession, root: str) -> DataFrame:
    return enrich.hour_range_lookup(_lines(spark, root), read_table(spark, root, "hour_ranges"))


def _star(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    lines = day_batch_scan(spark, root, BRAND, DAY, DAY)
    return enrich.star_enrich(lines, run.locations, run.sales_channels, run.items.history, run.items.master,
                              run.orders_current, run.currency_rates, sizes=run.sizes)


def star_enrich(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).select(
        "land_id", "loc_skey", "sales_channel_code", "main_scd_item_skey", "detail_scd_item_skey", "main_item_skey",
        "detail_item_skey", "order_mode", "rate_to_base",
    )


def derive_line_keys(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_line_keys(_lines(spark, root)).select("land_id", "uniqu_ticket_number", "item_sales_bkey")


def derive_line_measures(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_line_measures(_lines(spark, root)).select(
        "land_id", "qty_value", "unit_price", "main_item_qty", "detail_item_qty"
    )


def derive_money_measures(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_money_measures(_star(spark, root)).select(
        "land_id", "rate_to_base", "sales_base", "disc_base", "cost_base", "net_sales_base", "gross_profit_base"
    )


def map_codes(spark: SparkSession, root: str) -> DataFrame:
    return enrich.map_codes(_lines(spark, root), read_table(spark, root, "sales_channels"))


CONFORM_TARGET = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("item_sales_bkey", T.StringType()), ("brand", T.StringType()), ("uniqu_ticket_number", T.StringType()),
        ("loc_skey", T.LongType()), ("date_skey", T.IntegerType()), ("loc_code", T.StringType()),
        ("ticket_id", T.LongType()), ("ticket_seq", T.LongType()), ("ticket_sub_seq", T.LongType()),
        ("main_item_code", T.StringType()), ("detail_item_code", T.StringType()), ("qty", T.StringType()),
        ("orig_sales_amt", T.DecimalType(18, 2)), ("disc_amt", T.DecimalType(18, 2)),
        ("is_duplicate", T.BooleanType()), ("ratio_amount", T.DoubleType()), ("ratio_discount", T.DoubleType()),
        ("hour_range_skey", T.IntegerType()),
    ]
])


def conform_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_schema(_lines(spark, root), CONFORM_TARGET)


def online_order_current(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole order feed into a fresh current-state table and return the stored state."""
    from tallyhall.sources.state import merge_current_orders, read_current_orders

    path = scratch_dir(spark, "online_order_state")
    merge_current_orders(spark, read_table(spark, root, "online_orders"), path)
    return read_current_orders(spark, path)


def build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return daily.build_sales_fact(_lines(spark, root), _run(spark, root))


def day_batch_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine failing rows of every brand and day into a fresh table and return what was quarantined."""
    path = scratch_dir(spark, "quarantine")
    quality.quarantine_bad_lines(read_table(spark, root, "ticket_lines"), read_table(spark, root, "locations"), path)
    columns = "land_id long, brand string, loc_code string, date_skey int, qty string, reason string"
    return spark.read.schema(columns).parquet(path)


def ingest_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw line into a fresh partitioned table, twice, and return the table: the second load adds nothing."""
    path = scratch_dir(spark, "landed_lines")
    raw = read_table(spark, root, "ticket_lines")
    quality.ingest_ticket_lines(spark, raw, path)
    quality.ingest_ticket_lines(spark, raw, path)
    return quality.read_landed_lines(spark, path)


def day_run_status(spark: SparkSession, root: str) -> DataFrame:
    lines = day_batch_scan(spark, root, BRAND, FIRST_DAY, STATUS_LAST_DAY)
    return quality.day_run_status(lines, date_spine(spark, FIRST_DAY, STATUS_LAST_DAY), BRAND)


# Monitoring


def approx_distinct_tickets(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_distinct_tickets(read_table(spark, root, "ticket_lines"))


def approx_item_coverage(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_item_coverage(read_table(spark, root, "ticket_lines"))


def lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.lateness_quantiles(read_table(spark, root, "ticket_lines"))


def late_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_line_counts(read_table(spark, root, "ticket_lines"))


def sampled_line_audit(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sampled_line_audit(_lines(spark, root))


def store_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.store_volume_trend(_lines(spark, root))


def volume_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Store-days of the default brand and range flagged against a trailing seven-day model of the same store."""
    volume = _lines(spark, root).groupBy("loc_code", "date_skey").agg(F.count(F.lit(1)).alias("lines"))
    store_diff = rec.reconcile_items(_lines(spark, root), _legacy(spark, root),
                                     by=["brand", "date_skey", "loc_code", "detail_item_code"])
    mism = rec.mismatched_items(store_diff).groupBy("loc_code", "date_skey").agg(
        F.count(F.lit(1)).alias("mismatches")
    )
    store_days = volume.join(mism, ["loc_code", "date_skey"], "full").select(
        "loc_code", "date_skey", F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("mismatches", F.lit(0).cast("long")).alias("mismatches"),
    )
    return monitoring.volume_anomaly_days(store_days)


# Reconciliation


def legacy_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return rec.legacy_item_totals(_legacy(spark, root))


def new_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return rec.new_item_totals(_lines(spark, root))


def reconcile_items(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root)


def mismatched_items(spark: SparkSession, root: str) -> DataFrame:
    return rec.mismatched_items(_diff(spark, root), 0.0)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    failed = rec.failed_day_list(lines)
    diff = rec.reconcile_items(lines, _legacy(spark, root), failed=failed)
    return rec.daily_summary(diff, _ok_days(spark, failed))


def store_item_reconcile(spark: SparkSession, root: str) -> DataFrame:
    by = ["brand", "date_skey", "loc_code", "detail_item_code"]
    return rec.reconcile_items(_lines(spark, root), _legacy(spark, root), by=by)


def amount_reconcile_items(spark: SparkSession, root: str) -> DataFrame:
    return rec.amount_reconcile_items(_lines(spark, root), _legacy(spark, root))


# The daily job and its reports


def validate_range(spark: SparkSession, root: str) -> DataFrame:
    out = daily.TrackingPaths.under(scratch_dir(spark, "validate_range"))
    return daily.validate_range(spark, root, BRAND, FIRST_DAY, LAST_DAY, out)


def validate_day(spark: SparkSession, root: str) -> DataFrame:
    out = daily.TrackingPaths.under(scratch_dir(spark, "validate_day"))
    return daily.validate_day(spark, root, BRAND, DAY, out)


def _range_plan(spark: SparkSession, root: str) -> daily.RangePlan:
    return daily.plan_range(spark, _lines(spark, root), _legacy(spark, root), _run(spark, root), FIRST_DAY, LAST_DAY)


def backfill_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Load the days that the legacy warehouse lacks into a copy of its table; the rows added, of all brands and days."""
    path = f"{scratch_dir(spark, 'warehouse')}/legacy_sales"
    store_days(spark, [(read_table(spark, root, "legacy_sales"), path)])
    added = warehouse.backfill_missing_days(spark, read_table(spark, root, "ticket_lines"), path, scratch_dir(spark, "left_out"))
    return added.select(
        "sales_item_skey", "brand", "loc_code", "date_skey", *dup.LINE_KEY, "detail_item_code", "qty", "net_sales_amt")


def units_sold(spark: SparkSession, root: str) -> DataFrame:
    """The daily units-sold table of all brands and days, as stored for reporting."""
    tables = [read_table(spark, root, t) for t in ("ticket_lines", "locations", "sales_channels", "currency_rates")]
    return warehouse.store_units_sold(spark, *tables, f"{scratch_dir(spark, 'reporting')}/units_sold")


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    groups = daily.stage_groups(daily.sales_line_stages(_lines(spark, root), _run(spark, root)))
    return daily.stage_counts_per_day(groups).where(F.col("raw_rows") > 0)


def stage_row_counts_by_store(spark: SparkSession, root: str) -> DataFrame:
    return daily.stage_counts_per_store(daily.sales_line_stages(_lines(spark, root), _run(spark, root)))


def stage_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    groups = daily.stage_groups(daily.sales_line_stages(_lines(spark, root), _run(spark, root)))
    counts = daily.stage_counts_per_day(groups, with_star_rows=True).where(F.col("raw_rows") > 0)
    return reports.stage_invariant_check(counts)


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_report(_range_plan(spark, root).summary)


def volume_trend(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    failed = rec.failed_day_list(lines)
    kept = rec.without_days(lines, failed).select("brand", "date_skey", *dup.LINE_KEY).distinct()
    per_day = kept.groupBy("brand", "date_skey").agg(F.count(F.lit(1)).alias("final_rows"))
    days = _ok_days(spark, failed)
    return reports.volume_trend(days.join(per_day, ["brand", "date_skey"], "left").select(
        "date_skey", F.coalesce("final_rows", F.lit(0).cast("long")).alias("final_rows")))


def item_coverage_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_coverage_trend(_range_plan(spark, root).summary)


def available_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.available_days(_days_with_diff_rows(spark, root)[0])


def _days_with_diff_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[tuple[str, int]]]:
    """The days that have item diff rows, and the failed days.

    A day has diff rows exactly when it did not fail and holds a surviving line or a legacy row; a day with nothing but
    later versions of other days' lines has none. So the days are found without reconciling anything.
    """
    lines = _lines(spark, root)
    failed = rec.failed_day_list(lines)
    days = dup.surviving_days(lines).unionByName(_legacy(spark, root).select("brand", "date_skey"))
    return rec.without_days(days, failed).select("date_skey").distinct(), failed


def _latest_diff_day(spark: SparkSession, root: str) -> tuple[int | None, list[tuple[str, int]]]:
    """The latest day that has item diff rows, and the failed days."""
    days, failed = _days_with_diff_rows(spark, root)
    return days.agg(F.max("date_skey")).first()[0], failed


def _one_day_diff(spark: SparkSession, root: str, day: int, failed: list[tuple[str, int]]) -> DataFrame:
    """Item diff rows of one day, as reconciling the whole range gives them: the survivors of the lines seen on that day
    are chosen over all their versions in the range."""
    seen = _lines(spark, root, day, day).select(*dup.LINE_KEY).distinct()
    lines = _lines(spark, root).join(seen, dup.LINE_KEY, "left_semi")
    return rec.reconcile_items(lines, _legacy(spark, root, day, day), failed=failed).where(F.col("date_skey") == day)


def day_drilldown(spark: SparkSession, root: str) -> DataFrame:
    day, failed = _latest_diff_day(spark, root)
    if day is None:
        return reports.day_drilldown(_diff(spark, root))
    return reports.day_drilldown(_one_day_diff(spark, root, day, failed), day)


def day_item_counts(spark: SparkSession, root: str) -> DataFrame:
    day, failed = _latest_diff_day(spark, root)
    if day is None:
        return reports.day_item_counts(_diff(spark, root))
    return reports.day_item_counts(_one_day_diff(spark, root, day, failed), day)


def item_probe(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_probe(_lines(spark, root), PROBE_ITEM)


def top_mismatched_items(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_mismatched_items(_diff(spark, root), 20)


def item_mismatch_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_mismatch_history(_diff(spark, root))


def date_key_convert(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_key_convert(read_table(spark, root, "ticket_lines"), read_table(spark, root, "legacy_sales"))


# Streaming jobs, run over the line and order tables as they stand (everything present is processed, then the query
# stops); the stored results are returned.


def stored_table(root: str, table: str) -> str:
    """A pattern that a file stream reads fully whether the table is one file or a folder of part files."""
    return f"{root}/{table}.parque[t]"


def _stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = scratch_dir(spark, purpose)
    return f"{base}/table", f"{base}/progress"


def stream_ingest_lines(spark: SparkSession, root: str) -> DataFrame:
    from tallyhall.streaming import lines as st

    table, progress = _stream_paths(spark, "stream_ingest")
    st.stream_ingest_lines(spark, st.read_line_stream(spark, stored_table(root, "ticket_lines")), table, progress)
    return st.read_landed_lines(spark, table)


def stream_dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    from tallyhall.streaming import lines as st

    state, progress = _stream_paths(spark, "stream_dedup")
    st.stream_dedup_lines(spark, st.read_line_stream(spark, stored_table(root, "ticket_lines")), state, progress)
    return st.read_survivors(spark, state)


def _streamed_totals(spark: SparkSession, root: str) -> DataFrame:
    from tallyhall.streaming import lines as st

    base = scratch_dir(spark, "stream_totals")
    st.stream_item_totals(spark, st.read_line_stream(spark, stored_table(root, "ticket_lines")), f"{base}/survivor_log",
                          f"{base}/totals", f"{base}/progress")
    return st.read_item_totals(spark, f"{base}/totals")


def stream_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return _streamed_totals(spark, root)


def stream_reconcile_items(spark: SparkSession, root: str) -> DataFrame:
    from tallyhall.streaming import lines as st

    return st.reconcile_streamed_totals(_streamed_totals(spark, root), read_table(spark, root, "legacy_sales"))


def stream_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Late lines, as stored by the stream; the days that they ask to run again are stored beside them."""
    from tallyhall.streaming import lines as st

    table, progress = _stream_paths(spark, "stream_late")
    st.stream_late_lines(spark, st.read_line_stream(spark, stored_table(root, "ticket_lines")), table, progress)
    st.report_days_to_rerun(spark, table, scratch_dir(spark, "days_to_rerun"))
    return st.read_late_lines(spark, table)


def stream_online_order_state(spark: SparkSession, root: str) -> DataFrame:
    from tallyhall.streaming import lines as st

    state, progress = _stream_paths(spark, "stream_orders")
    st.stream_online_order_state(spark, st.read_order_stream(spark, stored_table(root, "online_orders")), state, progress)
    return st.read_order_state(spark, state)


# Further jobs in the same domain


def store_amount_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Net sales amount per day, store and item against the legacy warehouse, exactly in decimal."""
    by = ["brand", "date_skey", "loc_code", "detail_item_code"]
    return rec.amount_reconcile_items(_lines(spark, root), _legacy(spark, root), by=by)


def late_days_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and day: lines landing more than 48 hours after the day closed and the worst lateness, the re-run
    worklist."""
    from tallyhall.streaming import lines as st

    return st.days_to_rerun(st.late_rows(read_table(spark, root, "ticket_lines")))


def trace_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The ticket lines behind the quantity differences of the default range, with their causes."""
    return trace.trace_mismatches(_lines(spark, root), _legacy(spark, root))


def item_code_map(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse item code that each till item code stands for, over all brands and days."""
    return trace.item_code_map(read_table(spark, root, "ticket_lines"), read_table(spark, root, "legacy_sales"))


def item_amount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the default range, the items that differ in net sales amount and the amount at stake."""
    return trace.item_amount_summary(amount_reconcile_items(spark, root), daily_summary(spark, root), _ok_days(spark, []))
