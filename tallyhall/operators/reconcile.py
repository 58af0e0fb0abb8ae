"""Item-level reconciliation of the new pipeline's lines against the legacy warehouse.

Each side is aggregated to one row per (brand, day, item) before the comparison, so the full outer join only ever sees
aggregated rows (a few thousand per day) no matter how many lines a day holds. Aggregations run partial on the map side,
so a hot item or store is combined locally before its rows are shuffled.

Semantics kept from the daily validation:

* The difference is new minus legacy, a missing or NULL side counting as 0; a NaN stays NaN and is a mismatch.
* Codes are compared exactly as stored; NULL codes never match, so a NULL code on both sides gives two rows.
* An item on one side only whose total is 0 is not a mismatch; matching items are kept.
* Quantities sum as doubles; an all-NULL group sums to 0.0 on the new side and to NULL on the legacy side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.quantity import exact_sum, is_bad_qty, qty_value
from tallyhall.functions.status import diff_percent, is_mismatch, match_status
from tallyhall.operators.duplicates import (
    LINE_KEY,
    VERSION_ORDER,
    surviving_lines,
)

ITEM = ["brand", "date_skey", "detail_item_code"]
DAY = ["brand", "date_skey"]


def legacy_item_totals(legacy: DataFrame, by: list[str] = ITEM) -> DataFrame:
    """Legacy quantity per group: ``legacy_qty`` (NULL when every quantity is NULL) and ``legacy_rows``."""
    return legacy.groupBy(*by).agg(
        exact_sum(F.col("qty").cast("double")).alias("legacy_qty"), F.count(F.lit(1)).alias("legacy_rows")
    )


def failed_day_list(lines: DataFrame) -> list[tuple[str, int]]:
    """(brand, day) pairs holding malformed quantity text, from a three-column aggregate combined on the map side.

    The list is bounded by the brands and days of the input, so it is collected and used as a filter.
    """
    bad = lines.where(is_bad_qty(F.col("qty"))).select(*DAY).distinct()
    return sorted((r.brand, r.date_skey) for r in bad.collect())


def without_days(df: DataFrame, days: list[tuple[str, int]]) -> DataFrame:
    """Rows whose (brand, date_skey) is not listed; the predicate reaches the scan and prunes day partitions."""
    return df.where(~_is_on(days)) if days else df


def on_days(df: DataFrame, days: list[tuple[str, int]]) -> DataFrame:
    """Rows whose (brand, date_skey) is listed, pruned in the same way."""
    return df.where(_is_on(days))


def _is_on(days: list[tuple[str, int]]) -> Column:
    by_brand: dict[str, list[int]] = {}
    for brand, day in days:
        by_brand.setdefault(brand, []).append(day)
    listed = F.lit(False)
    for brand, of_brand in by_brand.items():
        listed |= (F.col("brand") == F.lit(brand)) & F.col("date_skey").isin(of_brand)
    return F.coalesce(listed, F.lit(False))


def new_item_totals(lines: DataFrame, by: list[str] = ITEM, skip_failed_days: bool = True) -> DataFrame:
    """New-side quantity per group over surviving lines: ``new_qty`` and ``new_rows``.

    With ``skip_failed_days``, days holding any malformed quantity text are left out entirely. Survivors are chosen
    over all the lines first, since a line's versions may fall on different days.
    """
    columns = list(dict.fromkeys([*by, *DAY, "qty"]))
    first = F.min_by(F.struct(*columns), F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in VERSION_ORDER]))
    survivors = lines.groupBy(*LINE_KEY).agg(first.alias("line")).select("line.*")
    if skip_failed_days:
        survivors = without_days(survivors, failed_day_list(lines))
    return survivors.groupBy(*by).agg(
        F.coalesce(exact_sum(qty_value(F.col("qty"))), F.lit(0.0)).alias("new_qty"), F.count(F.lit(1)).alias("new_rows")
    )


def compare_totals(
    legacy_totals: DataFrame,
    new_totals: DataFrame,
    by: list[str] = ITEM,
    legacy_col: str = "legacy_qty",
    new_col: str = "new_qty",
    diff_col: str = "diff",
) -> DataFrame:
    """Full outer comparison of two aggregated sides on ``by``, keeping every group on either side.

    ``presence`` is 'both', 'legacy_only' or 'new_only'; NULL keys never match. ``diff`` = new - legacy with a
    missing or NULL side as 0.
    """
    lk = {c: f"_l_{c}" for c in by}
    nk = {c: f"_n_{c}" for c in by}
    left = legacy_totals.select(*[F.col(c).alias(lk[c]) for c in by], F.col(legacy_col), F.lit(True).alias("_in_l"))
    right = new_totals.select(*[F.col(c).alias(nk[c]) for c in by], F.col(new_col), F.lit(True).alias("_in_n"))
    cond = None
    for c in by:
        e = F.col(lk[c]) == F.col(nk[c])
        cond = e if cond is None else cond & e
    j = left.join(right, cond, "full")
    in_l, in_n = F.col("_in_l").isNotNull(), F.col("_in_n").isNotNull()
    presence = F.when(in_l & in_n, "both").when(in_l, "legacy_only").otherwise("new_only")
    zero = F.lit(0).cast(j.schema[legacy_col].dataType)
    diff = F.coalesce(F.col(new_col), zero) - F.coalesce(F.col(legacy_col), zero)
    return j.select(
        *[F.coalesce(F.col(lk[c]), F.col(nk[c])).alias(c) for c in by],
        presence.alias("presence"),
        F.col(legacy_col),
        F.col(new_col),
        diff.alias(diff_col),
    )


def reconcile_items(
    lines: DataFrame, legacy: DataFrame, by: list[str] = ITEM, failed: list[tuple[str, int]] | None = None
) -> DataFrame:
    """Item diff rows for the given lines and legacy rows (already filtered to a brand and day range).

    Days with malformed quantity text (``failed``, found from the lines when not given) are left out on both sides:
    the legacy rows are filtered before they are aggregated, the new side after survivors are chosen over all lines.
    """
    failed = failed_day_list(lines) if failed is None else failed
    new = without_days(new_item_totals(lines, by, skip_failed_days=False), failed)
    old = legacy_item_totals(without_days(legacy, failed), by)
    return compare_totals(old, new, by)


def mismatched_items(diff_rows: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Diff rows whose difference is NaN or exceeds the tolerance in absolute value."""
    return diff_rows.where(is_mismatch(F.col("diff"), tolerance))


def with_item_status(diff_rows: DataFrame) -> DataFrame:
    return diff_rows.withColumn("status", match_status(is_mismatch(F.col("diff"))))


def item_counts_per_day(diff_rows: DataFrame) -> DataFrame:
    """Per brand and day: legacy items, new items and mismatched items from the diff rows."""
    p = F.col("presence")
    return diff_rows.groupBy(*DAY).agg(
        F.count_if(p.isin("both", "legacy_only")).alias("legacy_total_items"),
        F.count_if(p.isin("both", "new_only")).alias("new_total_items"),
        F.count_if(is_mismatch(F.col("diff"))).alias("diff_item_count"),
    )


def daily_summary(diff_rows: DataFrame, days: DataFrame) -> DataFrame:
    """One row per row of ``days`` (brand, date_skey) with item counts, mismatch percentage and status.

    A day without diff rows gets zeros, 0.0 percent and 'match'.
    """
    counts = item_counts_per_day(diff_rows)
    s = days.join(counts, DAY, "left")
    zero = F.lit(0).cast("long")
    out = s.select(
        *DAY,
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("legacy_total_items", "new_total_items", "diff_item_count")],
    )
    return out.withColumn("diff_percent", diff_percent(F.col("diff_item_count"), F.col("legacy_total_items"))).withColumn(
        "status", match_status(F.col("diff_item_count") > 0)
    )


def net_amount(orig: Column, disc: Column) -> Column:
    """Line net sales: amount minus discount, a NULL discount as 0."""
    return orig - F.coalesce(disc, F.lit(0).cast("decimal(18,2)"))


def amount_reconcile_items(lines: DataFrame, legacy: DataFrame, by: list[str] = ITEM) -> DataFrame:
    """Net sales amount per group, new surviving lines against legacy, exactly in decimal; no day is left out."""
    surv = surviving_lines(lines, list(dict.fromkeys([*by, "orig_sales_amt", "disc_amt"])))
    money = "decimal(38,2)"
    new = surv.groupBy(*by).agg(F.sum(net_amount(F.col("orig_sales_amt"), F.col("disc_amt"))).cast(money).alias("new_amt"))
    old = legacy.groupBy(*by).agg(F.sum("net_sales_amt").cast(money).alias("legacy_amt"))
    out = compare_totals(old, new, by, "legacy_amt", "new_amt", "diff_amt")
    return out.withColumn("diff_amt", F.col("diff_amt").cast(money))
