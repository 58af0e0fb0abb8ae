"""Reports over the stored item diff and daily summary tables.

Each report takes the stored rows as a DataFrame (read with :mod:`tallyhall.sources.tracking`, or produced by a range
plan) and returns a DataFrame. Orderings are total: ties in the drill-down and the top list are broken by item code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.dates import iso_text, key_of_day, strict_day_of_key
from tallyhall.functions.status import is_mismatch, match_status
from tallyhall.operators.duplicates import LINE_KEY, surviving_lines
from tallyhall.functions.quantity import qty_value
from tallyhall.operators.lookup import bounded_broadcast
from tallyhall.operators.reconcile import DAY


def summary_report(summary: DataFrame) -> DataFrame:
    """The stored summary, oldest day first, with 'match' or 'mismatch' from the mismatch count."""
    return summary.withColumn("status", match_status(F.col("diff_item_count") > 0)).orderBy("brand", "date_skey")


def volume_trend(summary: DataFrame) -> DataFrame:
    """Final line count per validated day, oldest first."""
    return summary.select("date_skey", "final_rows").orderBy("date_skey")


def item_coverage_trend(summary: DataFrame) -> DataFrame:
    """New and legacy item counts per validated day, oldest first."""
    return summary.select("date_skey", "new_total_items", "legacy_total_items").orderBy("date_skey")


def available_days(diff: DataFrame) -> DataFrame:
    """Days with stored diff rows, newest first; ``is_latest`` marks the default drill-down day.

    The window runs over the distinct days only (one row per day).
    """
    days = diff.select("date_skey").distinct()
    latest = F.max("date_skey").over(Window.partitionBy(F.lit(1)))
    return days.withColumn("is_latest", F.col("date_skey") == latest).orderBy(F.desc("date_skey"))


def latest_day(diff: DataFrame) -> DataFrame:
    """One row with the latest day that has diff rows (NULL when none)."""
    return diff.agg(F.max("date_skey").alias("date_skey"))


def _chosen_day(diff: DataFrame, day: int | None) -> DataFrame:
    if day is not None:
        return diff.sparkSession.range(1).select(F.lit(day).cast("int").alias("date_skey"))
    return latest_day(diff)


def day_drilldown(diff: DataFrame, day: int | None = None) -> DataFrame:
    """All diff rows of one day (default the latest), largest positive difference first (NaN on top), with status and
    row number; ties by item code (NULL last), then presence."""
    rows = diff.join(F.broadcast(_chosen_day(diff, day)), "date_skey", "left_semi")
    order = [F.col("diff").desc(), F.col("detail_item_code").asc_nulls_last(), F.col("presence").asc()]
    w = Window.partitionBy("brand", "date_skey").orderBy(*order)
    out = rows.withColumn("status", match_status(is_mismatch(F.col("diff")))).withColumn(
        "row_no", F.row_number().over(w)
    )
    return out.select("brand", "date_skey", "detail_item_code", "presence", "legacy_qty", "new_qty", "diff",
                      "status", "row_no").orderBy("brand", "date_skey", "row_no")


def day_item_counts(diff: DataFrame, day: int | None = None) -> DataFrame:
    """One row for the chosen day (default the latest): all items and mismatched items; 0 for a day without rows."""
    chosen = _chosen_day(diff, day)
    counts = diff.groupBy("date_skey").agg(
        F.count(F.lit(1)).alias("total_items"), F.count_if(is_mismatch(F.col("diff"))).alias("mismatched_items")
    )
    zero = F.lit(0).cast("long")
    return chosen.join(counts, "date_skey", "left").select(
        "date_skey", F.coalesce("total_items", zero).alias("total_items"),
        F.coalesce("mismatched_items", zero).alias("mismatched_items"),
    )


def stored_day_report(diff: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per day with stored diff rows: the result of its last run, and the mismatches that the run before found.

    ``diff`` holds stored diff rows with the ``version`` of their run, ``runs`` the ``brand``, ``date_skey`` and ``version`` of
    every run that stored a summary row. Rows of different runs are never counted together.
    """
    counts = diff.groupBy(*DAY, "version").agg(
        F.count(F.lit(1)).alias("total_items"), F.count_if(is_mismatch(F.col("diff"))).alias("mismatched_items"))
    of_day = Window.partitionBy(*DAY)
    newest_first = of_day.orderBy(F.desc("version"))
    zero = F.lit(0).cast("long")
    per_run = runs.select(*DAY, "version").join(counts, [*DAY, "version"], "left").select(
        *DAY, F.count(F.lit(1)).over(of_day).alias("runs"), F.max("total_items").over(of_day).alias("stored_items"),
        F.coalesce("total_items", zero).alias("total_items"), F.coalesce("mismatched_items", zero).alias("mismatched_items"),
        F.lead(F.coalesce("mismatched_items", zero)).over(newest_first).alias("earlier_mismatched_items"),
        F.row_number().over(newest_first).alias("age"))
    latest = F.max("date_skey").over(Window.partitionBy(F.lit(1)))
    return per_run.where("age = 1 and stored_items > 0").select(
        *DAY, (F.col("date_skey") == latest).alias("is_latest"), "runs", "total_items", "mismatched_items",
        "earlier_mismatched_items", match_status(F.col("mismatched_items") > 0).alias("status")).orderBy(F.desc("date_skey"), "brand")


def item_probe(lines: DataFrame, item_code: str) -> DataFrame:
    """Every surviving line of one item code (exact, case and spaces included) with its parsed quantity.

    The code filter runs after the survivor choice, since an earlier version may carry another code; only line keys
    that ever carried the code go through that choice.
    """
    cols = ["date_skey", *LINE_KEY, "detail_item_code", "qty", "load_seq", "land_id"]
    keys = lines.where(F.col("detail_item_code") == F.lit(item_code)).select(*LINE_KEY).distinct()
    candidates = lines.select(*cols).join(bounded_broadcast(keys), LINE_KEY, "left_semi")
    surv = surviving_lines(candidates, ["date_skey", *LINE_KEY, "detail_item_code", "qty"])
    return surv.where(F.col("detail_item_code") == F.lit(item_code)).select(
        "date_skey", *LINE_KEY, "detail_item_code", qty_value(F.col("qty")).alias("qty_value")
    )


def _per_item(diff: DataFrame) -> DataFrame:
    mism = is_mismatch(F.col("diff"))
    return diff.groupBy("detail_item_code").agg(
        F.countDistinct("date_skey").alias("days_compared"),
        F.countDistinct(F.when(mism, F.col("date_skey"))).alias("days_mismatched"),
        F.sum("diff").alias("net_diff"),
        F.sum(F.when(~F.isnan("diff"), F.abs("diff"))).alias("total_abs_diff"),
        F.min(F.when(mism, F.col("date_skey"))).alias("first_mismatch_day"),
        F.max(F.when(mism, F.col("date_skey"))).alias("last_mismatch_day"),
    )


def item_mismatch_history(diff: DataFrame) -> DataFrame:
    """Per item code (all NULL codes one item): days compared, days mismatched, net difference, first and last
    mismatch day."""
    return _per_item(diff).select(
        "detail_item_code", "days_compared", "days_mismatched", "net_diff", "first_mismatch_day", "last_mismatch_day"
    )


def top_mismatched_items(diff: DataFrame, k: int = 20) -> DataFrame:
    """The k items with the largest total absolute difference (NaN left out), ranked, ties by code with NULL last.

    The top k is taken with a bounded sort (per-partition top k, then a merge) before ranks are numbered.
    """
    items = _per_item(diff).where(F.col("total_abs_diff") > 0)
    order = [F.col("total_abs_diff").desc(), F.col("detail_item_code").asc_nulls_last()]
    top = items.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
    return ranked.select("rank", "detail_item_code", "total_abs_diff", F.col("days_mismatched").alias("mismatch_days"))


def date_key_convert(*tables: DataFrame) -> DataFrame:
    """Every distinct day key of the given tables with its date, ISO text and the next day's key.

    A key that spells no real date fails the job.
    """
    keys = None
    for t in tables:
        k = t.select("date_skey")
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct().where(F.col("date_skey").isNotNull())
    day = strict_day_of_key(F.col("date_skey"))
    return keys.select(
        "date_skey", day.alias("day"), iso_text(day).alias("iso_text"), key_of_day(F.date_add(day, 1)).alias("next_day_key")
    )


LAWS = [
    "split_adds_up", "branch_keeps_rows", "merge_restores_rows", "dedupe_only_removes", "conform_keeps_rows",
    "lookups_keep_rows",
]


def stage_invariant_check(counts: DataFrame) -> DataFrame:
    """One row per day and law with whether it holds, from per-day stage counts plus ``star_rows`` (the rows the
    lookup star alone yields for the day's lines)."""
    c = F.col
    holds = {
        "split_adds_up": c("unique_rows") + c("duplicate_rows") == c("mapped_rows"),
        "branch_keeps_rows": (c("ratio_rows") == c("duplicate_rows")) & (c("sequenced_rows") == c("duplicate_rows"))
        & (c("flagged_rows") == c("duplicate_rows")),
        "merge_restores_rows": c("merged_rows") == c("unique_rows") + c("flagged_rows"),
        "dedupe_only_removes": (c("deduped_rows") <= c("merged_rows"))
        & ((c("deduped_rows") < c("merged_rows")) == (c("duplicate_rows") > 0)),
        "conform_keeps_rows": c("final_rows") == c("deduped_rows"),
        "lookups_keep_rows": c("star_rows") == c("raw_rows"),
    }
    laws = F.array(*[F.struct(F.lit(name).alias("law"), holds[name].alias("holds")) for name in LAWS])
    return counts.select(*DAY, F.explode(laws).alias("_l")).select(*DAY, "_l.law", "_l.holds")
