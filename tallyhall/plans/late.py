"""Re-running validated days that more lines have arrived for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans.daily import TrackingPaths, run_days
from tallyhall.sources.tables import brand_days, day_batch_scan
from tallyhall.sources.tracking import REPLACE, of_last_run, read_run_status, read_summary

RERUN_SCHEMA = ("brand string, date_skey int, late_rows long, final_rows_before long, final_rows_after long, "
                "diff_items_before long, diff_items_after long")


def rerun_late_days(
    spark: SparkSession, root: str, brand: str, first_day: int, last_day: int, out: TrackingPaths
) -> DataFrame:
    """Validate again the days of the range that hold more lines than when they were last run, and show what changed.

    The stored run status says how many lines each day's last run had. Lines are only ever added, so a day with another number
    now has late ones. Its stored rows are replaced, those of other days stay as they are, and a second call finds nothing to
    do. One row per re-run day: ``late_rows``, and the surviving lines and mismatched items before and after, NULL where
    malformed quantities made that run fail.
    """
    asked = brand_days(brand, first_day, last_day)
    now = day_batch_scan(spark, root, brand, first_day, last_day).groupBy("date_skey").agg(F.count(F.lit(1)).alias("rows"))
    seen = of_last_run(read_run_status(spark, out.run_status, with_version=True).where(asked)).select("date_skey", "raw_rows")
    late_rows = F.col("rows") - F.coalesce("raw_rows", F.lit(0))
    # One row per day of the range at most, here and in the summaries.
    late = {r.date_skey: r.late for r in now.join(seen, "date_skey", "left").select(
        "date_skey", late_rows.alias("late")).where("late != 0").collect()}
    if not late:
        return spark.createDataFrame([], RERUN_SCHEMA)
    metrics = ["date_skey", "final_rows", "diff_item_count"]

    def by_day(summary: DataFrame) -> dict[int, tuple[int, int]]:
        return {day: (final, diff) for day, final, diff in summary.where(F.col("date_skey").isin(list(late))).select(*metrics).collect()}

    before = by_day(of_last_run(read_summary(spark, out.daily_summary, with_version=True).where(asked)))
    after = by_day(run_days(spark, root, brand, sorted(late), out, REPLACE))
    failed = (None, None)
    rows = [(brand, day, late[day], before.get(day, failed)[0], after.get(day, failed)[0],
             before.get(day, failed)[1], after.get(day, failed)[1]) for day in sorted(late)]
    return spark.createDataFrame(rows, RERUN_SCHEMA)
