"""Validating days against the results of warehouse queries instead of stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans.daily import TrackingPaths, days_in, prepare_run, run_days
from tallyhall.sources.tables import read_lookups, read_table


RESULT_SCHEMA = ("brand string, date_skey int, item_history_source string, item_master_source string, raw_rows long, "
                 "final_rows long, legacy_total_items long, new_total_items long, diff_item_count long, diff_percent double")


def validate_from_extracts(
    spark: SparkSession,
    root: str,
    legacy_totals: DataFrame,
    item_history: DataFrame,
    item_master: DataFrame,
    first_day: int,
    last_day: int,
    out: TrackingPaths,
) -> DataFrame:
    """Validate every brand's days of the range, with the legacy side taken from the given extracts alone.

    ``legacy_totals`` holds ``legacy_qty`` by ``brand``, ``date_skey`` and ``detail_item_code``; ``item_history`` the current
    rows of the item history, ``item_master`` those of the item master. Lines and the other lookups are read from ``root``.
    Item diff and summary rows are stored as by the daily job. Returns one row per brand and day that did not fail, with the
    copy of each item table that was used.
    """
    lookups = replace(read_lookups(spark, root), item_history=item_history, item_master=item_master)
    lines = read_table(spark, root, "ticket_lines")
    result = spark.createDataFrame([], RESULT_SCHEMA)
    for brand in sorted(r.brand for r in lines.select("brand").distinct().collect()):
        run = prepare_run(lookups, brand)
        summary = run_days(spark, root, brand, days_in(first_day, last_day), out, run=run, legacy_totals=legacy_totals)
        result = result.unionByName(summary.select(
            "brand", "date_skey", F.lit(run.items.history_source).alias("item_history_source"),
            F.lit(run.items.master_source).alias("item_master_source"), "raw_rows", "final_rows", "legacy_total_items",
            "new_total_items", "diff_item_count", "diff_percent"))
    return result
