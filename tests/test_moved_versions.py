"""Jobs on tables where a line's re-sent version falls on another day, and on tables stored as folders of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyhall import jobs
from tallyhall.plans import daily
from tallyhall.sources.state import merge_current_orders, read_current_orders
from tallyhall.sources.tables import read_table
from tallyhall.sources.tracking import append_item_diff, read_item_diff

FIRST, LAST = 20260308, 20260309


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def moved(spark, data_root, tmp_path_factory) -> str:
    """The small tables, with some re-sent lines of one day moved to the next, as a folder of part files."""
    source, root = f"{data_root}/sf0.01", str(tmp_path_factory.mktemp("moved"))
    for name in os.listdir(source):
        if name != "ticket_lines.parquet":
            os.symlink(f"{source}/{name}", f"{root}/{name}")
    resent = (F.col("date_skey") == FIRST) & (F.col("load_seq") == 1) & (F.col("ticket_id") % 2 == 0)
    lines = spark.read.parquet(f"{source}/ticket_lines.parquet")
    lines.withColumn("date_skey", F.when(resent, LAST).otherwise(F.col("date_skey")).cast("int")).repartition(3).write.parquet(
        f"{root}/ticket_lines.parquet")
    return root


def test_a_range_equals_its_days_and_a_resumed_run(spark, moved, tmp_dir):
    whole = daily.TrackingPaths.under(f"{tmp_dir}/whole")
    single = daily.TrackingPaths.under(f"{tmp_dir}/single")
    wanted = _rows(daily.validate_range(spark, moved, "CRSP", FIRST, LAST, whole))
    first = _rows(daily.validate_day(spark, moved, "CRSP", FIRST, single))
    assert _rows(daily.resume_range(spark, moved, "CRSP", FIRST, LAST, single)) == wanted
    assert first == [r for r in wanted if FIRST in r]
    assert _rows(read_item_diff(spark, single.item_diff)) == _rows(read_item_diff(spark, whole.item_diff))


def test_day_reports_equal_the_reconciled_range(spark, moved):
    drilldown = jobs.day_drilldown(spark, moved)
    day = drilldown.agg(F.max("date_skey")).first()[0]
    shared = ["detail_item_code", "legacy_qty", "new_qty", "diff"]
    wanted = jobs.reconcile_items(spark, moved).where(F.col("date_skey") == day).select(*shared)
    assert _rows(drilldown.select(*shared)) == _rows(wanted)


def test_streams_read_folders_of_part_files(spark, moved):
    assert _rows(jobs.stream_ingest_lines(spark, moved)) == _rows(read_table(spark, moved, "ticket_lines").distinct())
    assert jobs.stream_late_lines(spark, moved).count() > 0


def test_two_merges_keep_all_orders(spark, data_root, tmp_dir):
    orders = read_table(spark, f"{data_root}/sf0.001", "online_orders")
    for part in (0, 1):
        merge_current_orders(spark, orders.where(F.col("olo_order_id") % 2 == part), f"{tmp_dir}/orders")
    assert read_current_orders(spark, f"{tmp_dir}/orders").count() == orders.select("olo_order_id").distinct().count()


def test_item_codes_survive_storage(spark, tmp_dir):
    codes = ["", None, "A\nB", " A ", 'A"B', "A,B"]  # made up to test the stored format
    schema = ("brand string, date_skey int, detail_item_code string, presence string, legacy_qty double, new_qty double, "
              "diff double")
    rows = spark.createDataFrame([("CRSP", FIRST, c, "both", 1.0, 1.0, 0.0) for c in codes], schema)
    append_item_diff(rows, f"{tmp_dir}/diff")
    assert sorted(map(repr, codes)) == sorted(repr(r.detail_item_code) for r in read_item_diff(spark, f"{tmp_dir}/diff").collect())


def test_quarantine_of_clean_lines_is_empty(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    os.symlink(f"{source}/locations.parquet", tmp_path / "locations.parquet")
    bad = jobs.quarantine_bad_lines(spark, source).select("land_id")
    spark.read.parquet(f"{source}/ticket_lines.parquet").join(bad, "land_id", "left_anti").write.parquet(
        str(tmp_path / "ticket_lines.parquet"))
    assert jobs.quarantine_bad_lines(spark, str(tmp_path)).count() == 0
