"""Round trips of the stored tracking tables through a fresh folder."""

from __future__ import annotations

import pytest

from tallyhall.sources.schemas import ITEM_DIFF
from tallyhall.sources.tracking import read_item_diff, read_summary, write_tracking_table


def diff_rows(spark, day, code=" A1 "):
    return spark.createDataFrame([("B", day, code, "both", 1.0, 2.0, 1.0)], ITEM_DIFF)


def test_append_twice_then_replace(spark, tmp_dir):
    path = f"{tmp_dir}/item_diff"
    write_tracking_table(diff_rows(spark, 20260101), path, ITEM_DIFF)
    write_tracking_table(diff_rows(spark, 20260101), path, ITEM_DIFF)
    write_tracking_table(diff_rows(spark, 20260102), path, ITEM_DIFF)
    assert read_item_diff(spark, path).where("date_skey = 20260101").count() == 2
    write_tracking_table(diff_rows(spark, 20260101), path, ITEM_DIFF, "replace", "B", [20260101])
    stored = read_item_diff(spark, path)
    assert stored.where("date_skey = 20260101").count() == 1
    assert stored.where("date_skey = 20260102").count() == 1
    assert stored.where("date_skey = 20260101").first().detail_item_code == " A1 "


def test_replace_without_rows_clears_the_day(spark, tmp_dir):
    path = f"{tmp_dir}/item_diff"
    write_tracking_table(diff_rows(spark, 20260101), path, ITEM_DIFF)
    write_tracking_table(diff_rows(spark, 20260102), path, ITEM_DIFF)
    empty = spark.createDataFrame([], ITEM_DIFF)
    write_tracking_table(empty, path, ITEM_DIFF, "replace", "B", [20260101])
    stored = read_item_diff(spark, path)
    assert stored.where("date_skey = 20260101").count() == 0
    assert stored.where("date_skey = 20260102").count() == 1


def test_empty_append_writes_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/item_diff"
    write_tracking_table(spark.createDataFrame([], ITEM_DIFF), path, ITEM_DIFF)
    with pytest.raises(Exception):
        read_item_diff(spark, path).collect()


def test_summary_missing_required_column_fails(spark, tmp_dir):
    path = f"{tmp_dir}/summary"
    rows = spark.createDataFrame([("B", 20260101, 5, 4)], "brand string, date_skey int, legacy_total_items long, "
                                 "diff_item_count long")
    rows.write.option("header", True).partitionBy("brand", "date_skey").csv(path)
    with pytest.raises(ValueError, match="new_total_items"):
        read_summary(spark, path)


def test_shuffled_header_is_rejected(spark, tmp_dir):
    path = f"{tmp_dir}/item_diff"
    rows = spark.createDataFrame([("B", 20260101, "both", "A", 1.0, 2.0, 1.0)],
                                 "brand string, date_skey int, presence string, detail_item_code string, "
                                 "legacy_qty double, new_qty double, diff double")
    rows.write.option("header", True).partitionBy("brand", "date_skey").csv(path)
    with pytest.raises(Exception):
        read_item_diff(spark, path).collect()
