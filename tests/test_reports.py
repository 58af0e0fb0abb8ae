"""Reports over small made-up diff and summary rows: values and ordering."""

from __future__ import annotations

import math

import pytest

from tallyhall.plans import reports
from tallyhall.sources.schemas import ITEM_DIFF

NAN = float("nan")


@pytest.fixture()
def diff(spark):
    rows = [
        ("B", 20260101, "a", "both", 5.0, 5.0, 0.0),
        ("B", 20260101, "b", "new_only", None, 2.0, 2.0),
        ("B", 20260102, "a", "both", 5.0, 3.0, -2.0),
        ("B", 20260102, "b", "legacy_only", 4.0, None, -4.0),
        ("B", 20260102, None, "new_only", None, 1.0, 1.0),
        ("B", 20260102, "c", "both", 1.0, NAN, NAN),
        ("B", 20260102, "d", "both", 2.0, 2.0, 0.0),
    ]
    return spark.createDataFrame(rows, ITEM_DIFF)


def test_available_days_newest_first(diff):
    out = reports.available_days(diff).collect()
    assert [(r.date_skey, r.is_latest) for r in out] == [(20260102, True), (20260101, False)]


def test_drilldown_latest_day_signed_order(diff):
    out = reports.day_drilldown(diff).collect()
    assert [r.detail_item_code for r in out] == ["c", None, "d", "a", "b"]
    assert [r.row_no for r in out] == [1, 2, 3, 4, 5]
    assert [r.status for r in out] == ["mismatch", "mismatch", "match", "mismatch", "mismatch"]


def test_day_item_counts(diff, spark):
    assert reports.day_item_counts(diff).collect()[0][:] == (20260102, 5, 4)
    assert reports.day_item_counts(diff, 20260105).collect()[0][:] == (20260105, 0, 0)


def test_top_items_and_history(diff):
    top = reports.top_mismatched_items(diff, k=2).collect()
    assert [(r.rank, r.detail_item_code, r.total_abs_diff) for r in top] == [(1, "b", 6.0), (2, "a", 2.0)]
    hist = {r.detail_item_code: r for r in reports.item_mismatch_history(diff).collect()}
    assert hist["a"].days_compared == 2 and hist["a"].days_mismatched == 1 and hist["a"].first_mismatch_day == 20260102
    assert math.isnan(hist["c"].net_diff) and hist["d"].first_mismatch_day is None


def test_summary_trends_are_ordered(spark):
    summary = spark.createDataFrame(
        [("B", 20260103, 7, 3, 3, 1), ("B", 20260101, 5, 2, 2, 0)],
        "brand string, date_skey int, final_rows long, new_total_items long, legacy_total_items long, "
        "diff_item_count long",
    )
    assert [r.date_skey for r in reports.volume_trend(summary).collect()] == [20260101, 20260103]
    assert [r.status for r in reports.summary_report(summary).collect()] == ["match", "mismatch"]


def test_date_key_convert(spark):
    keys = spark.createDataFrame([(20240228,), (20241231,), (20240228,)], "date_skey int")
    out = {r.date_skey: r for r in reports.date_key_convert(keys).collect()}
    assert out[20240228].iso_text == "2024-02-28" and out[20240228].next_day_key == 20240229
    assert out[20241231].next_day_key == 20250101
