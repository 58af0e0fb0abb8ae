"""Literal edge cases of the item reconciliation; quantities are made up for the tests."""

from __future__ import annotations

import math

from tallyhall.operators import reconcile as rec

LINE = ("land_id long, brand string, date_skey int, ticket_id long, ticket_seq int, ticket_sub_seq int, "
        "detail_item_code string, qty string, load_seq int")
LEGACY = "brand string, date_skey int, detail_item_code string, qty double"


def lines(spark, rows, day=20260101):
    data = [(i + 1, "B", d if d else day, i + 1, 1, 0, code, qty, 0) for i, (code, qty, d) in
            enumerate((r + (None,))[:3] for r in rows)]
    return spark.createDataFrame(data, LINE)


def legacy(spark, rows, day=20260101):
    return spark.createDataFrame([("B", day, code, qty) for code, qty in rows], LEGACY)


def diff_of(spark, new_rows, old_rows):
    out = rec.reconcile_items(lines(spark, new_rows), legacy(spark, old_rows)).collect()
    return {(r.detail_item_code, r.presence): r for r in out}


def test_equal_totals_match(spark):
    d = diff_of(spark, [("a", "2"), ("a", "3")], [("a", 5.0)])
    assert d[("a", "both")].diff == 0.0


def test_one_sided_items(spark):
    d = diff_of(spark, [("b", "4")], [("c", 4.0)])
    assert d[("b", "new_only")].legacy_qty is None and d[("b", "new_only")].diff == 4.0
    assert d[("c", "legacy_only")].new_qty is None and d[("c", "legacy_only")].diff == -4.0


def test_nets_to_zero_and_all_null(spark):
    d = diff_of(spark, [("d", "1"), ("d", "-1"), ("e", None)], [])
    assert d[("d", "new_only")].diff == 0.0
    assert d[("e", "new_only")].new_qty == 0.0 and d[("e", "new_only")].diff == 0.0


def test_null_codes_never_match(spark):
    d = rec.reconcile_items(lines(spark, [(None, "2")]), legacy(spark, [(None, 2.0)])).collect()
    assert sorted(r.diff for r in d) == [-2.0, 2.0]


def test_summary_over_100_percent_and_empty_legacy_day(spark):
    new = lines(spark, [("b", "1"), ("c", "1"), ("a", "1", 20260102)])
    old = legacy(spark, [("a", 1.0)])
    diff = rec.reconcile_items(new, old)
    days = spark.createDataFrame([("B", 20260101), ("B", 20260102), ("B", 20260103)], "brand string, date_skey int")
    s = {r.date_skey: r for r in rec.daily_summary(diff, days).collect()}
    assert s[20260101].diff_item_count == 3 and s[20260101].diff_percent == 300.0
    assert s[20260102].diff_percent == 0.0 and s[20260102].status == "mismatch"
    assert s[20260103].legacy_total_items == 0 and s[20260103].status == "match"


def test_tolerance_and_nan(spark):
    new = lines(spark, [("a", "0.1"), ("a", "0.2")])
    assert rec.mismatched_items(rec.reconcile_items(new, legacy(spark, [("a", 0.3)])), 0.0).count() == 0
    diff = rec.reconcile_items(new, legacy(spark, [("a", 0.3000000001)]))
    assert rec.mismatched_items(diff, 0.0).count() == 1
    assert rec.mismatched_items(diff, 1e-9).count() == 0
    nan = spark.createDataFrame([("B", 20260101, "a", "both", None, float("nan"), float("nan"))],
                                "brand string, date_skey int, detail_item_code string, presence string, "
                                "legacy_qty double, new_qty double, diff double")
    assert rec.mismatched_items(nan).count() == 1


def test_malformed_day_fails_alone(spark):
    new = lines(spark, [("a", "1", 20260101), ("a", "x", 20260102), ("a", "1", 20260103)])
    out = rec.reconcile_items(new, legacy(spark, [("a", 1.0)], 20260102))
    assert sorted(r.date_skey for r in out.collect()) == [20260101, 20260103]


def test_swapping_sides_negates(spark):
    a = spark.createDataFrame([("B", 1, "x", 3.0), ("B", 1, "y", 1.0)], "brand string, date_skey int, "
                              "detail_item_code string, q double")
    b = spark.createDataFrame([("B", 1, "x", 1.0), ("B", 1, "z", 2.0)], "brand string, date_skey int, "
                              "detail_item_code string, q double")
    ab = rec.compare_totals(a.withColumnRenamed("q", "legacy_qty"), b.withColumnRenamed("q", "new_qty"))
    ba = rec.compare_totals(b.withColumnRenamed("q", "legacy_qty"), a.withColumnRenamed("q", "new_qty"))
    d1 = {r.detail_item_code: r.diff for r in ab.collect()}
    d2 = {r.detail_item_code: r.diff for r in ba.collect()}
    assert all(math.isclose(d1[k], -d2[k]) for k in d1)


def test_survivor_is_earliest_version(spark):
    data = [(1, "B", 20260101, 7, 1, 0, "a", "5", 1), (2, "B", 20260101, 7, 1, 0, "a", "2", 0),
            (2, "B", 20260101, 7, 1, 0, "a", "2", 0)]
    new = spark.createDataFrame(data, LINE)
    out = rec.new_item_totals(new).collect()
    assert [(r.new_qty, r.new_rows) for r in out] == [(2.0, 1)]
