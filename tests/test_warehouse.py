"""Loading missing days, storing units sold, re-running late days, and validating against handed-over extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhall import jobs
from tallyhall.operators.reconcile import legacy_item_totals
from tallyhall.plans import daily, extracts, late, warehouse
from tallyhall.sources.published import read_days, store_days
from tallyhall.sources.tables import read_table
from tallyhall.sources.tracking import read_item_diff, read_summary

FIRST, LAST = 20260308, 20260316


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def root(data_root) -> str:
    return f"{data_root}/sf0.01"


def test_backfill_loads_missing_days_once(spark, root, tmp_dir):
    lines, stored = read_table(spark, root, "ticket_lines"), read_table(spark, root, "legacy_sales")
    table, left_out = f"{tmp_dir}/warehouse", f"{tmp_dir}/left-out"
    some_days = stored.where("date_skey not in (20260310, 20260315)")
    store_days(spark, [(some_days, table)])
    added = warehouse.backfill_missing_days(spark, lines, table, left_out)
    assert {r.date_skey for r in added.select("date_skey").distinct().collect()} >= {20260310, 20260329}
    assert [r.date_skey for r in spark.read.parquet(left_out).where("brand = 'CRSP'").collect()] == [20260315]
    after = read_days(spark, table, stored.schema)
    assert after.count() == after.select("sales_item_skey").distinct().count() == some_days.count() + added.count()
    assert after.exceptAll(added).exceptAll(some_days).isEmpty()
    assert warehouse.backfill_missing_days(spark, lines, table, left_out).isEmpty()


def test_units_sold_replaces_the_days_it_is_given(spark, root, tmp_dir):
    lines, *lookups = [read_table(spark, root, t) for t in ("ticket_lines", "locations", "sales_channels", "currency_rates")]
    lines = lines.where(F.col("date_skey").between(20260310, 20260312))
    table = f"{tmp_dir}/units"
    whole = _rows(warehouse.store_units_sold(spark, lines, *lookups, table))
    day, other = lines.where("date_skey = 20260311"), [r for r in whole if r[1] != 20260311]
    assert _rows(warehouse.store_units_sold(spark, day, *lookups, table)) == whole
    malformed = day.withColumn("qty", F.lit("x"))  # made up to make the day fail
    assert _rows(warehouse.store_units_sold(spark, malformed, *lookups, table)) == other


def test_late_days_are_run_again(spark, root, tmp_dir):
    out, fresh = (daily.TrackingPaths.under(f"{tmp_dir}/{n}") for n in ("late", "fresh"))
    lines = read_table(spark, root, "ticket_lines").where(F.col("brand") == "CRSP")
    is_late = F.col("loaded_at") > F.lit("2026-03-15 12:00:00").cast("timestamp_ntz")
    daily.run_days(spark, root, "CRSP", daily.days_in(FIRST, LAST), out, lines=lines.where(~is_late))
    before = {r.date_skey: (r.final_rows, r.diff_item_count) for r in read_summary(spark, out.daily_summary).collect()}
    found = late.rerun_late_days(spark, root, "CRSP", FIRST, LAST, out).collect()
    daily.validate_range(spark, root, "CRSP", FIRST, LAST, fresh)
    after = {r.date_skey: (r.final_rows, r.diff_item_count) for r in read_summary(spark, fresh.daily_summary).collect()}
    expected = lines.where(is_late & F.col("date_skey").between(FIRST, LAST)).groupBy("date_skey").count().collect()
    assert {r.date_skey: r.late_rows for r in found} == dict(map(tuple, expected))
    for r in found:
        assert (r.final_rows_before, r.diff_items_before) == before.get(r.date_skey, (None, None))
        assert (r.final_rows_after, r.diff_items_after) == after.get(r.date_skey, (None, None))
    assert _rows(read_summary(spark, out.daily_summary)) == _rows(read_summary(spark, fresh.daily_summary))
    assert _rows(read_item_diff(spark, out.item_diff)) == _rows(read_item_diff(spark, fresh.item_diff))
    assert late.rerun_late_days(spark, root, "CRSP", FIRST, LAST, out).isEmpty()


def test_extracts_give_what_the_stored_tables_give(spark, root, tmp_dir):
    totals = legacy_item_totals(read_table(spark, root, "legacy_sales")).repartition(7)
    history = read_table(spark, root, "item_history").where("current_flag = 'Y'")
    found = extracts.validate_from_extracts(
        spark, root, totals, history, read_table(spark, root, "item_master"), FIRST, LAST, daily.TrackingPaths.under(tmp_dir))
    shared = ["date_skey", "raw_rows", "final_rows", "legacy_total_items", "new_total_items", "diff_item_count", "diff_percent"]
    wanted = jobs.validate_range(spark, root).where(F.col("date_skey").between(FIRST, LAST)).select(*shared)
    assert _rows(found.where("brand = 'CRSP'").select(*shared)) == _rows(wanted)
    sources = {r.brand: (r.item_history_source, r.item_master_source) for r in found.collect()}
    assert sources == {"CRSP": ("legacy", "primary"), "NOOD": ("primary", "legacy"), "BREW": ("primary", "primary")}
