"""Every job that reference SQL can state, compared with DuckDB over the same tables, plus plan checks."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from tallyhall import jobs, reference_sql
from tallyhall.sources.tables import table_path

TABLES = ["ticket_lines", "legacy_sales", "online_orders", "locations", "sales_channels", "currency_rates",
          "day_parts", "hour_ranges", "item_history", "item_history_primary", "item_master", "item_master_primary"]

CASES = {
    "current_dim_snapshot": jobs.current_dim_snapshot,
    "brand_item_master": jobs.brand_item_master,
    "row_count_check": jobs.row_count_check,
    "current_flag_conflicts": jobs.current_flag_conflicts,
    "legacy_item_totals": jobs.legacy_item_totals,
    "new_item_totals": jobs.new_item_totals,
    "reconcile_items": jobs.reconcile_items,
    "mismatched_items": jobs.mismatched_items,
    "daily_summary": jobs.daily_summary,
    "drop_repeats": jobs.drop_repeats,
    "split_duplicates": jobs.split_duplicates,
    "day_run_status": jobs.day_run_status,
    "store_volume_trend": jobs.store_volume_trend,
    "late_line_counts": jobs.late_line_counts,
    "missing_currency_rates": jobs.missing_currency_rates,
    "unmatched_lookup_counts": jobs.unmatched_lookup_counts,
    "map_codes": jobs.map_codes,
    "derive_line_keys": jobs.derive_line_keys,
    "item_mismatch_history": jobs.item_mismatch_history,
    "amount_reconcile_items": jobs.amount_reconcile_items,
    "store_amount_reconcile": jobs.store_amount_reconcile,
    "late_days_to_rerun": jobs.late_days_to_rerun,
    "trace_mismatches": jobs.trace_mismatches,
    "item_code_map": jobs.item_code_map,
    "item_amount_summary": jobs.item_amount_summary,
    "units_sold": jobs.units_sold,
    "backfilled_lines": lambda spark, folder: jobs.backfill_missing_days(spark, folder).drop("sales_item_skey"),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _folders(data_root):
    return [f for f in (f"{data_root}/sf0.01", f"{data_root}/odd") if os.path.isdir(f)]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(folder, t)}'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    sql = getattr(reference_sql, name.upper())
    for folder, con in duck.items():
        got = _rows(CASES[name](spark, folder).collect())
        expected = _rows(con.execute(sql).fetchall())
        assert got == expected, f"{name} differs on {folder}"


def test_range_job_laws_and_resume(spark, data_root, tmp_dir):
    from tallyhall.plans import daily

    folder = f"{data_root}/sf0.01"
    out = daily.TrackingPaths.under(tmp_dir)
    summary = daily.validate_range(spark, folder, "CRSP", 20260301, 20260331, out).collect()
    assert 20260315 not in {r.date_skey for r in summary}
    for r in summary:
        assert r.unique_rows + r.duplicate_rows == r.mapped_rows
        assert r.merged_rows == r.unique_rows + r.flagged_rows
        assert r.final_rows <= r.merged_rows and (r.final_rows < r.merged_rows) == (r.duplicate_rows > 0)
    again = daily.resume_range(spark, folder, "CRSP", 20260301, 20260331, out).collect()
    assert _rows(again) == _rows(summary)


def test_scan_pushes_brand_and_days(spark, data_root):
    plan = jobs.day_batch_scan_job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(brand,CRSP)" in plan and "GreaterThanOrEqual(date_skey" in plan


def test_enrichment_broadcasts_lookups_and_uses_no_python(spark, data_root):
    df = jobs.star_enrich(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_shuffle_fallback_equals_broadcast(spark, data_root):
    from tallyhall.operators import enrich
    from tallyhall.plans import daily
    from tallyhall.sources.tables import day_batch_scan, read_lookups

    folder = f"{data_root}/sf0.01"
    run = daily.prepare_run(read_lookups(spark, folder), "CRSP")
    lines = day_batch_scan(spark, folder, "CRSP", 20260312, 20260312)
    cols = ["land_id", "loc_skey", "sales_channel_code", "main_scd_item_skey", "detail_scd_item_skey",
            "main_item_skey", "detail_item_skey", "order_mode", "rate_to_base"]

    def star(limit):
        return enrich.star_enrich(lines, run.locations, run.sales_channels, run.items.history, run.items.master,
                                  run.orders_current, run.currency_rates, max_broadcast_rows=limit).select(*cols)

    broadcast_rows = _rows(star(2_000_000).collect())
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = star(0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert _rows(shuffled.collect()) == broadcast_rows
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_day_reports_equal_reports_over_the_full_diff(spark, data_root):
    from tallyhall.plans import reports

    for folder in _folders(data_root):
        diff = jobs.reconcile_items(spark, folder)
        assert [tuple(r) for r in jobs.available_days(spark, folder).collect()] == [
            tuple(r) for r in reports.available_days(diff).collect()]
        assert [tuple(r) for r in jobs.day_drilldown(spark, folder).collect()] == [
            tuple(r) for r in reports.day_drilldown(diff).collect()]
        assert jobs.day_item_counts(spark, folder).collect() == reports.day_item_counts(diff).collect()
