"""Jobs over two business days of made-up tables, small enough to work out every expected value by hand.

On 12 March ticket 1 sells two burgers (``A``); the line is sent again with other amounts, and that version arrives twice.
Ticket 2 sells four ``PKG02`` as part of a burger; the item master holds that code twice. On 13 March ticket 3 sells one burger,
and there is no currency rate.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall import jobs
from tallyhall.plans import daily, reports
from tallyhall.sources.schemas import INPUT_SCHEMAS, STAGE_COUNT_COLUMNS

D1, D2 = 20260312, 20260313
NOON = datetime.datetime(2026, 3, 12, 12, 30)


def line(land_id, day, ticket, item, qty, amount, disc=None, load_seq=0):
    return {"land_id": land_id, "brand": "CRSP", "loc_code": "S1", "date_skey": day, "ticket_id": ticket, "ticket_seq": 1,
            "ticket_sub_seq": 0, "main_item_code": "A", "detail_item_code": item, "org_sales_channel_code": "web",
            "trans_ts": NOON, "qty": qty, "orig_sales_amt": Decimal(amount), "disc_amt": disc and Decimal(disc),
            "cost_amt": Decimal("1.00"), "cashier_id": "c7", "load_seq": load_seq, "loaded_at": NOON}


SENT_AGAIN = line(2, D1, 1, "A", "5", "30.00", "1.00", load_seq=1)
TABLES = {
    "ticket_lines": [line(1, D1, 1, "A", "2", "10.00", "1.00"), SENT_AGAIN, SENT_AGAIN,
                     line(3, D1, 2, "PKG02", " 4 ", "8.00"), line(4, D2, 3, "A", "1", "5.00")],
    "legacy_sales": [{"brand": "CRSP", "date_skey": d, "loc_code": "S1", "detail_item_code": i, "qty": q}
                     for d, i, q in ((D1, "A", 2.0), (D1, "PKG02", 5.0), (D2, "A", 1.0))],
    "online_orders": [],
    "locations": [{"loc_code": "S1", "loc_skey": 11, "store_name": "Pier", "currency_code": "USD"}],
    "sales_channels": [{"org_sales_channel_code": "web", "sales_channel_code": "ONL"}],
    "currency_rates": [{"currency_code": "USD", "rate_date": datetime.date(2026, 3, 12), "rate_to_base": Decimal("2")}],
    "day_parts": [{"day_part_id": 1, "iso_weekday": 4, "from_minute": 0, "to_minute": 1440, "day_part_no": 1}],
    "hour_ranges": [{"hour_range_skey": 12, "from_minute": 720, "to_minute": 780}],
    "item_history": [{"scd_item_skey": 101, "pos_fcode": "A", "brand": "CRSP", "current_flag": "Y"}],
    "item_history_primary": [],
    "item_master": [{"item_skey": k, "pos_fcode": c, "brand": "CRSP"} for k, c in ((201, "A"), (202, "PKG02"), (203, "PKG02"))],
}
TABLES["item_master_primary"] = TABLES["item_master"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("days"))
    for name, schema in INPUT_SCHEMAS.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in TABLES[name]]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


COUNTS = {
    D1: dict(raw_rows=4, day_part_rows=4, keyed_rows=4, measured_rows=4, enriched_rows=5, priced_rows=5, mapped_rows=5,
             unique_rows=0, duplicate_rows=5, ratio_rows=5, sequenced_rows=5, flagged_rows=5, merged_rows=5, deduped_rows=2,
             final_rows=2),
    D2: dict.fromkeys(STAGE_COUNT_COLUMNS, 1) | dict(duplicate_rows=0, ratio_rows=0, sequenced_rows=0, flagged_rows=0),
}


def test_stage_row_counts(spark, root):
    found = {r.date_skey: {c: r[c] for c in STAGE_COUNT_COLUMNS} for r in jobs.stage_row_counts(spark, root).collect()}
    assert found == COUNTS


def test_stage_row_counts_by_store(spark, root, data_root):
    found = jobs.stage_row_counts_by_store(spark, root).collect()
    assert {(r.date_skey, r.loc_code): {c: r[c] for c in STAGE_COUNT_COLUMNS} for r in found} == {
        (day, "S1"): counts for day, counts in COUNTS.items()}
    small = f"{data_root}/sf0.001"
    columns = ["raw_rows", "mapped_rows", "duplicate_rows", "final_rows"]
    summed = jobs.stage_row_counts_by_store(spark, small).groupBy("date_skey").agg(*[F.sum(c).alias(c) for c in columns])
    assert rows(summed) == rows(jobs.stage_row_counts(spark, small), "date_skey", *columns)


def test_stage_laws(spark, root):
    broken = [(r.date_skey, r.law) for r in jobs.stage_invariant_check(spark, root).collect() if not r.holds]
    assert broken == [(D1, "lookups_keep_rows")]


@pytest.mark.parametrize("column, value, laws", [
    ("first_seq", 1, {"branch_keeps_rows", "merge_restores_rows", "conform_keeps_rows"}),
    ("is_duplicate", False, {"branch_keeps_rows", "merge_restores_rows"}),
])
def test_stage_laws_notice_faults(spark, root, column, value, laws):
    staged = daily.sales_line_stages(jobs._lines(spark, root), jobs._run(spark, root)).withColumn(column, F.lit(value))
    counts = daily.stage_counts_per_day(daily.stage_groups(staged), with_star_rows=True).where(F.col("date_skey") == D1)
    broken = {r.law for r in reports.stage_invariant_check(counts).collect() if not r.holds}
    assert laws <= broken


def test_validated_days(spark, root):
    first = (*COUNTS[D1].values(), 2, 2, 1, 50.0)
    second = (*COUNTS[D2].values(), 1, 1, 0, 0.0)
    assert rows(jobs.validate_day(spark, root)) == [("CRSP", D1, *first)]
    found = {r.date_skey: tuple(r)[2:] for r in jobs.validate_range(spark, root).collect()}
    assert len(found) == 31 and found.pop(D1) == first and found.pop(D2) == second
    assert set(found.values()) == {(0,) * 18 + (0.0,)}


def test_item_coverage_trend(spark, root):
    found = {r.date_skey: tuple(r)[1:] for r in jobs.item_coverage_trend(spark, root).collect()}
    assert (found[D1], found[D2], found[20260314]) == ((2, 2), (1, 1), (0, 0))


def test_reconciled_stores_and_streams(spark, root):
    values = ["date_skey", "detail_item_code", "presence", "legacy_qty", "new_qty", "diff"]
    wanted = [(D1, "A", "both", 2.0, 2.0, 0.0), (D1, "PKG02", "both", 5.0, 4.0, -1.0), (D2, "A", "both", 1.0, 1.0, 0.0)]
    assert rows(jobs.store_item_reconcile(spark, root), "loc_code", *values) == [("S1", *w) for w in wanted]
    assert rows(jobs.stream_reconcile_items(spark, root), *values) == wanted


def test_flagged_duplicates(spark, root):
    found = rows(jobs.flag_duplicate_branch(spark, root), "land_id", "dup_seq", "ratio_amount", "ratio_discount", "is_duplicate")
    assert found == [(1, 1, 10 / 70, 1 / 3, True), (2, 2, 30 / 70, 1 / 3, True), (2, 3, 30 / 70, 1 / 3, True)]


def test_line_measures(spark, root):
    found = dict((r[0], tuple(r)[1:]) for r in jobs.derive_line_measures(spark, root).collect())
    assert found == {1: (2.0, 5.0, 2.0, 0.0), 2: (5.0, 6.0, 5.0, 0.0), 3: (4.0, 2.0, 0.0, 4.0), 4: (1.0, 5.0, 1.0, 0.0)}


def test_item_probe(spark, root):
    assert rows(jobs.item_probe(spark, root)) == [(D1, 2, 1, 0, "PKG02", 4.0)]


def test_checked_dimensions(spark, root):
    found = {r.role: (r.source, r.rows) for r in jobs.checked_dimensions(spark, root).collect()}
    assert found["ticket_lines"] == ("primary", 4) and found["online_orders"] == ("primary", 0)
    assert found["item_history"] == found["item_history_detail"] == ("legacy", 1)
    assert found["item_master"] == found["item_master_detail"] == ("primary", 3)


def test_sales_fact(spark, root):
    found = rows(jobs.build_sales_fact(spark, root), "ticket_id", "qty", "main_item_qty", "detail_item_qty", "Is_Duplicate",
                 "store_name", "sales_channel_code", "cashr", "day_part_no", "hour_range_skey", "net_sales_amt_hkd")
    shared = ("Pier", "ONL", "c7")
    assert found == [(1, 2.0, 2.0, 0.0, True, *shared, 1, 12, Decimal("18.00")),
                     (2, 4.0, 0.0, 4.0, True, *shared, 1, 12, Decimal("16.00")),
                     (3, 1.0, 1.0, 0.0, False, *shared, None, 12, None)]


def test_orders_are_read_without_notes(spark, root):
    plan = jobs.star_enrich(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "order_mode" in plan and "customer_note" not in plan


def test_days_to_rerun_are_stored(spark, root, tmp_dir):
    from tallyhall.streaming import lines as st

    late = spark.createDataFrame([(1, "CRSP", D1, NOON, 50.0), (2, "CRSP", D1, NOON, 60.0)], st.LATE_SCHEMA)
    late.write.partitionBy("brand", "date_skey").parquet(f"{tmp_dir}/late")
    assert rows(st.report_days_to_rerun(spark, f"{tmp_dir}/late", f"{tmp_dir}/days")) == [("CRSP", D1, 2, 60.0)]
