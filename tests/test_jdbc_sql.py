"""The warehouse SQL the JDBC reads send, run in DuckDB over the same tables, equals the Spark-side results."""

from __future__ import annotations

import duckdb
import pytest

from tallyhall import jobs
from tallyhall.sources import jdbc
from tallyhall.sources.tables import table_path


def _rows(records):
    return sorted((tuple(r) for r in records), key=repr)


@pytest.fixture(scope="module")
def warehouse(data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in ("legacy_sales", "item_history", "item_master"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(folder, t)}'")
    return folder, con


def test_legacy_totals_sql(spark, warehouse):
    folder, con = warehouse
    sql = jdbc.legacy_item_totals_sql("legacy_sales", "CRSP", 20260301, 20260331)
    assert _rows(con.execute(sql).fetchall()) == _rows(jobs.legacy_item_totals(spark, folder).collect())


def test_dimension_sql(spark, warehouse):
    folder, con = warehouse
    assert _rows(con.execute(jdbc.current_snapshot_sql("item_history", "CRSP")).fetchall()) == _rows(
        jobs.current_dim_snapshot(spark, folder).collect())
    assert _rows(con.execute(jdbc.item_master_sql("item_master", "CRSP")).fetchall()) == _rows(
        jobs.brand_item_master(spark, folder).collect())


def test_values_cannot_break_out_of_sql():
    assert jdbc.quote_text("O'Brien") == "'O''Brien'"
    with pytest.raises(ValueError):
        jdbc.checked_identifier("sales; DROP TABLE x")
