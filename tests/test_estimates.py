"""Sketch-based estimates against exact answers computed in DuckDB."""

from __future__ import annotations

import bisect

import duckdb

from tallyhall import jobs
from tallyhall.sources.tables import table_path


def _con(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ticket_lines AS SELECT * FROM '{table_path(folder, 'ticket_lines')}'")
    return con


def test_distinct_estimates_within_five_percent(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/sf0.001"):
        con = _con(folder)
        exact = {(b, d): n for b, d, n in con.execute(
            "SELECT brand, date_skey, count(DISTINCT ticket_id) FROM ticket_lines GROUP BY ALL").fetchall()}
        for r in jobs.approx_distinct_tickets(spark, folder).collect():
            assert abs(r.approx_tickets - exact[(r.brand, r.date_skey)]) <= 0.05 * exact[(r.brand, r.date_skey)]
        exact = {(b, d): n for b, d, n in con.execute(
            "SELECT brand, date_skey, count(DISTINCT detail_item_code) FROM (SELECT * FROM ticket_lines QUALIFY "
            "row_number() OVER (PARTITION BY ticket_id, ticket_seq, ticket_sub_seq ORDER BY load_seq, land_id) = 1) "
            "GROUP BY ALL").fetchall()}
        for r in jobs.approx_item_coverage(spark, folder).collect():
            assert abs(r.approx_items - exact[(r.brand, r.date_skey)]) <= 0.05 * exact[(r.brand, r.date_skey)]


def test_lateness_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = {}
    for brand, hours in _con(folder).execute(
            "SELECT brand, date_diff('microsecond', CAST(strptime(CAST(date_skey AS VARCHAR), '%Y%m%d') AS DATE) "
            "+ INTERVAL 1 DAY, loaded_at) / 3.6e9 FROM (SELECT DISTINCT land_id, brand, date_skey, loaded_at "
            "FROM ticket_lines)").fetchall():
        values.setdefault(brand, []).append(hours)
    for r in jobs.lateness_quantiles(spark, folder).collect():
        v = sorted(values[r.brand])
        n = len(v)
        assert r.lines == n
        for q, x in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            lo, hi = bisect.bisect_left(v, x - 1e-9), bisect.bisect_right(v, x + 1e-9)
            assert hi > lo, "the estimate is one of the values"
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in range(lo, hi + 1))
