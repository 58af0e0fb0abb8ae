"""Current-state merges: batch order and replays do not change the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhall.operators.enrich import online_order_current
from tallyhall.operators.quality import ingest_ticket_lines, read_landed_lines
from tallyhall.sources.state import merge_current_orders, read_current_orders
from tallyhall.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_merges_in_any_order_and_replay(spark, data_root, tmp_dir):
    orders = read_table(spark, f"{data_root}/sf0.001", "online_orders")
    cut = orders.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    newer, older = orders.where(F.col("updated_at") > cut), orders.where(F.col("updated_at") <= cut)
    path = f"{tmp_dir}/orders"
    merge_current_orders(spark, newer, path)
    merge_current_orders(spark, older, path)
    merge_current_orders(spark, older, path)
    assert _rows(read_current_orders(spark, path)) == _rows(online_order_current(orders))


def test_ingest_twice_adds_nothing(spark, data_root, tmp_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "ticket_lines")
    path = f"{tmp_dir}/landed"
    first = lines.where(F.col("date_skey") <= 20260310)
    ingest_ticket_lines(spark, first, path)
    ingest_ticket_lines(spark, lines, path)
    ingest_ticket_lines(spark, lines, path)
    assert _rows(read_landed_lines(spark, path)) == _rows(lines.distinct())
