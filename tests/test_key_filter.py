"""The filter of order ids passes every order, few others, and changes no result of the lookup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhall import jobs
from tallyhall.operators import enrich
from tallyhall.operators.key_filter import key_filter, may_match


def passing(keys, asked, words):
    return asked.where(may_match(F.col("key"), key_filter(keys, "id", words), words))


def test_all_members_and_few_others_pass(spark):
    keys = spark.range(-500, 4500)
    asked = spark.range(-500, 20_000).select(F.col("id").alias("key"))
    got = {r.key for r in passing(keys, asked, 4096).collect()}
    assert set(range(-500, 4500)) <= got
    assert len(got) - 5000 < 0.01 * 15_500


def test_null_keys_and_empty_tables(spark):
    asked = spark.createDataFrame([(None,), (1,)], "key long")
    assert passing(spark.range(0), asked, 16).collect() == []
    assert [r.key for r in passing(spark.createDataFrame([(None,), (1,)], "id long"), asked, 16).collect()] == [1]


@pytest.mark.parametrize("words", [1, 1 << 12])
def test_order_lookup_is_the_same_with_and_without_false_positives(spark, monkeypatch, words):
    """A filter of one word is full, so every line with an order id passes it."""
    lines = spark.createDataFrame(
        [(n, None if n % 3 == 0 else n % 40, "x") for n in range(300)], "land_id long, order_ref long, qty string")
    orders = spark.range(20).selectExpr(
        "id AS olo_order_id", "'web' AS order_mode", "'own' AS platform", "id * 0.5D AS deliver_long", "1.0D AS deliver_lat")
    orders = orders.unionByName(orders.where("olo_order_id = 4"))
    monkeypatch.setattr(enrich, "key_filter", lambda t, k: key_filter(t, k, words))
    monkeypatch.setattr(enrich, "may_match", lambda k, f: may_match(k, f, words))
    small = enrich.attach_order(lines, orders)
    large = enrich.attach_order(lines, orders, max_rows=1)
    assert large.dtypes == small.dtypes
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))


def test_stage_counts_do_not_depend_on_how_orders_are_joined(spark, data_root, monkeypatch):
    def rows():
        return sorted(map(str, jobs.stage_row_counts(spark, f"{data_root}/sf0.001").collect()))

    plain = rows()
    monkeypatch.setattr(enrich, "is_small", lambda rows, max_rows=0: False)
    assert rows() == plain
