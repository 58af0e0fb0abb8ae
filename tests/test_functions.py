from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall.functions.dates import date_spine, strict_day_of_key
from tallyhall.functions.quantity import exact_sum, is_bad_qty, qty_value


def test_quantity_parsing(spark):
    cases = [("1", 1.0, False), (" 2 ", 2.0, False), ("1.0", 1.0, False), ("-1", -1.0, False), ("+3", 3.0, False),
             ("x", None, True), ("N/A", None, True), ("", None, True), ("1,0", None, True), ("1 pc", None, True),
             ("一", None, True), ("1.", None, True), (None, None, False)]
    df = spark.createDataFrame([(c[0],) for c in cases], "qty string")
    got = df.select("qty", qty_value(F.col("qty")).alias("v"), is_bad_qty(F.col("qty")).alias("bad")).collect()
    assert [(r.qty, r.v, r.bad) for r in got] == cases


def test_reversed_range_is_empty(spark):
    assert date_spine(spark, 20251103, 20251101).count() == 0


def test_leap_boundary(spark):
    days = [r.date_skey for r in date_spine(spark, 20240228, 20240301).orderBy("date_skey").collect()]
    assert days == [20240228, 20240229, 20240301]


def test_bad_day_key_fails(spark):
    df = spark.createDataFrame([(20260230,)], "k int")
    with pytest.raises(Exception):
        df.select(strict_day_of_key(F.col("k"))).collect()


def test_scale_settings_size_partitions():
    from tallyhall.session import scale_settings

    conf = scale_settings(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "8"


def test_exact_sums_do_not_depend_on_order(spark):
    """Fractions that no double holds exactly, huge and tiny numbers, in any order and partitioning."""
    draw = random.Random(2)
    values = [draw.choice([0.1, 0.2, 0.7, 1.0, -3.0, 2.5, 1234567.891, -0.001]) for _ in range(3000)]
    found = set()
    for parts in (1, 3, 8):
        draw.shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        found.add(df.agg(exact_sum(F.col("v"))).first()[0])
    assert found == {float(sum(Decimal(str(v)) for v in values))}
    sums = {"huge": [1e300, 1.0], "tiny": [1e-30, 0.0], "none": [None], "some": [None, 0.5], "not": [float("nan"), 1.0]}
    df = spark.createDataFrame([(k, v) for k, vs in sums.items() for v in vs], "k string, v double")
    found = {r.k: r.s for r in df.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert math.isnan(found.pop("not")) and found == {"huge": 1e300, "tiny": 1e-30, "none": None, "some": 0.5}
