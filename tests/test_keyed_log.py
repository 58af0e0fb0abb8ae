"""Keyed logs give the same rows with and without merging, after replays, and read only what a batch touches."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.streaming.keyed_log import KeyedLog, latest_per_key

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_and_replays_change_no_row(spark, tmp_dir):
    draw, current = random.Random(4), {}
    logs = [KeyedLog(f"{tmp_dir}/{n}", SCHEMA, latest_per_key(["key"]), F.col("key") % 3, merge_after=n) for n in (1, 2, 99)]
    for batch in range(5):
        changed = {draw.randrange(12): None if batch == 3 else f"{batch}" for _ in range(4 if batch != 2 else 0)}
        before, current = dict(current), current | changed
        for log in logs:
            log.write(spark.createDataFrame([(k, "left by an attempt that stopped") for k in changed], SCHEMA), batch)
            log.write(spark.createDataFrame(list(changed.items()), SCHEMA), batch)
            assert rows_of(log.read(spark).fillna("none")) == sorted((k, v or "none") for k, v in current.items())
            assert rows_of(log.read(spark, before=batch).fillna("none")) == sorted((k, v or "none") for k, v in before.items())
    longest = [max(map(len, log.folders(spark).values())) for log in logs]
    assert longest[0] == 1 and longest[1] <= 2 < longest[2]


def test_a_batch_reads_only_its_own_buckets(spark, tmp_dir):
    log = KeyedLog(f"{tmp_dir}/log", SCHEMA, latest_per_key(["key"]), F.col("key"))
    log.write(spark.range(500).select(F.col("id").alias("key"), F.lit("x").alias("value")), 0)
    found = log.read(spark, before=1, keys=spark.createDataFrame([(7,), (1000,)], "key long"))
    assert rows_of(found) == [(7, "x")]
    assert len(log.folders(spark)) > 50 and len(found.inputFiles()) <= 64
    touched = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in touched
