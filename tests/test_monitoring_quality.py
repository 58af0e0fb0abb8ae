"""Monitoring and quality jobs: anomalies on a made-up series, reproducible samples, quarantine pass-through."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhall.operators import monitoring, quality
from tallyhall.operators.duplicates import drop_repeats
from tallyhall.sources.tables import read_table


def test_volume_spike_is_flagged(spark):
    # A made-up store whose volume is steady for ten days and then triples.
    rows = [("S1", 20260300 + d, 100 + (d % 2), 0) for d in range(1, 11)] + [("S1", 20260311, 300, 0)]
    out = {r.date_skey: r for r in monitoring.volume_anomaly_days(
        spark.createDataFrame(rows, "loc_code string, date_skey int, lines long, mismatches long")).collect()}
    assert out[20260311].is_anomaly and not out[20260310].is_anomaly
    assert out[20260301].lines_z is None  # no history yet


def test_sample_is_reproducible_and_made_of_survivors(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "ticket_lines").where(F.col("brand") == "CRSP")
    a = {tuple(r) for r in monitoring.sampled_line_audit(lines, 0.01, 7).collect()}
    b = {tuple(r) for r in monitoring.sampled_line_audit(lines, 0.01, 7).collect()}
    c = {tuple(r) for r in monitoring.sampled_line_audit(lines, 0.01, 8).collect()}
    survivors = {r.land_id for r in drop_repeats(lines).collect()}
    assert a == b and a != c
    assert {r[0] for r in a} <= survivors
    n = len(survivors)
    assert abs(len(a) - 0.01 * n) <= 3 * (0.0099 * n) ** 0.5 + 3


def test_quarantine_passes_only_clean_rows(spark, data_root, tmp_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "ticket_lines")
    locations = read_table(spark, f"{data_root}/sf0.001", "locations")
    clean = quality.quarantine_bad_lines(lines, locations, f"{tmp_dir}/quarantine")
    failing = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert clean.count() + failing.groupBy("land_id").count().join(
        lines.groupBy("land_id").agg(F.count(F.lit(1)).alias("copies")), "land_id").agg(
        F.sum("copies")).first()[0] == lines.count()
    assert clean.where(F.col("detail_item_code").isNull()).count() == 0
