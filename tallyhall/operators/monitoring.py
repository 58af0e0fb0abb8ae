"""Volume and lateness monitoring over ticket lines.

Estimates use mergeable sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles) that are built per
partition and merged, so a hot brand or day is summarized where it lies instead of being shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.dates import day_end, hours_between
from tallyhall.operators.duplicates import LINE_KEY, surviving_lines

# Log2 of the distinct-count sketch's register count: relative standard error about 1.04 / sqrt(2**14), under 1%.
# Small groups stay in the sketch's exact list mode, so a few dozen tickets are counted exactly.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column) -> Column:
    """Estimated number of distinct non-NULL values, as a double. The sketch leaves out empty text, hence the prefix."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), DISTINCT_LG_K)).cast("double")


def approx_distinct_tickets(lines: DataFrame) -> DataFrame:
    """Per brand and day: exact line count and an estimate of distinct tickets."""
    return lines.groupBy("brand", "date_skey").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct(F.col("ticket_id")).alias("approx_tickets"),
    )


def approx_item_coverage(lines: DataFrame) -> DataFrame:
    """Per brand and day with surviving lines: an estimate of distinct non-NULL item codes sold."""
    surv = surviving_lines(lines, ["brand", "date_skey", "detail_item_code"])
    return surv.groupBy("brand", "date_skey").agg(
        approx_distinct(F.col("detail_item_code")).alias("approx_items")
    )


def landed_once(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per landing id (re-delivered copies are identical), with the given columns."""
    return lines.select("land_id", *columns).distinct()


def with_lateness(lines: DataFrame) -> DataFrame:
    """Adds ``hours_late``: arrival time minus the midnight after the business day, in hours (negative when early)."""
    return lines.withColumn("hours_late", hours_between(day_end(F.col("date_skey")), F.col("loaded_at")))


def lateness_quantiles(lines: DataFrame) -> DataFrame:
    """Per brand: distinct landing ids and approximate 50th, 90th and 99th percentiles of lateness in hours."""
    late = with_lateness(landed_once(lines, ["brand", "date_skey", "loaded_at"]))
    q = F.percentile_approx("hours_late", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return late.groupBy("brand").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "brand", "lines", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


def late_line_counts(lines: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Per brand and day: landing ids, those landing more than the threshold after the day closed, and the worst
    lateness in hours."""
    late = with_lateness(landed_once(lines, ["brand", "date_skey", "loaded_at"]))
    return late.groupBy("brand", "date_skey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("hours_late") > F.lit(float(threshold_hours))).alias("late_lines"),
        F.max("hours_late").alias("max_hours_late"),
    )


def _unit_hash(seed: int, cols: list[str]):
    """A deterministic pseudo-uniform value in [0, 1) per key, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sampled_line_audit(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of surviving lines: each line key is kept with probability ``fraction``.

    The draw is a hash of the seed and the line key, so the same seed and input give the same rows whatever the
    partitioning or task retries.
    """
    cols = ["land_id", *LINE_KEY, "date_skey", "detail_item_code", "qty"]
    # The draw depends on the line key only, so every version of a drawn key is kept and the rest are dropped before
    # the survivor choice: only about ``fraction`` of the rows reach its shuffle.
    drawn = lines.where(_unit_hash(seed, LINE_KEY) < F.lit(float(fraction)))
    return surviving_lines(drawn, cols).select(*cols)


def store_volume_trend(lines: DataFrame) -> DataFrame:
    """Per store and day: raw rows, distinct line keys among them, and the repeats in between.

    Two partially combined aggregations (store-day-key, then store-day), so a flagship store never sends its raw
    rows to one task.
    """
    per_key = lines.groupBy("loc_code", "date_skey", *LINE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    out = per_key.groupBy("loc_code", "date_skey").agg(
        F.sum("_rows").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("final_rows")
    )
    return out.withColumn("repeat_rows", F.col("raw_rows") - F.col("final_rows"))


def volume_anomaly_days(
    store_days: DataFrame, history_days: int = 7, min_history: int = 3, z_threshold: float = 3.0
) -> DataFrame:
    """Flag store-days whose line volume or mismatch count departs from a trailing model of the store's past days.

    ``store_days`` holds one row per (loc_code, date_skey) with ``lines`` and ``mismatches``. The model is the mean
    and standard deviation of the previous ``history_days`` days of the same store; a value is anomalous when its
    z-score exceeds the threshold (a spread of 0 counts any change as anomalous) and the store has at least
    ``min_history`` past days. The window runs over per-store daily aggregates only.
    """
    w = Window.partitionBy("loc_code").orderBy("date_skey").rowsBetween(-history_days, -1)
    out = store_days
    flags = []
    for metric in ("lines", "mismatches"):
        mean, sd, n = F.avg(metric).over(w), F.stddev_pop(metric).over(w), F.count(metric).over(w)
        out = out.withColumn(f"expected_{metric}", mean).withColumn(f"_{metric}_sd", sd).withColumn(f"_{metric}_n", n)
        dev = F.col(metric) - F.col(f"expected_{metric}")
        sdc = F.col(f"_{metric}_sd")
        z = F.when(sdc > 0, dev / sdc).when(dev != 0, F.signum(dev) * F.lit(float("inf"))).otherwise(F.lit(0.0))
        out = out.withColumn(f"{metric}_z", F.when(F.col(f"_{metric}_n") >= min_history, z))
        flags.append(F.coalesce(F.abs(F.col(f"{metric}_z")) > F.lit(z_threshold), F.lit(False)))
    return out.withColumn("is_anomaly", flags[0] | flags[1]).drop(
        "_lines_sd", "_lines_n", "_mismatches_sd", "_mismatches_n"
    )
