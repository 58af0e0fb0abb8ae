"""Input checks: quarantining bad ticket lines, the per-day run status, and idempotent landing of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.quantity import is_bad_qty
from tallyhall.operators.key_filter import key_filter, may_match
from tallyhall.operators.lookup import bounded_broadcast
from tallyhall.session import balanced, materialize
from tallyhall.sources.schemas import TICKET_LINES

LINE_COLUMNS = [f.name for f in TICKET_LINES.fields]
LANDING_KEY = ["brand", "date_skey", "land_id"]


def tag_failures(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds ``reasons``: the checks a row fails, among 'bad_qty', 'null_item' and 'unknown_store' (empty when clean).

    The store check joins the distinct store codes, which cannot multiply lines.
    """
    stores = bounded_broadcast(
        locations.select(F.col("loc_code").alias("_known_loc")).distinct().withColumn("_store_known", F.lit(True))
    )
    joined = lines.join(stores, F.col("loc_code") == F.col("_known_loc"), "left").drop("_known_loc")
    reasons = F.array_compact(
        F.array(
            F.when(is_bad_qty(F.col("qty")), F.lit("bad_qty")),
            F.when(F.col("detail_item_code").isNull(), F.lit("null_item")),
            F.when(F.col("_store_known").isNull(), F.lit("unknown_store")),
        )
    )
    return joined.withColumn("reasons", reasons).drop("_store_known")


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """One row per failing row and reason, repeats reported as often as they occur."""
    return tagged.where(F.size("reasons") > 0).select(
        "land_id", "brand", "loc_code", "date_skey", "qty", F.explode("reasons").alias("reason")
    )


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Rows that fail no check, with their original columns."""
    return tagged.where(F.size("reasons") == 0).drop("reasons")


def quarantine_bad_lines(lines: DataFrame, locations: DataFrame, quarantine_path: str) -> DataFrame:
    """Append failing rows with their reasons to the quarantine table (Parquet, partitioned by brand and day) and
    return the clean rows for the next stage."""
    tagged = tag_failures(lines, locations)
    failing = balanced(quarantine_rows(tagged), "brand", "date_skey")
    failing.write.mode("append").partitionBy("brand", "date_skey").parquet(quarantine_path)
    return clean_rows(tagged)


def day_run_status(lines: DataFrame, days: DataFrame, brand: str) -> DataFrame:
    """Per day of ``days``: raw rows, rows with malformed quantity text, and 'failed', 'empty' or 'ok'.

    Lines are counted per day with a map-side combine; only one row per day meets the day list.
    """
    per_day = lines.groupBy("date_skey").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_bad_qty(F.col("qty"))).alias("bad_rows")
    )
    zero = F.lit(0).cast("long")
    out = days.join(per_day, "date_skey", "left").select(
        F.lit(brand).alias("brand"),
        "date_skey",
        F.coalesce(F.col("raw_rows"), zero).alias("raw_rows"),
        F.coalesce(F.col("bad_rows"), zero).alias("bad_rows"),
    )
    status = F.when(F.col("bad_rows") > 0, "failed").when(F.col("raw_rows") == 0, "empty").otherwise("ok")
    return out.select("brand", "date_skey", status.alias("status"), "raw_rows", "bad_rows")


def _without_copies(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each distinct line once; ``repeated`` holds at least the ``land_id`` of every line that has copies.

    Only lines that a Bloom filter finds among the repeated ids are shuffled to compare them; the others have no copy for certain.
    """
    land_id = F.col("land_id")
    may_repeat = land_id.isNull() | may_match(land_id, key_filter(repeated, "land_id"))
    return lines.where(~may_repeat).unionByName(lines.where(may_repeat).distinct())


def ingest_ticket_lines(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Land raw lines into a Parquet table partitioned by brand and day, keeping each landing id once.

    Re-delivered copies are merged first (copies are identical, so a distinct with map-side combine keeps one), and
    landing ids already in the table are left out, so re-running a load or re-delivering a batch adds nothing. Both are
    found from the ids alone, so whole lines are shuffled only to write them, or if they may have copies; when a table that
    exists gets more new ids than can be broadcast, they are also shuffled to pick the new ones.
    Returns the rows appended.
    """
    batch = lines.select(*LINE_COLUMNS)
    ids = batch.groupBy(*LANDING_KEY).agg(F.count(F.lit(1)).alias("copies"))
    try:
        existing = spark.read.schema(TICKET_LINES).parquet(table_path).select(*LANDING_KEY)
        existing.limit(1).collect()
    except Exception as err:  # no table yet: everything is new
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    else:
        # Copies of a landing id share its brand and day, so only the partitions this load touches can hold it; their
        # list is bounded by the load's brands and days and prunes the scan of the stored table.
        touched = lines.select("brand", "date_skey").distinct().collect()
        brands = sorted({r.brand for r in touched if r.brand is not None})
        days = sorted({r.date_skey for r in touched if r.date_skey is not None})
        existing = existing.where(F.col("brand").isin(brands) & F.col("date_skey").isin(days))
        ids = materialize(ids.join(existing, LANDING_KEY, "left_anti"), "new_line_ids")
        if ids.isEmpty():
            return batch.limit(0)
        unseen = bounded_broadcast(ids.select(*[F.col(c).alias(f"_new_{c}") for c in LANDING_KEY]))
        batch = batch.join(unseen, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in LANDING_KEY], "left_semi")
    new = _without_copies(batch, ids.where("copies > 1"))
    balanced(new, "brand", "date_skey").write.mode("append").partitionBy("brand", "date_skey").parquet(table_path)
    return new


def read_landed_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed lines; a streaming landing's table is read through its sink log, so only committed files count."""
    try:
        df = spark.read.schema(TICKET_LINES).parquet(table_path)
        df.limit(1).collect()
    except Exception as err:  # nothing landed yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], TICKET_LINES)
    return df.select(*LINE_COLUMNS)
