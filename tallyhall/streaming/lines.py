"""Structured Streaming jobs over arriving ticket lines and order events.

Each job reads a file stream with the declared schema. Progress and operator state live in the query's checkpoint
folder, so a restart from saved progress neither loses nor repeats rows, and results depend only on the rows received,
never on arrival order or batch boundaries. Work per micro-batch grows with the batch, not with the history:

* ``ingest``: streaming ``dropDuplicates`` on the landing id (state keyed by id) into the exactly-once file sink,
  partitioned by brand and day.
* ``late lines``: lateness filter, then the same de-duplication and sink.
* ``dedup``: a streaming aggregation per line key (``min_by`` of the version order, rows received) in update mode;
  each micro-batch adds the keys it changed to a survivor log split by ticket, and readers keep each key's latest row.
* ``item totals``: each batch turns changed survivors into signed contributions (the new version in, the replaced
  version out), which are added to the totals of the days they touch.
* ``reconcile``: streamed totals against the static legacy table.
* ``order state``: a streaming ``max_by`` per order (latest update, then status rank) into an order log.

Logs are :class:`tallyhall.streaming.keyed_log.KeyedLog`: a batch reads only the buckets of its own keys, and buckets that
have become long are merged.

State stores grow with the number of keys ever seen (landing ids, line keys, orders), as exact de-duplication over an
unbounded history requires; a RocksDB state store provider keeps that state on local disk of the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.quantity import SIGNED_DECIMAL, is_bad_qty, trimmed
from tallyhall.operators.duplicates import LINE_KEY
from tallyhall.operators.enrich import status_rank
from tallyhall.operators.monitoring import with_lateness
from tallyhall.operators.quality import LINE_COLUMNS, read_landed_lines
from tallyhall.operators.reconcile import ITEM, compare_totals, legacy_item_totals
from tallyhall.session import materialize
from tallyhall.sources.schemas import ONLINE_ORDERS, TICKET_LINES
from tallyhall.streaming.keyed_log import KeyedLog, latest_per_key

def _file_stream(
    spark: SparkSession, schema: T.StructType, folder: str, pattern: str | None, files_per_batch: int | None
) -> DataFrame:
    r = spark.readStream.schema(schema)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Ticket lines arriving as Parquet files in ``folder`` (optionally only names matching ``pattern``), read with
    the declared schema, at most ``files_per_batch`` files per micro-batch."""
    return _file_stream(spark, TICKET_LINES, folder, pattern, files_per_batch)


def read_order_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Online order events arriving as Parquet files in ``folder``, read with the declared schema."""
    return _file_stream(spark, ONLINE_ORDERS, folder, pattern, files_per_batch)


def _finish(writer, available_now: bool):
    """Start a query; with ``available_now`` it processes everything present, then stops."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def _read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).collect()
        return df
    except Exception as err:  # a table that has not been written yet
        if _missing(err):
            return None
        raise


# Landing


def stream_ingest_lines(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Land streamed lines into a table partitioned by brand and day, each landing id once.

    Re-delivered copies are dropped by streaming de-duplication on the landing id, whose state survives restarts; the
    file sink commits each micro-batch exactly once. Read the table back with :func:`read_landed_lines`.
    """
    deduped = stream.select(*LINE_COLUMNS).dropDuplicates(["land_id"])
    writer = (deduped.writeStream.format("parquet").outputMode("append").partitionBy("brand", "date_skey")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _finish(writer, available_now)


# Late lines


LATE_SCHEMA = T.StructType([
    T.StructField("land_id", T.LongType()), T.StructField("brand", T.StringType()),
    T.StructField("date_skey", T.IntegerType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("hours_late", T.DoubleType()),
])


RERUN_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("date_skey", T.IntegerType()),
    T.StructField("late_lines", T.LongType()), T.StructField("max_hours_late", T.DoubleType()),
])


def late_rows(lines: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Distinct landing ids that arrived more than the threshold after their business day closed."""
    late = with_lateness(lines.select("land_id", "brand", "date_skey", "loaded_at"))
    return late.where(F.col("hours_late") > F.lit(float(threshold_hours))).dropDuplicates(["land_id"]).select(
        *[f.name for f in LATE_SCHEMA.fields]
    )


def stream_late_lines(
    spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, threshold_hours: float = 48.0,
    available_now: bool = True,
):
    """Route late lines, once per landing id, to a late-rows table partitioned by brand and day.

    Lateness is computed from each row's own values, so which rows are late does not depend on arrival order.
    """
    writer = (late_rows(stream, threshold_hours).writeStream.format("parquet").outputMode("append")
              .partitionBy("brand", "date_skey").option("checkpointLocation", checkpoint).option("path", table))
    return _finish(writer, available_now)


def read_late_lines(spark: SparkSession, path: str) -> DataFrame:
    df = _read_optional(spark, path, LATE_SCHEMA)
    return (df if df is not None else spark.createDataFrame([], LATE_SCHEMA)).select(
        *[f.name for f in LATE_SCHEMA.fields]
    )


def days_to_rerun(late: DataFrame) -> DataFrame:
    """Brand-days holding late lines, with how many and the worst lateness, for manual re-runs."""
    return late.groupBy("brand", "date_skey").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("hours_late").alias("max_hours_late")
    )


def report_days_to_rerun(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Store the worklist of days to re-run, from the late-rows table as it stands, in a new table at ``path``."""
    days_to_rerun(read_late_lines(spark, table)).write.parquet(path)
    return spark.read.schema(RERUN_SCHEMA).parquet(path)


# Surviving versions


SURVIVOR_SCHEMA = T.StructType([
    *[f for f in TICKET_LINES.fields if f.name in
      ("land_id", "brand", "date_skey", "ticket_id", "ticket_seq", "ticket_sub_seq", "detail_item_code", "qty",
       "orig_sales_amt", "load_seq")],
    T.StructField("received", T.LongType()),
])
_SURVIVOR_COLS = [f.name for f in SURVIVOR_SCHEMA.fields]
_SURVIVOR_PAYLOAD = [c for c in _SURVIVOR_COLS if c not in (*LINE_KEY, "received")]


def survivor_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation per line key: the version with the lowest ``load_seq`` then ``land_id`` over all rows
    received so far, and how many rows were received. In update mode each micro-batch yields the keys it changed."""
    best = F.min_by(F.struct(*[F.col(c) for c in _SURVIVOR_PAYLOAD]), F.struct(F.col("load_seq"), F.col("land_id")))
    agg = stream.groupBy(*LINE_KEY).agg(best.alias("_best"), F.count(F.lit(1)).alias("received"))
    return agg.select(*[F.col(f"_best.{c}").alias(c) if c in _SURVIVOR_PAYLOAD else F.col(c) for c in _SURVIVOR_COLS])


def survivor_log(path: str) -> KeyedLog:
    """The log of surviving versions; a batch reads the buckets of its own tickets."""
    return KeyedLog(path, SURVIVOR_SCHEMA, latest_per_key(LINE_KEY), F.col("ticket_id"))


def _survivor_writer(updates: DataFrame, handler, checkpoint: str):
    return updates.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)


def stream_dedup_lines(spark: SparkSession, stream: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Maintain the surviving version of every line key; a late version that ranks first replaces the one held.

    Each batch adds the survivors it changed to the keyed log at ``log``; :func:`read_survivors` gives the current table.
    """
    return _finish(_survivor_writer(survivor_updates(stream), survivor_log(log).write, checkpoint), available_now)


def read_survivors(spark: SparkSession, log: str) -> DataFrame:
    """Surviving lines with the columns of the batch drop-repeats stage."""
    return survivor_log(log).read(spark).select(
        "land_id", *LINE_KEY, "load_seq", "qty", "orig_sales_amt", (F.col("received") > 1).alias("is_duplicate")
    )


# Item totals and reconciliation


# Quantities are summed exactly in decimal, so adding and removing contributions leaves no rounding residue.
_QTY_SUM = T.DecimalType(38, 9)
TOTALS_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("date_skey", T.IntegerType()),
    T.StructField("detail_item_code", T.StringType()), T.StructField("qty_sum", _QTY_SUM),
    T.StructField("lines", T.LongType()), T.StructField("bad_rows", T.LongType()),
])
_TOTAL_COLS = [f.name for f in TOTALS_SCHEMA.fields]
_MEASURES = ("qty_sum", "lines", "bad_rows")


def _exact_qty(qty: Column) -> Column:
    t = trimmed(qty)
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast(_QTY_SUM))


def _contributions(survivors: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)
    return survivors.select(
        *ITEM,
        (F.coalesce(_exact_qty(F.col("qty")), F.lit(0).cast(_QTY_SUM)) * s).cast(_QTY_SUM).alias("qty_sum"),
        s.cast("long").alias("lines"),
        (F.when(is_bad_qty(F.col("qty")), F.lit(1)).otherwise(F.lit(0)) * s).cast("long").alias("bad_rows"),
    )


def _summed(df: DataFrame) -> DataFrame:
    return df.groupBy(*ITEM).agg(
        F.sum("qty_sum").cast(_QTY_SUM).alias("qty_sum"), F.sum("lines").cast("long").alias("lines"),
        F.sum("bad_rows").cast("long").alias("bad_rows"),
    )


def totals_log(path: str) -> KeyedLog:
    """The log of what batches add to and take from the totals; a day's changes share a bucket."""
    return KeyedLog(path, TOTALS_SCHEMA, _summed, F.col("date_skey"))


def _changes(changed: DataFrame, log: KeyedLog, batch_id: int) -> DataFrame:
    """What a batch adds to and takes from the totals.

    The survivors that it replaces are those of earlier batches, so a replay finds the same ones."""
    replaced = log.read(changed.sparkSession, batch_id, changed.select(*LINE_KEY))
    return _summed(_contributions(changed, 1).unionByName(_contributions(replaced, -1)))


def stream_item_totals(
    spark: SparkSession, stream: DataFrame, log: str, totals: str, checkpoint: str, available_now: bool = True
):
    """Keep per-item totals of surviving lines per brand and day; a replaced survivor moves its quantity to its new
    group. Totals are kept as the changes of each batch; :func:`read_item_totals` adds them up.
    """
    survivors, sums = survivor_log(log), totals_log(totals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch, "changed_survivors")
        sums.write(_changes(changed, survivors, batch_id), batch_id)
        survivors.write(changed, batch_id)

    return _finish(_survivor_writer(survivor_updates(stream), handle, checkpoint), available_now)


def item_totals_of_survivors(survivors: DataFrame) -> DataFrame:
    """The totals a batch computation gives from surviving lines, in the layout of :func:`read_item_totals`."""
    return survivors.groupBy(*ITEM).agg(
        F.coalesce(F.sum(_exact_qty(F.col("qty"))), F.lit(0)).cast("double").alias("new_qty"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_bad_qty(F.col("qty"))).alias("bad_rows"),
    )


def read_item_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per brand, day and item code: quantity of surviving lines (malformed text as NULL, 0.0 when all NULL), lines
    and lines with malformed quantity."""
    return totals_log(path).read(spark).where(F.col("lines") > 0).select(
        *ITEM, F.col("qty_sum").cast("double").alias("new_qty"), "lines", "bad_rows"
    )


def reconcile_streamed_totals(totals: DataFrame, legacy: DataFrame) -> DataFrame:
    """Streamed item totals against the static legacy table, every brand and day, no day left out."""
    new = totals.select(*ITEM, "new_qty")
    old = legacy_item_totals(legacy).select(*ITEM, "legacy_qty")
    return compare_totals(old, new)


# Online order state


def order_state_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation per order: the event with the latest ``updated_at``, ties by status rank."""
    cols = [f.name for f in ONLINE_ORDERS.fields]
    ordering = F.struct(F.col("updated_at"), status_rank(F.col("order_status")))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering)
    return stream.groupBy("olo_order_id").agg(best.alias("_row")).select("_row.*")


def order_log(path: str) -> KeyedLog:
    return KeyedLog(path, ONLINE_ORDERS, latest_per_key(["olo_order_id"]), F.col("olo_order_id"))


def stream_online_order_state(
    spark: SparkSession, stream: DataFrame, log: str, checkpoint: str, available_now: bool = True
):
    """Keep the current row of every order; an older event arriving after a newer one changes nothing."""
    writer = (order_state_updates(stream).writeStream.outputMode("update").foreachBatch(order_log(log).write)
              .option("checkpointLocation", checkpoint))
    return _finish(writer, available_now)


def read_order_state(spark: SparkSession, log: str) -> DataFrame:
    return order_log(log).read(spark)
