"""Current-state tables: one row per key, merged from batches of updates.

A state table is Parquet, partitioned by a hash bucket of its key. A merge reduces the updates to one row per key,
reads only the buckets the updates touch, reduces old and new rows together with the same rule, and rewrites just those
buckets with dynamic partition overwrite. The merged result is checkpointed first, so the rewrite never reads the files
it replaces. Merging the same updates again changes nothing, so a merge that was interrupted is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.operators.enrich import online_order_current
from tallyhall.session import balanced, checkpoint_dir, materialize
from tallyhall.sources.schemas import ONLINE_ORDERS

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(key: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
        df.limit(1).collect()
        return df
    except Exception as err:  # no state written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def merge_state(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: list[str],
    schema: T.StructType,
    reduce: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge ``updates`` into the state table at ``path`` and return the rewritten rows (without bookkeeping columns).

    ``reduce`` maps rows with the state's columns to one row per key and must be commutative, associative and idempotent, so
    the result does not depend on how updates are split into batches or in which order they arrive.
    """
    checkpoint_dir(spark)
    cols = [f.name for f in schema.fields]
    state = _read_state(spark, path, schema)
    new = reduce(updates.select(*cols)).withColumn(BUCKET, bucket_of(key, buckets))
    if state is not None:
        new = materialize(new, "state_updates")
        # At most ``buckets`` values: the folders to read (and rewrite) are pruned to the ones the updates touch.
        touched = [r[BUCKET] for r in new.select(BUCKET).distinct().collect()]
        old = state.where(F.col(BUCKET).isin(touched)).select(*cols)
        merged = reduce(old.unionByName(new.select(*cols)))
    else:
        merged = new.select(*cols)
    merged = merged.withColumn(BUCKET, bucket_of(key, buckets))
    merged = materialize(balanced(merged, BUCKET), "state_merge")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    return merged.select(*cols)


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    state = _read_state(spark, path, schema)
    if state is None:
        return spark.createDataFrame([], schema)
    return state.select(*[f.name for f in schema.fields])


def merge_current_orders(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Upsert order status events into the current-order table keyed by ``olo_order_id``; a row is replaced only by a
    later one (latest ``updated_at``, then the higher-ranked status)."""
    return merge_state(spark, events, path, ["olo_order_id"], ONLINE_ORDERS, online_order_current)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    return read_state(spark, path, ONLINE_ORDERS)
