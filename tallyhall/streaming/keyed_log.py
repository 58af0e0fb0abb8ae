"""Logs of changes by key that stay fast to read however long a stream runs.

A micro-batch writes the rows it changed into a folder of its own, split into buckets by key. So the next batch reads only
the buckets of its own keys, not the whole history. A bucket that many batches have added to is merged into one folder by
the log's own rule, which changes no result. A short list for each batch says which folders count; it is a single file,
written last, so readers see a batch and its merges whole or not at all, and a replayed batch starts from the same list.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.operators.lookup import bounded_broadcast
from tallyhall.session import balanced

BUCKETS = 64
BATCH, BUCKET, FOLDER = "_batch", "_bucket", "_folder"


def latest_per_key(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """The rule of a log whose later rows replace earlier ones."""
    def reduce(rows: DataFrame) -> DataFrame:
        payload = [c for c in rows.columns if c not in (*key, BATCH)]
        latest = F.max_by(F.struct(*payload), F.col(BATCH)).alias("row")
        return rows.groupBy(*key).agg(latest).select(*key, "row.*")
    return reduce


@dataclass(frozen=True)
class KeyedLog:
    """A log at ``path`` of rows with ``schema``.

    ``reduce`` turns all rows of some keys, numbered by the column ``_batch``, into their current ones; doing so in parts must
    give the same. ``place`` is a number that rows of one key share and that is split over the buckets. A bucket is merged
    when more than ``merge_after`` folders hold rows of it.
    """

    path: str
    schema: T.StructType
    reduce: Callable[[DataFrame], DataFrame]
    place: Column
    merge_after: int = 8

    @property
    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.place), F.lit(BUCKETS)).cast("int")

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, list[str]]:
        """The folders that hold each bucket's rows, after the last batch or the last one before ``before``."""
        try:
            files = spark.read.schema(f"{BUCKET} int").parquet(f"{self.path}/lists").inputFiles()
        except AnalysisException as err:  # nothing written yet
            if err.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        batches = {int(m[1]) for m in (re.search(r"/after=(\d+)/", file) for file in files) if m}
        known = [batch for batch in batches if before is None or batch < before]
        if not known:
            return {}
        rows = spark.read.schema(f"{BUCKET} int, folders array<string>").parquet(f"{self.path}/lists/after={max(known)}")
        return {r[BUCKET]: r.folders for r in rows.collect()}

    def _rows(self, spark: SparkSession, folders: dict[int, list[str]]) -> DataFrame:
        """The rows in the given folders and buckets with their batch, unreduced; nothing else is listed or read."""
        wanted = [f"{folder}/{bucket}" for bucket, names in folders.items() for folder in names]
        if not wanted:
            return spark.createDataFrame([], T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())]))
        schema = T.StructType([*self.schema.fields, T.StructField(FOLDER, T.StringType()), T.StructField(BUCKET, T.IntegerType())])
        paths = sorted({f"{self.path}/rows/{FOLDER}={name}" for names in folders.values() for name in names})
        return spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*paths).where(
            F.concat_ws("/", FOLDER, BUCKET).isin(wanted)).select(
            *self.schema.names, F.regexp_extract(FOLDER, r"\d+", 0).cast("long").alias(BATCH))

    def read(self, spark: SparkSession, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The current rows of all keys, or of the given ones, whose columns must include those of ``place``."""
        folders = self.folders(spark, before)
        if keys is None:
            return self.reduce(self._rows(spark, folders)).select(*self.schema.names)
        touched = {r[0] for r in keys.select(self.bucket).distinct().collect()}  # at most BUCKETS
        rows = self._rows(spark, {bucket: names for bucket, names in folders.items() if bucket in touched})
        return self.reduce(rows.join(bounded_broadcast(keys), keys.columns, "left_semi")).select(*self.schema.names)

    def _write(self, rows: DataFrame, folder: str) -> list[int]:
        """Write rows to a folder, replacing what an interrupted attempt left there; returns the buckets they are in."""
        path = f"{self.path}/rows/{FOLDER}={folder}"
        split = balanced(rows.select(*self.schema.names, self.bucket.alias(BUCKET)), BUCKET)
        split.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        files = rows.sparkSession.read.schema(self.schema).parquet(path).inputFiles()
        return sorted({int(m[1]) for m in (re.search(rf"/{BUCKET}=(\d+)/", file) for file in files) if m})

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add a micro-batch's rows, and merge the buckets that have become long."""
        spark = rows.sparkSession
        folders = self.folders(spark, before=batch)
        for bucket in self._write(rows, f"b{batch}"):
            folders[bucket] = [*folders.get(bucket, []), f"b{batch}"]
        if long := {bucket: names for bucket, names in folders.items() if len(names) > self.merge_after}:
            merged = self._write(self.reduce(self._rows(spark, long)), f"m{batch}")
            folders |= {bucket: [f"m{batch}"] if bucket in merged else [] for bucket in long}
        listed = spark.createDataFrame(sorted(folders.items()), f"{BUCKET} int, folders array<string>")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/after={batch}")
