"""Stored tables whose days change in one step.

Every write goes to a folder of its own, ``<table>/run=<id>/brand=<brand>/date_skey=<day>``. Readers see it once a list beside
the tables, ``published``, names it. A write of several tables is published by adding a single file to that list, which
either appears or does not; so a reader finds a day as it was or as it is now in all of them, also if the writer stops at
any point or is still at work. The list also says how many rows each day has, which answers what is stored without
reading the tables. Files of replaced days and of stopped writers stay; the folder's retention policy may remove runs that
the list does not name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.session import balanced

DAY = ["brand", "date_skey"]
PUBLISHED = T.StructType([T.StructField(n, t) for n, t in (
    ("version", T.LongType()), ("run", T.StringType()), ("stored", T.StringType()), ("brand", T.StringType()),
    ("date_skey", T.IntegerType()), ("n_rows", T.LongType()), ("replaces", T.BooleanType()))])


def _beside(path: str) -> tuple[str, str]:
    """The list of published runs beside a table, and the table's name in it."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/published", name


def _list(spark: SparkSession, path: str) -> DataFrame | None:
    """The list beside a table; None if nothing was published there yet."""
    try:
        return spark.read.schema(PUBLISHED).parquet(_beside(path)[0])
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_run(
    tables: Iterable[tuple[DataFrame, str]], write: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> list[tuple]:
    """Write rows to their tables without publishing them; returns what :func:`publish` needs to know.

    Rows are read twice, for their days and for the write, so they should be stored or cheap to compute.
    """
    run, entries = f"r{uuid4().hex}", []
    for rows, path in tables:
        days = rows.groupBy(*DAY).count().collect()  # bounded by brands and days
        if days:
            write(balanced(rows, *DAY).write.partitionBy(*DAY), f"{path.rstrip('/')}/run={run}")
        entries += [(run, path, *day) for day in days] or [(run, path, None, None, 0)]
    return entries


def publish(spark: SparkSession, entries: list[tuple], replaced: Iterable[tuple[str, int]] | None = None) -> None:
    """Make written rows visible, all at once.

    They are added to what their days hold, or with ``replaced`` take its place; days in ``replaced`` without new rows end up
    empty. All tables must lie in one folder.
    """
    (folder,) = {_beside(path)[0] for _, path, *_ in entries}
    found = _list(spark, entries[0][1])
    version = 1 + ((found.agg(F.max("version")).first()[0] or 0) if found is not None else 0)
    rows = {(run, path, brand, day): n for run, path, brand, day, n in entries if brand is not None or day is not None}
    if replaced is not None:
        emptied = {(run, path, *day): 0 for run, path, *_ in entries for day in replaced}
        rows = emptied | rows
    if rows:
        listed = [(version, run, _beside(path)[1], brand, day, n, replaced is not None) for (run, path, brand, day), n in rows.items()]
        spark.createDataFrame(listed, PUBLISHED).coalesce(1).write.mode("append").parquet(folder)


def store_days(
    spark: SparkSession, tables: Iterable[tuple[DataFrame, str]], replaced: Iterable[tuple[str, int]] | None = None,
    write: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Write rows to their tables and publish them together."""
    publish(spark, write_run(tables, write), replaced)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """What a table holds: ``brand``, ``date_skey``, ``version``, ``run`` and ``n_rows``, a row for each run of a day that counts."""
    found = _list(spark, path)
    if found is None:
        return spark.createDataFrame([], PUBLISHED).drop("stored", "replaces")
    order = F.struct("version", "run")
    since = F.max(F.when(F.col("replaces"), order)).over(Window.partitionBy(*DAY))
    return found.where(F.col("stored") == _beside(path)[1]).select("*", since.alias("since")).where(
        F.col("since").isNull() | (order >= F.col("since"))).select(*DAY, "version", "run", "n_rows")


def read_days(
    spark: SparkSession, path: str, schema: T.StructType, reader: DataFrameReader | None = None, kind: str = "parquet",
    with_version: bool = False,
) -> DataFrame:
    """The published rows of a table, with the ``version`` that tells a day's runs apart if asked for.

    A table beside which nothing was published is read whole.
    """
    reader = reader or spark.read
    names = schema.names
    if _list(spark, path) is None:
        rows = reader.schema(schema).format(kind).load(path)
        return rows.select(*names, *([F.lit(0).cast("long").alias("version")] if with_version else []))
    rows = reader.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).format(kind).load(path)
    current = stored_days(spark, path).where("n_rows > 0").select("run", *DAY, "version")
    return rows.join(current, ["run", *DAY]).select(*names, *(["version"] if with_version else []))
