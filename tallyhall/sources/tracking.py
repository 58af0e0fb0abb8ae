"""The stored tracking tables: the item diff, the daily summary and the run status.

They are header CSV tables with a fixed column order, read back with declared schemas. A run's rows are published together
(:mod:`tallyhall.sources.published`), added to those of earlier runs or in their place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.sources.published import publish, read_days, write_run
from tallyhall.sources.schemas import DAILY_SUMMARY, ITEM_DIFF, REQUIRED_SUMMARY_COLUMNS, RUN_STATUS

PARTITION_COLUMNS = ["brand", "date_skey"]
APPEND, REPLACE = "append", "replace"


def _data_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name not in PARTITION_COLUMNS]


# Codes are compared exactly, so outer spaces, line breaks, and empty as against missing codes survive the round trip.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N", "multiLine": True}


def _write_csv(writer: DataFrameWriter, path: str) -> None:
    writer.option("header", True).options(**_EXACT_TEXT).csv(path)


def write_tracking_run(tables: Iterable[tuple[DataFrame, str, T.StructType]]) -> list[tuple]:
    """Write a run's rows to their tables, unseen by readers until they are published."""
    return write_run([(rows.select(*_data_columns(schema), *PARTITION_COLUMNS), path) for rows, path, schema in tables], _write_csv)


def store_tracking_run(
    spark: SparkSession,
    tables: Iterable[tuple[DataFrame, str, T.StructType]],
    mode: str = APPEND,
    brand: str | None = None,
    requested_days: Iterable[int] = (),
) -> None:
    """Store a run's rows of several tables so that readers see all or none of them.

    They are added to the stored ones (default), or replace the rows of their days and of the requested days of ``brand``. An
    append without rows stores nothing.
    """
    if mode not in (APPEND, REPLACE):
        raise ValueError(f"unknown write mode {mode!r}")
    publish(spark, write_tracking_run(tables), [(brand, day) for day in requested_days] if mode == REPLACE else None)


def write_tracking_table(
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    mode: str = APPEND,
    brand: str | None = None,
    requested_days: list[int] | None = None,
) -> None:
    """Append (default) or replace the rows of the requested days in one tracking table."""
    store_tracking_run(rows.sparkSession, [(rows, path, schema)], mode, brand, requested_days or ())


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a stored table's files (partition columns excluded)."""
    probe = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return [c for c in probe.columns if c not in ("run", *PARTITION_COLUMNS)]


def read_tracking_table(spark: SparkSession, path: str, schema: T.StructType, with_version: bool = False) -> DataFrame:
    """Read a tracking table with its declared schema; a header whose names differ from the declared order fails.

    ``with_version`` adds the column ``version``, which tells apart the runs of a day.
    """
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST", **_EXACT_TEXT)
    return read_days(spark, path, schema, reader, "csv", with_version)


def read_summary(spark: SparkSession, path: str, with_version: bool = False) -> DataFrame:
    """The stored daily summary; fails naming the first of the required metric columns its header lacks."""
    present = set(header_columns(spark, path))
    for col in REQUIRED_SUMMARY_COLUMNS:
        if col not in present:
            raise ValueError(f"summary table at {path} lacks required column {col}")
    return read_tracking_table(spark, path, DAILY_SUMMARY, with_version)


def read_item_diff(spark: SparkSession, path: str, with_version: bool = False) -> DataFrame:
    return read_tracking_table(spark, path, ITEM_DIFF, with_version)


def read_run_status(spark: SparkSession, path: str, with_version: bool = False) -> DataFrame:
    return read_tracking_table(spark, path, RUN_STATUS, with_version)


def of_last_run(rows: DataFrame) -> DataFrame:
    """Of rows read with their version, those of each day's last run."""
    last = F.max("version").over(Window.partitionBy(*PARTITION_COLUMNS))
    return rows.select("*", last.alias("last_version")).where("version = last_version").drop("version", "last_version")


def append_summary(rows: DataFrame, path: str) -> None:
    """Append summary rows to the stored daily summary (fixed column order, header written with each file)."""
    write_tracking_table(rows, path, DAILY_SUMMARY, APPEND)


def append_item_diff(rows: DataFrame, path: str) -> None:
    """Append item diff rows to the stored diff table; nothing is written for an empty result."""
    write_tracking_table(rows, path, ITEM_DIFF, APPEND)
