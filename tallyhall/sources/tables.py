"""Readers for the input tables.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of part files) and is read with its declared schema.
Filters written against the returned DataFrame reach the Parquet scan as pushed filters, and only the columns a job uses
are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.sources.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def brand_days(brand: str, first_day: int, last_day: int) -> Column:
    """Predicate for one brand and an inclusive day range; a reversed range selects nothing."""
    return (F.col("brand") == F.lit(brand)) & F.col("date_skey").between(F.lit(first_day), F.lit(last_day))


def day_batch_scan(spark: SparkSession, root: str, brand: str, first_day: int, last_day: int) -> DataFrame:
    """Raw ticket lines of one brand and an inclusive day range, repeats kept, with the declared schema.

    The brand and day predicates are pushed into the Parquet scan, and with a ``brand/date_skey`` partitioned landing
    table they prune whole folders.
    """
    return read_table(spark, root, "ticket_lines").where(brand_days(brand, first_day, last_day))


@dataclass(frozen=True)
class Lookups:
    """The lookups the daily job joins to ticket lines, before any source check."""

    locations: DataFrame
    sales_channels: DataFrame
    currency_rates: DataFrame
    day_parts: DataFrame
    hour_ranges: DataFrame
    online_orders: DataFrame
    item_history: DataFrame
    item_history_primary: DataFrame
    item_master: DataFrame
    item_master_primary: DataFrame


def read_lookups(spark: SparkSession, root: str) -> Lookups:
    return Lookups(
        locations=read_table(spark, root, "locations"),
        sales_channels=read_table(spark, root, "sales_channels"),
        currency_rates=read_table(spark, root, "currency_rates"),
        day_parts=read_table(spark, root, "day_parts"),
        hour_ranges=read_table(spark, root, "hour_ranges"),
        online_orders=read_table(spark, root, "online_orders"),
        item_history=read_table(spark, root, "item_history"),
        item_history_primary=read_table(spark, root, "item_history_primary"),
        item_master=read_table(spark, root, "item_master"),
        item_master_primary=read_table(spark, root, "item_master_primary"),
    )
