"""Reads from the legacy relational warehouse over JDBC.

Connection options (URL, user, password, driver) always come from the caller; nothing is hard-wired. Values never get
spliced into SQL unchecked: brands are quoted with doubled quotes, day keys must be integers and table names must be
plain identifiers.

* Aggregates run in the warehouse through the ``query`` option, so only one row per item and day crosses the wire.
  A ``query`` read is a single partition, which suits its small result.
* Raw tables are read with ``dbtable`` split on a numeric column into ``num_partitions`` ranges, with Spark pushing
  the brand and day predicates into each range's ``WHERE`` clause.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*$")


def quote_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def checked_identifier(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def jdbc_query_scan(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None) -> DataFrame:
    """The result of a SQL query run in the warehouse."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(options or {})).load()


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A warehouse table read in ``num_partitions`` parallel ranges of a numeric column; filters applied to the
    result are pushed into every range's query."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", checked_identifier(table))
        .option("partitionColumn", checked_identifier(partition_column))
        .option("lowerBound", str(int(lower_bound)))
        .option("upperBound", str(int(upper_bound)))
        .option("numPartitions", str(int(num_partitions)))
        .options(**(options or {}))
        .load()
    )


def legacy_item_totals_sql(table: str, brand: str, first_day: int, last_day: int) -> str:
    """Warehouse SQL summing legacy quantity per day and item for a brand and an inclusive day range."""
    return (
        f"SELECT brand, date_skey, detail_item_code, SUM(qty) AS legacy_qty, COUNT(*) AS legacy_rows "
        f"FROM {checked_identifier(table)} "
        f"WHERE brand = {quote_text(brand)} AND date_skey BETWEEN {int(first_day)} AND {int(last_day)} "
        f"GROUP BY brand, date_skey, detail_item_code"
    )


def read_legacy_item_totals(
    spark: SparkSession,
    url: str,
    table: str,
    brand: str,
    first_day: int,
    last_day: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Legacy item totals aggregated in the warehouse, typed like :func:`tallyhall.operators.reconcile.legacy_item_totals`
    (quantity summed, then cast to double)."""
    df = jdbc_query_scan(spark, url, legacy_item_totals_sql(table, brand, first_day, last_day), options)
    return df.select(
        F.col("brand").cast("string"),
        F.col("date_skey").cast("int"),
        F.col("detail_item_code").cast("string"),
        F.col("legacy_qty").cast("double"),
        F.col("legacy_rows").cast("long"),
    )


def current_snapshot_sql(table: str, brand: str) -> str:
    """Warehouse SQL for the current rows of the item history of one brand."""
    return (
        f"SELECT scd_item_skey, pos_fcode, brand, pos_item_desc FROM {checked_identifier(table)} "
        f"WHERE brand = {quote_text(brand)} AND current_flag = 'Y'"
    )


def item_master_sql(table: str, brand: str) -> str:
    """Warehouse SQL for the item master rows of one brand, nine columns."""
    return (
        "SELECT item_skey, pos_fcode, brand, code_food_mlist, erp_item_code, pos_item_desc, pos_item_chi_desc, "
        f"food_type, non_food_type FROM {checked_identifier(table)} WHERE brand = {quote_text(brand)}"
    )
