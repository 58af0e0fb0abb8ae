"""Joining ticket lines to lookups without shuffling the fact when the lookup is small.

A lookup is broadcast only after its row count is checked against a bound; beyond the bound the join is left to the
planner, which shuffles both sides (and, with adaptive execution, splits skewed partitions). The count runs on the
lookup alone, which is cheap next to the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task; larger ones are joined by shuffle. They are reduced to a few
# codes and short names first, so this many take some tens of megabytes.
DEFAULT_BROADCAST_ROWS = 250_000
# Lookups up to this many rows are numbered in one task instead of being shuffled.
ONE_TASK_ROWS = 100_000


def bounded_rows(tables: dict[str, DataFrame], max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> dict[str, int]:
    """Row counts of several tables in one Spark job, each capped at ``max_rows + 1`` (exact with ``None``).

    Only one row per table reaches the driver.
    """
    parts = None
    for name, df in tables.items():
        src = df if max_rows is None else df.limit(max_rows + 1)
        part = src.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return {}
    return {r.name: r.rows for r in parts.collect()}


def is_small(rows: int | None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    return rows is not None and rows <= max_rows


def bounded_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast for ``lookup`` only when it holds at most ``max_rows`` rows.

    ``rows`` is an already measured row count (or an upper bound); without it the lookup is counted here.
    """
    if rows is None:
        rows = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def with_match_ordinal(lookup: DataFrame, keys: list[str], name: str, rows: int | None = None) -> DataFrame:
    """Number the rows sharing a join key 1, 2, ... in ``name``.

    After a left join, the rows whose ordinal is 1 or NULL are exactly the rows that existed before the join, so a
    single pass can count every stage even when a repeated lookup key multiplies lines. A lookup known to have at most
    ``ONE_TASK_ROWS`` rows is numbered in a single partition, which needs no shuffle.
    """
    order = [F.col(c) for c in lookup.columns]
    src = lookup.coalesce(1) if is_small(rows, ONE_TASK_ROWS) else lookup
    return src.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def before_join(*ordinals: str) -> Column:
    """True for rows that stand for one row of the input of the earliest listed join."""
    cond = F.lit(True)
    for o in ordinals:
        cond = cond & (F.coalesce(F.col(o), F.lit(1)) == 1)
    return cond
