"""Running sums over groups too large for one task.

A window puts all rows of a key into one task. Here a crowded key is cut into ranges of its order, so each range is a window
of its own, and the sums of the ranges before it are added afterwards. The cuts come from a sample of the rows. They decide only
where the work is done: sums and numbers are the same for any cuts, and for none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.lookup import bounded_broadcast

# Rows that a range holds on average. A task sorts this many in about a second.
RANGE_ROWS = 200_000

_RANGE = "_range"
_CUTS = "_cuts"


def _place(order: list[str]) -> Column:
    """The row's place in ``order``, comparable, with NULLs last."""
    return F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order])


@dataclass(frozen=True)
class Ranges:
    """Crowded keys with the places at which they are cut, and the number of cuts of all keys together."""

    key: list[str]
    order: list[str]
    cuts: DataFrame
    n_cuts: int


def find_ranges(rows: DataFrame, key: list[str], order: list[str], range_rows: int = RANGE_ROWS) -> Ranges | None:
    """Cuts for the keys that hold several times ``range_rows`` different places, or None if there are none.

    One row in ``range_rows`` is looked at, chosen by a hash of its key and place, so copies of a row count once. Keys with two such
    rows or more are crowded. One number reaches the driver.
    """
    sampled = rows.where(F.pmod(F.xxhash64(*key, *order), F.lit(range_rows)) == 0).select(*key, _place(order).alias("_place"))
    cuts = sampled.groupBy(*key).agg(F.array_sort(F.collect_set("_place")).alias(_CUTS)).where(F.size(_CUTS) > 1)
    n_cuts = cuts.agg(F.sum(F.size(_CUTS))).first()[0]
    return Ranges(key, order, cuts, n_cuts) if n_cuts else None


def _join_on(rows: DataFrame, other: DataFrame, key: list[str], max_rows: int) -> DataFrame:
    """Left join in which NULL keys match, keeping one copy of the key."""
    other = other.withColumnsRenamed({c: f"_key_{c}" for c in key})
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    return rows.join(bounded_broadcast(other, rows=max_rows), same, "left").drop(*[f"_key_{c}" for c in key])


def running_sums(
    rows: DataFrame,
    ranges: Ranges,
    totals: dict[str, Column],
    before: dict[str, Column],
    tie_break: list[str] | None = None,
) -> DataFrame:
    """Add sums over each key (``totals``) and over the key's earlier rows (``before``, 0 for the first row).

    Rows are ordered by the places of ``ranges``, then by ``tie_break``. Rows at one place always share a range.
    """
    key, n_ranges = ranges.key, 2 * ranges.n_cuts
    cut = _join_on(rows, ranges.cuts, key, ranges.n_cuts)
    here = _place(ranges.order)
    number = F.when(F.col(_CUTS).isNotNull(), F.size(F.filter(_CUTS, lambda c: c <= here)))
    cut = cut.withColumn(_RANGE, number).drop(_CUTS)

    per_range = cut.where(F.col(_RANGE).isNotNull()).groupBy(*key, _RANGE).agg(
        *[F.sum(v).alias(f"_all_{n}") for n, v in totals.items()],
        *[F.sum(v).alias(f"_earlier_{n}") for n, v in before.items()],
    )
    whole = Window.partitionBy(*key)
    earlier = whole.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select(
        *key, _RANGE,
        *[F.sum(f"_all_{n}").over(whole).alias(f"_all_{n}") for n in totals],
        *[F.sum(f"_earlier_{n}").over(earlier).alias(f"_earlier_{n}") for n in before],
    )

    part = Window.partitionBy(*key, _RANGE)
    order = [F.col(c).asc_nulls_last() for c in ranges.order + (tie_break or [])]
    preceding = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumns({
        **{n: F.sum(v).over(part) for n, v in totals.items()},
        **{n: F.coalesce(F.sum(v).over(preceding), F.lit(0)) for n, v in before.items()},
    })
    joined = _join_on(local, per_range, [*key, _RANGE], n_ranges)
    crowded = F.col(_RANGE).isNotNull()
    return joined.withColumns({
        **{n: F.when(crowded, F.col(f"_all_{n}")).otherwise(F.col(n)) for n in totals},
        **{n: F.col(n) + F.coalesce(F.col(f"_earlier_{n}"), F.lit(0)) for n in before},
    }).drop(_RANGE, *[f"_all_{n}" for n in totals], *[f"_earlier_{n}" for n in before])
