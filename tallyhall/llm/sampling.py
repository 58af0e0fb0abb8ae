"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def labelled_sample(df: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label value at most, chosen by a hash of the key; rare labels keep all their rows.

    The number of label values must be small. Rows without a label are left out.
    """
    counts = {value: n for value, n in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(BUCKETS))
    chosen = F.lit(False)
    for value, n in sorted(counts.items()):
        chosen |= (F.col(label) == F.lit(value)) & (draw < int(min(1.0, rows / n) * BUCKETS))
    return df.where(chosen)
