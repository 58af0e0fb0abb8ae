"""Placing rows on shards through a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of prime size. The shards take turns, each claiming
the first free slot on its list, until the table is full, so all get the same number of slots give or take one. When a
shard is added or removed, most slots keep their owner and few rows move. Placing a row is one hash and one lookup in a
table whose size depends on the number of shards, not on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime; about a hundred slots for each shard keep shares within one percent of each other.
TABLE_SIZE = 65_537
#: The table is broadcast, so its size is bounded.
LARGEST_TABLE = 4_000_000


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot, as a position in ``shards``. ``size`` must be a prime no smaller than their number."""
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shards need different names, and there must be one at least")
    if not len(shards) <= size <= LARGEST_TABLE or any(size % n == 0 for n in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size must be a prime from the number of shards to {LARGEST_TABLE}")
    draws = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big") for name in shards]
    at = [draw % size for draw in draws]
    step = [draw // size % (size - 1) + 1 for draw in draws]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows of ``slot`` and ``shard``."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", names[F.col("owner").cast("int")].alias("shard"))


def place_on_shards(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with each row's ``slot`` and ``shard``, ready to be written by shard.

    Rows are placed by their key alone: repeated rows go together, and a null key has a fixed place too. Columns of ``df`` with
    these two names are replaced; an empty table gives no rows. No row is shuffled.
    """
    kept = [df[name] for name in df.columns if name not in ("slot", "shard")]
    placed = df.select(*kept, F.pmod(F.xxhash64(df[key]), F.lit(size)).cast("int").alias("slot"))
    table = F.broadcast(lookup_table(df.sparkSession, shards, size))
    return placed.join(table, "slot").select(*placed.columns, "shard")
