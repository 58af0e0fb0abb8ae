"""A Bloom filter of join keys, in built-in functions.

Lines whose key the filter lacks have no match for certain, so a join with a large lookup needs to shuffle only the others. A key
that passes by chance is shuffled for nothing and finds no match; results never depend on the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a filter in 64-bit words: 4 MB for every task, whatever the number of keys. Of absent keys, one in eighty passes at
# two million keys, one in five at ten million, nearly all at a hundred million.
FILTER_WORDS = 1 << 19
_HASHES = 2


def _bits(key: Column, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key.cast("long"), F.lit(i)), F.lit(64 * words)) for i in range(_HASHES)]


def _word(bit: Column) -> Column:
    return F.shiftright(bit, 6)


def _offset(bit: Column) -> Column:
    return bit.bitwiseAND(F.lit(63)).cast("int")


def key_filter(table: DataFrame, key: str, words: int = FILTER_WORDS) -> Column:
    """The filter of ``table``'s keys: one array of words, computed as a subquery of the plan that uses it."""
    bit = F.col("bit")
    one = F.lit(1).cast("long")
    masks = table.select(F.explode(F.array(*_bits(F.col(key), words))).alias("bit")).select(
        _word(bit).alias("word"), F.call_function("shiftleft", one, _offset(bit)).alias("mask")
    )
    empty = table.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    filled = masks.unionByName(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "mask")))
    return filled.agg(F.transform(in_order, lambda w: w["mask"]).alias("words")).scalar()


def may_match(key: Column, filter_words: Column, words: int = FILTER_WORDS) -> Column:
    """False if ``key`` is NULL or certainly not among the filter's keys."""
    found = key.isNotNull()
    for bit in _bits(key, words):
        found = found & (F.getbit(F.get(filter_words, _word(bit).cast("int")), _offset(bit)) == 1)
    return F.coalesce(found, F.lit(False))
