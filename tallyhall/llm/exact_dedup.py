"""Exact deduplication through content-defined chunks.

A text is cut where its own content says so, and each chunk gets a short identifier. Identifiers are accepted only once
they are shown to stand for one chunk text each, so two texts are equal exactly when their ordered identifier lists
are. Chunk texts are moved once, for that proof; grouping and joining move only identifier lists.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.session import materialize

#: In other scripts a chunk may end between one of the first and one of the second letters or marks, which meet about once in a
#: hundred characters.
OTHER_SCRIPTS = {
    "Greek": ("α", "ν"),
    "Cyrillic": ("а", "н"),
    "Hebrew": ("ו", "ת"),
    "Arabic": ("ي", "ن"),
    "Devanagari": ("क", "र"),
    "Thai": ("น", "ร"),
    "Chinese": ("的一是。", "不我这"),
    "Japanese": ("のは", "そこ"),
    "Korean": ("이다", "그는"),
}
_BEFORE, _AFTER = map("".join, zip(*OTHER_SCRIPTS.values()))
#: A chunk has at least 512 characters and ends after a space that stands between one of the first and one of the second
#: letters, or as said for other scripts, at the text's end, or after 8191 characters. The letters make a cut likely about every
#: 600 characters.
CHUNK = (r"(?s).{512,8191}?(?:(?<=[aeiourn] )(?=[a-dA-D])|(?<=[\x{370}-\x{FFFF}&&[" + _BEFORE + r"]])(?=[" + _AFTER
         + r"])|\z)|.{1,8191}")


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined without a separator, they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_identifier(chunk: Column, attempt: int) -> Column:
    """A 128-bit identifier; each attempt uses other hash functions."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), chunk).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("b"))


def stands_for_one_text(texts: DataFrame, attempt: int) -> bool:
    """Whether no two different chunks of the normalised ``texts`` share an identifier in this attempt.

    Repeated chunks are combined before the shuffle, so a chunk that many texts hold is not moved once for each.
    """
    pieces = texts.select(F.explode(chunks(F.col("body"))).alias("chunk"))
    distinct = pieces.select(chunk_identifier(F.col("chunk"), attempt).alias("id"), "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which rows hold the same text as a row with a smaller key.

    Texts are equal when identical after :func:`normalised`; a null text equals an empty one. Returns for every row its
    key, ``keep_id`` (smallest key with that text), ``group_size``, ``kept`` (whether it is that row) and
    ``text_sha256`` of the normalised text in UTF-8. Rows that repeat a key and a text share one decision. A null key
    is kept only if no row with a key has its text. Other columns are not looked at; an empty table gives no rows.
    """
    bodies = df.select(F.col(key).alias("key"), normalised(F.col(text)).alias("body"))
    attempt = next(n for n in count() if stands_for_one_text(bodies, n))
    recipes = materialize(bodies.select(
        "key", F.sha2("body", 256).alias("text_sha256"),
        F.transform(chunks(F.col("body")), lambda c: chunk_identifier(c, attempt)).alias("recipe")), "recipes")
    groups = materialize(recipes.groupBy("recipe").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "recipe-groups")
    keep = F.when(F.col("n").isNull(), F.col("key")).otherwise(F.col("first"))
    return recipes.join(groups, "recipe", "left").select(
        F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"), "text_sha256")
