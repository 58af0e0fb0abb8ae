"""From raw documents to packed training sequences.

Five stages follow one another. Each works on the documents that the stage before it kept, as written to the session's
checkpoint folder:

1. ``language`` drops documents in none of the languages that the labelled ones are in, and texts without a letter;
2. ``exact_copies`` keeps one document of each text;
3. ``near_copies`` keeps one document of each class of near duplicates;
4. ``benchmark_leaks`` drops documents that hold an item of the benchmark;
5. ``packing`` turns what is left into sequences of tokens.

The first stage numbers the rows in a column ``row_id``, by which the others tell them apart: a ``doc_id`` may be missing or
occur more than once.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from a folder of Parquet tables. The tokenizer's folder is named
by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import decontamination, exact_dedup, language, near_duplicates, packing
from tallyhall.session import materialize


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_id`` is in ``dropped``.

    The list is written first, so that Spark knows its size and shuffles the documents only if it is too long to broadcast.
    """
    return docs.join(materialize(dropped.select("row_id").distinct(), "dropped"), "row_id", "left_anti").select(docs.columns)


def all_but_first(docs: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """The rows of ``members`` but the one with the smallest ``doc_id`` of each group; rows without a ``doc_id`` come last."""
    members = materialize(members.select("row_id", group).join(docs.select("row_id", "doc_id"), "row_id"), "members")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")
    first = members.groupBy(group).agg(F.min(order).alias("first")).select(F.col("first.row_id").alias("row_id"))
    return members.join(first, "row_id", "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in; all of them if none is labelled."""
    model = language.fit_language_model(docs)
    docs = docs.withColumn("row_id", F.monotonically_increasing_id())
    if not model.languages:
        return docs
    labelled = language.label_language(docs.select(F.struct("*").alias("row"), "text"), model, least_fit=language.LEAST_FIT)
    return labelled.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest ``doc_id``."""
    copies = exact_dedup.exact_duplicates(docs, "row_id").where("group_size > 1")
    return without(docs, all_but_first(docs, copies, "keep_id"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest ``doc_id``."""
    similar = near_duplicates.near_duplicates(docs, "row_id").where("n_links > 0")
    return without(docs, all_but_first(docs, similar, "class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontamination.find_benchmark_items(docs, benchmark, "row_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_languages),
    ("exact_copies", keep_first_copies),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
