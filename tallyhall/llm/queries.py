"""Corpus jobs over a folder of input tables, each with its usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import (
    decontamination, exact_dedup, language, near_duplicates, packing, page_text, passages, quality,
    secret_scan, shard_table, whitening)

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold by a checksum of its key, so that a document is in the same fold in every run."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside fold 1 of 3."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality.fit_quality_model(documents, labels.where(fold("doc_id", 3) != 1))
    return quality.score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 0 of 5."""
    documents = read(spark, root, "documents")
    model = language.fit_language_model(documents.where(fold("doc_id", 5) != 0))
    return language.label_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays of those with its text."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard."""
    return shard_table.place_on_shards(read(spark, root, "documents"), "doc_id", SHARDS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = page_text.extract_main_text(read(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, changed in up to a fifth of its words."""
    return decontamination.find_benchmark_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words before and after removing passages of earlier documents, with a digest of what is kept."""
    kept = passages.remove_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and the number of documents similar to it."""
    return near_duplicates.near_duplicates(read(spark, root, "documents")).drop("class_row")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with digests of their places; each document counts as a repository of its source."""
    found = secret_scan.find_secrets(read(spark, root, "documents"), repository="doc_id", owner="source")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    by_pattern = secret_scan.written(of_kind(*secret_scan.KINDS[:3]))
    return found.select(
        "doc_id", *counts, F.sha2(by_pattern, 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates on the four leading components, scaled to variance one."""
    vectors = read(spark, root, "embeddings")
    model = whitening.fit_whitening(vectors)
    shares = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return whitening.whiten(vectors, model).select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
