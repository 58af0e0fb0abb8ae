"""The corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.mark.parametrize("lang", ["en", None])
def test_documents_that_reach_the_sequences(spark, tmp_path, lang):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(2000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    clean, item = [text(200) for _ in range(5)], text(40)
    texts = {i: t for i, t in enumerate(clean)}
    texts |= {10: clean[0].replace(" ", "\n"), 11: clean[1] + " end", 12: f"{text(50)} {item} {text(50)}"}
    texts |= {13: "12 ?!", 14: None, 15: ""}
    rows = [(i, t, lang, None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert found == {0, 1, 2, 3, 4} | (set() if lang else {13, 14})  # 15 is a copy of 14


def test_repeated_and_missing_ids(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(2000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    a, b, c, d, e, f, item = *(text(n) for n in (200, 210, 220, 230, 240, 250)), text(40)
    rows = [(5, a), (1, a), (5, b), (2, c), (2, c), (None, a), (None, b + " end"), (None, d), (None, d), (None, f"{text(50)} {item}")]
    rows += [(3, e), (3, f"{item} {text(60)}"), (9, f), (4, f + " end")]
    spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), name)
    found = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert found == sorted([(1, a), (5, b), (2, c), (None, d), (3, e), (4, f + " end")], key=str)
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    assert sorted((r.doc_id for r in packed), key=str) == [1, 2, 3, 4, 5, None]
