"""Held-out accuracy of the trained models, and odd rows."""

from __future__ import annotations

import os
from itertools import pairwise, product

import numpy as np
from pyspark.sql import functions as F

from tallyhall.llm import language, packing, quality, queries


def test_language_of_unseen_documents(spark, data_root):
    root = f"{data_root}/sf0.001"
    found = queries.document_language(spark, root).where("held_out").join(queries.read(spark, root, "documents"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_runs_of_a_text_used_for_fitting():
    """With enough runs every word of a long text is learned from."""
    texts = [" ".join(a + b + c + end for a in "abcdefgh" for b in "ijklmnop" for c in "qrstuvwx") for end in ("en", "um")]
    words = texts[0].split()
    known = {}
    for runs in (1, 32):
        weights = language.fit(texts, ["x", "y"], runs_each=runs).weights
        known[runs] = sum(bool(weights[language.word_features(w)[0]].any()) for w in words)
    assert known[32] == len(words) and known[1] < 50


def test_language_switches_inside_a_text(spark):
    model = language.fit(["der hund und die katze " * 20, "the dog and the cat " * 20], ["de", "en"])
    rows = [(1, "the dog the cat the dog der hund"), (2, None), (3, "12 ?!"), (4, ""), (5, "½ ²")]
    found = {r.doc_id: r for r in language.label_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found[1].lang_pred == "en" and 0.5 < found[1].score < 0.95
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (2, 3, 4, 5))


def test_texts_in_languages_never_learned(spark):
    model = language.fit(["der hund und die katze " * 20, "the dog and the cat " * 20], ["de", "en"])
    texts = ["the dog", "der hund " * 50, "собака и кошка спят дома " * 3, "犬 と 猫 が 家 で 寝て いる こと を 知って いる"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.lang_pred for r in language.label_language(df, model, least_fit=language.LEAST_FIT).collect()}
    assert found == {0: "en", 1: "de", 2: "und", 3: "und"}
    assert language.label_language(df, model).where("lang_pred = 'und'").isEmpty()


def test_forward_backward_equals_listing_all_labellings():
    draw = np.random.default_rng(7)
    scores, transitions = draw.normal(size=(3, 5, 3)), draw.normal(size=(3, 3))
    real = np.arange(5) < np.array([[5], [3], [1]])
    marginals, pairs = language.forward_backward(scores, real, transitions)
    quick = language.label_probabilities(scores.astype(np.float32), real, transitions)
    wanted, expected = np.zeros_like(scores), np.zeros((3, 3))
    for chain in range(3):
        n = int(real[chain].sum())
        labellings = list(product(range(3), repeat=n))
        weights = np.exp([sum(scores[chain, i, y] for i, y in enumerate(ys)) + sum(transitions[a, b] for a, b in pairwise(ys))
                          for ys in labellings])
        for ys, p in zip(labellings, weights / weights.sum()):
            for i, y in enumerate(ys):
                wanted[chain, i, y] += p
            for a, b in pairwise(ys):
                expected[a, b] += p
    np.testing.assert_allclose(marginals[real], wanted[real], atol=1e-9)
    np.testing.assert_allclose(quick[real], wanted[real], atol=1e-5)
    np.testing.assert_allclose(pairs, expected, atol=1e-9)


def test_quality_of_unseen_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    found = queries.document_quality(spark, root).where("held_out").join(queries.read(spark, root, "labels"), "doc_id")
    right = found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right >= 0.95


def test_quality_of_odd_texts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000), (3, "x" * 100_000)], "doc_id long, text string")
    scores = quality.score_quality(odd, quality.fit_quality_model(odd, labels)).collect()
    assert len(scores) == 4 and all(r.score == 0.5 for r in scores)


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = {1: "Hello  wörld's\n\n tokens <|endoftext|> \U0001f600", 2: None, 3: "", 4: "word " * 3000,
             5: "a" + " " * 1_000_000 + "b" + "\n\u3000" * 3000 + "<|endoftext|>" + "\t" * 5000}
    pieces = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), folder).collect()
    for key, text in texts.items():
        ids = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start))
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == wanted
