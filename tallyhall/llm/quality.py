"""Document quality by a generalised additive model with pairwise interactions.

Each feature has a table that gives a score for each of its bins, and some pairs of features have a table for their joint
bins. Boosting goes round the features in turn, adding a shallow tree's leaf values to one table at a time. A document's
score is the sum of the entries it falls in, so each part of it can be read off.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.sampling import labelled_sample

#: At most about so many labelled documents of each class are used for fitting.
TRAINING_DOCUMENTS = 20_000
BINS = 48
PAIR_BINS = 8
PAIRS = 8

FEATURES = ["log_words", "word_length", "different_words", "different_lines", "top_word", "marks", "capitals", "digits",
            "marks_in_words", "line_length", "long_words", "sentence_ends", "repeated_runs", "other_marks", "lone_marks"]


def document_features(text: str | None) -> list[float]:
    """Measures of the whole text that do not depend on its language, in the order of ``FEATURES``."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    lines = [x for x in text.split("\n") if x.strip()]
    letters = sum(map(str.isalpha, text))
    marks = chars - letters - (len(text) - len("".join(words))) if words else 0
    digits = sum(text.count(d) for d in "0123456789")
    ends = text.count(".") + text.count("!") + text.count("?")
    plain = text.count(".") + text.count(",")
    counts = Counter(words)
    runs = Counter(zip(words, words[1:], words[2:]))
    return [
        np.log1p(len(words)), (letters + digits) / n, len(counts) / n ** 0.8, len(set(lines)) / max(1, len(lines)),
        max(counts.values(), default=0) / n, marks / chars, sum(map(str.isupper, text)) / max(1, letters),
        digits / chars, sum(not w.isalnum() for w in counts) / max(1, len(counts)), np.log1p(chars / max(1, len(lines))),
        sum(len(w) > 20 for w in counts) / max(1, len(counts)), ends / n, 1 - len(runs) / max(1, n - 2),
        max(0, marks - digits - plain) / n, sum(not any(map(str.isalnum, w)) for w in words) / n]


class QualityModel(NamedTuple):
    start: float
    edges: np.ndarray  # feature, inner edge of a bin
    tables: np.ndarray  # feature, bin
    coarse: np.ndarray  # feature, inner edge of a coarse bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, coarse bin, coarse bin

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features, by adding up table entries."""
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        coarse = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.coarse)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Leaf values, by bin, of the best tree of that many leaves over ordered bins with gradients g and curvatures h."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-9, None, 0)
        for a, b in parts:
            if b - a > 1:
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
                cut = int(np.argmax(gains))
                if gains[cut] > best[0]:
                    best = (gains[cut], (a, b), a + cut + 1)
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    values = np.zeros(len(g))
    for a, b in parts:
        values[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree over two features' bins that cuts one and then each half along the other; its gain."""
    best = (np.zeros_like(g), 0.0)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(a)):
            values, gain = np.zeros_like(a), 0.0
            for part in (slice(0, cut), slice(cut, None)):
                side = _tree(a[part].sum(axis=0), b[part].sum(axis=0), 2)
                values[part] = side
                gain += float((side * a[part].sum(axis=0)).sum())
            if gain > best[1]:
                best = (values.T if turned else values, gain)
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.05) -> QualityModel:
    """Boost one table after another, first of single features, then of the pairs that explain most of what is left."""
    width = x.shape[1]
    quantiles = lambda n: np.array([np.quantile(x[:, j], np.arange(1, n) / n) for j in range(width)])
    edges, coarse = quantiles(BINS), quantiles(PAIR_BINS)
    bins = [np.searchsorted(edges[j], x[:, j], side="right") for j in range(width)]
    share = np.clip(y.mean(), 0.001, 0.999)
    start = float(np.log(share / (1 - share)))
    total, tables = np.full(len(y), start), np.zeros((width, BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(width):
            g, h = slopes()
            step = rate * _tree(np.bincount(bins[j], g, BINS), np.bincount(bins[j], h, BINS))
            tables[j] += step
            total += step[bins[j]]
    rough = [np.searchsorted(coarse[j], x[:, j], side="right") for j in range(width)]
    joint = {(a, b): rough[a] * PAIR_BINS + rough[b] for a, b in combinations(range(width), 2)}
    grids = lambda ab, g, h: [np.bincount(joint[ab], v, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for v in (g, h)]
    g, h = slopes()
    pairs = sorted(joint, key=lambda ab: -_pair_tree(*grids(ab, g, h))[1])[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 6):
        for i, ab in enumerate(pairs):
            step = rate * _pair_tree(*grids(ab, *slopes()))[0]
            pair_tables[i] += step
            total += step.ravel()[joint[ab]]
    return QualityModel(start, edges, tables, coarse, pairs, pair_tables)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [document_features(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["y", "x"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", rows: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on a bounded sample of the labelled documents: about ``rows`` of each class at most.

    The sample's keys are small enough to be sent to the documents, and only features are brought to the driver. Without any
    labelled document, every document scores 0.5."""
    chosen = labelled_sample(labels.select(key, label), key, label, rows)
    sample = documents.select(key, text).join(F.broadcast(chosen), key).select(
        F.col(label).cast("int").alias("y"), text).mapInArrow(_features, "y int, x array<double>").collect()
    if not sample:
        return fit(np.zeros((1, len(FEATURES))), np.full(1, 0.5), rounds=0)
    sample.sort()
    return fit(np.array([r.x for r in sample]), np.array([float(r.y) for r in sample]))


def _score(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = np.array([document_features(t.as_py()) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], names=["key", "score"])


def score_quality(df: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key and the probability that its text is good, from the whole text.

    Null texts count as empty, and empty texts are scored like others. Repeated rows get equal scores. Other columns are
    not looked at; an empty table gives no rows.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _score(b, model), f"key {kind}, score double").withColumnRenamed("key", key)
