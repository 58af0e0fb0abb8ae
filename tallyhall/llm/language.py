"""Language of documents by a linear-chain conditional random field over their words.

Each word gets a score for each language from its affixes, its character trigrams and the word itself; learned transition
scores say how readily one language follows another. Forward-backward turns both into the probability of each language at
each word, so a text that switches between languages is labelled word by word, and a document's language is the one that
most of its words are expected to be in.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.llm.sampling import labelled_sample

UNDETERMINED = "und"
#: At most about so many labelled documents of each language are used for fitting.
TRAINING_DOCUMENTS = 300
#: Of each, at most so many runs of 16 words, drawn from the whole text, so that long texts do not outweigh the others.
TRAINING_RUNS = 12
#: Words in one chain; longer texts are cut into several chains, all of which count.
CHAIN_WORDS = 64
FEATURES = 1 << 16
#: Codes remembered as seen or not, so many that few unseen ones are taken for seen.
CODES = 1 << 22
#: Scores of so many different words are remembered by a task before it starts afresh.
REMEMBERED_WORDS = 300_000
#: A text whose words fit less well is in no learned language. Of 23,800 documents in learned languages none fitted below 0.83;
#: texts in other alphabets stay below 0.4, but close relatives of a learned language reach 0.8 and more and cannot be told.
LEAST_FIT = 0.75
#: Words added to each text as familiar ones when its fit is judged.
TRUSTED_WORDS = 5
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The words that hold a letter; signs such as fractions and raised numbers do not make one."""
    return [word for word in WORD.findall(text or "") if word.isalpha() or any(map(str.isalpha, word))]


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature, language
    transitions: np.ndarray  # from, to
    seen: np.ndarray  # whether a code occurred in a text that was learned from


def word_codes(word: str) -> list[int]:
    """Codes of a word's prefixes and suffixes of up to three letters, its trigrams, and the word itself."""
    w = f"<{word.lower()}>"
    names = [f"={w}"] + [f"^{w[1:n]}" for n in (2, 3, 4)] + [f"${w[-n:-1]}" for n in (2, 3, 4)]
    names += [w[i:i + 3] for i in range(len(w) - 2)]
    return [crc32(name.encode("utf-8", "replace")) for name in names]


def word_features(word: str) -> list[int]:
    """The word's codes as rows of the table of weights."""
    return [code % FEATURES for code in word_codes(word)]


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """A score for each word and language: the mean weight of its features, times the square root of their number. In a last
    column, the share of the word's codes that were seen before."""
    codes = [word_codes(w) for w in words]
    sizes = np.array([len(c) for c in codes])
    heads, flat = np.cumsum(sizes) - sizes, np.concatenate(codes)
    total = np.add.reduceat(model.weights[flat % FEATURES], heads, axis=0)
    seen = np.add.reduceat(model.seen[flat % len(model.seen)], heads, dtype=np.int64)
    return np.column_stack([total / np.sqrt(sizes)[:, None], seen / sizes])


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of chains, and how often each transition is expected.

    ``scores`` is chain, word, label; ``real`` says which words exist (a chain's words come first).
    """
    chains, length, labels = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    ahead = np.empty_like(emit)
    back = np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, length):
        ahead[:, t] = np.where(real[:, t, None], (ahead[:, t - 1] @ move) * emit[:, t], ahead[:, t - 1])
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[:, t] = np.where(real[:, t + 1, None], (back[:, t + 1] * emit[:, t + 1]) @ move.T, back[:, t + 1])
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    marginals = ahead * back
    marginals /= marginals.sum(axis=2, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(1, length):
        both = ahead[:, t - 1, :, None] * move[None] * (emit[:, t] * back[:, t])[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        pairs += both[real[:, t]].sum(axis=0)
    return marginals, pairs


def fit(texts: list[str], labels: list[str], epochs: int = 25, seed: int = 1,
        runs_each: int = TRAINING_RUNS) -> LanguageModel:
    """Learn weights and transitions from texts of known language, from ``runs_each`` runs of 16 words of each text at most.

    Training chains join runs of words from texts of different languages, since texts that keep to one language hold no
    switches to learn from.
    """
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    runs = []
    for text, label in zip(texts, labels):
        words = words_of(text)
        for at in draw.permutation(range(0, len(words), 16))[:runs_each]:
            runs.append((words[at:at + 16], languages.index(label)))
    if not runs:
        return LanguageModel(languages, np.zeros((FEATURES, len(languages))), np.zeros((len(languages),) * 2), np.zeros(CODES, bool))
    order = draw.permutation(len(runs))
    chains = [[(w, y) for r in order[i:i + 3] for w, y in ((w, runs[r][1]) for w in runs[r][0])]
              for i in range(0, len(order), 3)]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for c in chains for w, _ in c))}
    length = max(map(len, chains))
    ids, truth, real = (np.zeros((len(chains), length), dtype=t) for t in (np.int64, np.int64, bool))
    for i, chain in enumerate(chains):
        ids[i, :len(chain)] = [vocabulary[w] for w, _ in chain]
        truth[i, :len(chain)] = [y for _, y in chain]
        real[i, :len(chain)] = True
    features = [word_features(w) for w in vocabulary]
    sizes = np.array([len(f) for f in features])
    heads, flat = np.cumsum(sizes) - sizes, np.concatenate(features)
    scale = 1 / np.sqrt(sizes)
    k = len(languages)
    seen = np.zeros((k, k))
    both = real[:, 1:]
    np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    weights, transitions = np.zeros((FEATURES, k)), np.zeros((k, k))
    sum_w, sum_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(epochs):
        scores = np.add.reduceat(weights[flat], heads, axis=0) * scale[:, None]
        marginals, expected = forward_backward(scores[ids], real, transitions)
        error = -marginals
        np.put_along_axis(error, truth[..., None], np.take_along_axis(error, truth[..., None], 2) + 1, 2)
        per_word = np.zeros((len(vocabulary), k))
        np.add.at(per_word, ids[real], error[real])
        step = np.zeros_like(weights)
        np.add.at(step, flat, np.repeat(per_word * scale[:, None], sizes, axis=0))
        step = step / len(chains) - 1e-5 * weights
        turn = (seen - expected) / len(chains) - 1e-5 * transitions
        sum_w += step ** 2
        sum_t += turn ** 2
        weights += 0.5 * step / np.sqrt(sum_w)
        transitions += 0.2 * turn / np.sqrt(sum_t)
    codes = np.zeros(CODES, bool)
    codes[[code % CODES for word in vocabulary for code in word_codes(word)]] = True
    return LanguageModel(languages, weights.astype(np.float32), transitions, codes)


class _Scorer:
    """Language shares of texts, remembering the scores of words seen before."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages) + 1), dtype=np.float32)

    def lookup(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
            new = list(dict.fromkeys(words))
        if new:
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores(new, self.model).astype(np.float32)])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))]

    def fit(self, words: set[str]) -> float:
        """How familiar words are, from 0 to 1. A few are always taken as familiar, so that short texts get no low value."""
        return float((self.lookup(list(words))[:, -1].sum() + TRUSTED_WORDS) / (len(words) + TRUSTED_WORDS))

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For each text, given as its words, the expected share of its words in each language."""
        sizes = np.array([len(t) for t in texts])
        scores = self.lookup([w for t in texts for w in t])[:, :-1]
        chains = -(-sizes // CHAIN_WORDS)
        first = np.repeat(np.cumsum(chains) - chains, sizes)
        place = np.arange(len(scores)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = (first + place // CHAIN_WORDS, place % CHAIN_WORDS)
        table = np.zeros((int(chains.sum()), CHAIN_WORDS, scores.shape[1]), dtype=np.float32)
        real = np.zeros(table.shape[:2], dtype=bool)
        table[at], real[at] = scores, True
        marginals = label_probabilities(table, real, self.model.transitions)[at]
        return np.add.reduceat(marginals, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]


def label_probabilities(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The label probabilities of :func:`forward_backward` for chains that need no transition counts."""
    emit = np.ascontiguousarray(np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2))
    emit[~real.T] = 1
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    still = np.eye(len(move), dtype=np.float32)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0]
    for t in range(1, len(emit)):
        ahead[t] = (ahead[t - 1] @ move) * emit[t]
        ahead[t] /= ahead[t] @ np.ones((len(still), 1), dtype=np.float32)
    for t in range(len(emit) - 2, -1, -1):
        step = (back[t + 1] * emit[t + 1]) @ move.T
        back[t] = np.where(real[:, t + 1, None], step / (step @ np.ones((len(still), 1), dtype=np.float32)), back[t + 1])
    marginals = ahead * back
    marginals /= marginals.sum(axis=2, keepdims=True)
    return marginals.transpose(1, 0, 2)


def fit_language_model(df: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       documents: int = TRAINING_DOCUMENTS, runs_each: int = TRAINING_RUNS) -> LanguageModel:
    """Fit on a bounded sample of the labelled rows.

    About ``documents`` texts of each language are used at most, and of each text ``runs_each`` runs of 16 words at most.
    """
    rows = labelled_sample(df.select(key, text, label).where(F.col(text).isNotNull()), key, label, documents)
    sample = sorted(rows.select(label, text).collect())
    return fit([r[1] for r in sample], [r[0] for r in sample], runs_each=runs_each)


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel, column: str, names: list[str], least_fit: float,
             at_once: int = 500) -> Iterator[pa.RecordBatch]:
    scorer = _Scorer(model)
    for whole in batches:
        for at in range(0, whole.num_rows, at_once):
            batch = whole.slice(at, at_once)
            texts = [words_of(t) for t in batch.column(column).to_pylist()]
            filled = [i for i, t in enumerate(texts) if t and model.languages and (
                not least_fit or scorer.fit(set(t)) >= least_fit)]
            best = [UNDETERMINED] * len(texts)
            score = np.zeros(len(texts))
            if filled:
                shares = scorer.shares([texts[i] for i in filled])
                score[filled] = np.clip(shares.max(axis=1), 0, 1)
                for i, k in zip(filled, shares.argmax(axis=1)):
                    best[i] = model.languages[k]
            kept = [batch.column(n) for n in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(best), pa.array(score)], names=names)


def label_language(df: DataFrame, model: LanguageModel, text: str = "text", least_fit: float = 0) -> DataFrame:
    """``df`` with ``lang_pred``, each text's language, and ``score``, the expected share of its words in that language.

    The language is ``und`` with score 0 if the text is null or has no letter, if the model has learned no language, or if the
    text's words fit those learned from less than ``least_fit``.
    Every word of a text counts, however long it is. Columns of ``df`` with these two names are replaced; other columns are
    passed on as they are. Repeated rows get equal labels; an empty table gives no rows.
    """
    rows = df.drop("lang_pred", "score")
    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(lambda batches: _predict(batches, model, text, schema.names, least_fit), schema)
