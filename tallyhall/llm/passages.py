"""Removing passages that repeat an earlier document, by comparing all windows of fifty words.

Neighbouring windows mostly share their minimiser, the run of words in them with the smallest hash. Such neighbours travel
together as one packed string to the bucket of that minimiser, where windows are compared word for word. Only strings whose
minimiser is found more than once travel at all. Where a minimiser is so frequent that its bucket would fill a task, its
windows are compared by their digests, which are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhall.llm.identity import TEXT_BYTES, key_part, row_identity
from tallyhall.llm.rows import batches_of, rows
from tallyhall.llm.words import Words, hash_runs, hash_words, single_spaced, split_words
from tallyhall.session import materialize

WINDOW = 50
#: Words in a minimiser.
MINIMISER = 10
#: Packed strings in one bucket; more frequent minimisers take the way by digests.
BUCKET_STRINGS = 5_000

RUNS = "array<struct<minimiser:long,start:int,windows:int>>"


def super_runs(words: Words, window: int, minimiser: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: each run's minimiser, first word in its text and number of windows,
    and each text's first run."""
    sizes = np.diff(words.first)
    windows = np.maximum(sizes - window + 1, 0)
    heads = np.cumsum(windows) - windows
    starts = np.repeat(words.first[:-1] - heads, windows) + np.arange(windows.sum())
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, np.zeros(len(sizes) + 1, dtype=np.int64)
    least, width, wanted = hash_runs(hash_words(words), minimiser), 1, window - minimiser + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[starts].view(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    new[heads[windows > 0]] = True
    at = np.flatnonzero(new)
    text = np.searchsorted(words.first, starts[at], side="right") - 1
    return least[at], starts[at] - words.first[text], np.diff(np.append(at, len(starts))), np.searchsorted(text, np.arange(len(sizes) + 1))


def _outline(batches: Iterable[pa.RecordBatch], window: int, minimiser: int, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, at_once):
            batch = whole.slice(at, at_once)
            words = single_spaced(split_words(batch.column(1)))
            least, start, windows, first = super_runs(words, window, minimiser)
            digests = [blake2b(words.data[words.starts[a]:words.ends[b - 1]].tobytes() if b > a else b"", digest_size=16).digest()
                       for a, b in zip(words.first[:-1], words.first[1:])]
            runs = pa.ListArray.from_arrays(
                pa.array(first, pa.int32()),
                pa.StructArray.from_arrays([pa.array(least), pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                                           names=["minimiser", "start", "windows"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first), pa.int64()), pa.array(digests, pa.binary()), runs],
                names=["key", "n_words", "digest", "runs"])


_PACKED = pa.schema([("bucket", pa.int64()), ("key", pa.binary()), ("start", pa.int32()), ("alone", pa.bool_()),
                     ("packed", pa.binary())])


def _pack(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """The packed string of each run; of a frequent minimiser's runs, the digest of each window."""
    for key, text, runs in rows(batches, 100):
        words = single_spaced(split_words(pa.array([text], pa.string())))
        data = words.data.tobytes()
        for run in runs:
            start, windows = run["start"], run["windows"]
            if run["frequent"]:
                for i in range(start, start + windows):
                    yield 0, key, i, True, blake2b(data[words.starts[i]:words.ends[i + window - 1]], digest_size=16).digest()
            else:
                yield (run["minimiser"], key, start, False,
                       data[words.starts[start]:words.ends[start + windows + window - 2]])


_SPANS = pa.schema([("key", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])


def _repeats(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Spans of words whose windows also start in a document with a smaller key; rows come sorted by bucket and key."""
    for _, strings in groupby(rows(batches), key=itemgetter(0)):
        _, key, start, packed = next(strings)
        rest = next(strings, None)
        if rest is None:
            continue
        owner: dict[bytes, bytes] = {}
        for _, key, start, packed in [(0, key, start, packed), rest, *strings]:
            own = key[:-TEXT_BYTES]
            begins = [0, *accumulate(len(word) + 1 for word in packed.split(b" "))]
            ends = [i - 1 for i in begins[1:]]
            since = None
            for i in range(len(ends) - window + 1):
                if owner.setdefault(packed[begins[i]:ends[i + window - 1]], own) < own:
                    since = i if since is None else since
                elif since is not None:
                    yield key, start + since, start + i - 1 + window
                    since = None
            if since is not None:
                yield key, start + since, start + len(ends)


def repeated_spans(documents: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER,
                   bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """Spans of words (``key``, ``start``, ``end``) whose every word is in a window that an earlier document has too.

    ``documents`` has the columns ``key``, as :func:`row_identity` gives it, and ``text``.
    """
    outline = materialize(documents.mapInArrow(
        lambda b: _outline(b, window, minimiser), f"key binary, n_words long, digest binary, runs {RUNS}"), "passage-outline")
    # Aggregates are written before they are joined, so that Spark can split a text or window that very many documents have.
    texts = materialize(outline.groupBy("digest").agg(
        F.min("key").alias("first"), F.min_by("runs", "key").alias("runs")), "passage-texts")
    copies = outline.join(texts.select("digest", "first"), "digest").where(
        (key_part(F.col("key")) > key_part(F.col("first"))) & (F.col("n_words") >= window)).select(
        "key", F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end"))

    runs = texts.where("first is not null").select(F.col("first").alias("key"), F.explode("runs").alias("run")).select("key", "run.*")
    frequency = runs.groupBy("minimiser").count().where("count > 1")
    shared = runs.join(frequency, "minimiser").groupBy("key").agg(F.collect_list(F.struct(
        "minimiser", "start", "windows", (F.col("count") > bucket_strings).alias("frequent"))).alias("runs"))
    packed = materialize(documents.join(shared, "key").select("key", "text", "runs").mapInArrow(
        lambda b: batches_of(_pack(b, window), _PACKED), "bucket long, key binary, start int, alone boolean, packed binary"),
        "passage-strings")

    strings = packed.where("not alone").select("bucket", "key", "start", "packed")
    compared = strings.repartition("bucket").sortWithinPartitions("bucket", "key", "start").mapInArrow(
        lambda b: batches_of(_repeats(b, window), _SPANS), "key binary, start int, end int")
    alone = packed.where("alone").select("key", "start", "packed")
    earliest = materialize(alone.groupBy("packed").agg(F.min("key").alias("first")), "passage-windows")
    single = alone.join(earliest, "packed").where(key_part(F.col("key")) > key_part(F.col("first"))).select(
        "key", "start", (F.col("start") + window).alias("end"))
    return copies.union(compared).union(single)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for key, text, spans in rows(batches, 100):
        words = single_spaced(split_words(pa.array([text], pa.string())))
        data, at, removed, kept = words.data.tobytes(), 0, 0, []
        n = len(words.starts)
        for start, end in sorted((s["start"], s["end"]) for s in spans or []) + [(n, n)]:
            if start > at:
                kept.append(data[words.starts[at]:words.ends[start - 1]])
            removed += max(0, end - max(start, at))
            at = max(at, end)
        yield key, n, removed, b" ".join(kept).decode()


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """Take out of every document the words of passages that a document with a smaller key has too.

    A word goes if a window of ``WINDOW`` consecutive words around it also starts in a document with a smaller key. All
    windows are judged on the texts as given. Words are runs of anything but ASCII white space. Returns for every row its
    key, ``n_words``, ``n_removed`` and the kept words, joined by one space, as ``text``. A null text has no words; rows
    without a key keep all words and do not count as earlier. Keys may be of any type that sorts. Texts that share a key are
    judged one by one, neither as the earlier one; repeated rows are cut alike. Other columns are not looked at; an empty table
    gives no rows.
    """
    kind = df.schema[key].dataType
    body = F.col(text).cast("string")
    documents = df.select(row_identity(F.col(key), kind, body).alias("key"), F.col(key).alias("own_key"), body.alias("text"))
    spans = repeated_spans(documents.select("key", "text").where("key is not null"), **options)
    per_document = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kept = T.StructType([T.StructField(key, kind), T.StructField("n_words", T.LongType()),
                         T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(kept)
    return documents.join(per_document, "key", "left").select("own_key", "text", "spans").mapInArrow(
        lambda b: batches_of(_cut(b), arrow, 500), kept)
