"""Joining documents whose sets of five-word runs overlap by four fifths, and grouping them.

Documents meet in buckets of equal MinHash bands. In a bucket their MinHash values are compared a few at a time; a pair is
dropped as soon as it is improbable, given the values seen, that its similarity reaches the threshold. What is left is
verified on the sets themselves. A pair that meets in several buckets is handled in the first only. Neither pairs nor sets of
unpaired documents leave a task: a bucket returns one row for each document, with the number of its links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.components import connected_components
from tallyhall.llm.identity import key_of, row_identity
from tallyhall.llm.rows import batches_of, rows
from tallyhall.llm.words import Words, hash_runs, hash_words, single_spaced, split_words
from tallyhall.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 24 bands of 5 values, a pair at the threshold shares a bucket with a chance of 99.99 percent.
BANDS, BAND_VALUES = 24, 5
VALUES = BANDS * BAND_VALUES
#: Values compared before each decision, and the probability below which a pair is dropped.
STEP, TOLERANCE = 24, 1e-4
#: Documents and shingles of one bucket that one task compares; larger buckets are cut, and each two parts are compared.
BUCKET_DOCUMENTS, BUCKET_SHINGLES = 1_000, 2_000_000

_DRAW = np.random.default_rng(11)
_FACTORS = _DRAW.integers(1 << 31, size=VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _DRAW.integers(1 << 32, size=VALUES, dtype=np.uint32)
_BAND_KEYS = _DRAW.integers(1 << 62, size=BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words, and each text's first. A shorter text is one run of all its words."""
    hashes, sizes = hash_words(words), np.diff(words.first)
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1))
    first = np.append(0, np.cumsum(counts))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    runs = hash_runs(np.append(hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64)), SHINGLE_WORDS)[at]
    for text in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):
        a, b = words.first[text], words.first[text + 1]
        runs[first[text]] = hash_runs(hashes[a:b], int(b - a), seed=int(b - a))[0]
    return runs, first


def signatures(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The MinHash values of each text, sixteen bits of each; texts without words get zeros."""
    filled = np.flatnonzero(np.diff(first))
    found = np.zeros((len(first) - 1, VALUES), dtype=np.uint16)
    if len(filled):
        low = (runs >> np.uint64(32)).astype(np.uint32)
        for i in range(VALUES):
            least = np.minimum.reduceat(low * _FACTORS[i] + _TERMS[i], first[filled])
            found[filled, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return found


def needed_matches() -> list[int]:
    """How many of the first 24, 48, ... values must agree for a pair to stay.

    With every similarity equally likely beforehand, the chance that it reaches the threshold after m of n values agreed is
    that of at most m successes in n + 1 draws that succeed with the threshold's probability.
    """
    found = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * SIMILARITY ** m * (1 - SIMILARITY) ** (n + 1 - m)
        found.append(m)
    return found


def partners(values: np.ndarray, of: int, others: np.ndarray, band: int, needed: list[int]) -> np.ndarray:
    """Those of ``others`` that may be similar to document ``of`` and share no earlier band with it."""
    matches = np.zeros(len(others), dtype=np.int64)
    for i, least in enumerate(needed):
        part = slice(i * STEP, (i + 1) * STEP)
        matches += (values[others, part] == values[of, part]).sum(axis=1)
        others, matches = others[matches >= least], matches[matches >= least]
    earlier = values[others, :band * BAND_VALUES] == values[of, :band * BAND_VALUES]
    return others[~earlier.reshape(len(others), band, BAND_VALUES).all(axis=2).any(axis=1)] if band else others


def _outline(batches: Iterable[pa.RecordBatch], at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, at_once):
            batch = whole.slice(at, at_once)
            words = single_spaced(split_words(batch.column(1)))
            runs, first = shingles(words)
            values = signatures(runs, first)
            bands = (values.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64) * _BAND_KEYS).sum(axis=2, dtype=np.uint64)
            digests = [blake2b(words.data[words.starts[a]:words.ends[b - 1]].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(digests, pa.binary()), pa.array(np.diff(first), pa.int64()),
                pa.array([v.tobytes() for v in values], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))],
                names=["key", "digest", "size", "values", "bands"])


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple], np.ndarray, list[tuple[int, np.ndarray]]]]:
    """Each part of a bucket: its band, its rows, their values, and for each document those to compare it with.

    Rows start with band, bucket, two part numbers, the document's own part, its key and its values.
    """
    for (band, _, low, high), group in groupby(rows(batches), key=itemgetter(0, 1, 2, 3)):
        members = list(group)
        if len(members) > 1:
            values = np.frombuffer(b"".join(m[6] for m in members), dtype=np.uint16).reshape(len(members), VALUES)
            part = np.array([m[4] for m in members])
            later = lambda i: np.arange(i + 1, len(members)) if low == high else np.flatnonzero(part == high)
            yield band, members, values, [(i, later(i)) for i in range(len(members)) if low == high or part[i] == low]


_NEEDED = pa.schema([("key", pa.binary()), ("band", pa.int32()), ("bucket", pa.int64()), ("low", pa.int32()),
                     ("high", pa.int32()), ("part", pa.int32())])


def _prune(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The documents of each bucket that are in a pair worth verifying."""
    needed = needed_matches()
    for band, members, values, tasks in _groups(batches):
        wanted: set[int] = set()
        for i, others in tasks:
            close = partners(values, i, others, band, needed).tolist()
            wanted.update(close, [i] if close else [])
        for i in sorted(wanted):
            band, bucket, low, high, part, key = members[i][:6]
            yield key, band, bucket, low, high, part


_SETS = pa.schema([("band", pa.int32()), ("bucket", pa.int64()), ("low", pa.int32()), ("high", pa.int32()),
                   ("part", pa.int32()), ("key", pa.binary()), ("values", pa.binary()), ("copies", pa.int64()),
                   ("shingles", pa.binary())])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """A document's values and shingles for each bucket that needs them."""
    for key, text, copies, places in rows(batches, 100):
        runs, first = shingles(single_spaced(split_words(pa.array([text], pa.string()))))
        values, unique = signatures(runs, first)[0].tobytes(), np.unique(runs).tobytes()
        for p in places:
            yield p["band"], p["bucket"], p["low"], p["high"], p["part"], key, values, copies, unique


_LINKS = pa.schema([("key", pa.binary()), ("links", pa.int64()), ("nearest", pa.binary())])


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For each document of a bucket with verified links: how many documents it is linked to, and the smallest key that its
    links lead to within the bucket."""
    needed = needed_matches()
    for band, members, values, tasks in _groups(batches):
        sets = [np.frombuffer(m[8], dtype=np.uint64) for m in members]
        sizes = np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        heads = np.cumsum(sizes) - sizes
        copies, links = np.array([m[7] for m in members]), np.zeros(len(members), dtype=np.int64)
        mark = np.zeros(len(ids), dtype=bool)
        root = list(range(len(members)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, others in tasks:
            others = partners(values, i, others, band, needed)
            if not len(others):
                continue
            own = ids[heads[i]:heads[i] + sizes[i]]
            mark[own] = True
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(heads[others] - ends + sizes[others], sizes[others])
            common = np.add.reduceat(mark[ids[at]], ends - sizes[others], dtype=np.int64)
            mark[own] = False
            similar = others[common >= SIMILARITY * (sizes[i] + sizes[others] - common) - 1e-9]
            links[i] += copies[similar].sum()
            links[similar] += copies[i]
            for j in similar.tolist():
                a, b = find(i), find(j)
                if members[a][5] > members[b][5]:
                    a, b = b, a
                root[b] = a
        for i in np.flatnonzero(links).tolist():
            yield members[i][5], int(links[i]), members[find(i)][5]


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", bucket_documents: int = BUCKET_DOCUMENTS) -> DataFrame:
    """Group documents by similarity: the Jaccard index of their sets of five-word runs is at least ``SIMILARITY``.

    Returns for every row its key, ``class_id`` (the smallest key that it is linked to directly or through others, or its
    own) and ``n_links`` (the number of other rows similar to it, exact copies included). Words are runs of anything but
    ASCII white space, taken as they are; a text of fewer than five words has one run, and a text without words is similar to
    nothing. Keys may be of any type that sorts, and texts that share a key are documents of their own; should two classes begin
    with one key, ``class_row`` tells them apart. Repeated rows count as copies of each other; a row without a key has no class
    and no links. Other columns are not looked at; an empty table gives no rows.

    Exact copies are represented by the one with the smallest key and never compared.
    """
    kind, body = df.schema[key].dataType, F.col(text).cast("string")
    documents = df.select(row_identity(F.col(key), kind, body).alias("key"), body.alias("text"))
    outline = materialize(documents.mapInArrow(
        _outline, "key binary, digest binary, size long, values binary, bands array<long>"), "near-outline")
    texts = outline.where("digest is not null and key is not null").groupBy("digest").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("size", "values", "bands"), "key").alias("s")).select("digest", "key", "copies", "s.*")

    places = texts.select("key", "size", F.posexplode("bands").alias("band", "bucket"))
    crowded = places.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / bucket_documents, F.col("total") / BUCKET_SHINGLES)).cast("int")
    met = places.join(crowded, ["band", "bucket"]).groupBy("key").agg(
        F.collect_list(F.struct("band", "bucket", parts.alias("parts"))).alias("met"))
    dealt = texts.join(met, "key").select("key", "values", F.explode("met").alias("m")).select(
        "key", "values", "m.*", F.pmod(F.xxhash64("key"), F.col("m.parts")).cast("int").alias("part"))
    compared = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "band", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "key", "values")
    place = ["band", "bucket", "low", "high"]
    needed = compared.repartition(*place).sortWithinPartitions(*place, "key").mapInArrow(
        lambda b: batches_of(_prune(b), _NEEDED), "key binary, band int, bucket long, low int, high int, part int")

    wanted = needed.groupBy("key").agg(F.collect_list(F.struct(*place, "part")).alias("places")).join(
        texts.select("key", "copies"), "key")
    sets = documents.join(wanted, "key").select("key", "text", "copies", "places").mapInArrow(
        lambda b: batches_of(_sets(b), _SETS, 200),
        "band int, bucket long, low int, high int, part int, key binary, values binary, copies long, shingles binary")
    verified = materialize(sets.repartition(*place).sortWithinPartitions(*place, "key").mapInArrow(
        lambda b: batches_of(_verify(b), _LINKS), "key binary, links long, nearest binary"), "near-links")

    links = verified.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("key").alias("a"), F.col("nearest").alias("b")))
    found = texts.select("digest", F.col("key").alias("first"), "copies").join(
        links.withColumnRenamed("key", "first"), "first", "left").join(
        classes.withColumnRenamed("node", "first"), "first", "left")
    row = F.when(F.col("key").isNotNull(), F.coalesce("component", "first", "key"))
    return outline.join(found, "digest", "left").select(
        key_of(F.col("key"), kind).alias(key), key_of(row, kind).alias("class_id"),
        F.when(F.col("key").isNull(), 0).otherwise(
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        row.alias("class_row"))
