"""Finding benchmark items in documents, also where words were changed, dropped or added.

Benchmark items and the windows of a document's words that may hold one are embedded by random walks: at each step a random
bit of the current word decides whether the walk moves on to the next. Two word runs that differ in few edits soon walk in
step again, so their embeddings differ in few places, and a few sampled places are likely to agree. Walks start all along an
item, so that together they cover it to its end and edits gathered in one part leave the walks of the others alone. Where
all sampled places of a walk agree, the item and the words around are compared exactly, by edit distance over words.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.words import NOT_ALPHANUMERIC, hash_words, split_words

#: Edits allowed for each word of an item.
TOLERANCE = 0.2
#: Independent walks from each start, and places sampled from each.
WALKS = 16
PLACES = 4
#: Words that a walk covers, and words between the starts of an item's walks.
PART_WORDS = 12
PART_STEP = 4
#: Items are sent to all tasks, so many at a time.
ITEMS_PER_BLOCK = 20_000
LONGEST_WALK = int(1.6 * PART_WORDS)
#: Rare words of an item that a window must have near their places before it is embedded.
VOTES = 5


class Item(NamedTuple):
    number: int
    key: int
    words: np.ndarray
    edits: int


class LengthClass(NamedTuple):
    """Items of similar length, embedded by the same walks: key, sampled steps, sorted codes and the parts they are of."""

    votes: int
    reach: int  # words from a window's start to the last place where a part of an item may start
    parts: np.ndarray  # an item's number and the part's first word in it
    walks: list[tuple[np.uint64, np.ndarray, np.ndarray, np.ndarray]]


class RareWords(NamedTuple):
    """Words that tell where a window may start: one entry for each place of a word in an item."""

    maybe: np.ndarray  # whether any word has these last 16 bits
    words: np.ndarray
    first: np.ndarray  # a word's first entry
    group: np.ndarray
    back: np.ndarray  # words between a window's start and this word
    slack: np.ndarray


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and each text's first word; marks between words do not count."""
    words = split_words(column, NOT_ALPHANUMERIC, lower=True)
    return hash_words(words), words.first


def embed(hashes: np.ndarray, starts: np.ndarray, key: np.uint64, sampled: np.ndarray) -> np.ndarray:
    """For a walk from each start, the words it is at in the sampled steps, hashed together."""
    at, code = starts.copy(), np.zeros(len(starts), dtype=np.uint64)
    for step in range(int(sampled[-1]) + 1):
        word = hashes[at]
        if step in sampled:
            code = (code ^ word) * np.uint64(0x9E3779B97F4A7C15)
        at += ((word * key) >> np.uint64(63 - step)).view(np.int64) & 1
    return code


def prepare(items: list[Item]) -> tuple[RareWords, list[LengthClass]]:
    """Group items whose lengths differ by less than a third, embed each group, and choose the items' rare words.

    An edit spoils one word of an item at most. So of any ``edits + VOTES`` words, ``VOTES`` are left within ``edits`` places
    of where they were, and only windows with so many of them need be embedded. The words that fewest items share are taken.
    """
    shared = Counter(w for item in items for w in set(item.words.tolist()))
    groups: dict[int, list[Item]] = defaultdict(list)
    for item in items:
        groups[int(np.log(len(item.words)) / np.log(4 / 3))].append(item)
    draw = np.random.default_rng(3)
    classes, entries = [], set()
    for number, group in enumerate(groups.values()):
        votes = min(VOTES, min(len(i.words) - i.edits for i in group))
        for item in group:
            words = item.words.tolist()
            for i in sorted(range(len(words)), key=lambda i: shared[words[i]])[:item.edits + votes]:
                entries.add((words[i], number, i, item.edits))
        covered = min(PART_WORDS, min(len(i.words) for i in group))
        steps = max(1, int(1.6 * covered))
        end = np.full(LONGEST_WALK + 1, 1, dtype=np.uint64)
        flat = np.concatenate([x for item in group for x in (item.words, end)])
        begins = np.cumsum([0] + [len(item.words) + len(end) for item in group[:-1]])
        offsets = [sorted({*range(0, len(i.words) - covered, PART_STEP), len(i.words) - covered}) for i in group]
        parts = np.array([(item.number, o) for item, own in zip(group, offsets) for o in own])
        starts = np.repeat(begins, [len(own) for own in offsets]) + parts[:, 1]
        reach = max(own[-1] + item.edits for item, own in zip(group, offsets))
        walks = []
        for _ in range(WALKS):
            key = np.uint64(draw.integers(1 << 62) * 2 + 1)
            sampled = np.sort(draw.choice(steps, min(PLACES, steps), replace=False))
            codes = embed(flat, starts, key, sampled)
            order = np.argsort(codes)
            walks.append((key, sampled, codes[order], order))
        classes.append(LengthClass(votes, reach, parts, walks))
    table = sorted(entries)
    words, first = np.unique(np.array([e[0] for e in table], dtype=np.uint64), return_index=True)
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[(words & np.uint64(0xFFFF)).astype(np.int64)] = True
    group, back, slack = (np.array([e[i] for e in table]) for i in (1, 2, 3))
    return RareWords(maybe, words, np.append(first, len(table)), group, back, slack), classes


def candidate_starts(hashes: np.ndarray, rare: RareWords, votes: list[int]) -> list[np.ndarray]:
    """For each length class, where windows start that have enough rare words near their places."""
    hits = np.flatnonzero(rare.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    word = np.minimum(np.searchsorted(rare.words, hashes[hits]), len(rare.words) - 1)
    known = rare.words[word] == hashes[hits]
    hits, word = hits[known], word[known]
    entries = rare.first[word + 1] - rare.first[word]
    at = np.repeat(rare.first[word] - np.cumsum(entries) + entries, entries) + np.arange(entries.sum())
    start, slack, group = np.repeat(hits, entries) - rare.back[at], rare.slack[at], rare.group[at]
    found = []
    for number, needed in enumerate(votes):
        mine = group == number
        low, high = np.maximum(start[mine] - slack[mine], 0), np.maximum(start[mine] + slack[mine] + 1, 0)
        size = len(hashes) + 1
        change = np.bincount(np.minimum(low, size), minlength=size + 1) - np.bincount(np.minimum(high, size), minlength=size + 1)
        found.append(np.flatnonzero(np.cumsum(change[:len(hashes)]) >= needed))
    return found


def within_reach(starts: np.ndarray, reach: int, size: int) -> np.ndarray:
    """All places from a start to ``reach`` words after it."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(np.minimum(starts + reach + 1, size), minlength=size + 1)
    return np.flatnonzero(np.cumsum(change[:size]))


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn the item into any run of words of the text."""
    row = np.zeros(len(text) + 1, dtype=np.int64)
    places = np.arange(len(row))
    for i, word in enumerate(item.tolist(), 1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - places) + places
    return int(row.min())


def _search(batches: Iterable[pa.RecordBatch], ready: Broadcast, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    (rare, classes), items = pickle.loads(ready.value)
    by_number = {item.number: item for item in items}
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            hashes, first = word_hashes(batch.column(1))
            if not len(hashes):
                continue
            padded = np.concatenate([hashes, np.zeros(LONGEST_WALK + 1, dtype=np.uint64)])
            pairs: dict[tuple[int, int], set[int]] = defaultdict(set)
            for (_, reach, parts, walks), starts in zip(classes, candidate_starts(hashes, rare, [c.votes for c in classes])):
                places = within_reach(starts, reach, len(hashes))
                for key, sampled, codes, order in walks if len(places) else []:
                    found = embed(padded, places, key, sampled)
                    low, high = np.searchsorted(codes, found), np.searchsorted(codes, found, side="right")
                    for i in np.flatnonzero(high > low):
                        row = int(np.searchsorted(first, places[i], side="right")) - 1
                        for item, offset in parts[order[low[i]:high[i]]].tolist():
                            pairs[row, item].add(int(places[i]) - offset)
            out = []
            for (row, number), places in pairs.items():
                _, key, words, edits = by_number[number]
                best, starts = edits + 1, np.array(sorted(places))
                for near in np.split(starts, np.flatnonzero(np.diff(starts) > len(words)) + 1):
                    begin, end = near[0] - edits, near[-1] + len(words) + 2 * edits
                    text = hashes[max(int(first[row]), begin):min(int(first[row + 1]), end)]
                    if np.isin(words, text).sum() >= len(words) - edits:
                        best = min(best, edit_distance(words, text))
                if best <= edits:
                    out.append((batch.column(0)[row].as_py(), key, best, len(words)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 names=["key", "item_id", "edits", "item_words"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", tolerance: float = TOLERANCE) -> DataFrame:
    """Which documents hold which benchmark items, within ``tolerance`` edits for each of the item's words.

    Returns one row per document and item: the keys, ``edits`` (fewest word edits to a run of the document's words, as far
    as found) and ``item_words``. Case and marks between words do not count. Null and empty texts, and items without a
    word, match nothing; repeated items and documents are each reported. Other columns are not looked at. Documents are
    read once for every ``ITEMS_PER_BLOCK`` items and never shuffled.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    wanted = benchmark.select(F.col(item).cast("long").alias("item"), F.col(text).cast("string").alias("text")).where(
        "item is not null and text is not null")
    blocks = -(-wanted.count() // ITEMS_PER_BLOCK)
    found = spark.createDataFrame([], "key long, item_id long, edits long, item_words long")
    for block in range(blocks):
        part = sorted(wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).distinct().collect())
        hashes, first = word_hashes(pa.array([r.text for r in part], pa.string()))
        items = [Item(i, part[i].item, hashes[a:b], int(tolerance * (b - a)))
                 for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())) if b > a]
        if items:  # prepared once for all tasks; at most ITEMS_PER_BLOCK items
            ready = spark.sparkContext.broadcast(cloudpickle.dumps((prepare(items), items)))
            found = found.union(rows.mapInArrow(lambda b, ready=ready: _search(b, ready), found.schema))
    return found.withColumnRenamed("key", key).withColumnRenamed("item_id", item)
