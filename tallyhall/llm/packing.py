"""Packing tokenised documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
#: Documents are packed together in blocks of about so many tokens; only a block's last sequences may need padding.
BLOCK_TOKENS = 1 << 20
END_OF_DOCUMENT = 0
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the look-ahead in ``SPLIT``, whose matching needs stack for every character.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")

PIECES = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


class Tokenizer(NamedTuple):
    """The encoding, and the same one for texts of nothing but white space."""

    text: tiktoken.Encoding
    space: tiktoken.Encoding


def load_tokenizer(folder: str) -> Tokenizer:
    """The byte-level tokenizer of the folder. Its rank file holds the ids of ``byte_bpe_50k.json`` and encodes faster."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return Tokenizer(*(tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID})
                       for name, split in (("byte_bpe_50k", SPLIT), ("byte_bpe_50k_space", r"\s+"))))


def token_ids(text: str | None, tokenizer: Tokenizer) -> np.ndarray:
    """The text's ids and the id that ends a document, as unsigned 32-bit integers.

    A long run of white space is encoded by itself, without its last character if a word follows, as that goes with the word.
    """
    text, at, ids = text or "", 0, []

    def encode(part: str) -> list[int]:
        return tokenizer.text.encode(part, allowed_special="all") if SPECIAL in part else tokenizer.text.encode_ordinary(part)

    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) or text.startswith(SPECIAL, run.end()) else run.end() - 1
        ids += encode(text[at:run.start()]) + tokenizer.space.encode_ordinary(text[run.start():end])
        at = end
    ids += encode(text[at:])
    ids.append(END_OF_DOCUMENT)
    return np.array(ids, dtype="<u4")


def attention_cost(tokens: int, capacity: int = SEQUENCE_TOKENS) -> float:
    """Estimated cost of a piece: linear for the layers each token passes, quadratic for its attention to the others."""
    return tokens + tokens * tokens / capacity


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths, yielding (document, start, length, sequence, offset) for each piece.

    What fills whole sequences is cut off first. The rests go, longest first, to the sequence of lowest cost among those
    with room; where none has room for all of it, a rest is cut over those of lowest cost. There are only as many
    sequences as the tokens need, so all padding together is less than one sequence.
    """
    sequence = 0
    for i, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):
            yield i, start, capacity, sequence, 0
            sequence += 1
    rests = np.array(lengths, dtype=np.int64) % capacity
    room = np.full(-(-int(rests.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for i in np.argsort(-rests, kind="stable"):
        start, left = lengths[i] - int(rests[i]), int(rests[i])
        while left:
            fits = room >= left
            target = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            taken = min(left, int(room[target]))
            yield int(i), start, taken, sequence + target, capacity - int(room[target])
            room[target] -= taken
            cost[target] += attention_cost(taken, capacity)
            start, left = start + taken, left - taken


def _pack(keys: list[int | None], documents: list[np.ndarray], first: int, capacity: int) -> pa.RecordBatch:
    """One block's pieces; its sequences are numbered from ``first``."""
    rows = [(keys[i], start, length, len(documents[i]), first + sequence, offset,
             documents[i][start:start + length].tobytes())
            for i, start, length, sequence, offset in assign([len(d) for d in documents], capacity)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)


def _pack_partition(batches: Iterable[pa.RecordBatch], folder: str, capacity: int, block: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(folder)
    first = TaskContext.get().partitionId() << 36
    keys: list[int | None] = []
    documents: list[np.ndarray] = []
    tokens = 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            documents.append(token_ids(text.as_py(), tokenizer))
            tokens += len(documents[-1])
            if tokens >= block:
                yield _pack(keys, documents, first, capacity)
                first += tokens // capacity + 1
                keys, documents, tokens = [], [], 0
    if keys:
        yield _pack(keys, documents, first, capacity)


def pack_documents(df: DataFrame, tokenizer_folder: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, block: int = BLOCK_TOKENS) -> DataFrame:
    """Tokenise every document and pack all of them into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: its key, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and ``ids`` (little-endian unsigned 32-bit). A null text
    counts as empty: such a document is its end mark alone. Repeated rows are packed as often as they occur. Other
    columns are not looked at; an empty table gives no rows.

    Documents are packed where they are read, so nothing is shuffled and a task holds one block at a time.
    """
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    pieces = rows.mapInArrow(
        lambda batches: _pack_partition(batches, tokenizer_folder, capacity, block),
        "key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces.withColumnRenamed("key", key)
