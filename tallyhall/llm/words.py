"""Words of Arrow text columns as numpy arrays, so that a batch of documents is cut and hashed without a Python loop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORDS_PER_BLOCK = 1 << 17


def _byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = _byte_set(b" \t\n\x0b\x0c\r")
#: Every ASCII character that is neither a letter nor a digit; bytes of other scripts stay inside words.
NOT_ALPHANUMERIC = _byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


class Words(NamedTuple):
    """The words of several texts: UTF-8 bytes, start and end of each word in them, and each text's first word.

    ``first`` has one entry more than there are texts, so text ``i`` owns words ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column and the offset of each; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Cut every text of a column into maximal runs of bytes that are not separators."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, offsets)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def single_spaced(words: Words) -> Words:
    """The same words in a copy of the bytes where one space stands between neighbours and nothing else remains."""
    lengths = words.ends - words.starts
    heads = np.zeros(len(lengths), dtype=bool)
    heads[words.first[:-1][words.first[:-1] < words.first[1:]]] = True
    gaps = (~heads).astype(np.int64)
    ends = np.cumsum(lengths + gaps)
    keep = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(keep, words.starts - gaps, 1)
    np.add.at(keep, words.ends, -1)
    kept = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    data = words.data[kept]
    starts = ends - lengths
    data[starts[~heads] - 1] = 32
    return Words(data, starts, ends, words.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(n: int, seed: int = 1) -> np.ndarray:
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: its bytes times fixed random keys, summed and scrambled."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    for a in range(0, len(out), WORDS_PER_BLOCK):
        starts, ends = words.starts[a:a + WORDS_PER_BLOCK], words.ends[a:a + WORDS_PER_BLOCK]
        lengths = ends - starts
        heads = np.cumsum(lengths) - lengths
        place = np.arange(heads[-1] + lengths[-1]) - np.repeat(heads, lengths)
        values = words.data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
        values *= _keys(int(lengths.max()))[place]
        out[a:a + WORDS_PER_BLOCK] = mix(np.add.reduceat(values, heads))
    return out


def hash_runs(hashes: np.ndarray, n: int, seed: int = 7) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` neighbouring words, from the words' hashes (empty if there are fewer)."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i, key in enumerate(_keys(n, seed)):
        total += hashes[i:i + count] * key
    return mix(total)
