"""The trie of conversation openings against a plain count of every opening."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tallyhall.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key int, depth string"


def plain_openings(conversations: dict) -> list[tuple]:
    members, ends, leaves, saved = defaultdict(list), defaultdict(list), Counter(), Counter()
    for key, turns in conversations.items():
        ends[tuple(turns)].append(key)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(opening[:-1] for opening in members if opening)
    for opening, keys in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += opening not in children
            saved[opening[:depth]] += (len(keys) - 1) * len(opening[-1][1].split()) if opening else 0
    return sorted(((min(keys), len(o), min(members[o[:-1]]) if o else -1, len(keys), children[o], leaves[o], saved[o],
                    sha256(",".join(map(str, sorted(ends[o]))).encode()).hexdigest()) for o, keys in members.items()))


def openings(turns, conversations=None) -> list[tuple]:
    rows = prefix_trie.shared_openings(turns, conversations).collect()
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in rows)


@pytest.mark.parametrize("turns_per_shard", [1, 7, 1 << 18])
def test_openings_of_random_conversations(spark, monkeypatch, turns_per_shard):
    """Many equal conversations, common first turns, conversations that go on where others end, and some without a turn."""
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    draw = random.Random(turns_per_shard)
    told = {i: [("user", draw.choice(["hi", "hi there  you", ""])) for _ in range(draw.randrange(5))] for i in range(150)}
    told |= {i: [("user", "hi"), ("assistant", "a long\nanswer")] for i in range(150, 300)} | {300: [("user", "hi")] * 400}
    rows = [(i, n, role or None, text or None, 1, "x") for i, turns in told.items() for n, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(i, "x") for i in told], "conv_id long, text string")
    assert openings(spark.createDataFrame(rows, SCHEMA).repartition(5), everyone) == plain_openings(told)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (2, 0, "user", "b"), (None, 0, "user", "c")]
    rows = [(*row, 1, "x") for row in rows]
    found = openings(spark.createDataFrame(rows, SCHEMA))
    assert [r[:4] for r in found] in ([(1, 0, -1, 2), (1, 1, 1, 2), (1, 2, 1, 2)],
                                      [(1, 0, -1, 2), (1, 1, 1, 1), (1, 2, 1, 1), (2, 1, 1, 1), (2, 2, 2, 1)])
    assert openings(spark.createDataFrame([], SCHEMA)) == []
    named = spark.createDataFrame([("b", 0, "user", "x"), ("a", 0, "user", "x")], SCHEMA.replace("conv_id long", "conv_id string")
                                  .rsplit(", ", 2)[0])
    assert [(r.conv_id, r.n_convs) for r in prefix_trie.shared_openings(named).collect()] == [("a", 2), ("a", 2)]


def test_double_array_holds_exactly_the_sequences():
    draw = random.Random(3)
    sequences = sorted({tuple(draw.choices(range(40), k=draw.randrange(1, 6))) for _ in range(2000)})
    lengths = np.array([len(s) for s in sequences])
    base, check, _ = prefix_trie.double_array(np.array([c for s in sequences for c in s]), np.cumsum(lengths) - lengths, lengths)
    prefixes = {s[:n] for s in sequences for n in range(len(s) + 1)}
    assert (check >= 0).sum() == len(prefixes) - 1
    at = {(): 0}
    for prefix in sorted(prefixes, key=len):
        for code in range(40):
            child = base[at[prefix]] + code
            known = 0 < child < len(check) and check[child] == at[prefix]
            assert known == (prefix + (code,) in prefixes)
            at[prefix + (code,)] = child
