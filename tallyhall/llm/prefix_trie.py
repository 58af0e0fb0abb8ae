"""What conversations share: the trie of their openings, with counts for each node.

Conversations that begin alike can share the work on what they have in common. Each conversation becomes a path of turns,
and the sorted paths are dealt to shards, so that all conversations with a common opening lie side by side. A shard packs
its part of the trie into a double array and counts below every node. Only the nodes on a shard's first and last path may
go on in another shard; their counts are sums, which one small aggregate adds up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhall.llm.rows import batches_of, rows
from tallyhall.session import materialize

#: A turn in a path: 16 bytes that identify its role and text, and 4 with its number of words. As all turns take the same
#: space, sorting paths as bytes puts each opening directly before its continuations.
TURN_BYTES = 20
#: A shard ends with the path that fills it.
TURNS_PER_SHARD = 1 << 18
#: Places tried for a node's children before they are put at the end of the array.
TRIES = 16

NO_ENDS = sha256(b"").hexdigest()


def turn_code(role: Column, text: Column) -> Column:
    """A turn's bytes in a path, as hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    identity = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(identity, 1, 32), F.lpad(F.hex(words), 8, "0"))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's turns in order as one string of bytes, ``path``."""
    steps = turns.select("conv_id", F.struct("turn", turn_code(F.col("role"), F.col("text")).alias("code")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("step")), lambda step: step["code"])
    return steps.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))


class Slots:
    """The free and taken places of a double array."""

    def __init__(self) -> None:
        self.taken = bytearray(1)
        self.taken[0] = 1  # the root
        self.low = {False: 0, True: 0}  # where to look for a single child, and for several

    def base(self, codes: list[int]) -> int:
        """Take a free place for each of a node's children (ascending codes); a child's place is the result plus its code."""
        taken, several = self.taken, len(codes) > 1
        place = self.low[several]
        for _ in range(TRIES):
            place = taken.find(0, place)
            if place < 0:
                break
            if not several or not any(taken[place - codes[0] + c] for c in codes if place - codes[0] + c < len(taken)):
                break
            place += 1
        else:
            place = -1
        place = len(taken) if place < 0 else place
        self.low[several] = place + 1
        base = place - codes[0]
        taken.extend(bytes(max(0, base + codes[-1] + 1 - len(taken))))
        for code in codes:
            taken[base + code] = 1
        return base


def double_array(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sorted sequences of dense codes, laid end to end, into a trie.

    Returns BASE and CHECK: the child of node ``s`` by code ``c`` is ``t = base[s] + c`` if ``check[t] == s``. The root is
    node 0, and unused places have a CHECK of -1. Also returns the node that each code of the sequences leads to, found by
    following the arrays.
    """
    slots, base, check = Slots(), np.zeros(1, np.int64), np.full(1, -1, np.int64)
    at, nodes = np.zeros(len(lengths), np.int64), np.empty(len(codes), np.int64)
    depth, live = 0, np.flatnonzero(lengths)
    while len(live):
        parent, code = at[live], codes[starts[live] + depth]
        new = np.ones(len(live), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (code[1:] != code[:-1])
        parents, children = parent[new], code[new]
        families = np.flatnonzero(np.diff(parents, prepend=-1))
        bases = [slots.base(sorted(family.tolist())) for family in np.split(children, families[1:])]
        grown = len(slots.taken) + len(slots.taken) // 2 if len(slots.taken) > len(base) else len(base)
        base = np.concatenate([base, np.zeros(grown - len(base), np.int64)])
        check = np.concatenate([check, np.full(grown - len(check), -1, np.int64)])
        base[parents[families]] = bases
        check[base[parents] + children] = parents
        at[live] = nodes[starts[live] + depth] = base[parent] + code
        depth += 1
        live = live[lengths[live] > depth]
    return base[:len(slots.taken)], check[:len(slots.taken)], nodes


def dense_codes(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Number the different turns from 0, those nearest the root first, so that siblings get neighbouring codes."""
    by_depth = np.argsort(depth, kind="stable")
    _, first, code = np.unique(turns[by_depth], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(turns), np.int64)
    out[by_depth] = rank[code]
    return out


def opening_keys(path: bytes) -> list[bytes]:
    """A key for every opening of a path, from the empty one to the whole path."""
    keys = [b""]
    for i in range(0, len(path), TURN_BYTES):
        keys.append(blake2b(keys[-1] + path[i:i + TURN_BYTES], digest_size=16).digest())
    return keys


def shard_nodes(runs: list[tuple[bytes, object, int, str]]) -> Iterator[tuple]:
    """The nodes of sorted different paths, each with its smallest conversation, their number, and all their ids as text."""
    all_paths, firsts, weights, ids = zip(*runs)
    lengths = np.array([len(path) // TURN_BYTES for path in all_paths])
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(runs)), lengths)
    joined = b"".join(all_paths)
    turns = np.frombuffer(joined, f"V{TURN_BYTES}")
    level = np.arange(len(turns)) - starts[row] + 1
    _, check, node = double_array(dense_codes(turns, level), starts, lengths)

    weights = np.array(weights, np.int64)
    by_id = np.array(sorted(range(len(runs)), key=firsts.__getitem__))
    rank = np.argsort(by_id)
    convs, first = np.zeros(len(check), np.int64), np.full(len(check), len(runs) - 1)
    depth, words = np.zeros(len(check), np.int64), np.zeros(len(check), np.int64)
    np.add.at(convs, node, weights[row])
    np.minimum.at(first, node, rank[row])
    convs[0], first[0] = weights.sum(), 0
    depth[node] = level
    words[node] = np.frombuffer(joined, np.dtype([("turn", "V16"), ("words", ">u4")]))["words"]

    used = np.flatnonzero(check >= 0)
    n_children = np.bincount(check[used], minlength=len(check))
    leaves, saved = (n_children == 0).astype(np.int64), (convs - 1) * words
    downwards = used[np.argsort(depth[used], kind="stable")]
    for same_depth in np.split(downwards, np.flatnonzero(np.diff(depth[downwards])) + 1)[::-1]:
        np.add.at(leaves, check[same_depth], leaves[same_depth])
        np.add.at(saved, check[same_depth], saved[same_depth])

    shared: dict[int, tuple] = {}  # nodes that other shards may have too: their own and their parent's key
    for i in (0, len(runs) - 1):
        keys = opening_keys(all_paths[i])
        shared |= zip([0, *node[starts[i]:starts[i] + lengths[i]].tolist()], zip(keys, [None, *keys]))
    ends = {int(node[starts[i] + lengths[i] - 1]) if lengths[i] else 0: i for i in range(len(runs))}
    for s in [0, *used.tolist()]:
        end, parent = ends.get(s), int(check[s])
        values = (firsts[by_id[first[s]]], int(depth[s]), int(convs[s]), int(n_children[s]), int(leaves[s]), int(saved[s]))
        if s in shared:
            edge = (all_paths[0], all_paths[-1]) if s == 0 else (None, None)
            yield *shared[s], None, *values, None, *((None, None) if end is None else (firsts[end], ids[end])), *edge
        else:
            parent_key = shared[parent][0] if parent in shared else None
            parent_id = None if parent in shared else firsts[by_id[first[parent]]]
            digest = NO_ENDS if end is None else sha256(ids[end].encode()).hexdigest()
            yield None, parent_key, parent_id, *values, digest, None, None, None, None


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The nodes of a sorted partition, a shard at a time."""
    runs, size = [], 0
    for path, members in groupby(rows(batches), key=itemgetter(0)):
        ids = [member[1] for member in members]
        runs.append((path, ids[0], len(ids), ",".join(map(str, ids))))
        size += len(path) // TURN_BYTES + 1
        if size >= TURNS_PER_SHARD:
            yield from shard_nodes(runs)
            runs, size = [], 0
    if runs:
        yield from shard_nodes(runs)


def _seams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """What two neighbouring shards count twice, from the last path of one and the first of the next.

    Both count the nodes that the paths share as children and as new turns. If the second path continues or repeats the
    first, the first shard also counts a leaf too many.
    """
    for before, after in rows(batches):
        common = 0
        while common < len(before) and before[common:common + TURN_BYTES] == after[common:common + TURN_BYTES]:
            common += TURN_BYTES
        words = [int.from_bytes(after[i - 4:i], "big") for i in range(TURN_BYTES, common + 1, TURN_BYTES)]
        below = sum(words)
        for depth, key in enumerate(opening_keys(after[:common])):
            below -= words[depth - 2] if depth > 1 else 0
            yield key, -int(depth < len(words)), -int(common == len(before)), below


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The digest of each key's texts, joined by commas, read one after another."""
    for key, texts in groupby(rows(batches, at_once=1), key=itemgetter(0)):
        digest, comma = sha256(), b""
        for _, text in texts:
            digest.update(comma + text.encode())
            comma = b","
        yield key, digest.hexdigest()


def _mapped(df: DataFrame, function, schema: T.StructType) -> DataFrame:
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: batches_of(function(batches), arrow), schema)


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening is a conversation's first ``depth`` turns, compared by role and text; the empty opening is the root. Returns
    ``conv_id`` (the smallest conversation that begins so), ``depth``, ``parent_conv_id`` (that of the opening one turn
    shorter), ``n_convs`` (conversations that begin so), ``n_children`` (openings one turn longer), ``n_leaves`` (openings
    from here on that nothing continues), ``saved_tokens`` (words that need no second reading if conversations share their
    openings from here on) and ``ends_sha256`` (digest of the ids of the conversations that end here, in order, joined by
    commas).

    A null role or text counts as empty, a null turn comes first, and turns with the same number have a fixed order.
    ``conversations`` may name conversations without a turn, which end at the root. Rows without a ``conv_id`` belong to no
    conversation. Other columns are not looked at; empty tables give no rows. A conversation's path, 20 bytes a turn, must
    fit into a task's memory. Equal conversations, however many, are spread by their ids; only their ids' digest is
    computed in one task, which reads them as prepared texts.
    """
    id_type = turns.schema["conv_id"].dataType
    counts = "n_convs long, n_children long, n_leaves long, saved_tokens long"
    columns = T.StructType.fromDDL(
        f"key binary, parent_key binary, parent_conv_id long, conv_id long, depth long, {counts}, ends_sha256 string, "
        "ends_from long, ends string, first_path binary, last_path binary")
    for name in ("parent_conv_id", "conv_id", "ends_from"):
        columns[name].dataType = id_type
    told = materialize(paths(turns, conversations).select("path", "conv_id"), "conversation-paths")
    sorted_paths = told.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialize(_mapped(sorted_paths, _nodes, columns), "trie-nodes")

    sums = ["n_children", "n_leaves", "saved_tokens"]
    neighbours = nodes.where("first_path is not null").select(
        F.lag("last_path").over(Window.orderBy("first_path", "last_path")).alias("before"), "first_path")
    seams = _mapped(neighbours.where("before is not null"), _seams,
                    T.StructType.fromDDL("key binary, n_children long, n_leaves long, saved_tokens long"))
    parts = nodes.where("key is not null")
    ends = _mapped(parts.where("ends is not null").select("key", "ends_from", "ends").repartition("key")
                   .sortWithinPartitions("key", "ends_from").select("key", "ends"),
                   _digests, T.StructType.fromDDL("key binary, ends_sha256 string"))
    upper = parts.select("key", "parent_key", "conv_id", "depth", "n_convs", *sums).unionByName(
        seams, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(name).alias(name) for name in ("n_convs", *sums)))
    upper = materialize(upper.join(ends, "key", "left").fillna(NO_ENDS, ["ends_sha256"]), "trie-upper-nodes")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", *sums, "ends_sha256"]
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").select(upper.columns).union(upper)
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent_key is null").select(result).union(below.join(parents, "parent_key", "left").select(result))
