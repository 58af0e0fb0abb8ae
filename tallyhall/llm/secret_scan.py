"""Finding credentials in texts, and telling real ones from examples by who holds them.

Patterns alone cannot tell a live key from one that a manual prints and everyone copies. So each candidate's value is
hashed, and over the whole corpus the repositories and owners that hold it are counted: a value of few owners looks live,
one of many is an example. That evidence also allows a broad pattern, any random-looking word, which would raise too many
false alarms by itself: such words are reported only if few owners hold them. Values leave a task only as hashes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tallyhall.session import materialize

#: A name that announces a credential, and its value; keys of a cloud provider; hexadecimal numbers.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
SHORTEST_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
#: Words that may be credentials without a name before them.
OPAQUE_WORD = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Bits a character that such a word must carry, beside having capitals, small letters and digits.
LEAST_ENTROPY = 3.5

#: Kinds of finds, in the order in which finds with the same start are listed. All but the last stand by pattern alone.
KINDS = ["assign", "access", "hex", "opaque"]
#: A value held by more owners than this counts as an example.
OWNERS_OF_LIVE_VALUE = 2

_FOUND = pa.list_(pa.struct(
    [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))


def looks_random(word: str) -> bool:
    """Whether a word has capitals, small letters and digits, and as varied characters as random ones."""
    if not (re.search("[A-Z]", word) and re.search("[a-z]", word) and re.search("[0-9]", word)):
        return False
    return -sum(n / len(word) * log2(n / len(word)) for n in Counter(word).values()) >= LEAST_ENTROPY


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind (place in ``KINDS``), end and value of every candidate, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    found += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, ACCESS_KEY), (2, HEXADECIMAL)) for m in p.finditer(text)]
    found.sort()
    named, last, opaque = iter(found), (0, 0, 0, ""), []
    reach = 0  # where the finds that start before a word end
    for m in OPAQUE_WORD.finditer(text):
        while last is not None and last[0] < m.end():
            reach, last = max(reach, last[2]), next(named, None)
        if reach <= m.start() and looks_random(m[0]):
            opaque.append((m.start(), 3, m.end(), m[0]))
    return sorted(found + opaque)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's texts replaced by their candidates."""
    for batch in batches:
        found = [[(start, kind, end, blake2b(value.encode(), digest_size=16).digest())
                  for start, kind, end, value in candidates(text.as_py() or "")] for text in batch.columns[-1]]
        names = ["start", "kind", "end", "value"]
        found = pa.array([[dict(zip(names, one)) for one in each] for each in found], _FOUND)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "found"])


def holders(found: DataFrame) -> DataFrame:
    """For every candidate value, the number of different repositories and owners that hold it.

    Repeated holdings are combined before each shuffle, so a value that a third of all texts print is spread by its
    repositories and arrives as a few counts.
    """
    held = found.select(F.explode("found.value").alias("value"), "repository", "owner").distinct()
    return held.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "repository",
                 owner: str = "owner", owners_of_live_value: int = OWNERS_OF_LIVE_VALUE) -> DataFrame:
    """The credentials in every text, each with the number of repositories and owners that hold its value.

    Returns for every row its ``key`` and ``spans``, an array of ``kind``, ``start``, ``end`` (code points, end exclusive),
    ``repositories``, ``owners`` and ``live`` (few owners) in order of start. Finds of the kinds ``assign``, ``access`` and
    ``hex`` are always listed, ``opaque`` ones only if live. A null text counts as empty; a text without a repository is
    one of its own, and a repository without an owner its own owner. Repeated rows each get their spans. Other columns are not
    looked at; an empty table gives no rows.
    """
    row = F.monotonically_increasing_id()
    inputs = docs.select(
        F.col(key).alias("key"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([*inputs.schema.fields[:-1], T.StructField("found", from_arrow_type(_FOUND))])
    found = inputs.mapInArrow(_scan, schema).withColumn("row", row)
    alone = F.concat(F.lit("\0"), F.col("row").cast("string"))
    found = found.withColumn("repository", F.coalesce("repository", alone))
    found = materialize(found.withColumn("owner", F.coalesce("owner", F.concat(F.lit("\0"), "repository"))), "secret-finds")
    known = materialize(holders(found), "secret-holders")
    live = F.col("owners") <= owners_of_live_value
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("one.kind") + 1)
    spans = found.select("row", "key", F.explode("found").alias("one")).join(known, F.col("one.value") == known["value"])
    listed = F.when(live | (F.col("one.kind") < 3), F.struct(
        "one.start", F.col("one.kind").alias("order"), "one.end", kind.alias("kind"), "repositories", "owners", live.alias("live")))
    grouped = spans.groupBy("row").agg(F.first("key").alias("key"), F.sort_array(F.collect_list(listed)).alias("spans"))
    none = found.where(F.size("found") == 0).select("key", F.expr("array()").cast(grouped.schema["spans"].dataType).alias("spans"))
    return grouped.select("key", "spans").union(none).select(F.col("key").alias(key), F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["repositories"].alias("repositories"),
        s["owners"].alias("owners"), s["live"].alias("live"))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
