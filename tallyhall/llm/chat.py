"""Formatting conversations of typed content parts as training text.

A turn is written as ``<s>role<m>content</s>``. Its content is a list of parts: text is written out, while an image, audio
clip or document becomes a placeholder, with its reference and the number of tokens it will expand to recorded beside the
text. Where a text holds one of the template's own control strings, a backslash after its first character makes it
harmless; reading back removes it, so every text survives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.rows import batches_of, rows

OPEN, MIDDLE, CLOSE = "<s>", "<m>", "</s>"
#: What follows the first bracket in control strings of this and other common templates; none may appear unescaped inside a
#: text. None of them holds an opening bracket, so escaping one never hides another.
_CONTROL = r"/?s>|m>|/?INST\]|/?SYS>>|\|[a-z_]+\|>|(?:image|audio|document)>"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")

PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
ATTACHMENT = "struct<kind:string,ref:string,at:int,tokens:int>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class Flattener:
    """Visits the parts of one turn in order, building its text and the list of its attachments.

    Text parts that follow one another are escaped as one text, as a control string may begin in one and end in the next.
    """

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.texts: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        """One token for each tile of 28 by 28 pixels, at least one."""
        self._attach(part, ceil((part["width"] or 1) / 28) * ceil((part["height"] or 1) / 28))

    def visit_audio(self, part: dict) -> None:
        """Twenty-five tokens a second."""
        self._attach(part, ceil((part["seconds"] or 0) * 25))

    def visit_document(self, part: dict) -> None:
        """A page counts as 1024 tokens."""
        self._attach(part, (part["pages"] or 1) * 1024)

    def _attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"kind": part["type"], "ref": part["ref"], "at": self.length, "tokens": max(1, tokens)})
        self._write(f"<{part['type']}>")

    def end_text(self) -> None:
        self._write(escape("".join(self.texts)))
        self.texts.clear()

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"),
                            *(F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"),
                              ("height", "int"), ("seconds", "double"), ("pages", "int")))))


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()),
    ("loss_length", pa.int64()),
    ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()),
                                        ("tokens", pa.int32())])))])


def _format(batches: Iterable[pa.RecordBatch], learned: str) -> Iterator[tuple]:
    for conv_id, turn, role, content in rows(batches):
        flat = Flattener()
        for part in content or []:
            if part is not None:
                flat.visit(part)
        flat.end_text()
        head = f"{OPEN}{escape(role or '')}{MIDDLE}"
        for attachment in flat.attachments:
            attachment["at"] += len(head)
        yield (conv_id, turn, f"{head}{''.join(flat.pieces)}{CLOSE}", len(head),
               flat.length if role == learned else 0, flat.attachments)


def format_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Write every turn (``conv_id``, ``turn``, ``role``, ``content``) in the template.

    A conversation's text is its turns' ``formatted`` texts in order. ``loss_start`` and ``loss_length`` mark the
    characters to learn from, which are the contents of the ``learned`` role. ``attachments`` lists kind, reference,
    position and expanded tokens of each placeholder. Null roles, contents, parts and texts count as empty, an unknown
    type of part as text; repeated rows are repeated turns. Other columns are not looked at; an empty table gives no rows.
    """
    inputs = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                          F.col("content").cast(f"array<{PART}>"))
    return inputs.mapInArrow(
        lambda batches: batches_of(_format(batches, learned), _FORMATTED),
        "conv_id long, turn long, formatted string, loss_start long, loss_length long, "
        f"attachments array<{ATTACHMENT}>")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows(batches), key=itemgetter(0)):
        everything, learned = sha256(), sha256()
        n = learned_chars = formatted_chars = 0
        for _, formatted, start, length in turns:
            role, content = formatted[len(OPEN):-len(CLOSE)].split(MIDDLE, 1)
            everything.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            masked = unescape(formatted[start:start + length])
            learned.update(masked.encode())
            n, learned_chars = n + 1, learned_chars + len(masked)
            formatted_chars += len(formatted)
        yield conv_id, n, everything.hexdigest(), learned_chars, learned.hexdigest(), formatted_chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read from its formatted turns, to prove that nothing was lost or mixed up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (all unescaped text under the loss mask) and ``formatted_chars``. Turns with the
    same number are taken in the order of their texts. A task reads turns one after another and holds no conversation
    whole.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(
        lambda batches: batches_of(_read_back(batches), _DIGESTS),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
