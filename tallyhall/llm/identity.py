"""Telling rows apart whose keys may repeat, in the order of their keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_BYTES = 9


def row_identity(key: Column, kind: T.DataType, text: Column) -> Column:
    """Bytes that identify a row by its key and its text; null if the key is.

    They sort as whole numbers do, or as texts for keys of other types. The last ``TEXT_BYTES`` stand for the text, so rows with
    one key differ in those alone, and rows equal in both have one identity.
    """
    if isinstance(kind, T.IntegralType):
        ordered = F.unhex(F.lpad(F.hex(key.cast("long").bitwiseXOR(F.lit(-1 << 63))), 16, "0"))
    else:
        ordered = key.cast("string").cast("binary")
    return F.concat(ordered, F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), 16, "0"))))


def key_part(identity: Column) -> Column:
    """The part of an identity that stands for the key."""
    return F.substring(identity, F.lit(1), F.length(identity) - TEXT_BYTES)


def key_of(identity: Column, kind: T.DataType) -> Column:
    """The key of an identity."""
    if isinstance(kind, T.IntegralType):
        digits = F.conv(F.hex(key_part(identity)), 16, 10).cast("decimal(20,0)")
        return (digits - F.lit(Decimal(1 << 63))).cast(kind)
    return key_part(identity).cast("string").cast(kind)
