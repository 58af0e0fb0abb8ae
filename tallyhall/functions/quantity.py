"""Parsing of the till's quantity text.

A quantity is well formed when, after removing outer white space, it is a signed decimal number: an optional sign,
digits, and an optional fraction of digits. Everything else (``x``, ``N/A``, ``1,0``, ``1 pc``, CJK digits, the empty
string) is malformed. All checks are JVM expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal: optional sign, ASCII digits, optional fraction of ASCII digits.
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Outer white space as the till pads it, full-width spaces included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trimmed(qty: Column) -> Column:
    return F.regexp_replace(qty, _OUTER_SPACE, "")


def is_well_formed(qty: Column) -> Column:
    """True for a signed decimal after trimming; NULL for a NULL quantity."""
    return trimmed(qty).rlike(SIGNED_DECIMAL)


def is_bad_qty(qty: Column) -> Column:
    """True when the quantity text is present but malformed; never NULL."""
    return F.coalesce(qty.isNotNull() & ~is_well_formed(qty), F.lit(False))


def qty_value(qty: Column) -> Column:
    """The quantity as a double: NULL when NULL or malformed, never an error."""
    t = trimmed(qty)
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast("double"))


def exact_sum(value: Column) -> Column:
    """The sum of doubles, the same in whatever order and parts they are added; NULL when all are NULL.

    Whole numbers are added as such and others as the decimals they are written as; the total becomes a double at the end. Only
    what is not finite, or needs more than 8 digits before a fraction or 18 in it, is added as it is.
    """
    whole = F.coalesce((value == F.rint(value)) & (F.abs(value) < 1e15), F.lit(False))
    decimal = F.when(~whole, value.try_cast("decimal(26,18)"))
    fits = F.coalesce(decimal.cast("double") == value, F.lit(False))
    wholes, fractions = F.sum(F.when(whole, value.cast("long"))).cast("decimal(36,18)"), F.sum(F.when(fits, decimal))
    exact = F.coalesce(wholes + fractions, wholes, fractions).cast("double")
    rest = F.sum(F.when(~whole & ~fits, value))
    return F.coalesce(exact + rest, exact, rest)
