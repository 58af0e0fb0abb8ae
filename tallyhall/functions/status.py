"""Verdict columns shared by the reconciliation outputs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_mismatch(diff: Column, tolerance: float = 0.0) -> Column:
    """A difference is a mismatch when it is NaN or its absolute value exceeds the tolerance (default exact)."""
    return F.isnan(diff) | (F.abs(diff) > F.lit(float(tolerance)))


def match_status(mismatch: Column) -> Column:
    """'match' when false, 'mismatch' when true."""
    return F.when(mismatch, F.lit("mismatch")).otherwise(F.lit("match"))


def diff_percent(mismatched: Column, legacy_items: Column) -> Column:
    """Mismatched items per hundred legacy items, 0.0 on a day without legacy items; it may exceed 100."""
    return F.when(legacy_items > 0, mismatched.cast("double") / legacy_items.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def joined_key_text(*parts: Column, sep: str = "|") -> Column:
    """Parts joined with a separator, a NULL part written as empty text so no separator is skipped."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
