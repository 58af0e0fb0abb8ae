"""Repeated line keys: split, ratios, sequencing, flagging, merging and dropping repeats.

A line is identified by its line key ``(ticket_id, ticket_seq, ticket_sub_seq)``. Re-sent versions of a line share the
key under new landing ids; exact re-deliveries repeat a whole row under the same landing id.

Scale design. Exact copies are first collapsed into one weighted row (``copies``) by an aggregate whose partial,
map-side stage merges copies before anything is shuffled, so a batch re-delivered many times never lands in one task.
A single window over the line key then yields, for every weighted row, the size of its group, the sequence number of
its first copy and the group totals the ratios need: the whole duplicate path (stages split, ratios, sequence, flag,
merge, drop) is one shuffle on the collapsed rows instead of a fork and a union. A line key with very many different
versions is cut into ranges, which tasks share. Per-row outputs expand the weights at the end without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.version_ranges import Ranges, find_ranges, running_sums

LINE_KEY = ["ticket_id", "ticket_seq", "ticket_sub_seq"]
# Earliest-loaded version first; the landing id makes the order total.
VERSION_ORDER = ["load_seq", "land_id"]

COPIES = "copies"
GROUP_ROWS = "group_rows"
FIRST_SEQ = "first_seq"
_AMT_TOTAL = "_amount_total"
_DISC_TOTAL = "_discount_total"
# Largest number of copies one generated row stands for when weights are expanded back into rows.
_EXPAND_CHUNK = 4096


def collapse_copies(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row of ``columns`` (default all) with its number of copies in ``copies``."""
    cols = columns or lines.columns
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(weighted: DataFrame, seq_from: str | None = None) -> DataFrame:
    """Turn weighted rows back into one row per copy, dropping ``copies``.

    With ``seq_from``, the copies of a row get consecutive numbers starting at that column, replacing it as
    ``dup_seq``. Weights are expanded in bounded chunks, so no single generated array grows with a hot row.
    """
    chunk = F.lit(_EXPAND_CHUNK).cast("long")
    c = F.col(COPIES).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / chunk).cast("long"))
    out = weighted.withColumn("_chunk", F.explode(starts)).withColumn(
        "_copy",
        F.explode(
            F.sequence(
                F.col("_chunk") * chunk,
                F.least(F.col("_chunk") * chunk + chunk, c) - 1,
            )
        ),
    )
    if seq_from is not None:
        out = out.withColumn("dup_seq", (F.col(seq_from) + F.col("_copy")).cast("int"))
        if seq_from != "dup_seq":
            out = out.drop(seq_from)
    return out.drop("_chunk", "_copy", COPIES)


def annotate_duplicates(
    weighted: DataFrame,
    key: list[str] = LINE_KEY,
    order: list[str] = VERSION_ORDER,
    tie_break: list[str] | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Add group statistics over the line key to weighted rows.

    ``group_rows``: rows (copies included) sharing the key. ``first_seq``: the sequence number, in ``order``, of the
    row's first copy, so the surviving version is the row with ``first_seq == 1``. Two private totals feed
    :func:`with_ratios`. ``ranges``, found for the same key and order, spreads crowded keys over tasks.
    """
    c = F.col(COPIES)
    totals = {GROUP_ROWS: c}
    present = set(weighted.columns)
    if "orig_sales_amt" in present:
        totals[_AMT_TOTAL] = F.col("orig_sales_amt") * c
    if "disc_amt" in present:
        totals[_DISC_TOTAL] = F.col("disc_amt") * c
    if ranges is not None:
        summed = running_sums(weighted, ranges, totals, {FIRST_SEQ: c}, tie_break)
        return summed.withColumn(FIRST_SEQ, (F.col(FIRST_SEQ) + 1).cast("int"))
    w = Window.partitionBy(*key)
    ordered = w.orderBy(*[F.col(c).asc_nulls_last() for c in order + (tie_break or [])])
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return weighted.withColumns({
        **{name: F.sum(value).over(w) for name, value in totals.items()},
        FIRST_SEQ: (F.coalesce(F.sum(c).over(before), F.lit(0)) + 1).cast("int"),
    })


def _share(part: Column, total: Column) -> Column:
    t = total.cast("double")
    return F.when(part.isNotNull() & (t != 0), part.cast("double") / t)


def with_ratios(annotated: DataFrame) -> DataFrame:
    """Each row's share of its group's sales amount and discount, NULL when the numerator or the group sum is NULL
    or 0; the shares of a group with a non-zero sum add up to 1."""
    return annotated.withColumns({
        "ratio_amount": _share(F.col("orig_sales_amt"), F.col(_AMT_TOTAL)),
        "ratio_discount": _share(F.col("disc_amt"), F.col(_DISC_TOTAL)),
    })


def finish_branches(annotated: DataFrame) -> DataFrame:
    """Merged view of both branches on weighted rows.

    Duplicate-side rows carry ``is_duplicate`` true, their ratios and their sequence; unique-side rows carry
    ``is_duplicate`` false, ``first_seq`` 1 and NULL ratios. Working totals are dropped.
    """
    dup = F.col(GROUP_ROWS) > 1
    return annotated.withColumns({
        "is_duplicate": dup,
        "ratio_amount": F.when(dup, _share(F.col("orig_sales_amt"), F.col(_AMT_TOTAL))),
        "ratio_discount": F.when(dup, _share(F.col("disc_amt"), F.col(_DISC_TOTAL))),
    }).drop(_AMT_TOTAL, _DISC_TOTAL)


def weighted_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse copies of the given columns and annotate the line-key groups."""
    return annotate_duplicates(collapse_copies(lines.select(*columns)), ranges=find_ranges(lines, LINE_KEY, VERSION_ORDER))


_KEY_COLS = ["land_id", *LINE_KEY]


def split_duplicates(lines: DataFrame) -> DataFrame:
    """One row per input row with ``side`` ('unique' or 'duplicate') and ``group_rows``.

    Every row of a key held by two or more rows, exact re-deliveries included, is on the duplicate side; the two sides
    add up to the input.
    """
    ann = weighted_lines(lines, _KEY_COLS + VERSION_ORDER[:1])
    out = ann.withColumn("side", F.when(F.col(GROUP_ROWS) > 1, "duplicate").otherwise("unique"))
    return expand_copies(out.select(*_KEY_COLS, "side", GROUP_ROWS, COPIES))


def duplicate_ratios(lines: DataFrame) -> DataFrame:
    """Duplicate-side rows with their share of the group's sales amount and discount."""
    ann = with_ratios(weighted_lines(lines, _KEY_COLS + ["load_seq", "orig_sales_amt", "disc_amt"]))
    out = ann.where(F.col(GROUP_ROWS) > 1).select(*_KEY_COLS, "ratio_amount", "ratio_discount", COPIES)
    return expand_copies(out)


def sequence_duplicates(lines: DataFrame) -> DataFrame:
    """Duplicate-side rows numbered 1, 2, ... per line key, earliest-loaded version first, as ``dup_seq``."""
    ann = weighted_lines(lines, _KEY_COLS + ["load_seq"])
    out = ann.where(F.col(GROUP_ROWS) > 1).select(*_KEY_COLS, "load_seq", FIRST_SEQ, COPIES)
    return expand_copies(out, seq_from=FIRST_SEQ).select(*_KEY_COLS, "load_seq", "dup_seq")


def flag_duplicate_branch(lines: DataFrame) -> DataFrame:
    """Finished duplicate branch: sequence, ratios and ``is_duplicate`` true; working columns dropped."""
    ann = finish_branches(weighted_lines(lines, _KEY_COLS + ["load_seq", "orig_sales_amt", "disc_amt"]))
    out = ann.where(F.col(GROUP_ROWS) > 1)
    out = expand_copies(out.select(*_KEY_COLS, FIRST_SEQ, "ratio_amount", "ratio_discount", "is_duplicate", COPIES),
                        seq_from=FIRST_SEQ)
    return out.select(*_KEY_COLS, "dup_seq", "ratio_amount", "ratio_discount", "is_duplicate")


def merge_branches(lines: DataFrame) -> DataFrame:
    """Both branches recombined, one row per input row; unique rows get ``dup_seq`` 1, NULL ratios and a false flag."""
    ann = finish_branches(weighted_lines(lines, _KEY_COLS + ["load_seq", "orig_sales_amt", "disc_amt"]))
    out = expand_copies(
        ann.select(*_KEY_COLS, FIRST_SEQ, "ratio_amount", "ratio_discount", "is_duplicate", COPIES), seq_from=FIRST_SEQ
    )
    return out.select(*_KEY_COLS, "dup_seq", "ratio_amount", "ratio_discount", "is_duplicate")


def surviving_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The first version of every line key (lowest ``load_seq``, then lowest ``land_id``), one row per key.

    Returns the requested columns (default all) plus ``is_duplicate``, true when the key had more than one row.
    """
    cols = columns or lines.columns
    needed = list(dict.fromkeys([*cols, *LINE_KEY, *VERSION_ORDER]))
    ann = weighted_lines(lines, needed)
    return ann.where(F.col(FIRST_SEQ) == 1).select(*cols, (F.col(GROUP_ROWS) > 1).alias("is_duplicate"))


def surviving_days(lines: DataFrame) -> DataFrame:
    """``brand`` and ``date_skey`` of the first version of every line key; one aggregate, combined before the shuffle."""
    first = F.min_by(F.struct("brand", "date_skey"), F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in VERSION_ORDER]))
    return lines.groupBy(*LINE_KEY).agg(first.alias("line")).select("line.*")


def drop_repeats(lines: DataFrame) -> DataFrame:
    """Surviving lines with their landing id, key parts, load sequence, raw quantity text and sales amount."""
    return surviving_lines(lines, ["land_id", *LINE_KEY, "load_seq", "qty", "orig_sales_amt"])
