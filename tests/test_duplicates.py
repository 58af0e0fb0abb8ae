"""The duplicate path on small made-up lines, including a landing row delivered many times."""

from __future__ import annotations

import math

from tallyhall.operators import duplicates as dup

SCHEMA = ("land_id long, ticket_id long, ticket_seq int, ticket_sub_seq int, load_seq int, "
          "orig_sales_amt decimal(18,2), disc_amt decimal(18,2), qty string")


def sample(spark, copies=3):
    rows = [
        (1, 10, 1, 0, 0, 10.0, 0.0, "1"),      # unique line
        (2, 11, 1, 0, 0, 4.0, 1.0, "1"),       # first version of a re-sent line
        (3, 11, 1, 0, 1, 6.0, 1.0, "2"),       # re-sent version
        (4, 12, 1, 0, 0, 5.0, 0.0, "1"),       # a line re-delivered several times
    ]
    rows += [rows[-1]] * (copies - 1)
    from decimal import Decimal
    data = [(a, b, c, d, e, Decimal(str(f)), Decimal(str(g)), h) for a, b, c, d, e, f, g, h in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_split_adds_up(spark):
    lines = sample(spark)
    out = dup.split_duplicates(lines).collect()
    assert len(out) == lines.count()
    sides = {}
    for r in out:
        sides.setdefault(r.side, 0)
        sides[r.side] += 1
    assert sides == {"unique": 1, "duplicate": 5}


def test_sequence_is_total_and_earliest_first(spark):
    out = dup.sequence_duplicates(sample(spark, copies=5)).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.ticket_id, []).append((r.dup_seq, r.load_seq, r.land_id))
    assert sorted(by_key[11]) == [(1, 0, 2), (2, 1, 3)]
    assert sorted(s for s, _, _ in by_key[12]) == [1, 2, 3, 4, 5]


def test_ratios_sum_to_one_and_zero_discount_is_null(spark):
    out = dup.duplicate_ratios(sample(spark)).collect()
    g11 = [r for r in out if r.ticket_id == 11]
    assert math.isclose(sum(r.ratio_amount for r in g11), 1.0)
    g12 = [r for r in out if r.ticket_id == 12]
    assert all(r.ratio_discount is None for r in g12)


def test_merge_restores_rows_and_drop_keeps_first(spark):
    lines = sample(spark)
    merged = dup.merge_branches(lines)
    assert merged.count() == lines.count()
    unique = [r for r in merged.collect() if r.ticket_id == 10][0]
    assert (unique.dup_seq, unique.is_duplicate, unique.ratio_amount) == (1, False, None)
    kept = {r.ticket_id: r for r in dup.drop_repeats(lines).collect()}
    assert kept[11].land_id == 2 and kept[11].is_duplicate
    assert not kept[10].is_duplicate and kept[12].is_duplicate


def test_large_copy_group_expands_in_chunks(spark):
    n = 10_000
    out = dup.sequence_duplicates(sample(spark, copies=n)).where("ticket_id = 12")
    got = sorted(r.dup_seq for r in out.collect())
    assert got == list(range(1, n + 1))
