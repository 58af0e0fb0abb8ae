"""One line key with many versions: cutting it into ranges changes where the sums are made, not the sums."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhall import jobs
from tallyhall.operators import duplicates as dup
from tallyhall.operators.version_ranges import find_ranges
from tallyhall.plans import daily


@pytest.fixture(scope="module")
def weighted(spark):
    """Made-up versions: a third share one key, another third share a key that is partly NULL, the rest are alone.
    Load sequences tie and are sometimes missing."""
    n = F.col("id")
    third = F.when(n % 3 == 0, 7).when(n % 3 == 1, 8).otherwise(n + 100)
    return spark.range(9000).select(
        n.alias("land_id"),
        third.cast("long").alias("ticket_id"),
        F.when(n % 3 != 1, 1).alias("ticket_seq"),
        F.lit(0).alias("ticket_sub_seq"),
        F.when(n % 11 != 0, F.pmod(F.hash(n), F.lit(50))).alias("load_seq"),
        F.when(n % 5 != 0, n / 7).cast("decimal(18,2)").alias("orig_sales_amt"),
        F.lit(None).cast("decimal(18,2)").alias("disc_amt"),
        (n % 4 + 1).alias("copies"),
    )


def test_crowded_keys_are_cut_and_others_left(weighted):
    found = find_ranges(weighted, dup.LINE_KEY, dup.VERSION_ORDER, range_rows=100)
    keys = {r.ticket_id: len(r._cuts) for r in found.cuts.collect()}
    assert set(keys) == {7, 8} and min(keys.values()) > 10
    assert found.n_cuts == sum(keys.values())
    assert find_ranges(weighted.where("ticket_id > 8"), dup.LINE_KEY, dup.VERSION_ORDER, range_rows=100) is None
    assert find_ranges(weighted.limit(0), dup.LINE_KEY, dup.VERSION_ORDER, range_rows=100) is None


@pytest.mark.parametrize("range_rows", [20, 100, 1000])
def test_sums_equal_one_window_per_key(weighted, range_rows):
    ranges = find_ranges(weighted, dup.LINE_KEY, dup.VERSION_ORDER, range_rows=range_rows)
    assert ranges is not None
    plain = dup.annotate_duplicates(weighted)
    cut = dup.annotate_duplicates(weighted, ranges=ranges)
    assert cut.dtypes == plain.select(*cut.columns).dtypes
    assert sorted(cut.columns) == sorted(plain.columns)
    order = sorted(cut.columns)
    assert sorted(map(str, cut.select(order).collect())) == sorted(map(str, plain.select(order).collect()))


def test_ranges_are_far_smaller_than_the_key(weighted):
    """Every range is a window of its own."""
    cuts = find_ranges(weighted, dup.LINE_KEY, dup.VERSION_ORDER, range_rows=100).cuts.where("ticket_id = 7").first()._cuts
    ends = [tuple((missing, value or 0) for missing, value in cut) for cut in cuts]
    rows = weighted.where("ticket_id = 7").select("load_seq", "land_id").collect()
    places = [tuple((v is None, v or 0) for v in row) for row in rows]
    sizes = Counter(sum(end <= place for end in ends) for place in places)
    assert len(rows) == 3000 and max(sizes.values()) < 1000


def test_ties_after_the_order_are_numbered_by_tie_break(spark):
    rows = spark.range(4000).selectExpr(
        "id div 2 AS land_id", "1L AS ticket_id", "1 AS ticket_seq", "0 AS ticket_sub_seq", "0 AS load_seq",
        "int(id % 2) AS match", "1L AS copies",
    )
    ranges = find_ranges(rows, dup.LINE_KEY, dup.VERSION_ORDER, range_rows=100)
    got = dup.annotate_duplicates(rows, tie_break=["match"], ranges=ranges).select("first_seq", "land_id", "match")
    assert all(seq == 2 * land + match + 1 for seq, land, match in got.collect())


@pytest.mark.parametrize("job", ["stage_row_counts", "duplicate_ratios", "drop_repeats"])
def test_jobs_give_the_same_with_every_repeated_key_cut(spark, data_root, monkeypatch, job):
    def rows():
        return sorted(map(str, getattr(jobs, job)(spark, f"{data_root}/sf0.001").collect()))

    plain = rows()
    for module in (daily, dup):
        monkeypatch.setattr(module, "find_ranges", partial(find_ranges, range_rows=1))
    assert rows() == plain
