"""Landing ticket lines: what is kept of re-delivered lines, and how many whole lines are shuffled to find out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import quality
from tallyhall.operators.quality import ingest_ticket_lines, read_landed_lines
from tallyhall.sources.schemas import TICKET_LINES


def lines_of(rows):
    """Made-up ticket lines from a frame with some of their columns; the others are NULL."""
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in TICKET_LINES.fields])


def delivered(spark, first, last):
    return lines_of(spark.range(first, last).selectExpr(
        "id AS land_id", "if(id % 2 = 0, 'A', 'B') AS brand", "20260301 + id % 5 AS date_skey", "concat('line ', id) AS remark"))


def rows_of(df):
    return sorted(map(str, df.collect()))


def whole_lines_shuffled(df):
    """Computes ``df`` and counts the rows that its shuffles wrote with the remark, which no key has."""
    df.collect()

    def count(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(node.plan())
        children = node.children()
        own = 0
        if kind == "ShuffleExchangeExec" and "remark#" in node.output().toString():
            own = node.metrics().apply("shuffleRecordsWritten").value()
        return own + sum(count(children.apply(i)) for i in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())


def test_whole_lines_are_not_shuffled_to_find_copies(spark, tmp_dir):
    path, source = f"{tmp_dir}/landed", f"{tmp_dir}/source"
    delivered(spark, 0, 2000).unionByName(delivered(spark, 100, 110)).write.parquet(source)
    lines = spark.read.schema(TICKET_LINES).parquet(source)
    first = ingest_ticket_lines(spark, lines, path)
    assert 20 <= whole_lines_shuffled(first) < 40
    assert whole_lines_shuffled(ingest_ticket_lines(spark, lines, path)) == 0
    assert rows_of(read_landed_lines(spark, path)) == rows_of(delivered(spark, 0, 2000))


@pytest.mark.parametrize("broadcast", [True, False])
def test_only_new_lines_are_added_to_those_landed(spark, tmp_dir, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(quality, "bounded_broadcast", lambda ids: ids.hint("merge"))
    path = f"{tmp_dir}/landed"
    ingest_ticket_lines(spark, delivered(spark, 0, 300), path)
    again = delivered(spark, 200, 400).unionByName(delivered(spark, 250, 350))
    assert rows_of(ingest_ticket_lines(spark, again, path)) == rows_of(delivered(spark, 300, 400))
    assert rows_of(read_landed_lines(spark, path)) == rows_of(delivered(spark, 0, 400))


def test_lines_without_an_id_are_told_apart_by_their_values(spark, tmp_dir):
    ingest_ticket_lines(spark, delivered(spark, 0, 10), f"{tmp_dir}/landed")
    rows = [(None, "A", 20260301, "x"), (None, "A", 20260301, "x"), (None, "A", 20260301, "y"), (3, "B", 20260304, "line 3")]
    new = lines_of(spark.createDataFrame(rows, "land_id long, brand string, date_skey int, remark string"))
    assert sorted(r.remark for r in ingest_ticket_lines(spark, new, f"{tmp_dir}/landed").collect()) == ["x", "y"]
    assert read_landed_lines(spark, f"{tmp_dir}/landed").count() == 12
