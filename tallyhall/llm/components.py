"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Each round links every node's neighbours to the smallest of them, first the larger and then the smaller ones, until
    each component is a star around its smallest node. The number of rounds grows with the logarithm of a component's
    size. Edges stay distributed; only a count and a checksum come to the driver. Nulls and self-loops are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b and a is not null and b is not null").distinct()
    links, before = materialize(links, "component-links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        # Written before it is joined, so that Spark can split the links of a node that very many others are linked to.
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "component-least")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = materialize(larger, "component-larger")
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("least")), "component-least")
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.union(least).distinct(), "component-links")
