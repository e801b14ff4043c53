"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.session import settled


def _least_neighbour(both_ways: DataFrame) -> DataFrame:
    """(a, b, least): each edge with the least of a and all its neighbours."""
    least = both_ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both_ways.join(least, F.col("a") == F.col("node")).select("a", "b", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)``; root is the least node of its component.

    Alternates between two steps until nothing changes. First all larger neighbours of a node are tied to
    its least neighbour, then all smaller ones and the node itself. Every component ends as a star around its
    least node, after about as many steps as its diameter has binary digits. A node with very many edges is
    joined against one row, so that its edges can be split over tasks.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = settled(edges), None
    while True:
        now = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38)))")).first()
        if now == before:
            break
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        small = _least_neighbour(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = settled(small.where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select("b", F.col("b").alias("root")).distinct())
