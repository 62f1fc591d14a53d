"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfold.sources.snapshots import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); a component is named by its smallest node.

    Alternates two steps until the edges stop changing: every node passes its
    larger neighbours to its smallest one, then every node joins its smaller
    neighbours to the smallest. Edges never multiply, and the number of rounds
    grows with the logarithm of the longest path. Each round is written to the
    shared checkpoint folder, so lost executors cost at most one round.
    """
    edges = _tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = None
    while True:
        edges = materialize(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _towards_smallest(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _towards_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = _tidy(large)
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(small.union(least.select("a", "m")))
