"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import stored


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Join neighbours to their node's smallest neighbour: the larger ones, or (one way) the smaller ones."""
    sides = edges.union(edges.select("b", "a")) if both_ways else edges
    lowest = sides.groupBy("a").agg(F.min("b").alias("m"))
    lowest = lowest.select("a", F.least("a", "m").alias("m"))
    joined = sides.join(lowest, "a")
    if both_ways:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", "m")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list (two columns, numbers or texts) with the smallest node it reaches.

    Returns ``node`` and ``component`` for each node with an edge to another one.
    Each round links nodes to ever smaller neighbours until all point at their
    component's smallest, which takes a number of rounds that grows with the
    logarithm of the longest path. Only pairs are kept, never a node's
    neighbours together, so one node may have any number of them.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    now, before = stored(now, "components"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = mark
        now = stored(_to_smallest(_to_smallest(now, True), False), "components")
