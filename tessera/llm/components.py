"""Connected components of an edge table, computed with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v); root is the smallest node reachable.

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest
    neighbour. The number of edges never grows, and about log(nodes) passes leave one star per
    component. Passes are cut by reliable checkpoints, so a lost executor repeats one pass at most.
    Loops and repeated edges are allowed; an empty table gives an empty result.
    """
    edges = edges.where("u != v").distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        pairs = _both_ways(edges)
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("k"), F.least("u", "m").alias("m"))
        large = (pairs.where("v > u").join(least, F.col("u") == F.col("k"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        # here every edge runs from a larger node to a smaller one
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least.withColumnRenamed("u", "k"), F.col("u") == F.col("k"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = small.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
