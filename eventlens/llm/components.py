"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every node of the edges ``a``, ``b``.

    Each step hangs a node's neighbours on the smallest of them, first the larger
    neighbours and then the smaller ones.  Only minima per node are gathered, so a node may
    have any number of edges.  Steps are written out, which keeps the plan short and lets
    a lost executor restart from the last one.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        stars = materialize(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node either hangs on one other node or has others hang on it."""
    roles = edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("hangs")))
    nodes = roles.groupBy("id").agg(F.sum("hangs").alias("on"), F.min("hangs").alias("only"))
    return nodes.where("on > 1 or on = 1 and only = 0").count() == 0
