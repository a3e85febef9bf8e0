"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.tables import saved


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is its component's smallest node.

    Alternates two steps that hang neighbours onto the smallest node around, until every
    component is a star.  Each step is one aggregation and one join, and its result is
    saved, so neither the plan nor a task grows with the number of rounds or with a hub.
    """
    now = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())) != before:
        before = state
        both = now.union(now.select("b", "a"))
        # Larger neighbours move to the smallest node around.
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours and the node itself move to the smallest of them.
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u")).where("b <> m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(small.union(least.select("u", "m")).where("a <> b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
