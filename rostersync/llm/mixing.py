"""Mix sources to target weights by Pareto order sampling.

Every source gets a number of words to give.  A source that must give more than it
has gives whole copies first; the rest is a sample without replacement of fixed size.
For that, each document draws a random number u and is ranked by its random odds
u / (1 - u) divided by its inclusion odds; the first in this order are taken until the
source's words are used up.

Only narrow rows are grouped: ranks fall into ``BUCKETS`` parts of the order, whose
word counts are summed first, so that just the part where a source's words run out is
put in order row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rostersync.llm.tables import join_narrow, saved

BUCKETS = 1024


def count_matches(text: Column, pattern: str) -> Column:
    """How often a pattern occurs; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return count_matches(text, r"[^\x20\x09-\x0D]+")


def source_targets(
    sizes: DataFrame, weights: list[int], total_percent: int, max_copies: int
) -> DataFrame:
    """(source, source_size, target) from rows (source, source_size), one per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_percent`` % of all words.  No target exceeds ``max_copies`` times its
    source's words; what is above goes to the others by weight.  Since a source is full
    once the common share per weight passes its words per weight, one running sum in
    that order finds where the full ones end.  The table has one row for each source.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    weight = F.element_at(F.lit(weights), (F.row_number().over(
        W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("double")
    full = (max_copies * F.col("source_size")).cast("double")
    before = W.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        W.unboundedPreceding, -1)
    goal = F.least(F.sum("source_size").over(everything) * (total_percent / 100), F.sum("full").over(everything))
    share = (F.col("goal") - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sizes.withColumn("weight", weight).withColumn("full", full).withColumn("goal", goal)
        .withColumn("share", share)
        .withColumn("share", F.max(F.when(
            F.col("share") * F.col("weight") <= F.col("full"), F.col("share"))).over(everything))
        .select("source", "source_size",
                F.least("full", F.coalesce(F.col("share") * F.col("weight"), F.col("full"))).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: list[int], total_percent: int = 150, max_copies: int = 2,
    text: str = "text", source: str = "source", key: str = "doc_id",
    favour: Column | None = None, seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often to take each.

    ``favour`` (over ``size``) multiplies a document's odds of being in the sampled part.
    The same rows and seed always give the same mix.  Null and empty texts have size 0 and
    are never taken beyond their source's whole copies; a null source is a source; repeated
    rows are ranked alike and counted each; an empty table gives an empty mix.
    """
    favour = F.lit(1.0) if favour is None else favour
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    sized = docs.drop("source_size", "target", "copies", "order").withColumn("size", count_words(F.col(text)))
    ranked = sized.withColumn("order", u / (1 - u) / favour)
    part = F.floor(F.col("order") / (1 + F.col("order")) * BUCKETS).cast("int")
    narrow = ranked.select(F.col(source).alias("source"), "size", "order", part.alias("part"))
    narrow = saved(narrow)

    parts = narrow.groupBy("source", "part").agg(F.sum("size").alias("words"))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_percent, max_copies)
    whole = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    targets = targets.withColumn("whole", whole.cast("int")).withColumn(
        "left", F.col("target") - F.col("whole") * F.col("source_size"))

    by_part = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    reached = (
        parts.withColumn("before", F.coalesce(F.sum("words").over(by_part), F.lit(0)))
        .withColumnRenamed("source", "of")
        .join(targets, same("of", "source"))
        .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
        .select("of", F.col("part").alias("last"), "before", "left")
    )
    in_order = W.partitionBy("of").orderBy("order", "size").rowsBetween(W.unboundedPreceding, 0)
    # The document that passes the goal is taken if that ends nearer to it.
    cut = (
        join_narrow(narrow, reached, same("source", "of") & (F.col("part") == F.col("last")))
        .withColumn("through", F.col("before") + F.sum("size").over(in_order))
        .where(2 * (F.col("through") - F.col("left")) <= F.col("size"))
        .groupBy("of").agg(F.max("order").alias("through_order"))
    )
    plan = (
        targets.join(reached.select(F.col("of").alias("r_of"), "last"), same("source", "r_of"), "left")
        .join(cut, same("source", "of"), "left")
        .select(F.col("source").alias("__source"), "source_size", "target", "whole", "last", "through_order")
    )
    sampled = F.coalesce((part < F.col("last")) | (F.col("order") <= F.col("through_order")), F.lit(False))
    return (
        join_narrow(ranked, plan, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("copies", F.col("whole") + sampled.cast("int"))
        .drop("__source", "whole", "last", "through_order", "order")
    )
