"""The org-unit tree: transitive closure and subtree sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.columns import ancestor_paths


def _saved(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    Cached first so that writing the checkpoint reads the cache instead of
    recomputing the round; the checkpointed copy is what later rounds use.
    """
    cached = df.persist()
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def ou_tree_closure(org_units: DataFrame) -> DataFrame:
    """All ``(ancestor, descendant, depth)`` pairs found by following parent links.

    Path doubling: each round joins the pairs found so far with themselves,
    so pairs up to depth ``2^k`` are known after ``k`` rounds and every pair
    keeps its smallest depth (which also ends cycles).  The loop stops when a
    round adds no pair; each round is checkpointed to keep the plan short.
    Every unit is its own ancestor at depth 0.
    """
    units = org_units.select(
        F.col("orgUnitPath").alias("path"), F.col("parentOrgUnitPath").alias("parent")
    )
    pairs = _saved(
        units.filter(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("ancestor"), F.col("path").alias("descendant"))
        .agg(F.lit(1).alias("depth"))
    )
    known = pairs.count()
    while True:
        a, b = pairs.alias("a"), pairs.alias("b")
        longer = a.join(b, F.col("a.ancestor") == F.col("b.descendant")).select(
            F.col("b.ancestor").alias("ancestor"),
            F.col("a.descendant").alias("descendant"),
            (F.col("a.depth") + F.col("b.depth")).alias("depth"),
        )
        grown = _saved(
            pairs.unionByName(longer)
            .groupBy("ancestor", "descendant")
            .agg(F.min("depth").alias("depth"))
        )
        now = grown.count()
        pairs = grown
        if now == known:
            break
        known = now
    self_pairs = units.select(
        F.col("path").alias("ancestor"), F.col("path").alias("descendant"), F.lit(0).alias("depth")
    )
    return (
        pairs.unionByName(self_pairs)
        .groupBy("ancestor", "descendant")
        .agg(F.min("depth").cast("int").alias("depth"))
    )


def ou_subtree_account_counts(org_units: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts (total and not suspended) in each unit's subtree.

    Accounts are first counted per path, so only the distinct paths are
    expanded to the units that cover them.
    """
    per_path = accounts.groupBy("org_unit_path").agg(
        F.count("*").alias("n"),
        F.sum((~F.coalesce(F.col("is_suspended"), F.lit(False))).cast("bigint")).alias("a"),
    )
    per_unit = (
        per_path.select(F.explode(ancestor_paths("org_unit_path")).alias("__unit"), "n", "a")
        .groupBy("__unit")
        .agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    )
    units = org_units.select(F.col("orgUnitPath").alias("org_unit_path"))
    return units.join(per_unit, units["org_unit_path"] == per_unit["__unit"], "left").select(
        "org_unit_path",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("active"),
    )
