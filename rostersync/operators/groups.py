"""Region group sync: each target group mirrors the active accounts of an OU subtree.

The roster names which groups to sync and for which region; membership comes
from the account snapshot.  Only plain members are managed: owners and
managers are never removed, and a pair already present in any role is not
added again.  Groups that are not targets are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.columns import ancestor_paths


def group_sync_targets(groups: DataFrame, ou_prefix: str = "/Students") -> DataFrame:
    """Groups with both email and region, and the OU root each one mirrors.

    ``ou_root`` is the prefix, ``/`` and the region in its original case.
    The input is the (already distinct) group change set.
    """
    return groups.filter(
        F.col("group_email").isNotNull() & F.col("region").isNotNull()
    ).select(
        "group_email",
        "region",
        F.concat(F.lit(ou_prefix.rstrip("/") + "/"), F.col("region")).alias("ou_root"),
    )


def ou_subtree_members(accounts: DataFrame, targets: DataFrame) -> DataFrame:
    """Desired ``(group_email, member_email)``: active accounts in the group's subtree.

    Each active account is expanded to the OUs that cover its path and joined
    on equality with the target table.  A group listed under several regions gets the union.
    """
    candidates = accounts.filter(~F.coalesce(F.col("is_suspended"), F.lit(False))).select(
        F.col("primary_email").alias("member_email"),
        F.explode(ancestor_paths("org_unit_path", root_covers_all=False)).alias("ou_root"),
    )
    roots = targets.select("ou_root", "group_email")
    return candidates.join(roots, "ou_root").select("group_email", "member_email").distinct()


def membership_sync(desired: DataFrame, current: DataFrame, targets: DataFrame) -> DataFrame:
    """Full outer join of desired and current memberships with a ``change`` column.

    ``change`` is ``add`` for a desired pair with no current row, ``remove``
    for a plain member of a target group that is not desired, and null
    otherwise.  Both the delta and the next membership table are filters of
    this one join.
    """
    target_groups = targets.select("group_email").distinct().withColumn("__target", F.lit(True))
    cur = current.join(target_groups, "group_email", "left")
    want = desired.select("group_email", "member_email").withColumn("__desired", F.lit(True))
    joined = want.join(cur, ["group_email", "member_email"], "full")
    change = F.when(F.col("__desired") & F.col("member_role").isNull(), F.lit("add")).when(
        F.col("__desired").isNull()
        & F.coalesce(F.col("__target"), F.lit(False))
        & (F.col("member_role") == "member"),
        F.lit("remove"),
    )
    return joined.withColumn("change", change)


def group_membership_delta(sync: DataFrame) -> DataFrame:
    """``group_email, member_email, action`` rows of a :func:`membership_sync`."""
    return sync.filter(F.col("change").isNotNull()).select(
        "group_email", "member_email", F.col("change").alias("action")
    )


def next_group_members(sync: DataFrame) -> DataFrame:
    """Membership table after the sync: removes deleted, adds as plain members."""
    return sync.filter(~F.col("change").eqNullSafe("remove")).select(
        "group_email",
        "member_email",
        F.coalesce(F.col("member_role"), F.lit("member")).alias("member_role"),
    )


def apply_membership_delta(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a written delta to a membership table (removes, then adds)."""
    removes = delta.filter(F.col("action") == "remove").select("group_email", "member_email")
    adds = delta.filter(F.col("action") == "add").select(
        "group_email", "member_email", F.lit("member").alias("member_role")
    )
    kept = current.join(removes, ["group_email", "member_email"], "left_anti")
    return kept.unionByName(adds)


def region_member_counts(sync: DataFrame, targets: DataFrame) -> DataFrame:
    """Plain members per target group before and after the sync, zeros kept."""
    in_target = F.coalesce(F.col("__target"), F.col("__desired"), F.lit(False))
    per_group = (
        sync.filter(in_target)
        .groupBy("group_email")
        .agg(
            F.sum((F.col("member_role") == "member").cast("bigint")).alias("before"),
            F.sum((F.col("change") == "add").cast("bigint")).alias("adds"),
            F.sum((F.col("change") == "remove").cast("bigint")).alias("removes"),
        )
    )
    groups = targets.select("group_email").distinct()
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return groups.join(per_group, "group_email", "left").select(
        "group_email",
        z("before").alias("members_before"),
        z("adds").alias("adds"),
        z("removes").alias("removes"),
        (z("before") + z("adds") - z("removes")).alias("members_after"),
    )


def multi_region_groups(groups: DataFrame) -> DataFrame:
    """Groups the roster lists under two or more distinct regions."""
    return (
        groups.filter(F.col("group_email").isNotNull() & F.col("region").isNotNull())
        .groupBy("group_email")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .withColumn("n_regions", F.size("regions"))
        .filter(F.col("n_regions") >= 2)
    )


def approx_group_sizes(members: DataFrame) -> DataFrame:
    """Approximate number of distinct members per group, from one sketch for each.

    Sketches merge map-side, so a group holding a large share of all rows
    costs one small sketch per task.
    """
    return members.groupBy("group_email").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_email", 14)).cast("double").alias("members_est")
    )


def membership_removal_reasons(
    sync: DataFrame, snapshot: DataFrame, targets: DataFrame
) -> DataFrame:
    """Why the sync removes each plain member it removes.

    ``not_an_account`` when the member is no account of the snapshot (another
    domain, or no account at all), ``suspended`` when the account is
    suspended, else ``outside_subtree``: the account is active but its org unit
    is under none of the group's OU roots.
    """
    removed = sync.filter(F.col("change") == "remove").select("group_email", "member_email")
    acc = snapshot.select(
        F.col("primary_email").alias("member_email"), "org_unit_path", "is_suspended"
    )
    reason = (
        F.when(F.col("__known").isNull(), F.lit("not_an_account"))
        .when(F.coalesce(F.col("is_suspended"), F.lit(False)), F.lit("suspended"))
        .otherwise(F.lit("outside_subtree"))
    )
    return (
        removed.join(acc.withColumn("__known", F.lit(True)), "member_email", "left")
        .select("group_email", "member_email", reason.alias("reason"), "org_unit_path")
    )
