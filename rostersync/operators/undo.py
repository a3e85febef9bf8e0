"""Changes that take accounts and memberships back to their state before a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.groups import apply_membership_delta
from rostersync.operators.history import STATE

COLUMNS = ["change_kind", "action", "email", "group_email", *STATE]


def undo_changes(before: DataFrame, after: DataFrame, delta: DataFrame) -> DataFrame:
    """The undo set of a sync that made accounts ``after`` of ``before`` and changed memberships by ``delta``.

    An account that differs is restored with its earlier values, one that is new is removed.
    Added memberships are removed and removed ones added.
    """
    old = before.select(F.col("primary_email").alias("__key"), F.struct(*STATE).alias("old"))
    accounts = (
        after.select(F.col("primary_email").alias("email"), F.struct(*STATE).alias("new"))
        .join(old, F.col("email") == F.col("__key"), "left")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(F.lit("account").alias("change_kind"), F.when(F.col("__key").isNull(), "remove").otherwise("restore").alias("action"),
                "email", F.lit(None).cast("string").alias("group_email"), "old.*")
    )
    memberships = delta.select(
        F.lit("membership").alias("change_kind"), F.when(F.col("action") == "add", "remove").otherwise("add").alias("action"),
        F.col("member_email").alias("email"), "group_email")
    return accounts.unionByName(memberships, allowMissingColumns=True).select(*COLUMNS)


def apply_undo(undo: DataFrame, accounts: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts and memberships with an undo set applied."""
    changed = undo.where("change_kind = 'account'").select(
        F.col("email").alias("__key"), F.col("action").alias("__action"), F.struct(*STATE).alias("__old"))
    restored = (
        accounts.join(changed, F.col("primary_email") == F.col("__key"), "left")
        .where(~F.col("__action").eqNullSafe("remove"))
        .select("primary_email", F.when(F.col("__key").isNotNull(), F.col("__old")).otherwise(F.struct(*STATE)).alias("state"))
        .select("primary_email", "state.*")
    )
    moves = undo.where("change_kind = 'membership'").select("group_email", F.col("email").alias("member_email"), "action")
    return restored, apply_membership_delta(members, moves)


def table_fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for equal tables, in whatever order their rows are."""
    # A hash passes over nulls, so each column also says whether it has one.
    values = [v for c in sorted(df.columns) for v in (F.col(c), F.col(c).isNull())]
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first())
