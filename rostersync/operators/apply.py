"""Apply change sets to an account snapshot, giving the next snapshot.

No table format with ``MERGE`` is assumed: each function returns a new
DataFrame, which the caller writes to a new location.  Applying is
idempotent, so finishing an interrupted apply by applying everything again
gives the same snapshot as an uninterrupted run.

When one account has several differing change rows, the row with the
greatest ``updated_at`` decides.  The newest row is picked with ``max`` in
a grouped aggregation, which combines map-side, so an account repeated on a
large share of rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.columns import flag_on
from rostersync.sources.schemas import ACCOUNT_COLUMNS, require_columns

_VALUES = ["firstname", "lastname", "org", "suspended"]


def latest_by_key(
    rows: DataFrame, key: str, value_columns: list[str], order: str = "updated_at"
) -> DataFrame:
    """One row per ``key`` with the values of its row of greatest ``order``.

    Rows that tie on ``order``, or all lack it, are ordered by their values, so
    the choice depends on the rows alone and is always one of them.
    """
    return (
        rows.groupBy(key)
        .agg(F.max(F.struct(order, *value_columns)).alias("__v"))
        .select(key, *[F.col("__v")[c].alias(c) for c in value_columns])
    )


def apply_user_creates(snapshot: DataFrame, creates: DataFrame) -> DataFrame:
    """Add one account per create email that no snapshot account has."""
    require_columns(creates.columns, ["email", *_VALUES, "updated_at"], "user_create")
    latest = latest_by_key(creates.filter(F.col("email").isNotNull()), "email", _VALUES)
    new = latest.select(
        F.col("email").alias("primary_email"),
        F.col("firstname").alias("given_name"),
        F.col("lastname").alias("family_name"),
        F.col("org").alias("org_unit_path"),
        flag_on("suspended").alias("is_suspended"),
    )
    base = snapshot.select(*ACCOUNT_COLUMNS)
    new = new.join(base.select("primary_email"), "primary_email", "left_anti")
    return base.unionByName(new)


def apply_user_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite names, org unit and suspension of updated accounts.

    A null roster value overwrites; it is not skipped.  Suspension becomes
    true only for exactly ``on``.  No account is added or removed.
    """
    require_columns(updates.columns, ["primary_email", *_VALUES, "updated_at"], "user_update")
    latest = latest_by_key(
        updates.filter(F.col("primary_email").isNotNull()), "primary_email", _VALUES
    ).withColumn("__hit", F.lit(True))
    joined = snapshot.select(*ACCOUNT_COLUMNS).join(latest, "primary_email", "left")
    hit = F.col("__hit").isNotNull()
    return joined.select(
        "primary_email",
        F.when(hit, F.col("firstname")).otherwise(F.col("given_name")).alias("given_name"),
        F.when(hit, F.col("lastname")).otherwise(F.col("family_name")).alias("family_name"),
        F.when(hit, F.col("org")).otherwise(F.col("org_unit_path")).alias("org_unit_path"),
        F.when(hit, flag_on("suspended")).otherwise(F.col("is_suspended")).alias("is_suspended"),
    )


def next_snapshot(snapshot: DataFrame, creates: DataFrame, updates: DataFrame) -> DataFrame:
    """Creates first, then updates; they touch different accounts."""
    return apply_user_updates(apply_user_creates(snapshot, creates), updates)
