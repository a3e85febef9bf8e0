"""Account states over time, from the directory export and later reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rostersync.functions.columns import flag_on

STATE = ["given_name", "family_name", "org_unit_path", "is_suspended"]


def account_history(accounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Every account's states with the time from and to which they held.

    The state of the export comes first and has no start; the last state has no end.  Of
    reports on one account and moment the one with the greatest number counts.  A report
    that changes nothing continues the state before it.
    """
    newest = (
        reports.groupBy("primary_email", "reported_at")
        .agg(F.max(F.struct("report_id", F.struct(*STATE).alias("state"))).alias("r"))
        .select("primary_email", F.col("reported_at").alias("valid_from"), "r.state")
    )
    first = accounts.select(
        "primary_email", F.lit(None).cast("timestamp").alias("valid_from"), F.struct(*STATE).alias("state"))
    in_time = W.partitionBy("primary_email").orderBy(F.col("valid_from").asc_nulls_first())
    return (
        first.unionByName(newest)
        .withColumn("before", F.lag("state").over(in_time))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .select("primary_email", "state.*", "valid_from", "valid_to")
    )


def directory_drift(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Changes in the directory that departed from the roster record then in force.

    That record is the newest one not after the change.  One row per changed attribute
    whose new value differs from the old one and from the roster's.
    """
    in_time = W.partitionBy("primary_email").orderBy(F.col("valid_from").asc_nulls_first())
    changes = history.select(
        "primary_email", F.col("valid_from").alias("changed_at"), F.struct(*STATE).alias("new"),
        F.lag(F.struct(*STATE)).over(in_time).alias("old"),
    ).filter(F.col("old").isNotNull())
    wanted = (
        roster.filter(F.col("email").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy(F.col("email").alias("primary_email"), F.col("updated_at").alias("changed_at"))
        .agg(F.max(F.struct("firstname", "lastname", "org", flag_on("suspended").alias("off"))).alias("w"))
    )
    # In order of time, roster records before changes of the same moment, each change sees the last record.
    so_far = W.partitionBy("primary_email").orderBy("changed_at", F.col("new").isNotNull())
    in_force = (
        changes.unionByName(wanted, allowMissingColumns=True)
        .withColumn("w", F.last("w", ignorenulls=True).over(so_far))
        .filter(F.col("new").isNotNull() & F.col("w").isNotNull())
    )
    pairs = {"first_name": ("given_name", "firstname"), "last_name": ("family_name", "lastname"),
             "org_unit": ("org_unit_path", "org"), "suspension": ("is_suspended", "off")}
    values = F.array(*(
        F.struct(F.lit(name).alias("attribute"), F.col(f"old.{ours}").cast("string").alias("old_value"),
                 F.col(f"new.{ours}").cast("string").alias("new_value"),
                 F.col(f"w.{theirs}").cast("string").alias("roster_value"))
        for name, (ours, theirs) in pairs.items()))
    return (
        in_force.select("primary_email", "changed_at", F.explode(values).alias("v"))
        .select("primary_email", "changed_at", "v.*")
        .filter(~F.col("new_value").eqNullSafe(F.col("old_value")) & ~F.col("new_value").eqNullSafe(F.col("roster_value")))
    )
