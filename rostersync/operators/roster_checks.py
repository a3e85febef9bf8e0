"""Validation of the roster before its changes are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.joins import spread_join

# The columns whose values make two roster rows of one email different versions.
VERSION_COLUMNS = [
    "firstname",
    "lastname",
    "org",
    "suspended",
    "password",
    "changepassword",
    "group_email",
    "region",
]


def conflicting_roster_keys(roster: DataFrame) -> DataFrame:
    """Emails listed with two or more different versions of their values.

    Two aggregation steps, each combined map-side before its shuffle, so an
    email repeated on a large share of rows is reduced before it moves.
    """
    versions = (
        roster.filter(F.col("email").isNotNull())
        .groupBy("email", *VERSION_COLUMNS)
        .agg(F.count("*").alias("rows"), F.max("updated_at").alias("latest"))
    )
    return (
        versions.groupBy("email")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count("*").cast("bigint").alias("versions"),
            F.max("latest").alias("latest_updated_at"),
        )
        .filter(F.col("versions") > 1)
    )


def quarantine_reasons(roster: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Every roster row with ``reasons``: why it can never be applied.

    ``null_email``, ``null_region`` (never written), and ``conflict`` for a
    row of a conflicting email that is not one of its newest rows.
    """
    latest = conflicts.select(
        F.col("email").alias("__conflict_email"), F.col("latest_updated_at").alias("__latest")
    )
    joined = spread_join(roster, latest, "email", "__conflict_email", "left")
    conflict = F.col("__conflict_email").isNotNull() & ~F.col("updated_at").eqNullSafe(
        F.col("__latest")
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("email").isNull(), F.lit("null_email")),
            F.when(F.col("region").isNull(), F.lit("null_region")),
            F.when(conflict, F.lit("conflict")),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.withColumn("reasons", reasons).drop("__conflict_email", "__latest")


def roster_quarantine(reasoned: DataFrame) -> DataFrame:
    """One row per quarantined roster row and reason."""
    return reasoned.select(
        "student_id", "email", "region", "updated_at", F.explode("reasons").alias("reason")
    )


def clean_roster_rows(reasoned: DataFrame) -> DataFrame:
    """The roster rows with no reason, in the roster's own columns."""
    return reasoned.filter(F.size("reasons") == 0).drop("reasons")


def roster_unknown_org_units(roster: DataFrame, org_units: DataFrame) -> DataFrame:
    """Org units the roster asks for that the org-unit tree lacks, with row counts."""
    per_org = roster.filter(F.col("org").isNotNull()).groupBy("org").agg(
        F.count("*").alias("rows")
    )
    units = org_units.select(F.col("orgUnitPath").alias("__unit")).distinct()
    return per_org.join(units, per_org["org"] == units["__unit"], "left_anti")


def region_key_spellings(roster: DataFrame) -> DataFrame:
    """Stored spellings of each region key (``lower(region)``) and their rows.

    Spellings differing only in case share one change-set partition; a
    trailing space makes another key.  Counted per spelling first, so only
    the distinct spellings are gathered per key.
    """
    per_spelling = roster.filter(F.col("region").isNotNull()).groupBy("region").agg(
        F.count("*").alias("n")
    )
    return (
        per_spelling.groupBy(F.lower(F.col("region")).alias("region_key"))
        .agg(
            F.sort_array(F.collect_list("region")).alias("spellings"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .withColumn("n_spellings", F.size("spellings"))
        .select("region_key", "spellings", "n_spellings", "rows")
    )
