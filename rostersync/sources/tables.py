"""Scans of the exported tables.

Each ``scan_*`` takes the DataFrame of an export as written (Parquet, JSON or
CSV already parsed), checks its required columns, binds them by name and
returns the library's column names and types.  ``read_parquet_table`` opens
``<folder>/<name>.parquet``.  Projections here are plain ``select``s, so column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.functions.columns import parse_true_false
from rostersync.sources.schemas import (
    DIRECTORY_ADMINS_COLUMNS,
    DIRECTORY_USERS_ALIASES,
    DIRECTORY_USERS_COLUMNS,
    GROUP_MEMBERS_COLUMNS,
    ORG_UNITS_COLUMNS,
    ROSTER_ADMINS_COLUMNS,
    ROSTER_USERS_REQUIRED,
    ROSTER_USERS_SCHEMA,
    require_columns,
)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open ``<folder>/<name>.parquet``; a missing table raises, never reads empty."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _quoted(name: str):
    return F.col(f"`{name}`")


def scan_roster_users(raw: DataFrame) -> DataFrame:
    """Desired accounts with the declared eleven columns and types.

    Text stays text exactly as stored.  ``student_id`` and ``updated_at`` are
    optional in the input and read as null when absent.
    """
    require_columns(raw.columns, ROSTER_USERS_REQUIRED, "roster_users")
    have = set(raw.columns)
    cols = []
    for field in ROSTER_USERS_SCHEMA.fields:
        if field.name in have:
            cols.append(_quoted(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def scan_directory_users(raw: DataFrame, *extra: Column) -> DataFrame:
    """Directory accounts bound by header name, with the suspension flag parsed.

    Accepts ``givenName`` or the dotted ``name.givenName`` (likewise for the
    family name).  ``is_suspended`` is true for ``True``, false for ``False``
    (case ignored) and null for anything else.  ``extra`` columns follow.
    """
    # Header name found in the input for each export column (dotted alias allowed).
    have = set(raw.columns)
    alias_of = {canonical: alias for alias, canonical in DIRECTORY_USERS_ALIASES.items()}
    source = {}
    for export_name in DIRECTORY_USERS_COLUMNS:
        for candidate in (export_name, alias_of.get(export_name)):
            if candidate in have:
                source[export_name] = candidate
                break
    require_columns(list(source), list(DIRECTORY_USERS_COLUMNS), "directory_users")
    cols = []
    for export_name, ours in DIRECTORY_USERS_COLUMNS.items():
        c = _quoted(source[export_name])
        if ours == "is_suspended":
            cols.append(parse_true_false(c.cast("string")).alias(ours))
        else:
            cols.append(c.cast("string").alias(ours))
    return raw.select(*cols, *extra)


def scan_directory_reports(raw: DataFrame) -> DataFrame:
    """Reports of an account's full state, with their number and the time of the state."""
    require_columns(raw.columns, ["reportId", "reportedAt"], "directory_reports")
    return scan_directory_users(
        raw, F.col("reportId").cast("bigint").alias("report_id"), F.col("reportedAt").alias("reported_at"))


def scan_roster_admins(raw: DataFrame) -> DataFrame:
    """Desired admin grants as ``admin_email, org_unit, region``, values as stored."""
    require_columns(raw.columns, list(ROSTER_ADMINS_COLUMNS), "roster_admins")
    return raw.select(
        *[_quoted(k).cast("string").alias(v) for k, v in ROSTER_ADMINS_COLUMNS.items()]
    )


def scan_directory_admins(raw: DataFrame) -> DataFrame:
    """Held role assignments plus ``assigned_to_lower``, the key used for matching."""
    require_columns(raw.columns, list(DIRECTORY_ADMINS_COLUMNS), "directory_admins")
    c = {v: _quoted(k) for k, v in DIRECTORY_ADMINS_COLUMNS.items()}
    return raw.select(
        c["role_assignment_id"].cast("bigint").alias("role_assignment_id"),
        c["role_name"].cast("string").alias("role_name"),
        c["assigned_to"].cast("string").alias("assigned_to"),
        F.lower(c["assigned_to"].cast("string")).alias("assigned_to_lower"),
        c["scope_type"].cast("string").alias("scope_type"),
        c["assigned_org_unit"].cast("string").alias("assigned_org_unit"),
    )


def scan_group_members(raw: DataFrame) -> DataFrame:
    """Current group memberships ``group_email, member_email, member_role``."""
    require_columns(raw.columns, GROUP_MEMBERS_COLUMNS, "group_members")
    return raw.select(*[_quoted(c).cast("string").alias(c) for c in GROUP_MEMBERS_COLUMNS])


def scan_org_units(raw: DataFrame) -> DataFrame:
    """The org-unit tree with its export column names."""
    require_columns(raw.columns, ["orgUnitPath", "parentOrgUnitPath"], "org_units")
    have = set(raw.columns)
    return raw.select(
        *[
            (_quoted(c) if c in have else F.lit(None)).cast("string").alias(c)
            for c in ORG_UNITS_COLUMNS
        ]
    )
