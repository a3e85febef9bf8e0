"""Preparation jobs: diff roster against directory and write the change sets."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import admins as adm
from rostersync.operators import users as usr
from rostersync.plans.settings import PUPIL_DOMAIN, RESET_ROLE
from rostersync.sources.change_sets import read_change_set, write_change_sets, write_report
from rostersync.sources.text_formats import (
    ROSTER_ADMINS_JSON,
    read_directory_csv,
    read_role_assignments_csv,
    read_roster_json,
)


def user_change_sets(classified: DataFrame) -> dict[str, DataFrame]:
    """The three user change sets of one classified join."""
    return {
        "user_create": usr.users_to_create(classified, keep_version=True),
        "user_update": usr.users_to_update(classified, keep_version=True),
        "group": usr.distinct_groups(classified),
    }


def write_run(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> tuple[DataFrame, str]:
    """Write change sets as one run under ``root``; returns their report and the run id."""
    run_id = write_change_sets(spark, frames, root)
    return write_report(spark, frames, root, run_id), run_id


def prep_users(
    spark: SparkSession, roster: DataFrame, accounts: DataFrame, root: str
) -> tuple[DataFrame, str]:
    """Write ``user_create``, ``user_update`` and ``group`` as one run under ``root``.

    ``accounts`` is the domain snapshot.  The classified join is computed
    once and kept for the three writes.  Returns the per-region report
    (``change_set, region_key, rows``, a null key counting rows left out for
    a null region) and the run id.
    """
    classified = usr.classify_users(roster, accounts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_run(spark, user_change_sets(classified), root)
    finally:
        classified.unpersist()


def prep_admins(
    spark: SparkSession, roster_admins: DataFrame, role_grants: DataFrame, root: str
) -> tuple[DataFrame, str]:
    """Write ``admin_create`` under ``root``; returns the report and the run id."""
    creates = adm.admins_to_create(roster_admins, role_grants).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        report, run_id = write_run(spark, {"admin_create": creates}, root)
    finally:
        creates.unpersist()
    return report.drop("change_set"), run_id


# Columns of a change set in the common form, where they go by another name.
_COMMON_NAMES = {"primary_email": "email", "admin_email": "email", "org_unit": "org"}
_COMMON_COLUMNS = ["region_key", "region", "email", "firstname", "lastname", "suspended", "org",
                   "password", "changepassword", "group_email"]


def prep_from_exports(
    spark: SparkSession, exports: dict[str, str], root: str, domain: str = PUPIL_DOMAIN, role: str = RESET_ROLE
) -> tuple[DataFrame, DataFrame]:
    """Prepare users and admins from their export files as one run.

    ``exports`` gives the files of ``roster_users`` and ``roster_admins`` (JSON) and of
    ``directory_users`` and ``directory_admins`` (CSV).  All four change sets become readable
    together, so a stop in between leaves the earlier run whole.  Returns the written rows,
    read back in one common form with null where a change set lacks a column, and the report
    of rows written and left out per region.
    """
    roster = read_roster_json(spark, exports["roster_users"])
    accounts = usr.snapshot_domain_users(read_directory_csv(spark, exports["directory_users"]), domain)
    asked = read_roster_json(spark, exports["roster_admins"], table=ROSTER_ADMINS_JSON)
    grants = adm.snapshot_role_grants(read_role_assignments_csv(spark, exports["directory_admins"]), role)
    classified = usr.classify_users(roster, accounts).persist(StorageLevel.MEMORY_AND_DISK)
    creates = adm.admins_to_create(asked, grants).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = {**user_change_sets(classified), "admin_create": creates}
        report, run_id = write_run(spark, frames, root)
    finally:
        classified.unpersist()
        creates.unpersist()

    def common(name: str) -> DataFrame:
        rows = read_change_set(spark, root, name, run_id).withColumnsRenamed(_COMMON_NAMES)
        return rows.select(F.lit(name).alias("change_set"), *(
            F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in _COMMON_COLUMNS))

    return reduce(DataFrame.unionByName, map(common, frames)), report
