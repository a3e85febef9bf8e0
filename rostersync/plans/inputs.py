"""Open the exported tables of one folder as scans.

A table is ``<folder>/<table>.parquet``, or where that doesn't exist the export file
as it arrives: ``.json`` for the rosters, ``.csv`` for the directory's tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rostersync.operators.admins import snapshot_role_grants
from rostersync.operators.users import snapshot_domain_users
from rostersync.plans.settings import PUPIL_DOMAIN, RESET_ROLE
from rostersync.sources import tables, text_formats


def _table_or_export(
    spark: SparkSession, folder: str, name: str, scan: Callable[[DataFrame], DataFrame],
    read_export: Callable[[SparkSession, str], DataFrame], suffix: str,
) -> DataFrame:
    try:
        table = tables.read_parquet_table(spark, folder, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return read_export(spark, f"{folder.rstrip('/')}/{name}.{suffix}")
    return scan(table)


def roster_users(spark: SparkSession, folder: str) -> DataFrame:
    return _table_or_export(
        spark, folder, "roster_users", tables.scan_roster_users, text_formats.read_roster_json, "json")


def directory_users(spark: SparkSession, folder: str) -> DataFrame:
    return _table_or_export(
        spark, folder, "directory_users", tables.scan_directory_users, text_formats.read_directory_csv, "csv")


def pupil_accounts(spark: SparkSession, folder: str, domain: str = PUPIL_DOMAIN) -> DataFrame:
    return snapshot_domain_users(directory_users(spark, folder), domain)


def roster_admins(spark: SparkSession, folder: str) -> DataFrame:
    read = partial(text_formats.read_roster_json, table=text_formats.ROSTER_ADMINS_JSON)
    return _table_or_export(spark, folder, "roster_admins", tables.scan_roster_admins, read, "json")


def directory_admins(spark: SparkSession, folder: str) -> DataFrame:
    return _table_or_export(
        spark, folder, "directory_admins", tables.scan_directory_admins,
        text_formats.read_role_assignments_csv, "csv")


def role_grants(spark: SparkSession, folder: str, role: str = RESET_ROLE) -> DataFrame:
    return snapshot_role_grants(directory_admins(spark, folder), role)


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_group_members(tables.read_parquet_table(spark, folder, "group_members"))


def org_units(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_org_units(tables.read_parquet_table(spark, folder, "org_units"))


def directory_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports on single accounts: the scanned account columns, ``report_id`` and ``reported_at``."""
    return tables.scan_directory_reports(tables.read_parquet_table(spark, folder, "directory_reports"))
