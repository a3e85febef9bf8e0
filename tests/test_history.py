"""Account history, drift, access review and export files on hand-worked rows."""

import datetime as dt

import pytest

from rostersync.operators.admins import admin_access_review
from rostersync.operators.history import account_history, directory_drift
from rostersync.sources.change_sets import SupersededRunError, read_change_set, write_change_sets
from rostersync.sources.text_formats import (
    ROSTER_ADMINS_JSON, EmptyExportError, read_directory_csv, read_role_assignments_csv, read_roster_json,
)

ACCOUNT = "primary_email string, given_name string, family_name string, org_unit_path string, is_suspended boolean"


def day(n):
    return dt.datetime(2026, 9, n)


def history(spark):
    accounts = spark.createDataFrame([("a", "Ann", None, "/x", False), ("b", "Bo", "B", "/x", None)], ACCOUNT)
    reports = spark.createDataFrame([
        ("a", "Ann", None, "/x", False, 1, day(1)),  # changes nothing
        ("a", "Ann", None, "/y", False, 3, day(3)),
        ("a", "Ann", None, "/z", False, 2, day(3)),  # same moment, smaller number
        ("a", "Ann", None, "/x", True, 4, day(2)),   # arrives late
        ("a", "Ann", None, "/x", True, 4, day(2)),   # delivered twice
        ("c", "Cy", "C", "/x", False, 5, day(4)),    # first seen here
    ], ACCOUNT + ", report_id long, reported_at timestamp")
    return account_history(accounts, reports)


def test_account_history(spark):
    got = sorted(map(tuple, history(spark).collect()), key=repr)
    assert got == sorted([
        ("a", "Ann", None, "/x", False, None, day(2)), ("a", "Ann", None, "/x", True, day(2), day(3)),
        ("a", "Ann", None, "/y", False, day(3), None), ("b", "Bo", "B", "/x", None, None, None),
        ("c", "Cy", "C", "/x", False, day(4), None)], key=repr)


def test_directory_drift(spark):
    roster = spark.createDataFrame([
        ("a", "Ann", None, "/x", "off", day(1)), ("a", "Ann", None, "/y", "off", day(3)), (None, "N", "N", "/", "on", day(1)),
    ], "email string, firstname string, lastname string, org string, suspended string, updated_at timestamp")
    assert [tuple(r) for r in directory_drift(history(spark), roster).collect()] == [
        ("a", day(2), "suspension", "false", "true", "false")]


def test_admin_access_review(spark):
    grants = spark.createDataFrame([
        (1, "X", "x", "/a"), (2, "x", "x", "/a/b"), (3, "x", "x", "/a"), (4, "y", "y", None), (5, "y", "y", "/ab"),
        (6, None, None, "/"), (7, None, None, "/")],
        "role_assignment_id long, assigned_to string, assigned_to_lower string, assigned_org_unit string")
    directory = spark.createDataFrame([("x", "", "", "/s", False), ("y", "", "", "/s", True)], ACCOUNT)
    pupils = spark.createDataFrame([
        ("p", "", "", "/a", None), ("q", "", "", "/a/b/c", False), ("r", "", "", "/ab", False), ("s", "", "", "/a", True)], ACCOUNT)
    got = {r.role_assignment_id: tuple(r)[3:] for r in admin_access_review(grants, directory, pupils).collect()}
    assert got == {1: ("active", False, 2), 2: ("active", True, 1), 3: ("active", True, 2), 4: ("suspended", False, 3),
                   5: ("suspended", True, 1), 6: ("missing", False, 3), 7: ("missing", False, 3)}


def test_admin_exports(spark, tmp_path):
    (tmp_path / "roster.json").write_text('[{"user": "a@x", "OU": null, "region": "North"}]')
    (tmp_path / "held.csv").write_text('orgUnit,role,assignedToUser,roleAssignmentId,scopeType\n,R,"A@x",7,CUSTOMER\n')
    (tmp_path / "empty").write_text("")
    roster = read_roster_json(spark, str(tmp_path / "roster.json"), table=ROSTER_ADMINS_JSON)
    assert [tuple(r) for r in roster.collect()] == [("a@x", None, "North")]
    held = read_role_assignments_csv(spark, str(tmp_path / "held.csv"))
    assert [tuple(r) for r in held.collect()] == [(7, "R", "A@x", "a@x", "CUSTOMER", None)]
    for read in (read_roster_json, read_directory_csv, read_role_assignments_csv):
        with pytest.raises(EmptyExportError, match="empty"):
            read(spark, str(tmp_path / "empty"))


def test_new_run_replaces_the_old_one_and_empty_region_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([("a", "/x", ""), ("b", "/x", "North"), ("c", "/x", None)],
                                 "admin_email string, org_unit string, region string")
    old = write_change_sets(spark, {"admin_create": rows}, str(tmp_path))
    assert [(r.admin_email, r.region_key) for r in read_change_set(spark, str(tmp_path), "admin_create", region_key="").collect()] == [("a", "")]
    write_change_sets(spark, {"admin_create": rows.limit(0)}, str(tmp_path))
    assert read_change_set(spark, str(tmp_path), "admin_create").count() == 0
    with pytest.raises(SupersededRunError):
        read_change_set(spark, str(tmp_path), "admin_create", old)
