"""Golden rows: one per branch of the user, admin and group rules."""

import pytest

from rostersync.operators import admins as adm
from rostersync.operators import groups as grp
from rostersync.operators import users as usr
from rostersync.operators.apply import next_snapshot
from rostersync.sources import tables
from rostersync.sources.change_sets import writable_rows
from tests import golden


@pytest.fixture(scope="module")
def g(spark):
    raw = golden.frames(spark)
    roster = tables.scan_roster_users(raw["roster_users"])
    accounts = usr.snapshot_domain_users(tables.scan_directory_users(raw["directory_users"]),
                                         "example.org")
    grants = adm.snapshot_role_grants(tables.scan_directory_admins(raw["directory_admins"]),
                                      "Reset Student PW")
    return {
        "roster": roster,
        "accounts": accounts,
        "classified": usr.classify_users(roster, accounts),
        "roster_admins": tables.scan_roster_admins(raw["roster_admins"]),
        "grants": grants,
        "members": tables.scan_group_members(raw["group_members"]),
    }


def test_domain_snapshot_drops_other_domains(g):
    emails = {r.primary_email for r in g["accounts"].collect()}
    assert "other@example.net" not in emails and len(emails) == 12


def test_outcome_per_row(g):
    got = {(r.email, r.outcome) for r in g["classified"].collect()}
    expect = {
        ("same@example.org", "none"), ("new@example.org", "create"),
        ("never@example.org", "none"), ("gone@example.org", "dropped"),
        ("first@example.org", "update"), ("last@example.org", "update"),
        ("moved@example.org", "update"), ("suspend@example.org", "update"),
        ("revive@example.org", "update"), ("nulls@example.org", "update"),
        ("Case@example.org", "create"), ("noflag@example.org", "none"),
        ("oddflag@example.org", "none"), ("noregion@example.org", "create"),
        ("upper@example.org", "create"),
    }
    assert got == expect


def test_change_sets(g):
    creates = usr.users_to_create(g["classified"])
    updates = usr.users_to_update(g["classified"])
    assert creates.count() == 4
    assert writable_rows(creates).groupBy("region_key").count().collect() and {
        (r.region_key, r["count"]) for r in writable_rows(creates).groupBy("region_key").count().collect()
    } == {("north", 2), ("south", 1)}
    assert updates.count() == 6
    assert {r.changepassword for r in updates.collect()} == {"off"}
    assert "password" not in updates.columns


def test_groups(g):
    groups = {tuple(r) for r in usr.distinct_groups(g["classified"]).collect()}
    assert groups == {
        ("north@example.org", "North"), ("north@example.org", "NORTH"),
        ("north@example.org", None), ("south@example.org", "South"),
        ("west@example.org", "West"),
    }


def test_admin_creates(g):
    got = {tuple(r) for r in adm.admins_to_create(g["roster_admins"], g["grants"]).collect()}
    assert got == {
        ("a@example.org", "/Students/South", "South"),
        ("B@example.org", "/Students/North", "North"),
        ("d@example.org", "/Students/South", "South"),
    }


def test_unrequested_grants(g):
    got = {r.assigned_to for r in adm.unrequested_admin_grants(g["grants"], g["roster_admins"]).collect()}
    assert got == {"b@example.org", "z@example.org"}


def test_membership_delta(g):
    c = g["classified"]
    snap = next_snapshot(
        g["accounts"],
        writable_rows(usr.users_to_create(c, keep_version=True)),
        writable_rows(usr.users_to_update(c, keep_version=True)),
    )
    assert snap.count() == 15
    targets = grp.group_sync_targets(usr.distinct_groups(c))
    desired = grp.ou_subtree_members(snap, targets)
    sync = grp.membership_sync(desired, g["members"], targets)
    got = {tuple(r) for r in grp.group_membership_delta(sync).collect()}
    n, s, w = "north@example.org", "south@example.org", "west@example.org"
    expect = {(n, f"{x}@example.org", "add") for x in ["first", "new", "oddflag", "orphan", "upper"]}
    expect |= {(n, "moved@example.org", "remove")}
    expect |= {(s, f"{x}@example.org", "add") for x in ["Case", "moved", "nulls", "revive"]}
    expect |= {(s, "suspend@example.org", "remove"), (w, "never@example.org", "remove")}
    assert got == expect
    nxt = grp.next_group_members(sync)
    assert ("north@example.org", "teacher@example.org", "owner") in {tuple(r) for r in nxt.collect()}
    applied = grp.apply_membership_delta(g["members"], grp.group_membership_delta(sync))
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, nxt.collect()))
    # Syncing again against the same snapshot changes nothing.
    again = grp.membership_sync(desired, nxt, targets)
    assert grp.group_membership_delta(again).count() == 0


def test_apply_resolves_versions_and_ties(spark):
    import datetime as dt

    from rostersync.operators.apply import apply_user_creates, apply_user_updates

    t0, t1 = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)
    snapshot = spark.createDataFrame(
        [("u@x.org", "Old", "L", "/S/N", False)],
        "primary_email string, given_name string, family_name string, org_unit_path string, "
        "is_suspended boolean")
    # Made-up versions: an older and a newer update, and two creates tied on time.
    updates = spark.createDataFrame(
        [("u@x.org", "New", "L", "/S/S", "off", t1), ("u@x.org", "Older", None, "/S/E", "on", t0)],
        "primary_email string, firstname string, lastname string, org string, suspended string, "
        "updated_at timestamp")
    creates = spark.createDataFrame(
        [("n@x.org", "A", "L", "/S/N", "off", t1), ("n@x.org", "B", "L", "/S/W", "off", t1),
         ("n@x.org", "C", "L", "/S/W", "off", t0), ("u@x.org", "Z", "Z", "/Z", "off", t1)],
        "email string, firstname string, lastname string, org string, suspended string, "
        "updated_at timestamp")
    after = {r.primary_email: tuple(r) for r in apply_user_updates(
        apply_user_creates(snapshot, creates), updates).collect()}
    assert len(after) == 2
    assert after["u@x.org"] == ("u@x.org", "New", "L", "/S/S", False)
    assert after["n@x.org"] in {("n@x.org", "A", "L", "/S/N", False), ("n@x.org", "B", "L", "/S/W", False)}
