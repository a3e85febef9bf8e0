"""The roster stream: arrival order, batching, late rows and restarts."""

import datetime as dt
import os

from rostersync.operators import users as usr
from rostersync.sources import tables
from rostersync.streaming import directory_reconcile as dr
from rostersync.streaming import roster_stream as rs
from tests import golden


def _versions(spark):
    """Made-up roster versions: several per email, some late, one key null."""
    base = dt.datetime(2026, 9, 1)
    rows = [
        # email, firstname, org, suspended, region, hours after base
        ("a@x.org", "A1", "/S/N", "off", "North", 1),
        ("a@x.org", "A3", "/S/N/B", "off", "North", 3),
        ("b@x.org", "B2", "/S/S", "on", "South", 2),
        ("c@x.org", "C1", "/S/W", "off", None, 1),
        (None, "X", "/S/W", "off", "West", 5),
        ("a@x.org", "A2", "/S/N/A", "on", "North", 2),  # late: older than A3
        ("b@x.org", "B1", "/S/S", "off", "South", 1),   # late: older than B2
        ("d@x.org", "D1", "/S/E", "off", "East", 4),
    ]
    full = [
        (e, f, "L", o, s, "pw", "on", "g@x.org", r, i, base + dt.timedelta(hours=h))
        for i, (e, f, o, s, r, h) in enumerate(rows)
    ]
    return [spark.createDataFrame(full[i:j], golden.ROSTER_SCHEMA) for i, j in [(0, 3), (3, 5), (5, 8)]]


def test_upsert_keeps_newest_across_batches_and_restarts(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    parts = _versions(spark)
    parts[0].write.parquet(os.path.join(src, "p0"))
    parts[1].write.parquet(os.path.join(src, "p1"))
    stream = rs.read_roster_stream(spark, src + "/*", max_files_per_trigger=1)
    rs.run_roster_upsert(stream, table, ckpt)
    first = {r.email: r.firstname for r in rs.read_keyed_roster(spark, table).collect()}
    assert first == {"a@x.org": "A3", "b@x.org": "B2", "c@x.org": "C1"}
    # Late, older rows arrive after a restart; nothing regresses or doubles.
    parts[2].write.parquet(os.path.join(src, "p2"))
    rs.run_roster_upsert(rs.read_roster_stream(spark, src + "/*", 1), table, ckpt)
    rs.run_roster_upsert(rs.read_roster_stream(spark, src + "/*", 1), table, ckpt)
    latest = rs.read_keyed_roster(spark, table).collect()
    assert len(latest) == 4
    assert {r.email: r.firstname for r in latest} == {
        "a@x.org": "A3", "b@x.org": "B2", "c@x.org": "C1", "d@x.org": "D1"}


def test_stream_actions_follow_newest_record(spark, scratch):
    raw = golden.frames(spark)
    accounts = usr.snapshot_domain_users(tables.scan_directory_users(raw["directory_users"]), "x.org")
    src, table, acts, ckpt = (os.path.join(scratch, x) for x in ("src", "t", "a", "c"))
    for i, p in enumerate(_versions(spark)):
        p.write.parquet(os.path.join(src, f"p{i}"))
    rs.run_roster_upsert(rs.read_roster_stream(spark, src + "/*", 1), table, ckpt,
                         accounts=accounts, actions_table=acts)
    got = {tuple(r) for r in rs.read_current_actions(spark, acts).collect()}
    # No account exists in x.org: 'off' rows are creates, b's newest is 'on'.
    assert got == {("a@x.org", "North", "create"), ("c@x.org", None, "create"),
                   ("d@x.org", "East", "create")}
    counts = {tuple(r) for r in rs.region_action_counts(rs.read_current_actions(spark, acts)).collect()}
    assert counts == {("North", "create", 1), (None, "create", 1), ("East", "create", 1)}


def _pairs(rows, kind):
    return {(r.email, r.region, r.action) for r in rows if r.change_kind == kind}


def test_directory_changes_are_applied_and_settle(spark, scratch):
    raw = golden.frames(spark)
    roster = tables.scan_roster_users(raw["roster_users"])
    members = tables.scan_group_members(raw["group_members"])
    source, table, progress = (os.path.join(scratch, x) for x in ("source", "table", "progress"))
    raw["directory_users"].write.parquet(os.path.join(source, "b0"))

    def stream_in():
        dr.run_directory_upsert(dr.read_directory_stream(spark, source + "/*"), table, progress)

    def converge(tag, members):
        return dr.converge(roster, table, members, os.path.join(scratch, tag), domain="example.org")

    stream_in()
    first = converge("first", members)
    # The changes are those of the batch operators over the same inputs.
    accounts = usr.snapshot_domain_users(tables.scan_directory_users(raw["directory_users"]),
                                         "example.org")
    batch = {(r.email, r.region, r.action)
             for r in usr.user_actions(usr.classify_users(roster, accounts)).collect()}
    found = _pairs(first.changes.collect(), "account")
    assert found == batch and ("first@example.org", "North", "update") in found

    # What is left after applying them is left again each time.
    second = converge("second", first.members)
    left = _pairs(second.changes.collect(), "account")
    assert ("first@example.org", "North", "update") not in left and len(left) < len(found)
    assert _pairs(second.changes.collect(), "membership") == set()
    third = converge("third", second.members)
    assert _pairs(third.changes.collect(), "account") == left

    # Someone changes the name by hand (made-up row): the report calls for an update again.
    renamed = [("first@example.org", "Edited", "Ray", "/Students/North", "False")]
    spark.createDataFrame(renamed, raw["directory_users"].schema).write.parquet(
        os.path.join(source, "b1"))
    stream_in()
    again = _pairs(converge("fourth", third.members).changes.collect(), "account")
    assert again - left == {("first@example.org", "North", "update")}


def test_newest_report_of_one_batch_wins(spark, scratch):
    schema = golden.frames(spark)["directory_users"].schema
    source, table, progress = (os.path.join(scratch, x) for x in ("source", "table", "progress"))
    for i, name in enumerate(["Zoe", "Max", "Ann"]):  # made-up reports of one account
        path = os.path.join(source, f"b{i}")
        spark.createDataFrame([("a@x.org", name, "L", "/S", "False")], schema).coalesce(1).write.parquet(path)
        for file in os.listdir(path):
            os.utime(os.path.join(path, file), (1_700_000_000 + i, 1_700_000_000 + i))
    dr.run_directory_upsert(dr.read_directory_stream(spark, source + "/*"), table, progress)
    assert [r.given_name for r in dr.read_directory_state(spark, table).collect()] == ["Ann"]


def test_compacted_roster_reads_as_before(spark, scratch):
    source, table, progress = (os.path.join(scratch, x) for x in ("source", "table", "progress"))
    parts = _versions(spark)

    def stream_in(i):
        parts[i].write.parquet(os.path.join(source, f"p{i}"))
        rs.run_roster_upsert(rs.read_roster_stream(spark, source + "/*", 1), table, progress)

    stream_in(0)
    stream_in(1)
    before = {tuple(r) for r in rs.read_keyed_roster(spark, table).collect()}
    assert {tuple(r) for r in rs.compact_roster(spark, table).collect()} == before
    assert {tuple(r) for r in rs.read_keyed_roster(spark, table).collect()} == before
    stream_in(2)
    assert {r.email: r.firstname for r in rs.read_keyed_roster(spark, table).collect()} == {
        "a@x.org": "A3", "b@x.org": "B2", "c@x.org": "C1", "d@x.org": "D1"}
