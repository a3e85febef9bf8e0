"""Undo sets, typing errors and live memberships on rows made for the tests."""

import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rostersync.operators.misspelt import one_error_apart
from rostersync.operators.undo import table_fingerprint
from rostersync.plans import cycles, inputs, jobs
from rostersync.streaming import live_groups
from tests.conftest import bag


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_damaged_undo_set_fails(spark, small, scratch):
    accounts, members = inputs.pupil_accounts(spark, small), inputs.group_members(spark, small)
    cycle = cycles.user_sync_cycle(spark, inputs.roster_users(spark, small), accounts, members, scratch)
    undo = cycles.undo_user_sync(cycle, accounts, members, scratch)
    cycles.check_undo(undo, cycle, accounts, members)
    one = undo.where("change_kind = 'account' and action = 'restore'").first().email
    # Deliberately damaged sets: a lost row, a changed value, a membership left out.
    for damaged in (undo.where(F.col("email") != one),
                    undo.withColumn("family_name", F.when(F.col("email") == one, "X").otherwise(F.col("family_name"))),
                    undo.where("change_kind = 'account' or action = 'remove'")):
        with pytest.raises(cycles.UndoError):
            cycles.check_undo(damaged, cycle, accounts, members)


def test_fingerprint_tells_nulls_apart_and_ignores_order(spark):
    rows = [("a", None), (None, "a"), ("b", "c")]
    of = lambda r: table_fingerprint(spark.createDataFrame(r, "x string, y string"))
    assert of(rows) == of(rows[::-1]) != of([("a", None), ("a", None), ("b", "c")])


def one_error(a, b):
    """Plain rule: added, missing, replaced or two neighbours swapped."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(a == b[:i] + b[i + 1:] for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1
                               and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def test_every_pair_one_error_apart_is_found(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("aab1é😀") for _ in range(rng.randrange(0, 7))) for _ in range(500)}
    some, others = set(list(words)[::2]), set(list(words)[1::2])
    table = lambda w: spark.createDataFrame([(x,) for x in w], "address string")
    got = bag(one_error_apart(table(some), table(others)))
    assert got == Counter((a, b) for a in some for b in others if one_error(a, b)) and len(got) > 100


def test_live_memberships_survive_restarts_and_late_reports(spark, small, scratch):
    reports = spark.read.parquet(f"{small}/directory_reports.parquet")
    parts = [reports.where(F.pmod(F.hash("reportId"), F.lit(4)) == k) for k in range(4)]
    parts.append(parts[0])  # delivered twice
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/parts/{k}")
    accounts = inputs.directory_users(spark, small)
    targets = jobs.group_sync_targets(spark, small).persist()
    os.makedirs(f"{scratch}/arrived")
    first = None
    for arriving in ([0, 2], [3], [1, 4]):
        for k in arriving:
            name = next(n for n in os.listdir(f"{scratch}/parts/{k}") if n.endswith(".parquet"))
            shutil.copy(f"{scratch}/parts/{k}/{name}", f"{scratch}/arrived/{k}.parquet")
        stream = live_groups.read_report_stream(spark, f"{scratch}/arrived", max_files_per_trigger=1)
        live_groups.run_live_groups(stream, accounts, targets, f"{scratch}/live")
        first = first or bag(live_groups.read_memberships(spark, f"{scratch}/live", -1))
    got = bag(live_groups.read_memberships(spark, f"{scratch}/live"))
    assert got == bag(jobs.live_group_memberships(spark, small))
    # What was given out on the way adds up to the result.
    changes = live_groups.read_changes(spark, f"{scratch}/live").select(
        "change", "group_email", "member_email", "joined_at", "left_at")
    new, withdrawn = (bag(changes.where(F.col("change") == c).drop("change")) for c in ("new", "withdrawn"))
    assert Counter({k: n for k, n in (first + new).items() if n > withdrawn[k]}).keys() == got.keys()
    targets.unpersist()
