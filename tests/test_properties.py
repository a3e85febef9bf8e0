"""Properties of the diff and checks on the physical plans."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rostersync.operators import users as usr
from rostersync.operators.apply import next_snapshot
from rostersync.plans import cycles, inputs, jobs
from rostersync.sources.change_sets import writable_rows
from tests.conftest import bag


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_result_does_not_depend_on_partitioning(spark, small):
    roster = inputs.roster_users(spark, small)
    accounts = inputs.pupil_accounts(spark, small)
    a = bag(usr.user_actions(usr.classify_users(roster, accounts)))
    shuffled = roster.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = bag(usr.user_actions(usr.classify_users(shuffled, accounts.repartition(3))))
    assert a == b


def test_creates_and_updates_are_disjoint(spark, small):
    c = usr.classify_users(inputs.roster_users(spark, small), inputs.pupil_accounts(spark, small))
    creates = {r.email for r in usr.users_to_create(c).collect()}
    updates = {r.primary_email for r in usr.users_to_update(c).collect()}
    assert not creates & updates


def test_second_diff_leaves_only_unsettled_rows(spark, small):
    roster = inputs.roster_users(spark, small)
    accounts = inputs.pupil_accounts(spark, small)
    c = usr.classify_users(roster, accounts)
    snap = next_snapshot(
        accounts,
        writable_rows(usr.users_to_create(c, keep_version=True)),
        writable_rows(usr.users_to_update(c, keep_version=True)),
    )
    left = cycles.rerun_user_actions(roster, snap)
    single = (
        roster.filter(F.col("email").isNotNull())
        .groupBy("email").count().filter("count = 1").select("email")
    )
    settled = roster.join(single, "email").filter(
        F.col("region").isNotNull() & F.col("firstname").isNotNull()
        & F.col("lastname").isNotNull() & F.col("org").isNotNull()
    ).select("email")
    assert left.join(settled, "email").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.user_actions, jobs.match_users, jobs.admins_to_create, jobs.parent_only_admin_grants,
    jobs.ou_subtree_account_counts, jobs.case_only_email_matches, jobs.directory_only_accounts,
    jobs.conflicting_roster_keys, jobs.unrequested_admin_grants, jobs.approx_group_sizes,
])
def test_plans_avoid_python_and_nested_loops(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                "CartesianProduct"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    df = jobs.snapshot_role_grants(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(role), EqualTo(role,Reset Student PW)]" in plan
    assert "scopeType" not in plan.split("ReadSchema:")[1]


def test_approx_group_sizes_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r.group_email: r.members_est for r in jobs.approx_group_sizes(spark, folder).collect()}
    members = inputs.group_members(spark, folder)
    exact = {r.group_email: r.n for r in
             members.groupBy("group_email").agg(F.countDistinct("member_email").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[g] - n) / n for g, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_hot_and_keyless_roster_rows_under_shuffle_join(spark):
    """A third of the rows on one email and a third keyless, joined by shuffle."""
    hot = [("hot@x.org", f"F{i}", i) for i in range(300)]
    keyless = [(None, f"N{i}", 1000 + i) for i in range(300)]
    normal = [(f"u{i}@x.org", "A", 2000 + i) for i in range(300)]
    roster = spark.createDataFrame(
        [(e, f, "L", "/S/N", "off", "pw", "on", "g@x.org", "North", i, None)
         for e, f, i in hot + keyless + normal],
        "email string, firstname string, lastname string, org string, suspended string, "
        "password string, changepassword string, group_email string, region string, "
        "student_id bigint, updated_at timestamp").repartition(4)
    accounts = spark.createDataFrame(
        [("hot@x.org", "F0", "L", "/S/N", False)]
        + [(f"u{i}@x.org", "A", "L", "/S/N", False) for i in range(0, 300, 2)],
        "primary_email string, given_name string, family_name string, org_unit_path string, "
        "is_suspended boolean")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        actions = usr.user_actions(usr.classify_users(roster, accounts))
        got = Counter((r.email, r.action) for r in actions.collect())
        plan = actions._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan
    assert got[("hot@x.org", "update")] == 299
    assert got[(None, "create")] == 300
    assert sum(n for (e, a), n in got.items() if e and e.startswith("u")) == 150
