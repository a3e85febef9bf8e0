"""The written user and admin cycles, checked table by table."""

import os

from rostersync.plans import cycles, inputs
from rostersync.plans import reference_sql as ref
from rostersync.sources.change_sets import applied_region_keys, read_change_set
from tests.conftest import bag, duck_bag


def test_user_cycle_outputs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    cycle = cycles.user_sync_cycle(
        spark,
        inputs.roster_users(spark, folder),
        inputs.pupil_accounts(spark, folder),
        inputs.group_members(spark, folder),
        scratch,
    )
    for df, sql in [
        (cycle.snapshot, ref.NEXT_ACCOUNT_SNAPSHOT_SQL),
        (cycle.membership_delta, ref.GROUP_MEMBERSHIP_DELTA_SQL),
        (cycle.group_members, ref.NEXT_GROUP_MEMBERS_SQL),
        (cycle.report, ref.PREP_USERS_SQL),
    ]:
        cols, want = duck_bag(folder, sql)
        assert df.columns == cols
        assert bag(df) == want
    changes = os.path.join(scratch, "change_sets")
    for name in ("user_create", "user_update"):
        written = {r.region_key for r in read_change_set(spark, changes, name, cycle.run_id).collect()}
        recorded = {r.region_key for r in applied_region_keys(spark, changes, cycle.run_id, name).collect()}
        assert written == recorded
    # The diff against the next snapshot leaves only the rows that cannot settle.
    rerun = cycles.rerun_user_actions(inputs.roster_users(spark, folder), cycle.snapshot)
    _, want = duck_bag(folder, ref.RERUN_USER_ACTIONS_SQL)
    assert bag(rerun) == want


def test_admin_cycle_outputs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    nxt = cycles.admin_sync_cycle(
        spark, inputs.roster_admins(spark, folder), inputs.role_grants(spark, folder), scratch
    )
    _, want = duck_bag(folder, ref.ADMIN_SYNC_CYCLE_SQL)
    assert bag(nxt.select("assigned_to", "assigned_org_unit", "role_name")) == want


def test_missing_input_fails_instead_of_reading_empty(spark, data_root, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from rostersync.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    partial = os.path.join(scratch, "exports")
    os.makedirs(partial)
    for table in ("roster_users", "directory_users"):  # group_members left out on purpose
        os.symlink(os.path.join(folder, f"{table}.parquet"), os.path.join(partial, f"{table}.parquet"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.user_sync_cycle(spark, partial)
