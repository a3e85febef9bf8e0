"""Full cycles: prepare, apply to the snapshot, sync groups; and restarts.

Every stage boundary is a table written to a new folder and read back, so a
later stage never recomputes an earlier one, the plan stays short, and a
lost executor costs at most the stage it was running.  Nothing is
overwritten: each run writes under its own run id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import admins as adm
from rostersync.operators import groups as grp
from rostersync.operators import users as usr
from rostersync.operators.apply import next_snapshot
from rostersync.operators.undo import apply_undo, table_fingerprint, undo_changes
from rostersync.plans.prepare import prep_admins, prep_users
from rostersync.plans.settings import RESET_ROLE, STUDENT_OU_PREFIX
from rostersync.session import new_run_id
from rostersync.sources.change_sets import (
    read_change_set,
    record_applied,
    record_applied_sets,
    unapplied,
    writable_rows,
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class UserCycle:
    run_id: str
    report: DataFrame
    snapshot: DataFrame
    membership_delta: DataFrame
    group_members: DataFrame


def sync_groups(
    snapshot: DataFrame, members: DataFrame, targets: DataFrame, out: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the membership delta against ``snapshot`` and write it with the next table."""
    desired = grp.ou_subtree_members(snapshot, targets)
    sync = grp.membership_sync(desired, members, targets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        delta = write_table(grp.group_membership_delta(sync), f"{out}/membership_delta")
        nxt = write_table(grp.next_group_members(sync), f"{out}/group_members")
    finally:
        sync.unpersist()
    return delta, nxt


def user_sync_cycle(
    spark: SparkSession,
    roster: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    root: str,
    ou_prefix: str = STUDENT_OU_PREFIX,
) -> UserCycle:
    """Prepare, apply creates then updates, then sync region groups.

    ``accounts`` is the domain snapshot.  The change sets are read back from
    the files just written, exactly as an apply step on another machine would
    see them; rows with a null region were never written and are not applied.
    """
    changes = f"{root}/change_sets"
    report, run_id = prep_users(spark, roster, accounts, changes)
    creates = read_change_set(spark, changes, "user_create", run_id)
    updates = read_change_set(spark, changes, "user_update", run_id)
    groups = read_change_set(spark, changes, "group", run_id)
    out = f"{root}/runs/run={run_id}"
    snap = write_table(next_snapshot(accounts, creates, updates), f"{out}/snapshot")
    record_applied_sets(changes, run_id, {"user_create": creates, "user_update": updates})
    targets = grp.group_sync_targets(groups.select("group_email", "region"), ou_prefix)
    delta, nxt_members = sync_groups(snap, members, targets, out)
    return UserCycle(run_id, report, snap, delta, nxt_members)


class UndoError(ValueError):
    """An undo set doesn't restore the state before the sync."""


def check_undo(undo: DataFrame, cycle: UserCycle, accounts: DataFrame, members: DataFrame) -> None:
    """Apply an undo set to what a cycle left and raise :class:`UndoError` unless the earlier tables result."""
    restored = apply_undo(undo, cycle.snapshot, cycle.group_members)
    for name, now, then in zip(("accounts", "memberships"), restored, (accounts, members)):
        if table_fingerprint(now) != table_fingerprint(then.select(now.columns)):
            raise UndoError(f"the undo set doesn't restore the {name}")


def undo_user_sync(cycle: UserCycle, accounts: DataFrame, members: DataFrame, out: str) -> DataFrame:
    """Write the undo set of a user cycle that started from ``accounts`` and ``members``, and prove it.

    The set is read back from its files and checked before it is returned.
    """
    undo = write_table(undo_changes(accounts, cycle.snapshot, cycle.membership_delta), f"{out}/undo")
    check_undo(undo, cycle, accounts, members)
    return undo


def admin_sync_cycle(
    spark: SparkSession,
    roster_admins: DataFrame,
    role_grants: DataFrame,
    root: str,
    role: str = RESET_ROLE,
) -> DataFrame:
    """Prepare ``admin_create``, read it back and write the next set of held grants."""
    changes = f"{root}/change_sets"
    _, run_id = prep_admins(spark, roster_admins, role_grants, changes)
    creates = read_change_set(spark, changes, "admin_create", run_id)
    nxt = write_table(
        adm.apply_admin_grants(role_grants, creates, role), f"{root}/runs/run={run_id}/grants"
    )
    record_applied(changes, run_id, "admin_create", creates)
    return nxt


@dataclass
class PlannedCycle:
    """The user cycle evaluated without writing change sets, for reports."""

    classified: DataFrame
    snapshot: DataFrame
    targets: DataFrame


def plan_user_cycle(
    roster: DataFrame,
    accounts: DataFrame,
    work: str,
    ou_prefix: str = STUDENT_OU_PREFIX,
) -> PlannedCycle:
    """Next snapshot and sync targets as the cycle would produce them.

    The classified join is written once to ``work`` and every consumer reads
    that table.  Only rows the sink would write (non-null region) are applied.
    """
    classified = write_table(usr.classify_users(roster, accounts), f"{work}/classified")
    creates = writable_rows(usr.users_to_create(classified, keep_version=True))
    updates = writable_rows(usr.users_to_update(classified, keep_version=True))
    snap = next_snapshot(accounts, creates, updates)
    targets = grp.group_sync_targets(usr.distinct_groups(classified), ou_prefix)
    return PlannedCycle(classified, snap, targets)


def rerun_user_actions(roster: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The user diff again, against the snapshot a cycle produced."""
    return usr.user_actions(usr.classify_users(roster, snapshot))


def _rows_of_pending(rows: DataFrame, pending: DataFrame, key: str) -> DataFrame:
    """All rows of the keys that have at least one pending row."""
    return rows.join(pending.select(key).distinct(), key, "left_semi")


def resume_user_apply(
    spark: SparkSession,
    changes: str,
    run_id: str,
    partial_snapshot: DataFrame,
    out: str,
) -> DataFrame:
    """Finish applying a run's user change sets after a stop.

    Accounts with a change row in a region key not recorded as applied are
    applied again, each resolved over all of its rows in the run (any region),
    so an older row in an unfinished region never beats a newer row applied
    before the stop.  Applying is idempotent (a created account is not created
    twice, an update sets the same values again).  The final snapshot goes to
    a new folder under ``out`` and every region key is then recorded as
    applied, so resuming again changes nothing.
    """
    creates_all = read_change_set(spark, changes, "user_create", run_id)
    updates_all = read_change_set(spark, changes, "user_update", run_id)
    creates = _rows_of_pending(
        creates_all, unapplied(spark, changes, run_id, "user_create", creates_all), "email"
    )
    updates = _rows_of_pending(
        updates_all,
        unapplied(spark, changes, run_id, "user_update", updates_all),
        "primary_email",
    )
    # Accounts of pending create emails were absent when the run was prepared,
    # so any such account was made by this run's interrupted apply: rebuild it
    # from the resolved rows instead of keeping what the stop left.
    made_by_run = creates.select(F.col("email").alias("primary_email")).distinct()
    base = partial_snapshot.join(made_by_run, "primary_email", "left_anti")
    final = write_table(next_snapshot(base, creates, updates), f"{out}/resumed-{new_run_id()}")
    record_applied_sets(changes, run_id, {"user_create": creates_all, "user_update": updates_all})
    return final
