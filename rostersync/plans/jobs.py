"""Ready-to-run jobs over a folder of exported tables.

Each function takes a session and the folder holding the exports
(``<folder>/roster_users.parquet`` and so on) and returns a DataFrame.  Jobs
that write (change sets, snapshots, stream state) do so under a fresh folder
inside the shared checkpoint folder (see :mod:`rostersync.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import admins as adm
from rostersync.operators import apply
from rostersync.operators import backlog
from rostersync.operators import groups as grp
from rostersync.operators import history as hist
from rostersync.operators import misspelt
from rostersync.operators import org_tree as tree
from rostersync.operators import roster_checks as chk
from rostersync.operators import users as usr
from rostersync.plans import cycles, incremental, inputs, prepare
from rostersync.plans.cycles import write_table
from rostersync.plans.settings import PUPIL_DOMAIN, RESET_ROLE
from rostersync.session import checkpoint_root, work_folder
from rostersync.sources import account_snapshots as snaps
from rostersync.sources.change_sets import read_change_set, writable_rows
from rostersync.streaming import directory_reconcile as dr
from rostersync.streaming import live_groups
from rostersync.streaming import roster_stream as rs


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return usr.classify_users(inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder))


def _with_account(spark: SparkSession, folder: str) -> DataFrame:
    """Only the classified pairs, for jobs that need nothing else."""
    return usr.classify_pairs(inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder))


def _without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Only the roster rows to create, for jobs that need nothing else."""
    return usr.classify_new(inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder))


# --- scans and snapshots -------------------------------------------------


def scan_roster_users(spark: SparkSession, folder: str) -> DataFrame:
    """Desired accounts with their declared schema."""
    return inputs.roster_users(spark, folder)


def scan_directory_users(spark: SparkSession, folder: str) -> DataFrame:
    """Directory accounts bound by name, suspension parsed."""
    return inputs.directory_users(spark, folder)


def scan_roster_admins(spark: SparkSession, folder: str) -> DataFrame:
    """Desired admin grants under the job's column names."""
    return inputs.roster_admins(spark, folder)


def scan_directory_admins(spark: SparkSession, folder: str) -> DataFrame:
    """Held role assignments with the lower-cased assignee."""
    return inputs.directory_admins(spark, folder)


def snapshot_domain_users(spark: SparkSession, folder: str) -> DataFrame:
    """The pupil domain's accounts."""
    return inputs.pupil_accounts(spark, folder)


def snapshot_role_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Held grants of the password-reset role."""
    return inputs.role_grants(spark, folder)


# --- user diff -------------------------------------------------------------


def match_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row paired with its account, with presence and suspension flags."""
    return usr.match_users(inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder))


def user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Which roster accounts to create or update, and in which region."""
    return usr.user_actions(_classified(spark, folder))


def users_to_create(spark: SparkSession, folder: str) -> DataFrame:
    """The user_create change set."""
    return usr.users_to_create(_without_account(spark, folder))


def users_to_update(spark: SparkSession, folder: str) -> DataFrame:
    """The user_update change set."""
    return usr.users_to_update(_with_account(spark, folder))


def distinct_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group change set."""
    return usr.distinct_groups(_classified(spark, folder))


def region_action_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per region and outcome."""
    return usr.region_action_summary(_classified(spark, folder))


def update_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Updates per region and the attributes they change."""
    return usr.update_field_changes(_classified(spark, folder))


def always_updated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts updated on every run because of a null compared attribute."""
    return usr.always_updated_accounts(_classified(spark, folder))


def account_region_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that move an account into another region's OU subtree."""
    return usr.account_region_moves(writable_rows(_classified(spark, folder)))


def directory_only_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Pupil accounts no roster row asks for."""
    return usr.directory_only_accounts(
        inputs.pupil_accounts(spark, folder), inputs.roster_users(spark, folder)
    )


def case_only_email_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Roster emails that miss their account only by case or spaces."""
    return usr.case_only_email_matches(
        inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder)
    )


def misspelt_account_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Roster emails that miss an existing account by one typing error."""
    return misspelt.misspelt_account_emails(inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder))


def conflicting_roster_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Roster emails listed with differing values."""
    return chk.conflicting_roster_keys(inputs.roster_users(spark, folder))


def roster_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows that can never be applied, with the reason.

    Quarantined rows and clean rows are written apart; the quarantine table
    is returned.
    """
    roster = inputs.roster_users(spark, folder)
    out = work_folder(spark, "roster_quarantine")
    reasoned = chk.quarantine_reasons(roster, chk.conflicting_roster_keys(roster)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        write_table(chk.clean_roster_rows(reasoned), f"{out}/clean")
        return write_table(chk.roster_quarantine(reasoned), f"{out}/quarantine")
    finally:
        reasoned.unpersist()


def roster_unknown_org_units(spark: SparkSession, folder: str) -> DataFrame:
    """Org units the roster asks for that the tree lacks."""
    return chk.roster_unknown_org_units(
        inputs.roster_users(spark, folder), inputs.org_units(spark, folder)
    )


# --- admin diff ------------------------------------------------------------


def match_admins(spark: SparkSession, folder: str) -> DataFrame:
    """Roster grants paired with the held grants satisfying them."""
    return adm.match_admins(inputs.roster_admins(spark, folder), inputs.role_grants(spark, folder))


def admins_to_create(spark: SparkSession, folder: str) -> DataFrame:
    """The admin_create change set."""
    return adm.admins_to_create(
        inputs.roster_admins(spark, folder), inputs.role_grants(spark, folder)
    )


def unrequested_admin_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Held grants of the role that no roster row asks for."""
    return adm.unrequested_admin_grants(
        inputs.role_grants(spark, folder), inputs.roster_admins(spark, folder)
    )


def parent_only_admin_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Grants to create although the role is held on an ancestor OU."""
    grants = inputs.role_grants(spark, folder)
    creates = adm.admins_to_create(inputs.roster_admins(spark, folder), grants)
    return adm.parent_only_admin_grants(creates, grants)


def admin_grant_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster admin: grants held after the admin cycle and org units they cover."""
    grants = inputs.role_grants(spark, folder)
    roster = inputs.roster_admins(spark, folder)
    nxt = adm.apply_admin_grants(grants, writable_rows(adm.admins_to_create(roster, grants)), RESET_ROLE)
    return adm.admin_grant_coverage(roster, nxt, inputs.org_units(spark, folder))


# --- preparation and cycles ---------------------------------------------------


def prep_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user change sets; report rows per change set and region key."""
    report, _ = prepare.prep_users(
        spark,
        inputs.roster_users(spark, folder),
        inputs.pupil_accounts(spark, folder),
        work_folder(spark, "prep_users"),
    )
    return report


def prep_admins(spark: SparkSession, folder: str) -> DataFrame:
    """Write the admin_create change set; report rows per region key."""
    report, _ = prepare.prep_admins(
        spark,
        inputs.roster_admins(spark, folder),
        inputs.role_grants(spark, folder),
        work_folder(spark, "prep_admins"),
    )
    return report


def read_region_change_set(spark: SparkSession, folder: str, region_key: str = "central") -> DataFrame:
    """Prepare the user change sets, then read one region of user_create back."""
    root = work_folder(spark, "read_region_change_set")
    _, run_id = prepare.prep_users(
        spark, inputs.roster_users(spark, folder), inputs.pupil_accounts(spark, folder), root
    )
    rows = read_change_set(spark, root, "user_create", run_id, region_key)
    return rows.drop("updated_at", "region_key")


def _run_user_cycle(spark: SparkSession, folder: str, work: str) -> cycles.UserCycle:
    return cycles.user_sync_cycle(
        spark,
        inputs.roster_users(spark, folder),
        inputs.pupil_accounts(spark, folder),
        inputs.group_members(spark, folder),
        work,
    )


def user_sync_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Full user cycle; returns the next account snapshot."""
    return _run_user_cycle(spark, folder, work_folder(spark, "user_sync_cycle")).snapshot


def undo_user_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the user cycle, then write and check the changes that take it back."""
    work = work_folder(spark, "undo_user_sync")
    return cycles.undo_user_sync(
        _run_user_cycle(spark, folder, work), inputs.pupil_accounts(spark, folder),
        inputs.group_members(spark, folder), work)


def admin_sync_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Full admin cycle; returns the next set of held grants of the role."""
    return cycles.admin_sync_cycle(
        spark,
        inputs.roster_admins(spark, folder),
        inputs.role_grants(spark, folder),
        work_folder(spark, "admin_sync_cycle"),
    ).select("assigned_to", "assigned_org_unit", "role_name")


def pupil_reset_helpers(spark: SparkSession, folder: str) -> DataFrame:
    """Who can reset each active pupil's password after both cycles."""
    return adm.reset_helpers(
        user_sync_cycle(spark, folder), admin_sync_cycle(spark, folder), inputs.directory_users(spark, folder))


LAST_RUN = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def incremental_prep_users(spark: SparkSession, folder: str, last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """Prepare users as of ``last_run``, then bring that up to date; returns new and withdrawn change rows."""
    work = work_folder(spark, "incremental_prep_users")
    roster = inputs.roster_users(spark, folder)
    # Saved by email, these tables stay where they are in all joins that follow.
    history = snaps.save_in_buckets(_pupil_history(spark, folder), f"{work}/history")
    records = snaps.save_in_buckets(
        incremental.records_until(roster, last_run), f"{work}/last_records", by="email").where("email is not null")
    last = snaps.save_in_buckets(
        incremental.change_rows(records, incremental.accounts_until(history, last_run)), f"{work}/last_run", by="owner")
    return incremental.prepare_changes(last, roster, history, last_run, work)


def _planned(spark: SparkSession, folder: str, job: str) -> cycles.PlannedCycle:
    return cycles.plan_user_cycle(
        inputs.roster_users(spark, folder),
        inputs.pupil_accounts(spark, folder),
        work_folder(spark, job),
    )


def apply_user_creates(spark: SparkSession, folder: str) -> DataFrame:
    """Pupil snapshot with the create change set applied."""
    c = _without_account(spark, folder)
    return apply.apply_user_creates(
        inputs.pupil_accounts(spark, folder),
        writable_rows(usr.users_to_create(c, keep_version=True)),
    )


def apply_user_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Pupil snapshot with the update change set applied."""
    c = _with_account(spark, folder)
    return apply.apply_user_updates(
        inputs.pupil_accounts(spark, folder),
        writable_rows(usr.users_to_update(c, keep_version=True)),
    )


def rerun_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The user diff rerun against the snapshot the cycle produces."""
    plan = _planned(spark, folder, "rerun_user_actions")
    return cycles.rerun_user_actions(inputs.roster_users(spark, folder), plan.snapshot)


# --- history and reviews ---------------------------------------------------------


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory account's states over time."""
    return hist.account_history(inputs.directory_users(spark, folder), inputs.directory_reports(spark, folder))


def directory_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Manual edits in the directory that departed from the roster."""
    return hist.directory_drift(account_history(spark, folder), inputs.roster_users(spark, folder))


def _pupil_history(spark: SparkSession, folder: str) -> DataFrame:
    """States over time of the managed domain's accounts."""
    return usr.of_domain(account_history(spark, folder), PUPIL_DOMAIN)


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Pupil accounts that changed since the directory was exported, by digests of both snapshots."""
    work = work_folder(spark, "export_changes")
    snaps.save_with_digests(inputs.pupil_accounts(spark, folder), f"{work}/export")
    snaps.save_with_digests(incremental.accounts_until(_pupil_history(spark, folder)), f"{work}/now")
    return snaps.changed_accounts(spark, f"{work}/export", f"{work}/now")


def account_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts on which roster and directory disagree, seen from both sides.

    The directory is saved once in buckets by email, so neither comparison shuffles it.
    """
    accounts = snaps.save_in_buckets(inputs.pupil_accounts(spark, folder), f"{work_folder(spark, 'account_gaps')}/accounts")
    roster = inputs.roster_users(spark, folder)
    wanted = usr.user_actions(usr.classify_users(roster, accounts)).withColumnRenamed("action", "gap")
    unasked = usr.directory_only_accounts(accounts, roster).select(
        F.col("primary_email").alias("email"), F.lit(None).cast("string").alias("region"), F.lit("not_in_roster").alias("gap"))
    return wanted.unionByName(unasked)


def daily_sync_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that awaited a create or an update at the end of each past day, per region."""
    return backlog.daily_sync_backlog(inputs.roster_users(spark, folder), _pupil_history(spark, folder))


def admin_access_review(spark: SparkSession, folder: str) -> DataFrame:
    """Holder, redundancy and reach of every held password-reset grant."""
    return adm.admin_access_review(
        inputs.role_grants(spark, folder), inputs.directory_users(spark, folder), inputs.pupil_accounts(spark, folder))


# --- groups ------------------------------------------------------------------


def group_sync_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Region groups to sync and the OU subtree each mirrors."""
    return grp.group_sync_targets(usr.distinct_groups(_classified(spark, folder)))


def multi_region_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the roster lists under several regions."""
    return grp.multi_region_groups(usr.distinct_groups(_classified(spark, folder)))


def _membership(spark: SparkSession, folder: str, job: str):
    plan = _planned(spark, folder, job)
    targets = write_table(plan.targets, f"{work_folder(spark, job)}/targets")
    desired = grp.ou_subtree_members(plan.snapshot, targets)
    sync = grp.membership_sync(desired, inputs.group_members(spark, folder), targets)
    return desired, sync, targets


def ou_subtree_members(spark: SparkSession, folder: str) -> DataFrame:
    """Desired members of each target group from the next snapshot."""
    desired, _, _ = _membership(spark, folder, "ou_subtree_members")
    return desired


def group_membership_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Adds and removes that make each target group match its subtree."""
    _, sync, _ = _membership(spark, folder, "group_membership_delta")
    return grp.group_membership_delta(sync)


def next_group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Membership table after the sync."""
    _, sync, _ = _membership(spark, folder, "next_group_members")
    return grp.next_group_members(sync)


def region_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain members per target group before and after the sync."""
    _, sync, targets = _membership(spark, folder, "region_member_counts")
    return grp.region_member_counts(sync, targets)


def membership_removal_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each plain member removed by the group sync is removed."""
    plan = _planned(spark, folder, "membership_removal_reasons")
    work = work_folder(spark, "membership_removal_reasons")
    targets = write_table(plan.targets, f"{work}/targets")
    snapshot = write_table(plan.snapshot, f"{work}/snapshot")
    desired = grp.ou_subtree_members(snapshot, targets)
    sync = grp.membership_sync(desired, inputs.group_members(spark, folder), targets)
    return grp.membership_removal_reasons(sync, snapshot, targets)


def region_key_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored region spellings per change-set partition key."""
    return chk.region_key_spellings(inputs.roster_users(spark, folder))


def approx_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct members per group."""
    return grp.approx_group_sizes(inputs.group_members(spark, folder))


# --- org-unit tree -------------------------------------------------------------


def ou_tree_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All ancestor/descendant pairs of the OU tree."""
    checkpoint_root(spark)
    return tree.ou_tree_closure(inputs.org_units(spark, folder))


def ou_subtree_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pupil accounts in each unit's subtree, total and active."""
    return tree.ou_subtree_account_counts(
        inputs.org_units(spark, folder), inputs.pupil_accounts(spark, folder)
    )


# --- streaming -------------------------------------------------------------------


def _run_stream(spark: SparkSession, folder: str, job: str, with_actions: bool):
    work = work_folder(spark, job)
    stream = rs.read_roster_stream(spark, f"{folder.rstrip('/')}/roster_users.parquet")
    rs.run_roster_upsert(
        stream,
        f"{work}/roster_latest",
        f"{work}/checkpoint",
        accounts=inputs.pupil_accounts(spark, folder) if with_actions else None,
        actions_table=f"{work}/actions" if with_actions else None,
    )
    return work


def upsert_roster_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the roster into a table keyed by email keeping the newest record."""
    work = _run_stream(spark, folder, "upsert_roster_latest", with_actions=False)
    return rs.read_keyed_roster(spark, f"{work}/roster_latest")


def stream_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous user diff over the streamed roster."""
    work = _run_stream(spark, folder, "stream_user_actions", with_actions=True)
    return rs.read_current_actions(spark, f"{work}/actions")


def stream_region_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pending creates and updates per region from the continuous diff."""
    work = _run_stream(spark, folder, "stream_region_action_counts", with_actions=True)
    return rs.region_action_counts(rs.read_current_actions(spark, f"{work}/actions"))


def continuous_directory_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stream roster and directory changes in, apply what they require and return it."""
    work = _run_stream(spark, folder, "continuous_directory_reconcile", with_actions=False)
    dr.run_directory_upsert(
        dr.read_directory_stream(spark, f"{folder.rstrip('/')}/directory_users.parquet"),
        f"{work}/directory_state",
        f"{work}/directory_checkpoint",
    )
    return dr.converge(
        rs.compact_roster(spark, f"{work}/roster_latest"),
        f"{work}/directory_state",
        inputs.group_members(spark, folder),
        f"{work}/converged",
    ).changes


def live_group_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Stream account reports in; who belonged to which region group from when to when."""
    work = work_folder(spark, "live_group_memberships")
    targets = write_table(group_sync_targets(spark, folder), f"{work}/targets")
    live_groups.run_live_groups(
        live_groups.read_report_stream(spark, f"{folder.rstrip('/')}/directory_reports.parquet"),
        inputs.directory_users(spark, folder), targets, work)
    return live_groups.read_memberships(spark, work)
