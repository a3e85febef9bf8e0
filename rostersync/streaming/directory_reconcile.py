"""Keep accounts and group memberships converged while both sides change.

Two streams feed the reconciliation:

* roster records, upserted by email keeping the newest ``updated_at``
  (:mod:`rostersync.streaming.roster_stream`);
* directory account rows as the directory reports them; the newest report of
  an account is its current state.

Each stream has its own checkpoint and keyed table, so either can restart
without the other.  :func:`converge` reads the current state of both, finds the
account creates and updates and the group member additions and removals that
are needed, and applies them: the next accounts become the directory table's
state, on which later reports build, and the next memberships are returned.
Repeating it leaves only changes that never settle: rows without a region,
which are not applied, and accounts with a null in a compared attribute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync.functions.columns import email_domain
from rostersync.operators import users as usr
from rostersync.plans.cycles import plan_user_cycle, sync_groups, write_table
from rostersync.plans.settings import PUPIL_DOMAIN, STUDENT_OU_PREFIX
from rostersync.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA
from rostersync.sources.tables import scan_directory_users
from rostersync.streaming import keyed_table
from rostersync.streaming.roster_stream import file_stream_path

# An account report with the time and name of the file that brought it.
REPORT_SCHEMA = T.StructType([
    *ACCOUNT_SCHEMA.fields, T.StructField("file_time", T.TimestampType()),
    T.StructField("file_name", T.StringType())])


@dataclass
class Converged:
    """What was changed, and the state after it."""

    changes: DataFrame
    accounts: DataFrame
    members: DataFrame


def read_directory_stream(spark: SparkSession, path: str) -> DataFrame:
    """Directory account reports (Parquet) under ``path`` as a stream."""
    schema = spark.read.parquet(path).schema
    return scan_directory_users(
        spark.readStream.schema(schema).parquet(file_stream_path(path)),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_name"),
    )


def run_directory_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch of account reports to the keyed table."""

    def append(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_layer(batch, table, batch_id)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_directory_state(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """Current accounts: each account's newest report by batch, then by file time and name."""
    order = ["batch_id", "file_time", "file_name"]
    return keyed_table.newest_rows(
        spark, table, REPORT_SCHEMA, "primary_email", order, upto).select(*ACCOUNT_COLUMNS)


def converge(
    roster_latest: DataFrame,
    directory_table: str,
    members: DataFrame,
    work: str,
    domain: str = PUPIL_DOMAIN,
    ou_prefix: str = STUDENT_OU_PREFIX,
) -> Converged:
    """Find and apply all changes that accounts and memberships need now.

    ``changes`` has ``change_kind`` (account or membership), ``email``,
    ``group_email``, ``region`` and ``action``.  ``work`` is a new folder.
    """
    spark = roster_latest.sparkSession
    upto = keyed_table.last_batch(spark, directory_table)
    directory = write_table(read_directory_state(spark, directory_table, upto), f"{work}/directory")
    plan = plan_user_cycle(
        roster_latest, usr.snapshot_domain_users(directory, domain), work, ou_prefix)
    snapshot = write_table(plan.snapshot, f"{work}/snapshot")
    targets = write_table(plan.targets, f"{work}/targets")
    delta, next_members = sync_groups(snapshot, members, targets, work)

    in_domain = F.coalesce(email_domain("primary_email") == domain.lower(), F.lit(False))
    others = directory.filter(~in_domain)
    accounts = others.unionByName(
        snapshot.join(others.select("primary_email"), "primary_email", "left_anti"))
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields[-2:]]
    state = keyed_table.write_base(accounts.select("*", *nothing), directory_table, upto)

    account_changes = usr.user_actions(plan.classified).select(
        F.lit("account").alias("change_kind"),
        "email",
        F.lit(None).cast("string").alias("group_email"),
        "region",
        "action",
    )
    member_changes = delta.select(
        F.lit("membership").alias("change_kind"),
        F.col("member_email").alias("email"),
        "group_email",
        F.lit(None).cast("string").alias("region"),
        "action",
    )
    return Converged(
        account_changes.unionByName(member_changes), state.select(*ACCOUNT_COLUMNS), next_members)
