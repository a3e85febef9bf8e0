"""Region group memberships over time, kept current while account reports stream in.

Each micro-batch of reports is added to a log.  For the accounts it names, and no others,
the memberships are worked out again from all their reports, so late reports correct what was
found before.  The table keeps each account's newest memberships, and what a batch changed in
them is written as joins and leaves.  A batch replayed after a restart compares with the
state before it and so writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from rostersync.functions.columns import ancestor_paths
from rostersync.operators.history import account_history
from rostersync.operators.users import of_domain
from rostersync.plans.settings import PUPIL_DOMAIN
from rostersync.sources.schemas import ACCOUNT_SCHEMA
from rostersync.sources.tables import scan_directory_reports
from rostersync.streaming import keyed_table
from rostersync.streaming.roster_stream import file_stream_path

REPORTS = T.StructType([
    *ACCOUNT_SCHEMA.fields, T.StructField("report_id", T.LongType()), T.StructField("reported_at", T.TimestampType())])
PERIODS = T.ArrayType(T.StructType([
    T.StructField("group_email", T.StringType()), T.StructField("joined_at", T.TimestampType()),
    T.StructField("left_at", T.TimestampType())]))
MEMBERSHIPS = T.StructType([T.StructField("member_email", T.StringType()), T.StructField("periods", PERIODS)])


def membership_periods(history: DataFrame, targets: DataFrame) -> DataFrame:
    """(group_email, member_email, joined_at, left_at) for accounts with a ``history`` of states.

    An account belongs to a group while it is active and its org unit is in one of the
    group's subtrees.  States that follow one another are one membership.
    """
    in_time = W.partitionBy("primary_email").orderBy(F.col("valid_from").asc_nulls_first())
    belongs = (
        history.withColumn("k", F.row_number().over(in_time)).where(~F.coalesce("is_suspended", F.lit(False)))
        .select("primary_email", "k", "valid_from", "valid_to",
                F.explode(ancestor_paths("org_unit_path", root_covers_all=False)).alias("ou_root"))
        .join(targets.select("ou_root", "group_email"), "ou_root").drop("ou_root").distinct()
    )
    run = F.col("k") - F.row_number().over(W.partitionBy("group_email", "primary_email").orderBy("k"))
    return belongs.withColumn("run", run).groupBy("group_email", F.col("primary_email").alias("member_email"), "run").agg(
        F.min_by("valid_from", "k").alias("joined_at"), F.max_by("valid_to", "k").alias("left_at")).drop("run")


def _by_account(accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """One row for each account (member_email) with its memberships, maybe none."""
    lists = periods.groupBy("member_email").agg(F.array_sort(F.collect_list(
        F.struct("group_email", "joined_at", "left_at"))).alias("periods"))
    return accounts.join(lists, "member_email", "left").select(
        "member_email", F.coalesce("periods", F.array().cast(PERIODS)).alias("periods"))


def read_memberships(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """(group_email, member_email, joined_at, left_at) as of the last batch, or batch ``upto``."""
    rows = keyed_table.newest_rows(spark, f"{folder}/memberships", MEMBERSHIPS, "member_email", ["batch_id"], upto)
    return rows.select("member_email", F.explode("periods").alias("p")).select(
        "p.group_email", "member_email", "p.joined_at", "p.left_at")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch changed: memberships that are ``new`` or ``withdrawn``; a leave is both."""
    return spark.read.parquet(f"{folder}/changes/layers").distinct()


def read_report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Account report files (Parquet) under ``path`` as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return scan_directory_reports(reader.parquet(file_stream_path(path)))


def run_live_groups(
    stream: DataFrame, accounts: DataFrame, targets: DataFrame, folder: str, domain: str = PUPIL_DOMAIN
) -> None:
    """Take in all reports that have arrived.  Run again with the same ``folder``, it goes on from there.

    ``accounts`` is the export that precedes all reports, ``targets`` names the groups and
    their subtrees.
    """
    spark = accounts.sparkSession
    accounts = of_domain(accounts, domain)
    if keyed_table.last_batch(spark, f"{folder}/memberships") < 0:
        first = account_history(accounts, accounts.limit(0).select(
            "*", F.lit(0).cast("long").alias("report_id"), F.lit(None).cast("timestamp").alias("reported_at")))
        keyed_table.write_base(_by_account(
            accounts.select(F.col("primary_email").alias("member_email")), membership_periods(first, targets)),
            f"{folder}/memberships", -1)

    def update(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_layer(of_domain(batch, domain), f"{folder}/reports", batch_id)
        log = spark.read.schema(T.StructType([*REPORTS.fields, keyed_table.BATCH])).parquet(f"{folder}/reports/layers")
        log = log.where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("primary_email").distinct()
        history = account_history(
            accounts.join(touched, "primary_email", "left_semi"), log.join(touched, "primary_email", "left_semi"))
        named = touched.withColumnRenamed("primary_email", "member_email")
        now = _by_account(named, membership_periods(history, targets)).persist()
        before = keyed_table.newest_rows(
            spark, f"{folder}/memberships", MEMBERSHIPS, "member_email", ["batch_id"], batch_id - 1)
        both = now.join(before.withColumnRenamed("periods", "old"), "member_email", "left").withColumn(
            "old", F.coalesce("old", F.array().cast(PERIODS)))
        marked = lambda a, b, change: F.transform(F.array_except(a, b), lambda p: F.struct(F.lit(change).alias("change"), p.alias("p")))
        changes = both.select("member_email", F.explode(F.concat(
            marked("periods", "old", "new"), marked("old", "periods", "withdrawn"))).alias("c"))
        keyed_table.append_layer(changes.select("c.change", "member_email", "c.p.*"), f"{folder}/changes", batch_id)
        keyed_table.append_layer(now, f"{folder}/memberships", batch_id)
        now.unpersist()

    stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
