"""Roster records arriving as a stream, upserted into a table keyed by email.

The stream keeps one record per email in Spark's state store: a streaming
``groupBy(email)`` with ``max_by(record, updated_at)``.  In update mode each
micro-batch emits the current newest record of every email it touched, so a
late, older record never replaces a newer one.  ``foreachBatch`` upserts those
records into the keyed table and, when directory accounts are given, writes
each touched email's current action next to them.

The keyed table is stored as batch layers over a compacted base
(:mod:`rostersync.streaming.keyed_table`); reading it takes the newest record per
email.  A micro-batch replayed after a restart writes the
same records again, which the read resolves to one row, so the result has no
lost or doubled rows whatever the arrival order, batch sizes or restarts.
Progress lives in the query's checkpoint folder, which must be on shared
storage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync.operators import users as usr
from rostersync.sources.schemas import ROSTER_USERS_SCHEMA
from rostersync.sources.tables import scan_roster_users
from rostersync.streaming import keyed_table

ROSTER_COLUMNS = [f.name for f in ROSTER_USERS_SCHEMA.fields]
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
NEWEST = ["updated_at", "batch_id"]


def file_stream_path(path: str) -> str:
    """A path a file stream source accepts: a single file is watched by a one-file glob.

    Paths that already hold a glob pattern are returned as they are.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_roster_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster files (Parquet) under ``path`` as a stream with the declared schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return scan_roster_users(reader.parquet(file_stream_path(path)))


def latest_per_email(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the newest record of each non-null email.

    Records that tie on ``updated_at``, or all lack it, are ordered by their values.
    """
    return (
        stream.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max(F.struct("updated_at", F.struct(*ROSTER_COLUMNS).alias("row"))).alias("__newest"))
        .select("__newest.row.*")
    )


def _actions_of(batch: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current outcome of each email in ``batch`` (one account per email at most).

    The accounts are first cut down to the batch's emails with a semi join.
    """
    emails = batch.select(F.col("email").alias("primary_email")).distinct()
    touched = accounts.join(emails, "primary_email", "left_semi")
    return usr.classify_users(batch, touched).select(
        "email",
        "region",
        F.col("outcome").alias("action"),
        "updated_at",
    )


def run_roster_upsert(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    accounts: DataFrame | None = None,
    actions_table: str | None = None,
    available_now: bool = True,
):
    """Start the upsert stream; with ``available_now`` wait until the input is consumed.

    ``accounts`` (a static domain snapshot) and ``actions_table`` switch on
    the continuous diff.  Returns the streaming query.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            keyed_table.append_layer(batch, table, batch_id)
            if accounts is not None and actions_table:
                keyed_table.append_layer(_actions_of(batch, accounts), actions_table, batch_id)
        finally:
            batch.unpersist()

    writer = (
        latest_per_email(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    if accounts is not None and available_now:
        # Read the directory once for all micro-batches of this run.
        accounts = accounts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        query = writer.start()
        if available_now:
            query.awaitTermination()
    finally:
        if accounts is not None and available_now:
            accounts.unpersist()
    return query


def read_keyed_roster(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The keyed table: newest record per email, the eleven roster columns."""
    return keyed_table.newest_rows(spark, table, ROSTER_USERS_SCHEMA, "email", NEWEST, upto)


def compact_roster(spark: SparkSession, table: str) -> DataFrame:
    """Write the newest record per email as the table's base and return those records."""
    upto = keyed_table.last_batch(spark, table)
    return keyed_table.write_base(read_keyed_roster(spark, table, upto), table, upto)


def read_current_actions(spark: SparkSession, actions_table: str) -> DataFrame:
    """``email, region, action`` of every email whose newest record needs an action."""
    latest = keyed_table.newest_rows(spark, actions_table, ACTION_SCHEMA, "email", NEWEST)
    return latest.select("email", "region", "action").filter(F.col("action").isin(*usr.ACTIONS))


def region_action_counts(actions: DataFrame) -> DataFrame:
    """Pending actions per region (null is one region) and action."""
    return actions.groupBy("region", "action").agg(F.count("*").alias("rows"))
