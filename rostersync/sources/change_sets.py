"""Change-set sink: CSV files partitioned by lower-cased region, one folder per run.

Layout under a change-set root::

    <root>/<change set>/run=<run id>/region_key=<lower(region)>/part-*.csv
    <root>/_runs/            append-only log of completed runs

A run writes every change set into its own new ``run=`` folder and appends
one record to ``_runs`` only after all of them are written.  Readers open the
newest run in that log, so only the latest complete run is readable: an
empty run hides every earlier file, and a run that died half way is never
seen.  Nothing is overwritten or deleted, which keeps a rerun after a failure
safe.  Files of earlier runs hold initial passwords; whoever owns the folder
should give it a retention rule.

``region`` keeps its original case inside the files; ``region_key`` is the
folder name.  Rows with a null region are not written (a region is what the
apply step iterates over), and are reported instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync.session import new_run_id
from rostersync.sources.literal_frames import empty_frame
from rostersync.sources.schemas import CHANGE_SET_SCHEMAS
from rostersync.sources.text_formats import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

# Folder value of the empty region key; Spark keeps no difference between '' and null there.
EMPTY_KEY = "\u0001"

RUN_LOG = "_runs"
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("change_sets", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

def writable_rows(df: DataFrame, by: str = "region") -> DataFrame:
    """The rows the sink writes, with their ``region_key``: non-null region only."""
    return df.filter(F.col(by).isNotNull()).withColumn("region_key", F.lower(F.col(by)))


def write_change_set(df: DataFrame, root: str, name: str, run_id: str, by: str = "region") -> None:
    """Write one change set of a run, partitioned by ``lower(by)``.

    A ``rebalance`` on the region key lets adaptive execution size the write
    tasks: a region holding a large share of the rows is split over several
    tasks (and files), and small regions are packed together, so there is
    neither one huge task nor a file per region per input split.
    """
    (
        writable_rows(df, by)
        .replace("", EMPTY_KEY, "region_key")
        .hint("rebalance", "region_key")
        .write.mode("errorifexists")
        .partitionBy("region_key")
        .options(**CSV_WRITE_OPTIONS)
        .csv(f"{root}/{name}/run={run_id}")
    )


def commit_run(spark: SparkSession, root: str, run_id: str, names: list[str]) -> None:
    """Record a completed run; from now on readers see it as the latest."""
    spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.array(*[F.lit(n) for n in names]).alias("change_sets"),
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").json(f"{root}/{RUN_LOG}")


def write_change_sets(
    spark: SparkSession, frames: dict[str, DataFrame], root: str, by: str = "region"
) -> str:
    """Write several change sets as one run and commit it; returns the run id."""
    run_id = new_run_id()
    for name, df in frames.items():
        write_change_set(df, root, name, run_id, by)
    commit_run(spark, root, run_id, list(frames))
    return run_id


def latest_run(spark: SparkSession, root: str, name: str) -> str:
    """Id of the newest committed run that wrote ``name``; raises when there is none."""
    try:
        log = spark.read.schema(RUN_LOG_SCHEMA).json(f"{root}/{RUN_LOG}")
        row = log.filter(F.array_contains("change_sets", name)).agg(F.max("run_id").alias("run_id")).first()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no committed change-set run under {root}") from exc
    if row is None or row["run_id"] is None:
        raise FileNotFoundError(f"no committed change-set run under {root}")
    return row["run_id"]


class SupersededRunError(ValueError):
    """A change set of an earlier run was asked for."""


def change_set_schema(name: str) -> T.StructType:
    return T.StructType(
        CHANGE_SET_SCHEMAS[name].fields + [T.StructField("region_key", T.StringType())]
    )


def read_change_set(
    spark: SparkSession,
    root: str,
    name: str,
    run_id: str | None = None,
    region_key: str | None = None,
) -> DataFrame:
    """Read a change set back with its declared schema, for all regions or one.

    The ``region_key`` filter prunes partitions, so only that region's files
    are opened.  A region with nothing written gives zero rows.  Only the latest
    run can be read; naming an earlier one raises :class:`SupersededRunError`.
    """
    latest = latest_run(spark, root, name)
    if run_id not in (None, latest):
        raise SupersededRunError(f"run {run_id} of {name} was replaced by {latest}")
    schema = change_set_schema(name)
    try:
        df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(
            f"{root}/{name}/run={latest}"
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = empty_frame(spark, schema)
    if region_key is not None:
        df = df.filter(F.col("region_key") == F.lit(region_key or EMPTY_KEY))
    return df.replace(EMPTY_KEY, "", "region_key")


def change_set_report(name: str, df: DataFrame, by: str = "region") -> DataFrame:
    """Rows written per ``region_key``, plus a null key with the rows left out.

    The null-key row is always present, with 0 when every row had a region.
    """
    spark = df.sparkSession
    counted = df.groupBy(F.lower(F.col(by)).alias("region_key")).agg(F.count("*").alias("rows"))
    zero = spark.range(1).select(
        F.lit(None).cast("string").alias("region_key"), F.lit(0).cast("bigint").alias("rows")
    )
    return (
        counted.unionByName(zero)
        .groupBy("region_key")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .select(F.lit(name).alias("change_set"), "region_key", "rows")
    )


def write_report(spark: SparkSession, frames: dict[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Write the reports of a run's change sets as one table and read it back."""
    path = f"{root}/_reports/run={run_id}"
    reduce(DataFrame.unionByName, (change_set_report(n, df) for n, df in frames.items())).write.parquet(path)
    return spark.read.parquet(path)


# Ledger of applied change sets: which (run, change set, region key) reached
# a written snapshot.  Append-only, so a restart can tell finished regions
# from the ones to apply again.
LEDGER = "_applied"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("change_set", T.StringType()),
        T.StructField("region_key", T.StringType()),
        T.StructField("applied_at", T.TimestampType()),
    ]
)


def record_applied(root: str, run_id: str, change_set: str, change_rows: DataFrame) -> None:
    """Append the region keys of ``change_rows`` to the ledger as applied."""
    record_applied_sets(root, run_id, {change_set: change_rows})


def record_applied_sets(root: str, run_id: str, change_sets: dict[str, DataFrame]) -> None:
    """Append the region keys of several change sets to the ledger in one write."""
    keyed = None
    for name, rows in change_sets.items():
        part = rows.select(F.lit(name).alias("change_set"), "region_key")
        keyed = part if keyed is None else keyed.unionByName(part)
    (
        keyed.distinct()
        .select(
            F.lit(run_id).alias("run_id"),
            "change_set",
            "region_key",
            F.current_timestamp().alias("applied_at"),
        )
        .coalesce(1)
        .write.mode("append")
        .json(f"{root}/{LEDGER}")
    )


def applied_region_keys(spark: SparkSession, root: str, run_id: str, change_set: str) -> DataFrame:
    """Region keys of a change set recorded as applied (possibly none)."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).json(f"{root}/{LEDGER}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        ledger = empty_frame(spark, LEDGER_SCHEMA)
    return (
        ledger.filter((F.col("run_id") == run_id) & (F.col("change_set") == change_set))
        .select("region_key")
        .distinct()
    )


def unapplied(spark: SparkSession, root: str, run_id: str, change_set: str, rows: DataFrame) -> DataFrame:
    """The rows of ``change_set`` whose region key is not recorded as applied."""
    done = applied_region_keys(spark, root, run_id, change_set).withColumnRenamed(
        "region_key", "__done"
    )
    return rows.join(done, rows["region_key"].eqNullSafe(done["__done"]), "left_anti")
