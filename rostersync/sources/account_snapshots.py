"""Account snapshots saved so that later jobs needn't read or move all accounts again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rostersync.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA

# Accounts are dealt to ranges by a hash of their email, and ranges to parts, the folders on disk.
RANGES, PARTS = 65_536, 64


def save_in_buckets(
    accounts: DataFrame, path: str, buckets: int | None = None, by: str = "primary_email"
) -> DataFrame:
    """Save accounts at a new ``path`` as a catalog table in buckets by email, and return the table.

    Joins and groupings on the email column ``by`` then read the buckets where they are; only the
    other side is shuffled.  The default is one bucket for each shuffle partition.
    """
    spark = accounts.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"accounts_{uuid.uuid4().hex}"
    (
        accounts.repartition(n, by)
        .write.mode("errorifexists").bucketBy(n, by).sortBy(by)
        .option("path", path).saveAsTable(table)
    )
    return spark.table(table)


def save_with_digests(accounts: DataFrame, path: str) -> None:
    """Save accounts at a new ``path`` with a digest of each range: its rows and the sum of their hashes."""
    spot = F.pmod(F.xxhash64("primary_email"), F.lit(RANGES)).cast("int")
    (
        accounts.select(*ACCOUNT_COLUMNS, spot.alias("range"))
        .withColumn("part", F.col("range") % PARTS)
        .hint("rebalance", "part")
        .write.mode("errorifexists").partitionBy("part").parquet(f"{path}/accounts")
    )
    # A hash passes over nulls, so each column also says whether it has one.
    values = [v for c in ACCOUNT_COLUMNS for v in (F.col(c), F.col(c).isNull())]
    (
        _read(accounts.sparkSession, path)
        .groupBy("range")
        .agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("hashes"))
        .write.mode("errorifexists").parquet(f"{path}/digests")
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*ACCOUNT_SCHEMA.fields, StructField("range", IntegerType()), StructField("part", IntegerType())])
    return spark.read.schema(schema).parquet(f"{path}/accounts")


def differing_ranges(spark: SparkSession, before: str, now: str) -> DataFrame:
    """Ranges (range) whose digests differ between two saved snapshots, at most ``RANGES``."""
    both = spark.read.parquet(f"{before}/digests").unionByName(spark.read.parquet(f"{now}/digests"))
    digest = F.struct("rows", "hashes")
    return both.groupBy("range").agg(F.count("*").alias("n"), F.min(digest).alias("a"), F.max(digest).alias("b")).where(
        "n = 1 or a <> b").select("range")


def changed_accounts(spark: SparkSession, before: str, now: str) -> DataFrame:
    """Accounts (primary_email, change, attributes) that differ between two saved snapshots.

    ``change`` is added, removed or changed; ``attributes`` lists what changed.  Neither
    snapshot needs times of change: only parts with a range that differs are read, and only
    accounts of these ranges are joined.
    """
    ranges = differing_ranges(spark, before, now)
    parts = [r[0] for r in ranges.select(F.col("range") % PARTS).distinct().collect()]
    state = ACCOUNT_COLUMNS[1:]

    def side(path: str, name: str) -> DataFrame:
        rows = _read(spark, path).where(F.col("part").isin(parts)).join(ranges, "range", "left_semi")
        return rows.select("primary_email", F.struct(*state).alias(name))

    names = F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in state))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        side(before, "old").join(side(now, "new"), "primary_email", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select("primary_email", change.alias("change"),
                F.when(change == "changed", F.array_compact(names)).otherwise(F.array().cast("array<string>")).alias("attributes"))
    )
