"""Tables that hold the newest row of each key while a stream adds to them.

Every micro-batch appends a layer, a folder ``batch_id=<n>``.  A compaction writes the
newest row of each key as a base and logs up to which batch it reaches.  Reading takes
the newest base and only the layers after it, so its cost follows the number of keys and
not the age of the stream.  Nothing is overwritten: a batch replayed after a restart adds
the same rows again, which the read resolves to one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync.session import new_run_id
from rostersync.sources.literal_frames import empty_frame

BATCH = T.StructField("batch_id", T.LongType())
BASES = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("upto", T.LongType()),
    T.StructField("path", T.StringType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return empty_frame(spark, schema)


def _newest_base(spark: SparkSession, table: str) -> Row | None:
    log = _read_or_empty(spark, f"{table}/bases_log", BASES)
    return log.agg(F.max(F.struct(*BASES.names)).alias("newest")).first().newest


def append_layer(batch: DataFrame, table: str, batch_id: int) -> None:
    """Add the rows of one micro-batch."""
    batch.write.mode("append").parquet(f"{table}/layers/batch_id={batch_id}")


def last_batch(spark: SparkSession, table: str) -> int:
    """The newest batch of the table, -1 if it has none."""
    layers = _read_or_empty(spark, f"{table}/layers", T.StructType([BATCH]))
    base = _newest_base(spark, table)
    newest = layers.agg(F.max("batch_id")).first()[0]
    return max(-1 if newest is None else newest, -1 if base is None else base.upto)


def newest_rows(
    spark: SparkSession, table: str, schema: T.StructType, key: str, order: list[str],
    upto: int | None = None,
) -> DataFrame:
    """The row of greatest ``order`` for each ``key``; ties are ordered by the row's values.

    ``order`` names columns of ``schema`` or ``batch_id``.  Batches after ``upto`` are left out.
    """
    rows = _read_or_empty(spark, f"{table}/layers", T.StructType([*schema.fields, BATCH]))
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    base = _newest_base(spark, table)
    if base is not None:
        compacted = spark.read.schema(schema).parquet(base.path)
        rows = rows.where(F.col("batch_id") > base.upto).unionByName(
            compacted.withColumn("batch_id", F.lit(base.upto).cast("bigint")))
    newest = F.max(F.struct(*order, F.struct(*schema.names).alias("row")))
    return rows.groupBy(key).agg(newest.alias("__newest")).select("__newest.row.*")


def write_base(rows: DataFrame, table: str, upto: int) -> DataFrame:
    """Make ``rows``, one for each key, the state of the table after batch ``upto``."""
    spark = rows.sparkSession
    before = _newest_base(spark, table)
    path = f"{table}/bases/{new_run_id()}"
    rows.write.parquet(path)
    number = 0 if before is None else before.number + 1
    spark.range(1).select(
        F.lit(number).cast("bigint").alias("number"), F.lit(upto).cast("bigint").alias("upto"),
        F.lit(path).alias("path")).write.mode("append").parquet(f"{table}/bases_log")
    return spark.read.parquet(path)
