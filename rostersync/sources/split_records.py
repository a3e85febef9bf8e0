"""Find the records of one large quoted text file in parallel.

A record ends at a mark (a line break in CSV, a closing brace in a JSON array, a comma between
the cells of a column), but not at one inside quotes.  Whether a mark is inside quotes depends on all quotes before it, so the
file is cut at every mark, whatever it means, and Spark reads the pieces in many blocks:

* Each block counts the pieces with an odd number of quotes.  A prefix sum over the blocks of
  a file tells whether a block begins inside quotes.
* In a block without such pieces, all are whole records or all are parts of one.  Nearly all
  blocks are like that, and their records stay where they are.
* In the others, the same sum runs on over the pieces.  Pieces between two odd ones belong
  together, across blocks if need be, and are joined to one record again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rostersync.session import work_folder


def count_quotes(text: Column) -> Column:
    """Double quotes in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def count_json_quotes(text: Column) -> Column:
    """Double quotes that open or close a JSON string: those not escaped by a backslash."""
    for escaped in ("\\\\", '\\"'):
        text = F.replace(text, F.lit(escaped), F.lit(""))
    return count_quotes(text)


def split_records(
    spark: SparkSession, path: str, mark: str, quotes: Callable[[Column], Column] = count_quotes
) -> DataFrame:
    """The records of text files as rows (file, block, at, record), without the ``mark`` that ends them.

    In a file, records stand in the order of ``block`` and ``at``.  What follows the last mark is
    a record too, unless it is empty.  A file that ends inside
    quotes fails the job.  No task holds more than a block of a file or one record.
    """
    pieces = spark.read.text(path, lineSep=mark).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        "value", F.pmod(quotes(F.col("value")), F.lit(2)).alias("odd"))
    placed = pieces.withColumn("at", F.monotonically_increasing_id())
    earlier = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    counted = pieces.groupBy("file", "block").agg(F.sum("odd").alias("n"))
    odd_file = F.pmod(F.sum("n").over(W.partitionBy("file")), F.lit(2)) == 1
    # One small row for each block.  Read back, the table's size is known when joins are planned.
    out = work_folder(spark, "blocks")
    counted.select(
        F.col("file").alias("of_file"), F.col("block").alias("of_block"), "n",
        F.when(odd_file, F.raise_error(F.concat("file", F.lit(" ends inside quotes"))).cast("long"))
        .otherwise(F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("before"),
    ).write.parquet(out)
    blocks = spark.read.parquet(out)

    same = (F.col("file") == F.col("of_file")) & (F.col("block") == F.col("of_block"))
    plain = (F.col("n") == 0) & (F.col("before") % 2 == 0)
    whole = placed.join(blocks.where(plain), same).select("file", "block", "at", F.col("value").alias("record"))

    in_block = W.partitionBy("file", "block").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    passed = F.col("before") + F.coalesce(F.sum("odd").over(in_block), F.lit(0))
    alone = (F.col("passed") % 2 == 0) & (F.col("odd") == 0)
    joined = (
        placed.join(blocks.where(~plain), same)
        .withColumn("passed", passed)
        # Odd pieces 1 and 2 of a file enclose a record, 3 and 4 the next; other pieces are alone.
        .groupBy("file", F.when(alone, -1 - F.col("at")).otherwise(F.col("passed").bitwiseOR(F.lit(1))).alias("record"))
        .agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("pieces"))
        .select("file", F.col("pieces")[0]["block"].alias("block"), F.col("pieces")[0]["at"].alias("at"),
                F.array_join(F.col("pieces.value"), mark).alias("record"))
    )
    return whole.union(joined)
