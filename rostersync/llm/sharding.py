"""Lay documents out along a Hilbert curve and cut the order into equal shards.

Each metadata dimension is quantised into a few bins of about equal share.  The cells
of this grid are visited along a Hilbert curve, whose neighbours differ in one
dimension by one bin, so a shard covers a compact block of cells and a reader that
filters on any of the dimensions can skip most files.

Ranks come from counts: rows per cell and part of a cell first, then an order inside
each part only, so no task sees more than a small part of a crowded cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

PARTS = 256


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Position of a grid point on the Hilbert curve (Skilling's transform)."""
    x, top = list(point), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                t = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= t
                x[i] ^= t
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    t, q = 0, top
    while q > 1:
        if x[-1] & q:
            t ^= q - 1
        q >>= 1
    index = 0
    for b in reversed(range(bits)):
        for v in x:
            index = index << 1 | ((v ^ t) >> b & 1)
    return index


def curve_cells(dims: int, bits: int) -> list[int]:
    """The curve index of every grid point, by the point's coordinates read as one number."""
    mask = (1 << bits) - 1
    return [hilbert_index(tuple(p >> bits * (dims - 1 - d) & mask for d in range(dims)), bits)
            for p in range(1 << bits * dims)]


def bin_borders(df: DataFrame, column: Column, bits: int) -> list:
    """Up to 2**bits - 1 values that cut the rows into bins of about equal share."""
    counts = df.groupBy(column.alias("v")).agg(F.count("*").alias("n")).where("v is not null")
    share = F.sum("n").over(W.orderBy("v").rowsBetween(W.unboundedPreceding, -1)) / F.sum("n").over(
        W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    bins = counts.withColumn("bin", F.floor(F.coalesce(share, F.lit(0)) * (1 << bits)))
    return sorted(r[0] for r in bins.where("bin > 0").groupBy("bin").agg(F.min("v")).select("min(v)").collect())


def shard_by_curve(
    docs: DataFrame, dimensions: dict[str, Column], shards: int, tie: Column, bits: int = 3,
) -> DataFrame:
    """``docs`` with ``curve`` (cell on the curve), ``shard`` from 0 and gapless ``slot`` in it.

    Shards hold the same number of rows, at most one apart.  Dimensions should have few
    distinct values (bin sizes and lengths first); their bins are found from exact counts.
    ``tie`` orders the rows of a cell; equal rows may swap their slots.  Nulls go to the
    first bin of a dimension.  An empty table gives an empty result.
    """
    place = F.lit(0)
    for column in dimensions.values():
        borders = bin_borders(docs, column, bits)
        bin_ = sum(((column >= b).cast("int") for b in borders), F.lit(0))
        place = place * (1 << bits) + F.coalesce(bin_, F.lit(0))
    docs = docs.drop("curve", "shard", "slot")
    cells = docs.withColumn("curve", F.get(F.lit(curve_cells(len(dimensions), bits)), place)).withColumn(
        "__tie", F.xxhash64(tie)).withColumn("__part", F.pmod(F.shiftright("__tie", 40), F.lit(PARTS)))
    parts = cells.groupBy("curve", "__part").agg(F.count("*").alias("n"))
    in_cell = W.partitionBy("curve").orderBy("__part").rowsBetween(W.unboundedPreceding, -1)
    per_cell = parts.groupBy("curve").agg(F.sum("n").alias("m"))
    per_cell = per_cell.select(
        F.col("curve").alias("c"),
        F.coalesce(F.sum("m").over(W.orderBy("curve").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("cell_at"),
        F.sum("m").over(W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).alias("total"))
    # One row for each part of a cell: at most PARTS * 2**(bits * dimensions) small rows.
    starts = F.broadcast(
        parts.withColumn("at", F.coalesce(F.sum("n").over(in_cell), F.lit(0)))
        .join(F.broadcast(per_cell), F.col("curve") == F.col("c"))
        .select("c", F.col("__part").alias("p"), (F.col("cell_at") + F.col("at")).alias("at"), "total"))
    rank = F.col("at") + F.row_number().over(W.partitionBy("curve", "__part").orderBy("__tie")) - 1
    shard = F.floor(F.col("rank") * shards / F.col("total"))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return (
        cells.join(starts, (F.col("curve") == F.col("c")) & (F.col("__part") == F.col("p")))
        .withColumn("rank", rank)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("rank") - first).cast("long"))
        .drop("c", "p", "at", "total", "rank", "__tie", "__part")
    )


def in_files(placed: DataFrame, shards: int, rows: int, files: int) -> DataFrame:
    """The ``rows`` rows of :func:`shard_by_curve` in ``files`` partitions a shard, each a run of its slots in order.

    Written as they are, files end at shard borders and cover few cells of the curve.
    """
    piece = F.floor(F.col("slot") * (shards * files) / max(rows, 1))
    file = F.col("shard") * files + F.least(piece, F.lit(files - 1))
    return placed.repartitionById(shards * files, file.cast("int")).sortWithinPartitions("shard", "slot")
