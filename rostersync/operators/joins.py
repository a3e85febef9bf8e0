"""A join that keeps repeated and null keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy from this share of the rows on, and from so many rows on.
HEAVY_SHARE = 1 / 500
HEAVY_ROWS = 100_000
# A heavy key's rows are sent to all tasks if the other side has no more of them than this.
COPIED_ROWS = 1_000


def heavy_keys(df: DataFrame, key: str, min_rows: int = HEAVY_ROWS) -> list:
    """Keys with a large share of the rows, at most ``1 / HEAVY_SHARE`` of them.

    Each task sums up its keys in a small summary of frequent items, and the summaries are
    merged, so only they leave the tasks.  Their error is far below ``HEAVY_SHARE``.
    """
    found = df.where(F.col(key).isNotNull()).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k(`{key}`, {round(1 / HEAVY_SHARE)}, 10000)").alias("top")).first()
    least = max(min_rows, found["rows"] * HEAVY_SHARE)
    return [t["item"] for t in found["top"] or [] if t["count"] >= least]


def spread_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
    min_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Equi-join ``left.left_key == right.right_key`` in which heavy left keys don't move.

    A shuffle sends all rows of a key to one task.  Rows of ``left`` with a heavy key stay
    where they are instead and meet a copy of the few ``right`` rows of these keys; rows with
    a null key, which match nothing, stay too.  All others are joined by one shuffle of each
    side.  Nothing depends on the order or position of rows, so a repeated task gives the same
    rows.  Works for inner, left, left_semi and left_anti joins.
    """
    heavy = heavy_keys(left, left_key, min_rows)
    if heavy:
        # The copied rows have a bound: heavy keys that ``right`` repeats often are left to the shuffle.
        repeated = right.where(F.col(right_key).isin(heavy)).groupBy(right_key).count().where(
            F.col("count") > COPIED_ROWS).select(right_key).collect()
        heavy = sorted(set(heavy) - {r[0] for r in repeated})
    on = F.col(left_key) == F.col(right_key)
    stays = F.col(left_key).isNull()
    if heavy:
        stays = stays | F.coalesce(F.col(left_key).isin(heavy), F.lit(False))
    moving = left.where(~stays).join(right, on, how)
    if how in ("inner", "left_semi") and not heavy:
        return moving
    copied = F.broadcast(right.where(F.col(right_key).isin(heavy) if heavy else F.lit(False)))
    return moving.union(left.where(stays).join(copied, on, how))
