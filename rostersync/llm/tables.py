"""Helpers to save intermediate tables and to join tables of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.session import checkpoint_root

# A side of a join with so many narrow rows or fewer is sent to every executor.
BROADCAST_ROWS = 50_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_narrow(df: DataFrame, side: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join a side of few-byte rows: broadcast if its counted rows are few, else by shuffle.

    The plain join leaves hot keys to Spark's adaptive skew handling.
    """
    side = saved(side)
    return df.join(F.broadcast(side) if side.count() <= BROADCAST_ROWS else side, on, how)
