"""Joins against small sides, with the size checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is ever shipped whole to every executor: its size as the optimizer
# derives it from its files, and its rows where that says too little.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate of a plan's size; nothing is run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only for a side that is known to be small.

    A side whose files are small needs no job. Estimates of joins and aggregates are
    often far too large, so others are counted, up to the rows of usual width that fit
    four times `max_bytes`. Beyond these bounds the side is returned unhinted, so Spark
    plans a shuffle join (or adaptive execution broadcasts it at run time if its real
    size turns out small).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    width = max(1, df._jdf.schema().defaultSize())
    rows = min(max_rows, 4 * max_bytes // width)
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bounded_broadcast(df: DataFrame, known_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count is known by construction (a
    generated calendar, a fixed list); larger sides stay unhinted."""
    return F.broadcast(df) if known_rows <= max_rows else df
