"""Joins against sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "inner",
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join that broadcasts ``right`` only when its row count is proven small.

    Beyond the limit the join is left to the planner (sort-merge or, with AQE,
    a runtime switch), so a large side never lands whole on every executor.
    """
    if bounded_rows(right, limit):
        return left.join(F.broadcast(right), on, how)
    return left.join(right, on, how)


def exclude_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``keys``; a null value is kept."""
    listed = keys.select(column).where(F.col(column).isNotNull()).distinct()
    return join_checked(df, listed, column, "left_anti")
