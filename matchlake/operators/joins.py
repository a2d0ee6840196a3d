"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan's output; computed without running it."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast when its estimated size is within ``limit``.

    Beyond it the side is left unmarked, and the join is planned as a shuffle
    join (or re-planned by AQE from runtime sizes).
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def counted_side(df: DataFrame, row_bytes: int = 16) -> tuple[DataFrame, bool]:
    """Marks ``df`` for broadcast when its rows, counted and not estimated, are few enough; and tells whether they are.

    For stored frames, whose count is cheap and whose size estimate is that of what they were computed from.
    """
    few = df.count() * row_bytes <= BROADCAST_LIMIT_BYTES
    return (F.broadcast(df) if few else df), few


def join_counted(rows: DataFrame, side: DataFrame, on: Sequence[str], count: str, heavy_keys: int = 1000) -> DataFrame:
    """Inner join with a side that has one row per key and says how many of ``rows`` hold it.

    A key may hold a third of all rows. Fewer than ``heavy_keys`` keys can hold more
    than one in ``heavy_keys`` rows each, so their part of the side is broadcast and
    their rows stay where they are; only the other keys' rows are shuffled.
    """
    total = side.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    is_heavy = F.col(count) > F.lit(total / heavy_keys)
    heavy = side.filter(is_heavy)
    there = rows.join(F.broadcast(heavy), list(on))
    others = rows.join(F.broadcast(heavy.select(*on)), list(on), "left_anti")
    return there.unionByName(others.join(side.filter(~is_heavy), list(on)))
