"""Joins of rows with per-key aggregates when a few keys hold most rows.

Joining every row back to its key's aggregate (a group size, a total) sends
all rows of a key to one task. When one key holds a large share of the rows,
that task does most of the work. ``join_per_key`` splits the keys by their own
row count: aggregates of hot keys (at least ``hot_rows`` rows each, hence at
most ``total_rows / hot_rows`` of them, a proven bound) are broadcast, so their
rows never shuffle; all other keys join by an ordinary shuffle in which no
key holds ``hot_rows`` rows or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 100_000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count_col: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``per_key`` on ``key``; ``count_col`` is each key's row count in ``rows``."""
    hot = per_key.where(F.col(count_col) >= hot_rows)
    cold = per_key.where(F.col(count_col) < hot_rows)
    hot_part = rows.join(F.broadcast(hot), key)
    cold_part = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)
    return hot_part.unionByName(cold_part)
