"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows; otherwise leave the
    choice to the planner (sort-merge or shuffled hash join, with AQE skew handling)."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def spread_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join by shuffling both sides. For sides made by ``explode``: Spark plans them at the size of
    the rows that they come from and would broadcast tables that no driver can hold."""
    return left.join(right.hint("merge"), on, how)


def enrich(df: DataFrame, lookup: DataFrame, key: str | list[str], cols: list[str] | None = None,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join appending lookup attributes by key; misses keep nulls."""
    keys = [key] if isinstance(key, str) else list(key)
    right = lookup.select(*keys, *(cols or [c for c in lookup.columns if c not in keys]))
    return df.join(broadcast_if_small(right, max_broadcast_rows), keys, "left")
