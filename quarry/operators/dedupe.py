"""Keep one row per key by a preference order, as one partial-then-final aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_preferred(df: DataFrame, key: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``prefer`` tuple is largest.

    Implemented with ``max_by`` over a struct, which Spark combines map-side, so a key with
    many copies is reduced before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in key]
    picked = (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*prefer)).alias("_kp"))
    )
    return picked.select(*key, *[F.col("_kp")[c].alias(c) for c in others])


def distinct_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies of each other."""
    return df.dropDuplicates(list(key))
