"""Seeded, partition-independent randomness.

Draws are pure functions of (seed, key columns), so a row gets the same draw whatever the
partitioning, executor count or retry history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = 2**53


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the columns (Spark's xxhash64)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from :func:`seeded_hash`."""
    h = seeded_hash(seed, *cols)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))
