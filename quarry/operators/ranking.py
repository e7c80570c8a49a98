"""Row numbers over a total order without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every row to a
single task. Here rows are range-partitioned on the order, numbered inside each partition,
and shifted by the row counts of the partitions before them; only one small row per
partition is combined on one task. Ranking inside groups uses the same global order, so a
group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.session import checkpoint_dir


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order``, which must be a total order (end it with a
    unique key). Costs one range shuffle plus a per-partition count."""
    order_cols = _cols(order)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    local = (
        ranged.withColumn("_rk_pid", F.spark_partition_id())
        .withColumn("_rk_mid", F.monotonically_increasing_id())
        .withColumn("_rk_local", F.col("_rk_mid") - F.shiftleft(F.col("_rk_pid").cast("long"), 33))
    )
    # Materialise the numbered partitions once (reliable checkpoint in the shared folder):
    # the counts and the numbering must see the same range bounds, and a recomputed range
    # exchange may sample different ones.
    checkpoint_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per partition: an unpartitioned window over this table is tiny.
    offsets = counts.select(
        "_rk_pid",
        F.coalesce(
            F.sum("_rk_n").over(Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rk_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_rk_pid")
        .withColumn(rank_col, F.col("_rk_off") + F.col("_rk_local") + F.lit(1))
        .drop("_rk_pid", "_rk_mid", "_rk_local", "_rk_off")
    )


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                rank_col: str = "rank", size_col: str | None = None,
                partitions: int | None = None, max_broadcast_groups: int = 1_000_000) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... inside each ``by`` group in ``order`` (a total order
    within the group), and optionally the group size. Skew-safe: a hot group is split
    across range partitions instead of landing on one window task."""
    full_order = [F.col(b) for b in by] + _cols(order)
    ranked = global_rank(df, full_order, rank_col="_rw_g", partitions=partitions)
    aggs = [F.min("_rw_g").alias("_rw_start")]
    if size_col:
        aggs.append(F.count(F.lit(1)).alias(size_col))
    starts = ranked.groupBy(*by).agg(*aggs)
    starts = broadcast_if_small(starts, max_broadcast_groups)
    cond = [ranked[b].eqNullSafe(starts[b]) for b in by]
    joined = ranked.join(starts, cond, "inner")
    for b in by:
        joined = joined.drop(starts[b])
    return joined.withColumn(rank_col, F.col("_rw_g") - F.col("_rw_start") + F.lit(1)).drop(
        "_rw_g", "_rw_start"
    )
