"""Ordered fills that stay parallel when one key holds most of the rows.

``Window.partitionBy(key)`` sends every row of a key to one task. Here rows are
range-partitioned on (key, order) instead, so a hot key spans many partitions; each
partition fills its rows locally, and only the first key of a partition can continue from
earlier partitions. That carry-in is at most one row per partition and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def forward_fill(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], cols: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace nulls in each of ``cols`` with the last non-null value at or before the row
    within its ``by`` group in ``order``: plain columns, ascending with nulls first, that
    form a total order inside the group. Leading nulls stay null. Columns are filled
    independently."""
    by, cols = list(by), list(cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [F.col(b) for b in by] + _cols(order)
    ranged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_ff_pid", F.spark_partition_id()))
    # The local fill and the carry-in must see the same range bounds: materialise once.
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    def fill_local(batches):
        # Rows arrive sorted by (by, order); the last group of a batch may continue into
        # the next, so its last non-null values are carried over.
        carry_key, carry = None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            keys = pd.Series(list(pdf[by].itertuples(index=False, name=None))) if by else pd.Series([()] * len(pdf))
            codes = (keys != keys.shift()).cumsum()
            for c in cols:
                filled = pdf[c].groupby(codes).ffill()
                if carry_key is not None and keys.iloc[0] == carry_key and carry.get(c) is not None:
                    first = codes == 1
                    filled = filled.where(~(first & filled.isna()), carry[c])
                pdf[c] = filled
            # The last row's filled values are its group's last non-null values so far.
            carry_key = keys.iloc[-1]
            carry = {c: (None if pd.isna(pdf[c].iloc[-1]) else pdf[c].iloc[-1]) for c in cols}
            yield pdf

    local = ranged.mapInPandas(fill_local, ranged.schema)

    # Last non-null value of each column per (partition, group), then for the first group
    # of every partition the last such value from earlier partitions.
    order_struct = F.struct(*_cols(order))
    lasts = ranged.groupBy("_ff_pid", *by).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(c) for c in cols])
    w = Window.partitionBy(*[F.col(b) for b in by]).orderBy("_ff_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_ff_pid", *by, *[F.last(c, ignorenulls=True).over(w).alias("_ci_" + c) for c in cols])
    firsts = ranged.groupBy("_ff_pid").agg(F.min(F.struct(*[F.col(b) for b in by])).alias("_first")) if by else None
    if by:
        carried = carried.join(firsts, "_ff_pid").filter(
            F.struct(*[F.col(b) for b in by]).eqNullSafe(F.col("_first"))).drop("_first")
    # At most one row per partition.
    carried = F.broadcast(carried.select(F.col("_ff_pid").alias("_ci_pid"), *[F.col(b).alias("_ci_k_" + b) for b in by],
                                         *["_ci_" + c for c in cols]))
    cond = [F.col("_ff_pid") == F.col("_ci_pid")] + [F.col(b).eqNullSafe(F.col("_ci_k_" + b)) for b in by]
    joined = local.join(carried, cond, "left")
    out = joined.select(*[F.coalesce(F.col(c), F.col("_ci_" + c)).alias(c) if c in cols else F.col(c)
                          for c in df.columns])
    return out
