"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with ``m``, the least ``v`` of all edges that share its ``u``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``(node, component)`` for each node of an edge; the component is its smallest
    node. Nodes can have any type that sorts.

    Each round ties every node's larger neighbours, then its smaller ones, to the least node
    near it. Rounds grow with the logarithm of the longest path, and no node's neighbours
    meet in one row. A self-loop makes its node a member; edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint()
    nodes = given.select("u").union(given.select("v")).distinct()
    now, before = given.where("u <> v"), None
    while True:
        both = now.union(now.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        near = _with_least(large)
        now = near.select("v", "m").where("v <> m").union(near.select("u", "m")).distinct().toDF("u", "v").checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(now, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
        before = state
