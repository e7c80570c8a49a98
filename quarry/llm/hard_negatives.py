"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Rows are dealt at random into cover trees of a few thousand. In a tree, every vector gets one
more component that brings all to the same length, so a large inner product means a small
angle. Each row covers the rows below it within a known angle, and that angle bounds their
inner products with an anchor. The search descends into the most promising row first, leaves
out rows whose bounds miss the wanted range of scores, and works out the others exactly.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

TREE_ROWS = 8192
LEAF_ROWS = 32
_SLACK = 1e-6


def as_matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows; shorter ones end with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _net(units: np.ndarray, angle: float) -> Iterator[np.ndarray]:
    """Groups of rows within ``angle`` of the group's first row; first rows lie further apart."""
    left, least = np.ones(len(units), bool), math.cos(angle)
    while left.any():
        picks = np.flatnonzero(left)[:64]
        for pick, near in zip(picks, units[picks] @ units.T >= least):
            if left[pick]:
                near[pick] = False
                group = np.flatnonzero(near & left)
                left[pick] = left[group] = False
                yield np.concatenate([[pick], group])


class CoverTree:
    """Rows in the order of the tree's nodes. Node k holds rows ``start[k]`` to ``start[k + 1]``;
    a row covers the rows of node ``below`` (none: -1) within the angle ``reach``."""

    FIELDS = ("ids", "labels", "vectors", "start", "reach", "below")

    def __init__(self, ids, labels, vectors, start, reach, below):
        self.ids, self.labels, self.vectors, self.start, self.reach, self.below = ids, labels, vectors, start, reach, below
        self.length = math.sqrt((vectors ** 2).sum(axis=1).max(initial=0))

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors ** 2).sum(axis=1)
        longest = max(squares.max(initial=0), 1)
        units = np.column_stack([vectors, np.sqrt(longest - squares)]) / math.sqrt(longest)
        nodes, order, start, reach, below = [(np.arange(len(ids)), math.pi)], [], [], [], []
        for members, angle in nodes:
            start.append(len(order))
            apart = len(members) <= LEAF_ROWS or angle < 1e-6
            for group in ([i] for i in range(len(members))) if apart else _net(units[members], angle / 2):
                centre, covered = members[group[0]], members[group[1:]]
                order.append(centre)
                reach.append(_angles(units[covered] @ units[centre]).max(initial=0))
                below.append(len(nodes) if len(covered) else -1)
                if len(covered):
                    nodes.append((covered, reach[-1]))
        return cls(ids[order], labels[order], vectors[order], np.array([*start, len(order)]), np.array(reach), np.array(below, np.int64))

    def best(self, query: np.ndarray, fits: np.ndarray, low: float, high: float, most: int) -> list[tuple[int, int]]:
        """``(score, id)`` of the rows marked in ``fits`` that score highest from ``low`` to
        ``high``; of equal scores, the smaller id comes first."""
        query, width = query[:self.vectors.shape[1]], len(query)
        size = math.sqrt(query @ query) * self.length or 1.0
        found, agenda = [], [(-math.inf, 0)]
        while agenda:
            hope, node = heapq.heappop(agenda)
            if len(found) == most and -hope < -found[-1][0]:
                break
            rows = slice(self.start[node], self.start[node + 1])
            scores = self.vectors[rows, :width] @ query
            least = -found[-1][0] if len(found) == most else low
            hits = np.flatnonzero(fits[rows] & (scores >= max(low, least)) & (scores <= high))
            if len(hits) > most:
                hits = hits[scores[hits] >= np.partition(scores[hits], -most)[-most]]
            found = sorted(found + list(zip((-scores[hits]).tolist(), self.ids[rows][hits].tolist())))[:most]
            inner = np.flatnonzero(self.below[rows] >= 0)
            angle, reach = _angles(scores[inner] / size), self.reach[rows][inner]
            upper = size * (np.cos(np.maximum(angle - reach, 0)) + _SLACK)
            lower = size * (np.cos(np.minimum(angle + reach, math.pi)) - _SLACK)
            for i in np.flatnonzero((upper >= low) & (lower <= high)):
                heapq.heappush(agenda, (-min(upper[i], high), int(self.below[rows][inner[i]])))
        return [(int(-s), i) for s, i in found]

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f: getattr(self, f) for f in self.FIELDS})
        return out.getvalue()

    @classmethod
    def unpack(cls, body: bytes) -> CoverTree:
        with np.load(io.BytesIO(body)) as fields:
            return cls(*(fields[f] for f in cls.FIELDS))


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that have them, with each component in whole steps
    of 1 / ``scale``, rounded down. Rows with a missing or non-finite component are left out."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def plant_trees(vectors: DataFrame) -> DataFrame:
    """``(tree, body)``: all rows in cover trees of about ``TREE_ROWS``."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    trees = -(-rows.count() // TREE_ROWS) or 1

    def plant(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree.build(pdf["vec_id"].to_numpy(), pdf["label"].to_numpy(), as_matrix(pdf["vector"].tolist()))
        return pd.DataFrame({"tree": pdf["tree"].iloc[:1], "body": [tree.pack()]})

    return rows.withColumn("tree", F.pmod(F.xxhash64("row"), F.lit(trees))).groupBy("tree").applyInPandas(plant, "tree long, body binary").checkpoint()


def search_trees(trees: DataFrame, anchors: DataFrame, most: int, percent: int) -> DataFrame:
    """The ``most`` best rows of each tree for each anchor.

    An anchor has ``vec_id, label, vector`` and ``positives``, an array of ``(id, score)``. Where
    that is null, other rows of the anchor's label are searched. Else each positive is given rows
    of other labels that score from ``percent`` per cent of its score up to all of it.
    """
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]

    def answers(tree: CoverTree, row: dict) -> Iterator[tuple]:
        query, same = np.array(row["vector"]), tree.labels == row["label"]
        if row["positives"] is None:
            for score, found in tree.best(query, same & (tree.ids != row["vec_id"]), -math.inf, math.inf, most):
                yield row["vec_id"], None, None, found, score
        for positive in row["positives"] or []:
            top = positive["score"]
            for score, found in tree.best(query, ~same, -(-percent * top // 100), top, most):
                yield row["vec_id"], positive["id"], top, found, score

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["body"] is not None:
                    now, tree = row["tree"], CoverTree.unpack(row["body"])
                elif row["tree"] == now:
                    found += answers(tree, row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    last = trees.agg(F.coalesce(F.max("tree"), F.lit(-1))).first()[0]
    asked = anchors.withColumn("tree", F.explode(F.expr(f"sequence(0L, {last}L)") if last >= 0 else F.array().cast("array<long>")))
    return (trees.unionByName(asked, allowMissingColumns=True).repartition("tree").sortWithinPartitions("tree", F.col("body").isNull())
            .mapInArrow(search, ", ".join(f"{n} long" for n in names)))


def _ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of each row for which ``anchors`` holds.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. Two rows score their vectors' inner product,
    taken of whole steps of 1 / ``scale``, so scores are whole numbers (exact up to 2^53). An
    anchor's positives are its ``positives`` best other rows of the same label. Each brings its
    ``negatives`` best rows of other labels that score from ``percent`` per cent of its own score up
    to all of it: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Equal scores are ranked by id. Rows without id, label or a complete finite vector take no
    part; a shorter vector counts as ending in zeros. A repeated row can be found as often as it
    occurs, but is one anchor. An empty table gives an empty result.
    """
    trees = plant_trees(whole_vectors(rows, scale))
    asked = whole_vectors(rows.where(anchors), scale).dropDuplicates(["vec_id"])
    best = _ranked(search_trees(trees, asked.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>")), positives, percent),
                   ["anchor_id"], positives)
    chosen = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    return _ranked(search_trees(trees, asked.join(chosen, "vec_id"), negatives, percent), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
