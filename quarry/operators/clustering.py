"""Clustering over vector tables: Lloyd k-means from given centres, radius pairs,
connected components by label propagation, cluster statistics and the covariance
spectrum.

Centres, per-cluster sums and the covariance matrix are model-sized (k x d or d x d) and
are the only data that reach the driver; every pass over the rows is a Spark job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.neighbours import vectors
from quarry.operators.components import connected_components


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _centre_literal(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def sq_distances(vec: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Array of squared Euclidean distances from ``vec`` to every centre."""
    return F.transform(_centre_literal(centres), lambda c: F.aggregate(
        F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))


def nearest(vec: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct (cluster, sq_dist): the nearest centre, ties to the lowest index."""
    return bind(sq_distances(vec, centres), lambda d: F.struct(
        (F.array_position(d, F.array_min(d)) - 1).cast("int").alias("cluster"),
        F.array_min(d).alias("sq_dist")))


def cluster_sums(df: DataFrame, cluster: Column, vec: str, dim: int) -> dict[int, tuple[int, np.ndarray]]:
    """Per cluster: member count and the vector sum, as one grouped aggregate."""
    rows = df.groupBy(cluster.alias("_c")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.element_at(vec, i + 1)).alias(f"s{i}") for i in range(dim)]).collect()
    return {r["_c"]: (r["n"], np.array([r[f"s{i}"] for i in range(dim)], dtype=np.float64)) for r in rows}


def _nearest_np(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.empty((len(x), len(centres)))
    for j, c in enumerate(centres):
        diff = x - c[None, :]
        d[:, j] = (diff * diff).sum(axis=1)
    idx = d.argmin(axis=1)  # first minimum: ties go to the lowest centre index
    return idx, d[np.arange(len(x)), idx]


def _round_stats(df: DataFrame, centres: np.ndarray, previous: np.ndarray | None, vec: str):
    """One pass: per-partition member counts, vector sums and moved rows, added on the
    driver (k x d numbers per partition)."""
    k, d = centres.shape

    def partial(batches):
        n = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, d))
        moved = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = vectors(pdf[vec])
            idx, _ = _nearest_np(x, centres)
            n += np.bincount(idx, minlength=k)
            np.add.at(sums, idx, x)
            if previous is not None:
                moved += int((idx != _nearest_np(x, previous)[0]).sum())
        yield pd.DataFrame({"n": [n.tolist()], "sums": [sums.ravel().tolist()], "moved": [moved]})

    parts = df.select(vec).mapInPandas(partial, "n array<long>, sums array<double>, moved long").collect()
    n = np.sum([np.array(p["n"]) for p in parts], axis=0)
    sums = np.sum([np.array(p["sums"]).reshape(k, d) for p in parts], axis=0)
    return n, sums, sum(p["moved"] for p in parts)


def lloyd_kmeans(df: DataFrame, start: Sequence[Sequence[float]], max_iter: int = 50, vec: str = "vec"
                 ) -> tuple[list[list[float]], list[list[float]], int, bool]:
    """Lloyd rounds from ``start``: assign every row to the nearest centre (squared
    Euclidean, ties to the lowest index), move each centre to its members' mean (a centre
    without members stays). Stops when no row changes cluster or after ``max_iter``
    rounds. Returns (assigning centres, final centres, rounds, converged): the final
    assignment is the nearest of the assigning centres, and rows are measured against the
    final centres. Each round is one Spark job whose result is k x d numbers."""
    centres = np.array(start, dtype=np.float64)
    previous = None
    rounds = 0
    for rounds in range(1, max_iter + 1):
        n, sums, moved = _round_stats(df, centres, previous, vec)
        new = centres.copy()
        filled = n > 0
        new[filled] = sums[filled] / n[filled][:, None]
        if previous is not None and moved == 0:
            return centres.tolist(), new.tolist(), rounds, True
        previous, centres = centres, new
    return (previous if previous is not None else centres).tolist(), centres.tolist(), rounds, False


def assign_nearest(df: DataFrame, assigning: Sequence[Sequence[float]], final: Sequence[Sequence[float]],
                   id_col: str = "id", vec: str = "vec") -> DataFrame:
    """``(id, cluster, sq_dist)``: nearest assigning centre, squared distance to that
    cluster's final centre."""
    a = np.array(assigning, dtype=np.float64)
    f = np.array(final, dtype=np.float64)

    def label(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = vectors(pdf[vec])
            idx, _ = _nearest_np(x, a)
            diff = x - f[idx]
            yield pd.DataFrame({id_col: pdf[id_col], "cluster": idx.astype("int32"),
                                "sq_dist": (diff * diff).sum(axis=1)})

    return df.select(id_col, vec).mapInPandas(label, f"{id_col} long, cluster int, sq_dist double")


def radius_pairs(df: DataFrame, threshold: float, block_rows: int = 1024, similarity: str = "cosine") -> DataFrame:
    """``(a, b)`` for every ordered pair (a itself included) whose cosine similarity is at
    least ``threshold``. Rows are hash-bucketed into blocks; each pair of blocks is one
    vectorised comparison that emits only the qualifying pairs."""
    if similarity != "cosine":
        raise ValueError("only cosine similarity is supported")
    n = max(df.count(), 1)
    nb = max(1, math.ceil(n / block_rows))
    # Both sides need keys of one type: whole numbers of different widths hash to different partitions.
    q = (df.withColumn("_qb", F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int"))
         .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))))
    c = df.select(*[F.col(x).alias(x) for x in df.columns])
    c = (c.withColumn("_cb", F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))))

    def close(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or cpdf.empty:
            return pd.DataFrame({"a": [], "b": []})
        a, b = vectors(qpdf["vec"]), vectors(cpdf["vec"])
        ua = a / np.sqrt((a * a).sum(axis=1))[:, None]
        ub = b / np.sqrt((b * b).sum(axis=1))[:, None]
        rows, cols = np.nonzero(ua @ ub.T >= threshold)
        return pd.DataFrame({"a": qpdf["id"].to_numpy()[rows], "b": cpdf["id"].to_numpy()[cols]})

    return (q.groupBy("_qb", "_cb").cogroup(c.groupBy("_qb", "_cb"))
            .applyInPandas(close, "a long, b long"))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: label = smallest id in the node's connected component over ``edges``
    (a, b). A node without edges is its own component."""
    found = connected_components(edges, "a", "b").withColumnRenamed("node", "id")
    return nodes.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("label"))


def covariance_stats(df: DataFrame, vec: str = "vec") -> tuple[int, np.ndarray, np.ndarray]:
    """(n, column sums, X'X) from per-partition NumPy partial sums added on the driver;
    only d + d*d numbers per partition leave the executors."""
    def partial(batches):
        n, s, g = 0, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            x = vectors(pdf[vec])
            n += len(x)
            s = x.sum(axis=0) if s is None else s + x.sum(axis=0)
            g = x.T @ x if g is None else g + x.T @ x
        if n:
            yield pd.DataFrame({"n": [n], "s": [s.tolist()], "g": [g.ravel().tolist()]})

    parts = df.select(vec).mapInPandas(partial, "n long, s array<double>, g array<double>").collect()
    n = sum(p["n"] for p in parts)
    s = np.sum([np.array(p["s"]) for p in parts], axis=0)
    g = np.sum([np.array(p["g"]) for p in parts], axis=0)
    d = len(s)
    return n, s, g.reshape(d, d)
