"""Exact top-k search of a query table against a corpus table, in bounded blocks.

Queries and corpus rows are hash-bucketed by id into blocks. Every (query block, corpus block)
pair is one group of a cogrouped ``applyInPandas``, which scores ``block_rows`` rows of each at a
time in NumPy, and only each query's best candidates leave the task (the k best, plus any within
``margin`` of the k-th so that ties created by later rounding are kept). A final row_number per
query over at most ``blocks * (k + ties)`` rows gives the ranks. No group grows with a hot key,
because ids are unique and blocks are hash-balanced.

Each row is copied once per block of the other side. Blocks therefore grow with the tables, so that
their number follows the cores and not the rows, until a block's vectors fill ``BLOCK_BYTES``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 128 << 20
GROUPS_PER_CORE = 16

Kernel = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def vectors(series: pd.Series) -> np.ndarray:
    """Stack a column of equal-length arrays into a float64 matrix."""
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def rows_of_block(queries: int, corpus: int, row_bytes: int, cores: int, least: int) -> int:
    """Rows of a block, at least ``least``, for tables of these sizes."""
    even = math.ceil(math.sqrt(queries * corpus / (GROUPS_PER_CORE * cores)))
    return max(least, min(even, BLOCK_BYTES // row_bytes))


def _row_bytes(df: DataFrame) -> int:
    """Size of the first row's arrays."""
    sizes = [F.greatest(F.size(c), F.lit(0)) for c, kind in df.dtypes if kind.startswith("array")]
    first = df.select(sum(sizes, F.lit(1)).alias("n")).first()
    return 8 * (first["n"] if first and first["n"] else 1)


def nearest_places(row: np.ndarray, cid: np.ndarray, key: np.ndarray, k: int, margin: float = 0.0) -> np.ndarray:
    """Places of the ``k`` least keys of each row, ties by cid, and of others within a ``margin`` of them."""
    order = np.lexsort((cid, key, row))
    row, key = row[order], key[order]
    first = np.searchsorted(row, row)
    last = np.minimum(first + k, np.searchsorted(row, row, side="right")) - 1
    return order[(np.arange(len(row)) <= last) | ((margin > 0) & (key <= key[last] + margin))]


def blocked_topk(queries: DataFrame, corpus: DataFrame, k: int, kernel: Kernel, ascending: bool = True,
                 include_self: bool = True, block_rows: int = 2048, margin: float = 0.0) -> DataFrame:
    """``(qid, cid, score)`` candidates: for each query the ``k`` best corpus rows by
    ``kernel`` score (ascending for distances, descending for similarities), ties by
    cid, plus rows within ``margin`` of the k-th score. Both inputs need an ``id``
    column; ``kernel(q, c)`` returns a len(q) x len(c) score matrix, for at most ``block_rows``
    rows of each."""
    n_q = max(queries.count(), 1)
    n_c = max(corpus.count(), 1)
    size = block_rows
    if max(n_q, n_c) > block_rows:
        size = rows_of_block(n_q, n_c, _row_bytes(corpus), queries.sparkSession.sparkContext.defaultParallelism, block_rows)
    qb, cb = math.ceil(n_q / size), math.ceil(n_c / size)
    # Both sides need keys of one type: whole numbers of different widths hash to different partitions.
    q = (queries.withColumn("_qb", F.pmod(F.xxhash64("id"), F.lit(qb)).cast("int"))
         .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))))
    # Fresh column ids on the corpus side, so a table searched against itself is two
    # distinct inputs to the cogroup.
    corpus = corpus.select(*[F.col(x).alias(x) for x in corpus.columns])
    c = (corpus.withColumn("_cb", F.pmod(F.xxhash64("id"), F.lit(cb)).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    sign = 1.0 if ascending else -1.0

    def scored(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> tuple[np.ndarray, ...]:
        scores = np.asarray(kernel(qpdf, cpdf), dtype=np.float64)
        key = sign * scores
        cids = cpdf["id"].to_numpy()
        if not include_self:
            key = np.where(qpdf["id"].to_numpy()[:, None] == cids[None, :], np.inf, key)
        key = np.where(np.isnan(key), np.inf, key)
        m = min(k, key.shape[1])
        kth = np.partition(key, m - 1, axis=1)[:, m - 1]
        rows, cols = np.nonzero((key <= (kth + margin)[:, None]) & np.isfinite(key))
        return rows, cids[cols], key[rows, cols], scores[rows, cols]

    def best(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"qid": [], "cid": [], "score": []})]
        for at in range(0, len(qpdf) if len(cpdf) else 0, block_rows):
            some = qpdf.iloc[at:at + block_rows]
            parts = [scored(some, cpdf.iloc[c:c + block_rows]) for c in range(0, len(cpdf), block_rows)]
            row, cid, key, score = (np.concatenate(p) for p in zip(*parts))
            kept = nearest_places(row, cid, key, k, margin)
            found.append(pd.DataFrame({"qid": some["id"].to_numpy()[row[kept]], "cid": cid[kept], "score": score[kept]}))
        return pd.concat(found[1:] or found)

    cand = (q.groupBy("_qb", "_cb").cogroup(c.groupBy("_qb", "_cb"))
            .applyInPandas(best, "qid long, cid long, score double"))
    return cand


def rank_candidates(cand: DataFrame, k: int, score: str = "score", ascending: bool = True) -> DataFrame:
    """Keep ranks 1..k per qid by ``score`` then cid. Each qid has at most a few
    candidates per corpus block, so the window partitions are small."""
    order = F.col(score).asc() if ascending else F.col(score).desc()
    w = Window.partitionBy("qid").orderBy(order, F.col("cid"))
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def cosine_kernel(q: pd.DataFrame, c: pd.DataFrame) -> np.ndarray:
    a, b = vectors(q["vec"]), vectors(c["vec"])
    na = np.sqrt((a * a).sum(axis=1))
    nb = np.sqrt((b * b).sum(axis=1))
    return (a @ b.T) / np.outer(na, nb)


def sq_euclidean_kernel(q: pd.DataFrame, c: pd.DataFrame) -> np.ndarray:
    a, b = vectors(q["vec"]), vectors(c["vec"])
    out = np.empty((len(a), len(b)))
    for i in range(len(a)):
        d = a[i][None, :] - b
        out[i] = (d * d).sum(axis=1)
    return out


def symmetric_chi2_kernel(q: pd.DataFrame, c: pd.DataFrame) -> np.ndarray:
    a, b = vectors(q["vec"]), vectors(c["vec"])
    out = np.empty((len(a), len(b)))
    for i in range(len(a)):
        d = a[i][None, :] - b
        out[i] = 0.5 * (d * d / (a[i][None, :] + b + 1e-10)).sum(axis=1)
    return out
