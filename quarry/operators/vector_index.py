"""A stored index for cosine search in large collections.

Random hyperplanes through the collection's mean cut the space into buckets; similar vectors
tend to lie on the same side of each. A query looks into its own bucket of every table and into
those across the planes that it lies closest to, and scores what it finds there exactly. The
number of planes grows with the collection, so a bucket holds about as many vectors at any size.

Each bucket is scored in one place, which gives back only the best matches of each query, so the
rows that move grow with the vectors and not with the pairs compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.neighbours import blocked_topk, cosine_kernel, nearest_places, rank_candidates

BUCKET_ROWS = 256
GROUP_ROWS = 4096  # of either side scored in one group; fuller buckets are cut
PLACES = ["table", "bucket"]


def _planes(dim: int, tables: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(tables, bits, dim))


def _unit(vec: str = "vec"):
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda s, x: s + x * x))
    return F.transform(vec, lambda x: x / norm)


def _buckets(units: DataFrame, shape: dict, probes: int) -> DataFrame:
    """``(id, unit, table, bucket)``: for each table a vector's own bucket and ``probes`` more."""
    planes, mean = _planes(len(shape["mean"]), shape["tables"], shape["bits"], shape["seed"]), np.array(shape["mean"])
    places = 1 << np.arange(shape["bits"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.stack(batch.column("unit").to_numpy(zero_copy_only=False)) - mean
            for table, normals in enumerate(planes):
                side = vectors @ normals.T
                own = (side > 0) @ places
                near = np.argsort(np.abs(side), axis=1)[:, :probes]
                buckets = np.column_stack([own, own[:, None] ^ places[near]])
                rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), buckets.shape[1])))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), table)), pa.array(buckets.ravel())],
                                                 ["id", "unit", *PLACES])

    return units.select("id", "unit").mapInArrow(find, "id long, unit array<double>, table long, bucket long")


def _cut(rows: DataFrame, others: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` of buckets dealt into pieces ``own`` of about ``GROUP_ROWS``, with a copy for each piece
    ``other`` of the rows that they are compared with. Only the few buckets that need a cut are looked up."""
    def pieces(side: DataFrame, name: str) -> DataFrame:
        full = side.groupBy(*PLACES).agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias(name)).where(F.col(name) > 1)
        return broadcast_if_small(full)

    counted = rows.join(pieces(rows.select(*PLACES), "_own"), PLACES, "left").join(pieces(others.select(*PLACES), "_other"), PLACES, "left")
    piece = F.pmod(F.xxhash64("id"), F.coalesce("_own", F.lit(1)))
    return counted.select("id", "unit", *PLACES, piece.alias(own), F.explode(F.sequence(F.lit(0), F.coalesce("_other", F.lit(1)) - 1)).alias(other))


def best_in_buckets(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """``(qid, cid, score)``: the ``k`` best stored vectors in each bucket that a query looks into.
    Both sides have ``id``, ``unit``, ``table`` and ``bucket``."""
    def matrix(side: pa.Table) -> np.ndarray:
        return side["unit"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)

    def best(queries: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(held):
            qids, cids, a, b = queries["id"].to_numpy(), held["id"].to_numpy(), matrix(queries), np.ascontiguousarray(matrix(held).T)
            for at in range(0, len(a), 256):
                # Added up value by value: copies of a vector get the same score wherever they stand.
                scores = np.zeros((len(a[at:at + 256]), len(cids)))
                for x, y in zip(a[at:at + 256].T, b):
                    scores += x[:, None] * y
                last = np.partition(scores, -min(k, len(cids)), axis=1)[:, -min(k, len(cids))]
                row, col = np.nonzero(scores >= last[:, None])
                kept = nearest_places(row, cids[col], -scores[row, col], k)
                found.append((qids[at + row[kept]], cids[col[kept]], scores[row[kept], col[kept]]))
        return pa.table(dict(zip(("qid", "cid", "score"), map(np.concatenate, zip(*found)))))

    # Fresh column ids, as both sides can come from one table.
    stored = stored.select(*[F.col(c).alias(c) for c in ("id", "unit", *PLACES)])
    group = [*PLACES, "_q", "_c"]
    return (_cut(asked, stored, "_q", "_c").groupBy(*group).cogroup(_cut(stored, asked, "_c", "_q").groupBy(*group))
            .applyInArrow(best, "qid long, cid long, score double"))


def write_index(vectors: DataFrame, path: str, tables: int = 12, seed: int = 5) -> None:
    """Index ``(id, vec)``, vectors of one length and not all zeros, under ``path``."""
    spark = vectors.sparkSession
    vectors.select("id", _unit().alias("unit")).write.mode("overwrite").parquet(f"{path}/vectors")
    units = spark.read.parquet(f"{path}/vectors")
    means = units.select(F.posexplode("unit").alias("d", "x")).groupBy("d").agg(F.avg("x").alias("x")).orderBy("d").collect()
    bits = max(0, round(math.log2(max(units.count(), 1) / BUCKET_ROWS)))
    shape = {"tables": tables, "bits": bits, "seed": seed, "mean": [r["x"] for r in means]}
    spark.createDataFrame([tuple(shape.values())], "tables int, bits int, seed int, mean array<double>").write.mode("overwrite").parquet(f"{path}/shape")
    _buckets(units, shape, 0).write.mode("overwrite").parquet(f"{path}/buckets")


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int, exact: bool = False, probes: int = 4) -> DataFrame:
    """``(qid, rank, cid, score)``: the ``k`` stored vectors most similar to each ``(id, vec)``.

    Similarities are exact; a stored vector that shares no bucket with a query is missed. With
    ``exact``, and for queries whose buckets hold fewer than ``k`` vectors, all are compared.
    """
    stored, shape = spark.read.parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/shape").first().asDict()
    asked = queries.select("id", _unit().alias("unit"))
    everywhere = lambda some: blocked_topk(some.withColumnRenamed("unit", "vec"), stored.withColumnRenamed("unit", "vec"), k, cosine_kernel, ascending=False)
    if exact:
        return _ranked(everywhere(asked), k)
    near = best_in_buckets(_buckets(asked, shape, min(probes, shape["bits"])), spark.read.parquet(f"{path}/buckets"), k)
    # A match can turn up in several tables.
    scored = near.repartition("qid").dropDuplicates(["qid", "cid"])
    found = _ranked(scored, k).checkpoint()
    short = asked.join(found.where(F.col("rank") == k).select(F.col("qid").alias("id")), "id", "left_anti")
    return found.join(short.select(F.col("id").alias("qid")), "qid", "left_anti").unionByName(_ranked(everywhere(short), k))


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    return rank_candidates(candidates, k, ascending=False).select("qid", "rank", "cid", "score")


def recall(found: DataFrame, truth: DataFrame, k: int) -> float:
    """Share of the wanted matches that are as similar as their query's true ``k``-th best."""
    last = truth.groupBy("qid").agg(F.min("score").alias("last"), F.count(F.lit(1)).alias("wanted"))
    good = found.join(last, "qid").where(F.col("score") >= F.col("last") - 1e-12).count()
    return good / max(last.agg(F.sum("wanted")).first()[0] or 0, 1)
