"""Find near-duplicate documents by circulant MinHash.

A text's set of word shingles is scattered by one permutation of the 64-bit integers. A
second permutation, shifted round by one more step for each coordinate, gives all minima of
the signature. Texts that agree in a band of minima are compared on their full sets, and
the confirmed links form groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, copy_number, map_batches, mix, packed_rows, shingle_set, signed, text_bytes, with_row_key
from quarry.operators.components import connected_components
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

ROWS_PER_BAND = 3
MISS = 1e-6
_SHIFT = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 4096


def band_count(similarity: float) -> int:
    """Bands that leave a pair of exactly this similarity unseen once in a million times."""
    return math.ceil(math.log(MISS) / math.log(1 - min(similarity, 0.999) ** ROWS_PER_BAND))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` minima: coordinate k looks at the scattered shingles k steps further round."""
    shifts = np.arange(size, dtype=np.uint64)[:, None] * _SHIFT
    parts = [mix(mix(shingles[i: i + 16384]) + shifts).min(axis=1) for i in range(0, len(shingles), 16384)]
    return np.minimum.reduce(parts)


def _lower_words(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


def _sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """A row for each document: its key, its set's size and digest (``node``), its buckets."""
    bands = band_count(similarity)

    def sketch(batch):
        sets = [shingle_set(_lower_words(t), size) for t in text_bytes(batch.column("text"))]
        rows = []
        for s in sets:
            if len(s):
                name = np.arange(bands, dtype=np.uint64)
                for column in signature(s, bands * ROWS_PER_BAND).reshape(bands, -1).T:
                    name = mix(name * _SHIFT + column)
                rows.append(signed(name))
            else:
                rows.append(None)
        return {"_id": batch.column("_id"), "_tag": batch.column("_tag"), "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "buckets": pa.array(rows, pa.list_(pa.int64()))}

    checkpoint_dir(docs.sparkSession)
    return map_batches(with_row_key(docs.select("doc_id", "text")), sketch,
                       "_id long, _tag int, doc_id long, n_shingles long, node binary, buckets array<long>").checkpoint()


def _comparisons(sketches: DataFrame) -> DataFrame:
    """For each distinct set that shares a bucket, a text that has it and the comparisons it
    takes part in. Buckets with the same members are one. A large bucket is cut into blocks;
    each pair of blocks is one comparison."""
    bucket = Window.partitionBy("bucket")
    shared = (sketches.select("node", F.explode("buckets").alias("bucket")).distinct()
              .withColumns({"n": F.count(F.lit(1)).over(bucket), "members": F.bit_xor(F.xxhash64("node")).over(bucket)}).where("n > 1")
              .select("node", F.col("members").alias("bucket"), "n").distinct()
              .withColumn("blocks", F.ceil(F.col("n") / _BLOCK).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    jobs = shared.groupBy("node").agg(F.collect_list(F.struct(
        "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")).alias("jobs"))
    return jobs.join(sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct("_id", "_tag")).alias("_at")), "node").select("_at.*", "node", "jobs")


def _links(sets: list[np.ndarray], own: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets alike enough to link, as far as needed to connect what hangs together.
    With sets of two blocks, only pairs across the blocks are new."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own, group = np.array(own), np.arange(len(sets))
    across, seen = own.min() != own.max(), np.zeros(len(values), np.int64)
    for a in range(len(sets) - 1):
        mine = flat[ends[a] - sizes[a]: ends[a]]
        seen[mine] = 1
        common = np.add.reduceat(seen[flat[ends[a]:]], ends[a:-1] - ends[a])
        seen[mine] = 0
        alike = 100 * common >= percent * (sizes[a] + sizes[a + 1:] - common)
        if across:
            alike &= own[a + 1:] != own[a]
        for b in a + 1 + np.flatnonzero(alike):
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                yield a, b


def _confirmed(docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets, each confirmed on the full sets."""
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, node, jobs in zip(text_bytes(batch.column("text")), batch.column("node"), batch.column("jobs").to_pylist()):
                whole = shingle_set(_lower_words(text), size)
                packed = whole.astype("<u8").view("<u2").reshape(-1, 4)[:, :3].tobytes()
                yield pa.RecordBatch.from_pylist([j | {"node": node.as_py(), "shingles": packed} for j in jobs], schema=arrow)

    arrow = pa.schema([("bucket", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("own", pa.int32()),
                       ("node", pa.binary()), ("shingles", pa.binary())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            sets = [np.frombuffer(r["shingles"], "<u2").reshape(-1, 3).astype(np.uint64) @ np.array([1, 1 << 16, 1 << 32], np.uint64) for r in rows]
            pairs = [(rows[a]["node"], rows[b]["node"]) for a, b in _links(sets, [r["own"] for r in rows], percent)]
            return pa.RecordBatch.from_pydict({"src": pa.array([p[0] for p in pairs], pa.binary()), "dst": pa.array([p[1] for p in pairs], pa.binary())})

        now, rows = None, []
        for batch in batches:
            for r in batch.to_pylist():
                if now != (now := (r["bucket"], r["i"], r["j"])) and rows:
                    yield found()
                    rows = []
                rows.append(r)
        if rows:
            yield found()

    texts = with_row_key(docs.select("doc_id", "text")).select("_id", "_tag", "text").join(_comparisons(sketches), ["_id", "_tag"])
    return (texts.mapInArrow(spread, "bucket long, i int, j int, own int, node binary, shingles binary")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(compare, "src binary, dst binary"))


def _grouped(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sketches, and for each distinct set the first (doc_id, key) of its group."""
    sketches = _sketches(docs, size, percent / 100)
    groups = connected_components(_confirmed(docs, sketches, size, percent))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_id", "_tag"))
    nodes = sketches.where("node is not null").groupBy("node").agg(first.alias("first")).join(
        groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = nodes.groupBy("component").agg(F.min("first").alias("first"))
    return sketches, nodes.drop("first").join(firsts, "component").select("node", "first")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Two documents are linked when their sets of ``size``-word shingles, with A-Z lowered,
    share at least ``percent`` per cent of their union. ``component_id`` is the least doc_id
    reachable over links and ``kept`` marks the document that has it. Shorter texts have
    their whole word sequence as one shingle. Null texts and texts without words link with
    nothing and are kept. A null doc_id comes after all others. Rows repeated in full are
    copies with one doc_id, so all of them carry the same result.
    """
    sketches, nodes = _grouped(docs, size, percent)
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return sketches.select("doc_id", "n_shingles", "node").join(nodes, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the least doc_id,
    and one copy of it when rows repeat. Rows without words all stay."""
    sketches, nodes = _grouped(docs, size, percent)
    kept = nodes.select("first._id", "first._tag").distinct().withColumn("_words", F.lit(True)).union(
        sketches.where("node is null").select("_id", "_tag").distinct().withColumn("_words", F.lit(False)))
    return packed_rows(docs).join(kept, ["_id", "_tag"]).withColumn("_copy", copy_number()).where("_copy = 1 or not _words").select("_all.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), 3, 85)
