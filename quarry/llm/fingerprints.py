"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest hashes of a text's distinct word shingles. Fingerprints
of parts merge into that of the whole, and two of them estimate resemblance, containment and
the number of distinct shingles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import shingle_set
from quarry.sources.tables import read_table

K = 128
SHINGLE_WORDS = 5
_LAST = 2**63 - 1


def sketch(text: str | bytes, k: int = K, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The ``k`` smallest shingle hashes, ascending; fewer if the text has fewer shingles."""
    return shingle_set((text.encode() if isinstance(text, str) else text).split(), size)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """Fingerprint of the union of two shingle sets."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated size of the set; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**64 / float(a[k - 1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated intersection over union; 1 for two empty sets."""
    both = merge(a, b, k)
    return float(np.isin(both, np.intersect1d(a, b)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the first set that the second holds; 1 if the first is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / distinct_shingles(a, k))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint_documents(docs: DataFrame, k: int = K, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_chars, fingerprint)`` of each text. A null text counts as empty, and an
    empty text has an empty fingerprint."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                "fingerprint": pa.array([to_text(sketch(t, k, size)) for t in texts], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_chars long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``(run, guest, doc_id, text)`` cut into runs of ascending ``doc_id``.

    Each run is one partition and ends with a guest: the row that comes next, which belongs
    to the following run. The last run's guest is the first row of all. Null ids come last.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_LAST)).alias("_at"))
    cuts = ", ".join(str(i / runs) for i in range(1, runs))
    found = rows.agg(F.min("_at"), F.expr(f"percentile_approx(_at, array({cuts or 0.5}), 100000)")).first()
    starts = sorted({found[0], *(found[1] or [])} - {None}) or [0]  # ids that occur, one for each run
    known = F.expr(f"array({', '.join(f'{s}L' for s in starts)})")
    run = F.size(F.filter(known, lambda s: s <= F.col("_at"))) - 1
    before = F.pmod(F.col("run") - 1, F.lit(len(starts)))
    own, guest = (F.struct(r.cast("int").alias("run"), F.lit(g).alias("guest")) for r, g in ((F.col("run"), False), (before, True)))
    placed = rows.withColumn("run", run).withColumn("_go", F.explode(
        F.when(F.array_contains(known, F.col("_at")), F.array(own, guest)).otherwise(F.array(own))))
    return (placed.select("_go.run", "_go.guest", "_at", "doc_id", "text").repartitionById(len(starts), F.col("run"))
            .sortWithinPartitions("run", "guest", "_at", "text").drop("_at"))


def compare_with_edits(docs: DataFrame, k: int = K, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are.

    The copy's last quarter of code points gives way to as many from the start of the next
    text by ``doc_id`` (after the last: the first), or to all of a shorter one. Returns
    ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``.
    A null text counts as empty; rows of one id follow each other by text; null ids come last.
    """
    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()), ("fingerprint", pa.string()),
              ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for run, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                mine = sketch(text, k, size)
                if held:
                    first_id, first, theirs = held
                    cut = len(first) // 4
                    edited = first[: len(first) - cut] + text[:cut]
                    other = sketch(edited, k, size)
                    out.append((first_id, len(first), edited, to_text(theirs), to_text(other),
                                resemblance(theirs, other, k), resemblance(theirs, mine, k)))
                held = None if guest else (doc_id, text, mine)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, (_, kind) in enumerate(fields)], [n for n, _ in fields])

    return with_next(docs).mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(read_table(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
