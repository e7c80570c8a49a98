"""Words of whole texts, their hashes, and keys that tell rows apart.

Texts travel as UTF-8 bytes. ``bytes.split()`` cuts on exactly the six ASCII white-space
characters, so a word here is a maximal run of ``[^\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SHIFT = np.uint64(33)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that scatters neighbouring values."""
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _SHIFT)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words. A shorter text has its whole
    word sequence as its one shingle; a text without words has none."""
    h = word_hashes(words)
    if not len(h):
        return h
    width = min(size, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + h[i: i + len(out)])
    return np.unique(out)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def with_row_key(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``_id`` (never null) and ``_tag``, which together tell rows apart. Only rows with
    equal id and equal text share a key, and every operator treats those alike."""
    return df.withColumns({
        "_id": F.coalesce(F.col(doc_id), F.xxhash64(F.lit(1), F.col(text))),
        "_tag": F.hash(F.col(text)),
    })


def packed_rows(df: DataFrame) -> DataFrame:
    """Each row of ``df`` whole in the column ``_all``, so that no name can clash, with its row key."""
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_all"))
    return with_row_key(packed.select("_all", F.col("_all.text").alias("_text"), F.col("_all.doc_id").alias("_doc")),
                        "_text", "_doc").select("_all", "_id", "_tag")


def copy_number() -> Column:
    """Numbers the packed rows of one key from 1, by their content."""
    return F.row_number().over(Window.partitionBy("_id", "_tag").orderBy(F.xxhash64("_all")))


def map_batches(df: DataFrame, one: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``one``, which turns an Arrow batch into columns, to every batch of ``df``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(one(batch))

    return df.mapInArrow(run, schema)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones Spark stores."""
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
