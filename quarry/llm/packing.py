"""Pack tokenised documents into fixed-length training sequences.

Documents are dealt at random into groups of a few thousand pieces. Each group is packed by
first-fit decreasing: longest pieces first, each into the first sequence with room, which a
tournament tree over the free space of all sequences finds in logarithmic time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, tokenizer_path
from quarry.llm.words import map_batches, text_bytes
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

GROUP_PIECES = 8192


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; no piece may be longer than ``room``."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)  # each node holds the most free space below it
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            node += tree[node] < need
        bins[i], offsets[i] = node - leaves, room - tree[node]
        tree[node] -= need
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end: int, room: int) -> DataFrame:
    """Each document's ids, closed by ``end`` and cut into pieces of at most ``room`` ids."""
    close = np.array([end], "<u4").tobytes()

    def cut(batch):
        ids, starts, lengths, sums, totals = [], [], [], [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
            packed = encoder(tokenizer).packed([text])[0] + close
            for at in range(0, len(packed), 4 * room):
                piece = packed[at: at + 4 * room]
                ids.append(doc)
                starts.append(at // 4)
                lengths.append(len(piece) // 4)
                sums.append(zlib.crc32(piece))
                totals.append(len(packed) // 4)
        return {"doc_id": pa.array(ids, pa.int64())} | {
            k: pa.array(v, pa.int64()) for k, v in (("start", starts), ("length", lengths), ("ids_crc32", sums), ("doc_tokens", totals))}

    return map_batches(docs.select("doc_id", "text"), cut,
                       "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, room: int = 2048, end: int = 1, seed: int = 7) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``room`` tokens.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` of the ids as little-endian 32-bit integers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each document ends with the id ``end``,
    so a null or empty text is one piece of one id. Repeated rows are packed each on its own;
    a null doc_id stays null; an empty table gives no pieces.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer or tokenizer_path(), end, room).checkpoint()
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["unnamed", "doc_id", "start", "ids_crc32"], kind="stable")
        bins, pdf["offset"] = first_fit_decreasing(pdf["length"].to_numpy(), room)
        pdf["sequence_id"] = pdf["group"] * (1 << 20) + bins
        return pdf[out]

    out = ["unnamed", *pieces.columns, "sequence_id", "offset"]
    # The pieces are stored, so their row numbers are fixed and deal out equal rows as well.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(groups)))
    # pandas would turn ids next to a null into fractions and round large ones.
    named = dealt.withColumn("unnamed", F.col("doc_id").isNull().cast("long")).withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    packed = named.groupBy("group").applyInPandas(pack, ", ".join(f"{c} long" for c in out))
    return packed.withColumn("doc_id", F.when(F.col("unnamed") == 0, F.col("doc_id"))).drop("unnamed")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_sequences(read_table(spark, root, "documents"))
