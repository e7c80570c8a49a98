"""Count tokens through a cache of content digests.

A text's digest is looked up among the counts stored for the tokenizer's version. Only
distinct texts without a count are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, tokenizer_path
from quarry.llm.words import map_batches, text_bytes
from quarry.session import path_exists, scratch_path
from quarry.sources.tables import read_table

_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file: a changed file gets counts of its own."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:32]


def count_tokens(docs: DataFrame, cache: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs``.

    ``cache`` is a folder that all executors can write; counts for new texts are added to it
    before this returns. A null text counts as empty. Repeated rows and texts are encoded
    once. An empty table gives an empty result and leaves the cache as it is.
    """
    spark = docs.sparkSession
    path = tokenizer or tokenizer_path()
    stored = os.path.join(cache, tokenizer_version(path))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))

    def count(batch):
        packed = encoder(path).packed(text_bytes(batch.column("text")))
        return {"digest": batch.column("digest"), "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64())}

    misses = texts.groupBy("digest").agg(F.first("text").alias("text"))
    if path_exists(spark, stored):
        misses = misses.join(spark.read.schema(_COUNTS).parquet(stored), "digest", "left_anti")
    map_batches(misses, count, _COUNTS).write.mode("append").parquet(stored)
    counts = spark.read.schema(_COUNTS).parquet(stored).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted with a cache that starts empty."""
    return count_tokens(read_table(spark, root, "documents"), scratch_path(spark, f"token-counts-{uuid.uuid4().hex}"))
