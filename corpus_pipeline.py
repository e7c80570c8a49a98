"""Turn raw documents into packed training sequences.

Each stage reads what the one before it wrote: poor documents go, one of each group of near
duplicates stays, passages that repeat are cut, sources are mixed to their weights, and the
result is packed into sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import mixing, near_dedup, packing, quality_classifier, substring_dedup
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier fitted on the table ``labels`` rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents that share 80 % of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once. Documents of which
    nothing is left go."""
    cut = substring_dedup.remove_repeats(docs, window=50)
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that each source comes near its share of all words."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Results between stages are written under
    the shared checkpoint folder."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
