"""The search cache, kept current as requests arrive.

A key's row is its first successful request in arrival order, so micro-batches may come in
any order and any size: each adds the keys that are new, or that it saw earlier than the
cache did. A batch owns one folder of the cache and overwrites it when it is repeated after
a failure, so a restart adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.search import WHITE, cache_entries
from quarry.session import path_exists, scratch_path
from quarry.streaming.source import stream_table

ENTRY = ("req_id", "redirect", "results", "stored_at")


def read_cache(spark: SparkSession, cache_path: str, before: int | None = None) -> DataFrame:
    """``(key, req_id, redirect, results, stored_at)``, one row per key, from all batches or
    from those numbered below ``before``."""
    rows = spark.read.parquet(cache_path)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.groupBy("key").agg(F.min_by(F.struct(*ENTRY), F.struct("stored_at", "req_id")).alias("e")).select("key", "e.*")


def add_batch(requests: DataFrame, batch: int, cache_path: str) -> None:
    """Write the entries of one micro-batch that the cache lacks or holds from a later request."""
    spark = requests.sparkSession
    entries = cache_entries(requests.withColumn("key", F.btrim("query", F.lit(WHITE))))
    if batch > 0 and path_exists(spark, cache_path):
        known = read_cache(spark, cache_path, batch).select("key", F.struct("stored_at", "req_id").alias("known"))
        entries = entries.join(known, "key", "left").where(
            F.col("known").isNull() | (F.struct("stored_at", "req_id") < F.col("known"))).drop("known")
    entries.write.mode("overwrite").parquet(f"{cache_path}/batch={batch}")


def run_search_cache_stream(spark: SparkSession, input_root: str, cache_path: str, progress_path: str,
                            files_per_batch: int | None = None) -> None:
    """Take in all requests that have arrived since the progress saved in ``progress_path``."""
    (stream_table(spark, input_root, "search_requests", files_per_batch).writeStream
     .foreachBatch(lambda rows, batch: add_batch(rows, batch, cache_path))
     .option("checkpointLocation", progress_path).trigger(availableNow=True).start().awaitTermination())


def search_cache_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cache after all of ``search_requests`` has passed through a new stream."""
    base = scratch_path(spark, f"search-cache-{uuid.uuid4().hex}")
    run_search_cache_stream(spark, root, f"{base}/cache", f"{base}/progress")
    return read_cache(spark, f"{base}/cache").drop("stored_at")
