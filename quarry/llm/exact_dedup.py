"""Find documents with equal texts as files arrive.

A stream keeps one entry for each text ever seen: its digest, the row that stays and where
that row's text is stored. The entries live on the executors' disks (RocksDB), are saved with
the stream's progress and never expire, so a copy is found however late it comes. Rows whose
digest was seen before are then compared byte by byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.streaming.source import stream_table

_STORE = "spark.sql.streaming.stateStore."
# Each partition has a store of its own, which should not reserve disk space ahead.
_SETTINGS = {_STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
             _STORE + "rocksdb.allowFAllocate": "false"}


def folded(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(docs: DataFrame) -> DataFrame:
    """Each row's id, place in its file, text and digest."""
    return docs.select("doc_id", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
                       folded(F.col("text")).alias("folded")).withColumn("digest", text_digest(F.col("folded")))


def _stays() -> Column:
    """The row with the largest doc_id; of rows that share it, the last one stored."""
    return F.max(F.struct("doc_id", "place")).alias("stays")


def run_exact_dedup(spark: SparkSession, input_root: str, groups_path: str, progress_path: str,
                    files_per_batch: int | None = None) -> None:
    """Take in all documents that have arrived since the progress saved in ``progress_path``.

    Each batch writes the groups that it changed to a folder of its own and overwrites that
    folder when it is repeated after a failure.
    """
    before = {k: spark.conf.get(k, None) for k in _SETTINGS}
    for k, v in _SETTINGS.items():
        spark.conf.set(k, v)
    try:
        groups = _rows(stream_table(spark, input_root, "documents", files_per_batch)).groupBy("digest").agg(_stays(), F.count(F.lit(1)).alias("size"))
        stream = (groups.writeStream.outputMode("update")
                  .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{groups_path}/batch={batch}"))
                  .option("checkpointLocation", progress_path).trigger(availableNow=True).start())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    stream.awaitTermination()


def read_groups(spark: SparkSession, groups_path: str) -> DataFrame:
    """``(digest, stays, size)``: the newest state of each digest. Both values only grow."""
    schema = "digest string, stays struct<doc_id: long, place: struct<file: string, row: long>>, size long"
    return spark.read.schema(schema).parquet(groups_path).groupBy("digest").agg(F.max("stays").alias("stays"), F.max("size").alias("size"))


def judge_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256, place)`` for each row of ``docs``, a table
    read from files that the stream has taken in.

    Texts are equal when they are the same bytes after A-Z are put in lower case; null counts as
    empty. Of equal texts the row with the largest doc_id stays, a null doc_id only if all are
    null, and of rows repeated in full exactly one. An empty table gives an empty result.
    """
    rows = _rows(docs)
    repeated = groups.where("size > 1")
    texts = rows.join(repeated.select("digest"), "digest", "left_semi").groupBy("digest", "folded").agg(_stays(), F.count(F.lit(1)).alias("size"))
    clashes = texts.groupBy("digest").count().where("count > 1").select("digest")
    told = rows.join(repeated, "digest", "left")
    if not clashes.isEmpty():  # different texts with one digest: these go by their bytes
        told = (rows.join(clashes, "digest", "left_anti").join(repeated, "digest", "left")
                .unionByName(rows.join(clashes, "digest", "left_semi").join(texts, ["digest", "folded"])))
    return told.select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"), F.coalesce(F.col("place") == F.col("stays.place"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"), "place")


def distinct_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = judge_documents(docs, groups).where("not kept").select(F.col("place.file").alias("_file"), F.col("place.row").alias("_row"))
    return docs.join(gone, (F.col("_metadata.file_path") == F.col("_file")) & (F.col("_metadata.row_index") == F.col("_row")), "left_anti")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document after the whole table has passed through a new stream."""
    base = scratch_path(spark, f"exact-dedup-{uuid.uuid4().hex}")
    run_exact_dedup(spark, root, f"{base}/groups", f"{base}/progress")
    return judge_documents(read_table(spark, root, "documents"), read_groups(spark, f"{base}/groups")).drop("place")
