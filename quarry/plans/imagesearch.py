"""Search in a stored image collection: it is indexed once, then new images are answered from the
index with the stored images most like them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.vector_index import recall, search_index, write_index
from quarry.plans.imageclasses import labelled_files
from quarry.session import checkpoint_dir, scratch_path
from quarry.sources.tables import read_table


def searchable_images(images: DataFrame) -> DataFrame:
    """``(id, path, side, vec)`` of images with a complete vector that isn't all zeros."""
    usable = images.dropDuplicates(["image_id"]).where("size(vec) > 0 AND NOT exists(vec, v -> v IS NULL) AND exists(vec, v -> v <> 0)")
    return labelled_files(usable).select(F.col("image_id").alias("id"), "path", "side", F.col("vec").cast("array<double>").alias("vec"))


def index_images(images: DataFrame, path: str) -> None:
    """Write the index of the stored images, and their paths beside it."""
    write_index(images.select("id", "vec"), path)
    images.select("id", "path").write.mode("overwrite").parquet(f"{path}/paths")


def answer_images(spark: SparkSession, path: str, new: DataFrame, k: int = 10, exact: bool = False) -> DataFrame:
    found = search_index(spark, path, new, k, exact)
    return found.join(spark.read.parquet(f"{path}/paths").withColumnRenamed("id", "cid"), "cid").select(
        F.col("qid").alias("image_id"), "rank", F.col("cid").alias("match_id"), "path", F.col("score").alias("similarity"))


def image_search_job(spark: SparkSession, root: str, k: int = 10, exact: bool = False) -> DataFrame:
    """The stored images most like each image of the test side."""
    checkpoint_dir(spark)
    images, path = searchable_images(read_table(spark, root, "labelled_images")), scratch_path(spark, f"image-index-{uuid.uuid4().hex}")
    index_images(images.where("side <> 'test'"), path)
    return answer_images(spark, path, images.where("side = 'test'"), k, exact)


def run_index_images(spark: SparkSession, input_root: str, index_path: str) -> None:
    """Batch entry point: index the stored images."""
    index_images(searchable_images(read_table(spark, input_root, "labelled_images")).where("side <> 'test'"), index_path)


def run_answer_images(spark: SparkSession, input_root: str, index_path: str, output_root: str, k: int = 10, checked: int = 1000) -> None:
    """Batch entry point: matches of the new images, and the share of true matches among them,
    measured on about ``checked`` images that are also compared with all stored ones."""
    checkpoint_dir(spark)
    new = searchable_images(read_table(spark, input_root, "labelled_images")).where("side = 'test'").checkpoint()
    answer_images(spark, index_path, new, k).write.mode("overwrite").parquet(f"{output_root}/image_matches")
    some = new.where(F.pmod(F.xxhash64("id"), F.lit(max(1, new.count() // checked))) == 0)
    share = recall(search_index(spark, index_path, some, k), search_index(spark, index_path, some, k, exact=True), k)
    spark.createDataFrame([(some.count(), share)], "images long, recall double").write.mode("overwrite").parquet(f"{output_root}/image_match_recall")
