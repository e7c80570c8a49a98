"""Classifying images by the folders they lie in: a manifest of labelled files, a stable split by
file name, and a classifier on their feature vectors."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.images import stable_sides
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

IMAGE_NAME = r"(?i)\.(jpg|jpeg|png)\z"


def labelled_files(files: DataFrame) -> DataFrame:
    """Image files with ``label``, the lower-cased name of their folder with each run of other
    characters than a-z and 0-9 made one space, and ``side``. Files outside any folder go."""
    label = F.regexp_replace(F.lower(F.regexp_extract("path", r"(?s)([^/]*)/[^/]*\z", 1)), "[^a-z0-9]+", " ")
    images = files.where(F.col("path").rlike(IMAGE_NAME) & F.contains("path", F.lit("/"))).withColumn("label", label)
    return stable_sides(images, "path").drop("name", "bucket")


def scan_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, label, side)`` of the image files under a folder; only their names are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return labelled_files(files.select("path"))


def scan_labelled_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the stored images: path, label and side of each."""
    return labelled_files(read_table(spark, root, "labelled_images").select("image_id", "path").dropDuplicates(["image_id"]))


def labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    images = read_table(spark, root, "labelled_images").dropDuplicates(["image_id"])
    usable = images.where("vec IS NOT NULL AND size(vec) > 0 AND NOT exists(vec, v -> v IS NULL)")
    return labelled_files(usable).withColumn("features", array_to_vector(F.col("vec").cast("array<double>"))).drop("vec")


def fit_image_classifier(images: DataFrame, penalties: tuple[float, ...] = (0.001, 0.01, 0.1)
                         ) -> tuple[LogisticRegressionModel, list[str], dict[str, float]]:
    """``(model, labels, accuracies)``: multinomial regression with the penalty that does best on
    the validation side. A label's place in the sorted ``labels`` is its class."""
    labels = [r["label"] for r in images.where("side = 'training'").select("label").distinct().orderBy("label").collect()]
    coded = images.withColumn("y", F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - F.lit(1.0))
    best = None
    for penalty in penalties:
        model = LogisticRegression(labelCol="y", regParam=penalty, family="multinomial").fit(coded.where("side = 'training'"))
        right = {r["side"]: r["right"] for r in model.transform(coded.where("side <> 'test'")).groupBy("side").agg(
            F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("right")).collect()}
        if best is None or right.get("validation", 0) > best[2].get("validation", 0):
            best = model, labels, right
    return best


def classify_images(images: DataFrame, model: LogisticRegressionModel, labels: list[str]) -> DataFrame:
    scored = model.transform(images)
    return scored.select("image_id", "path", "label", F.get(F.array(*map(F.lit, labels)), F.col("prediction").cast("int")).alias("pred"),
                         F.array_max(vector_to_array("probability")).alias("prob"))


def image_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted label and its probability for each test image."""
    checkpoint_dir(spark)
    images = labelled_vectors(spark, root).checkpoint()
    model, labels, _ = fit_image_classifier(images)
    return classify_images(images.where("side = 'test'"), model, labels)


def run_image_classifier_job(spark: SparkSession, input_root: str, output_root: str) -> None:
    """Batch entry point: labels, accuracies, the fitted model and the misclassified test images."""
    checkpoint_dir(spark)
    images = labelled_vectors(spark, input_root).checkpoint()
    model, labels, right = fit_image_classifier(images)
    model.write().overwrite().save(os.path.join(output_root, "image_model"))
    tables = {"image_labels": spark.createDataFrame(list(enumerate(labels)), "class int, label string"),
              "image_accuracy": spark.createDataFrame(list(right.items()), "side string, accuracy double"),
              "misclassified_images": classify_images(images.where("side = 'test'"), model, labels).where("label <> pred")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(output_root, name))
