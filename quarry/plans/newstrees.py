"""News classification by trees on document vectors: one tree, a forest and boosted trees.

Words get vectors from the texts alone; a document is the mean of its sentences' vectors. Rare
labels count as much as frequent ones, or as the caller says.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.boosting import BoostedTrees, fit_boosted_trees
from quarry.plans.textmodels import REPORTS, document_vectors, fit_word_vectors, scrubbed_split
from quarry.session import checkpoint_dir

MODELS = ("tree", "forest", "boosting")


def label_weights(train: DataFrame, given: dict[int, float] | None = None) -> DataFrame:
    """``(label, y, weight)``: each training label's class number and weight. By default that is
    the most frequent label's count divided by its own; ``given`` overrides single labels."""
    counts = sorted(map(tuple, train.groupBy("label").count().collect()))
    most = max(n for _, n in counts)
    rows = [(label, float(y), float((given or {}).get(label, most / n))) for y, (label, n) in enumerate(counts)]
    return train.sparkSession.createDataFrame(rows, "label int, y double, weight double")


def described(sided: DataFrame, dim: int = 50, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The documents with ``features``, and the word vectors behind them. Documents without a
    known word get a vector of zeros."""
    words = fit_word_vectors(sided.where("side = 'train'"), dim=dim, min_count=2, passes=5, seed=seed)
    vectors = document_vectors(sided, words)
    features = array_to_vector(F.coalesce("vector", F.array_repeat(F.lit(0.0), dim)))
    return sided.join(vectors, "doc_id", "left").select("doc_id", "label", "side", features.alias("features")), words


def fit_trees(train: DataFrame, weights: DataFrame, seed: int = 1, forest: int = 100) -> dict:
    """The three models, fitted to ``label`` and ``features``."""
    rows = train.join(F.broadcast(weights), "label")
    settings = {"labelCol": "y", "weightCol": "weight", "seed": seed}
    return {"tree": DecisionTreeClassifier(maxDepth=6, **settings).fit(rows),
            "forest": RandomForestClassifier(numTrees=forest, maxDepth=8, **settings).fit(rows),
            "boosting": fit_boosted_trees(rows, seed=seed)}


def predictions(models: dict, weights: DataFrame, test: DataFrame) -> DataFrame:
    """``(doc_id, model, label, pred, prob)`` for each document and model."""
    parts = []
    for name, model in models.items():
        scored = model.transform(test)
        probability = F.col("probability") if isinstance(model, BoostedTrees) else vector_to_array("probability")
        parts.append(scored.select("doc_id", F.lit(name).alias("model"), "label", F.col("prediction").alias("y"),
                                   F.element_at(probability, F.col("prediction").cast("int") + 1).alias("prob")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.join(F.broadcast(weights.select("y", F.col("label").alias("pred"))), "y").select("doc_id", "model", "label", "pred", "prob")


def _fitted(spark: SparkSession, root: str, given: dict[int, float] | None, seed: int) -> tuple[dict, DataFrame, DataFrame, DataFrame]:
    checkpoint_dir(spark)
    docs, words = described(scrubbed_split(spark, root, table=REPORTS), seed=seed)
    docs = docs.checkpoint()
    train = docs.where("side = 'train'")
    weights = label_weights(train, given)
    models = fit_trees(train, weights, seed)
    return models, words, weights, predictions(models, weights, docs.where("side = 'test'"))


def news_tree_classifiers(spark: SparkSession, root: str, weights: dict[int, float] | None = None, seed: int = 1) -> DataFrame:
    """Each held-out report's timeliness as the three models see it."""
    return _fitted(spark, root, weights, seed)[3]


def run_news_tree_classifiers(spark: SparkSession, input_root: str, output_root: str, weights: dict[int, float] | None = None,
                              seed: int = 1) -> None:
    """Batch entry point: the models, what they need to score further texts, and the predictions."""
    models, words, classes, predicted = _fitted(spark, input_root, weights, seed)
    folder = os.path.join(output_root, "news_trees")
    for name, model in models.items():
        path = os.path.join(folder, name)
        model.save(spark, path) if isinstance(model, BoostedTrees) else model.write().overwrite().save(path)
    words.write.mode("overwrite").parquet(os.path.join(folder, "word_vectors"))
    classes.write.mode("overwrite").parquet(os.path.join(folder, "labels"))
    predicted.write.mode("overwrite").parquet(os.path.join(output_root, "news_tree_predictions"))
