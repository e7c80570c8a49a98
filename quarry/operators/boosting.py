"""Boosted decision trees over several classes.

Every tree learns all classes at once. A row that the trees before it got wrong weighs more for
the next one, and a tree's vote counts by how much better than chance it does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


@dataclass
class BoostedTrees:
    trees: list[DecisionTreeClassificationModel]
    votes: list[float]
    classes: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, an array with one value per class, and ``prediction``."""
        voted = self._predicted(rows)
        sums = [sum((F.when(F.col(f"_tree{i}") == c, v).otherwise(0.0) for i, v in enumerate(self.votes)), F.lit(0.0)) for c in range(self.classes)]
        best = F.greatest(*sums) if self.classes > 1 else sums[0]
        shares = F.array(*[F.exp((s - best) / max(self.classes - 1, 1)) for s in sums])
        out = voted.withColumn("_shares", shares).withColumn(
            "probability", F.transform("_shares", lambda x: x / F.aggregate("_shares", F.lit(0.0), lambda a, b: a + b)))
        return out.withColumn("prediction", F.array_position("probability", F.array_max("probability")).cast("double") - 1).select(
            *rows.columns, "probability", "prediction")

    def _predicted(self, rows: DataFrame) -> DataFrame:
        for i, tree in enumerate(self.trees):
            rows = tree.setPredictionCol(f"_tree{i}").setRawPredictionCol("").setProbabilityCol("").transform(rows)
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and a table of their votes to ``path``."""
        for i, tree in enumerate(self.trees):
            tree.write().overwrite().save(f"{path}/tree-{i:04d}")
        spark.createDataFrame([(i, v, self.classes) for i, v in enumerate(self.votes)], "tree int, vote double, classes int").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/votes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        votes = spark.read.parquet(f"{path}/votes").orderBy("tree").collect()
        return cls([DecisionTreeClassificationModel.load(f"{path}/tree-{r.tree:04d}") for r in votes], [r.vote for r in votes], votes[0].classes)


def _times_wrong(votes: list[float], label: Column) -> Column:
    """How much more a row weighs after the trees so far."""
    return F.exp(sum((F.when(F.col(f"_tree{i}") != label, v).otherwise(0.0) for i, v in enumerate(votes)), F.lit(0.0)))


def fit_boosted_trees(rows: DataFrame, rounds: int = 20, depth: int = 4, rate: float = 0.7, seed: int = 1) -> BoostedTrees:
    """Fit to ``features``, ``y`` (classes 0, 1, ...) and ``weight``. Stops early when a tree is
    perfect or no better than chance."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.select("features", "y", F.col("weight").cast("double").alias("weight")).checkpoint()
    model = BoostedTrees([], [], int(rows.agg(F.max("y")).first()[0]) + 1)
    total = rows.agg(F.sum("weight")).first()[0]
    for i in range(rounds):
        weighed = model._predicted(rows).withColumn("_now", F.col("weight") * _times_wrong(model.votes, F.col("y")) / F.lit(total))
        tree = DecisionTreeClassifier(labelCol="y", weightCol="_now", maxDepth=depth, seed=seed + i).fit(weighed.select("features", "y", "_now"))
        model.trees.append(tree)
        wrong, total_now = model._predicted(rows).withColumn("_now", F.col("weight") * _times_wrong(model.votes, F.col("y"))).agg(
            F.sum(F.when(F.col(f"_tree{i}") != F.col("y"), F.col("_now")).otherwise(0.0)), F.sum("_now")).first()
        error = max(wrong / total_now, 1e-6)
        if error >= 1 - 1 / model.classes and i:
            model.trees.pop()
            break
        model.votes.append(rate * max(math.log((1 - error) / error) + math.log(max(model.classes - 1, 1)), 1e-6))
        total = total_now
        if wrong == 0:
            break
    return model
