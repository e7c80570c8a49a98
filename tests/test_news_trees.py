import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators.boosting import BoostedTrees, fit_boosted_trees
from quarry.plans import newstrees


def macro_f1(pairs, labels):
    """Mean F1 of (label, pred) pairs over the labels."""
    out = []
    for c in labels:
        hit = sum(a == b == c for a, b in pairs)
        out.append(2 * hit / max(sum(a == c for a, _ in pairs) + sum(b == c for _, b in pairs), 1))
    return sum(out) / len(out)


@pytest.fixture(scope="module")
def points(spark):
    """Four made-up classes on two crossed lines; a single shallow tree can't part them."""
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (1200, 2))
    y = 2 * (x[:, 0] + x[:, 1] > 0) + (x[:, 0] - x[:, 1] > 0)
    rows = [(i, a.tolist(), float(c), 1.0) for i, (a, c) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, x array<double>, y double, weight double").withColumn("features", array_to_vector("x"))


def test_boosting_corrects_earlier_trees(spark, points, scratch):
    right = lambda model: model.transform(points.where("id >= 800")).where("prediction = y").count() / 400
    train = points.where("id < 800")
    one, many = fit_boosted_trees(train, rounds=1, depth=3), fit_boosted_trees(train, rounds=15, depth=3)
    assert len(many.trees) == 15 and right(many) > right(one) + 0.05 and right(many) > 0.9
    many.save(spark, scratch)
    again = BoostedTrees.load(spark, scratch)
    a, b = (m.transform(points).select("id", "probability", "prediction").orderBy("id").collect() for m in (many, again))
    assert a == b and all(abs(sum(r.probability) - 1) < 1e-9 for r in a)


def test_one_class_and_perfect_trees(spark, points):
    assert fit_boosted_trees(points.withColumn("y", F.lit(0.0)), rounds=3).transform(points).select("prediction").distinct().collect() == [(0.0,)]
    assert len(fit_boosted_trees(points.withColumn("features", array_to_vector(F.array("y"))), rounds=5).trees) == 1


def test_models_are_saved(spark, root, scratch):
    newstrees.run_news_tree_classifiers(spark, root, scratch)
    assert BoostedTrees.load(spark, f"{scratch}/news_trees/boosting").classes == spark.read.parquet(f"{scratch}/news_trees/labels").count()
    assert spark.read.parquet(f"{scratch}/news_tree_predictions").select("model").distinct().count() == 3
