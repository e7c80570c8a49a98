"""Predicting the shop of a visit from the Wi-Fi access points in reach.

One model of boosted trees serves all malls, however many shops they have: it judges pairs of a
visit and a shop of the same mall by how well the visit fits the shop's earlier visits. Every
shop of the mall is a candidate, whether or not an earlier visit to it saw one of the same access
points. A training visit is left out of the figures it is compared with.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.shops import visits
from quarry.session import checkpoint_dir
from quarry.sources.textio import write_predictions

FEATURES = ["shared", "rate", "evidence", "gap", "distance", "popularity", "weekday", "minute_of_day"]


def sided_visits(df: DataFrame, test_days: int = 7) -> DataFrame:
    """Visits with a side: the last ``test_days`` calendar days are test, earlier ones train.
    Visits without a readable time take no part."""
    ts = F.try_to_timestamp("time_stamp", F.lit("yyyy-MM-dd HH:mm"))
    timed = df.dropDuplicates(["visit_id"]).withColumn("day", ts.cast("date")).where("day IS NOT NULL")
    last = timed.agg(F.max("day").alias("last_day"))
    return timed.crossJoin(F.broadcast(last)).select(
        "visit_id", "mall_id", "shop_id", "longitude", "latitude", "wifi", F.weekday(ts).alias("weekday"),
        (F.hour(ts) * 60 + F.minute(ts)).alias("minute_of_day"),
        F.when(F.date_diff("last_day", "day") < test_days, "test").otherwise("train").alias("side"))


def candidate_shops(sided: DataFrame) -> DataFrame:
    """``(visit_id, side, shop_id, candidate, <FEATURES>)``."""
    train = sided.where("side = 'train' AND mall_id IS NOT NULL AND shop_id IS NOT NULL")
    shops = train.groupBy("mall_id", F.col("shop_id").alias("candidate")).agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("longitude", "latitude") for f in (F.sum, F.count)])
    seen = sided.select("visit_id", "mall_id", "shop_id", "side", F.explode("wifi").alias("w")).groupBy(
        "visit_id", "mall_id", "shop_id", "side", F.col("w.bssid").alias("bssid")).agg(F.max("w.strength").alias("strength"))
    points = seen.where("side = 'train' AND shop_id IS NOT NULL").groupBy("mall_id", "bssid", F.col("shop_id").alias("candidate")).agg(
        F.count(F.lit(1)).alias("times"), F.sum("strength").alias("strengths"))

    own = F.when((F.col("side") == "train") & F.equal_null("shop_id", "candidate"), 1).otherwise(0)
    times = F.col("times") - own
    usual = (F.col("strengths") - own * F.coalesce("strength", F.lit(0))) / times
    common = seen.join(points, ["mall_id", "bssid"]).where(times > 0).select(
        "visit_id", "candidate", times.alias("times"), F.abs(F.col("strength") - usual).alias("gap"))
    matches = common.groupBy("visit_id", "candidate").agg(
        F.count(F.lit(1)).alias("shared"), F.sum("times").alias("times"), F.sum(F.log1p("times")).alias("evidence"), F.avg("gap").alias("gap"))

    joined = sided.drop("wifi").join(shops, "mall_id").join(matches, ["visit_id", "candidate"], "left").fillna(
        0, ["shared", "times", "evidence"])
    n = F.col("n") - own

    def offset(c):
        """How far the visit is from the mean of the shop's other visits."""
        known = F.when(F.col(c).isNotNull(), own).otherwise(0)
        rest = F.col(f"count_{c}") - known
        return F.col(c) - F.when(rest > 0, (F.col(f"sum_{c}") - known * F.coalesce(c, F.lit(0.0))) / rest)

    distance = F.hypot(offset("longitude"), offset("latitude"))
    return joined.where(n > 0).select(
        "visit_id", "side", "shop_id", "candidate", "shared", (F.col("times") / n).alias("rate"), "evidence",
        F.coalesce("gap", F.lit(100.0)).alias("gap"), F.coalesce(distance, F.lit(-1.0)).alias("distance"),
        n.alias("popularity"), "weekday", "minute_of_day")


def _vectors(pairs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pairs)


def fit_shop_model(pairs: DataFrame, rounds: int = 20, depth: int = 4, seed: int = 1) -> GBTClassificationModel:
    labelled = _vectors(pairs.where("side = 'train'")).withColumn("y", F.equal_null("shop_id", "candidate").cast("double"))
    return GBTClassifier(labelCol="y", maxIter=rounds, maxDepth=depth, seed=seed).fit(labelled)


def predict_shops(model: GBTClassificationModel, sided: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per test visit: the likeliest shop, its probability and the best three. A visit in
    a mall without training visits gets nulls."""
    scored = model.transform(_vectors(pairs.where("side = 'test'"))).select(
        "visit_id", "candidate", F.element_at(vector_to_array("probability"), 2).alias("prob"))
    best = scored.groupBy("visit_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("prob")).alias("order"), "candidate"))), 1, 3)
                                          .alias("best"))
    return sided.where("side = 'test'").select("visit_id", "shop_id").join(best, "visit_id", "left").select(
        "visit_id", "shop_id", F.get("best.candidate", F.lit(0)).alias("pred"), (-F.get("best.order", F.lit(0))).alias("prob"),
        F.col("best.candidate").alias("top3"))


def _fitted(spark: SparkSession, root: str) -> tuple[GBTClassificationModel, DataFrame]:
    checkpoint_dir(spark)
    sided = sided_visits(visits(spark, root))
    pairs = candidate_shops(sided).checkpoint()
    model = fit_shop_model(pairs)
    return model, predict_shops(model, sided, pairs)


def train_shop_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _fitted(spark, root)[1]


def run_train_shop_classifier(spark: SparkSession, input_root: str, output_root: str) -> None:
    """Batch entry point: the fitted model and the predictions as CSV."""
    model, predictions = _fitted(spark, input_root)
    model.write().overwrite().save(os.path.join(output_root, "shop_model"))
    write_predictions(predictions.select("visit_id", "pred", "prob"), os.path.join(output_root, "shop_predictions"))
