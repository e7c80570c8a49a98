"""Click-log jobs: profiling, cleaning, encoding, sampling, scoring and evaluation.

Every job reads ``ad_log`` from ``root`` and keeps one row per ``log_id`` (repeated rows
are copies). The encoded form is a pair of parallel arrays ``feat_idx`` / ``feat_val`` with
39 entries in field order i1..i13, c1..c26.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash
from quarry.operators.encoding import build_feature_dictionary, encode_features, sparse_line
from quarry.operators.metrics import (auc_of_counts, classification_report, clipped_logloss,
                                      confusion_matrix, normalized_gini)
from quarry.operators.ranking import global_rank, rank_within
from quarry.operators.sampling import stratified_sides
from quarry.operators.stats import exact_quantiles, unpivot, value_counts
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

NUMERIC = [f"i{i}" for i in range(1, 14)]
CATEGORICAL = [f"c{i}" for i in range(1, 27)]
MISSING_CATEGORY = "N/A"


def ad_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_log").dropDuplicates(["log_id"])


def filled_ad_log(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing(ad_log(spark, root))


def fill_missing(df: DataFrame) -> DataFrame:
    """Null numerics become 0.0 and null categoricals 'N/A' (empty strings stay)."""
    return df.select(
        "log_id", "ts", "user_id", "label", "served_ctr",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC],
        *[F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias(c) for c in CATEGORICAL],
    )


def ctr_feature_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Built from the log as stored: repeated rows don't change where a value appears first."""
    return build_feature_dictionary(fill_missing(read_table(spark, root, "ad_log")), NUMERIC, CATEGORICAL, ["ts", "log_id"])


def ctr_encode_examples(spark: SparkSession, root: str) -> DataFrame:
    return encode_features(filled_ad_log(spark, root), ctr_feature_dictionary(spark, root), NUMERIC, CATEGORICAL, ["log_id", "label"])


def ctr_training_set(spark: SparkSession, root: str, valid_share: float = 0.2, seed: int = 42) -> DataFrame:
    sides = stratified_sides(ad_log(spark, root).select("log_id", "label"), "label", "log_id", valid_share, seed)
    return ctr_encode_examples(spark, root).join(sides.select("log_id", "side"), "log_id").select(
        "log_id", "label", "side", "feat_idx", "feat_val")


def training_manifest(filled: DataFrame, valid_share: float = 0.2) -> DataFrame:
    """One row that describes the training set: fields, numeric maxima, number of features and
    rows per class and side. Sides hold a fixed share of each label, so counts are enough."""
    labels = filled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in NUMERIC]).withColumn(
        "valid", F.floor(F.col("n") * F.lit(valid_share) + F.lit(0.5)))

    def rows(count: Column, clicked: bool, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.equal_null("label", F.lit(1)) == F.lit(clicked), count)), F.lit(0)).cast("long").alias(name)

    train, valid = F.col("n") - F.col("valid"), F.col("valid")
    sides = labels.agg(F.array(*[F.max(c) for c in NUMERIC]).alias("numeric_max"), rows(train, True, "train_pos"),
                       rows(valid, True, "valid_pos"), rows(train, False, "train_neg"), rows(valid, False, "valid_neg"))
    features = unpivot(filled, [], CATEGORICAL, "field", "value").distinct().agg((F.count(F.lit(1)) + len(NUMERIC)).alias("feature_size"))
    return sides.crossJoin(features).select(
        F.array(*map(F.lit, NUMERIC)).alias("numeric_fields"), F.array(*map(F.lit, CATEGORICAL)).alias("categorical_fields"),
        "numeric_max", "feature_size", "train_pos", "train_neg", "valid_pos", "valid_neg")


def ctr_training_manifest(spark: SparkSession, root: str) -> DataFrame:
    return training_manifest(filled_ad_log(spark, root))


def run_training_set(spark: SparkSession, input_root: str, output_root: str, valid_share: float = 0.2,
                     seed: int = 42) -> None:
    """Batch entry point: dictionary, train/valid example sets partitioned by side, manifest."""
    filled = filled_ad_log(spark, input_root)
    ctr_feature_dictionary(spark, input_root).write.mode("overwrite").parquet(f"{output_root}/feature_dictionary")
    dictionary = spark.read.parquet(f"{output_root}/feature_dictionary")
    encoded = encode_features(filled, dictionary, NUMERIC, CATEGORICAL, ["log_id", "label"])
    sides = stratified_sides(filled.select("log_id", "label"), "label", "log_id", valid_share, seed)
    encoded.join(sides.select("log_id", "side"), "log_id").write.mode("overwrite").partitionBy("side").parquet(f"{output_root}/examples")
    training_manifest(filled, valid_share).write.mode("overwrite").json(f"{output_root}/manifest")


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted against actual click rate in ``bins`` equal bins of impressions, from the lowest
    ``served_ctr`` to the highest. Impressions without a prediction are left out."""
    known = scored.where("served_ctr IS NOT NULL AND NOT isnan(served_ctr)").select("log_id", "served_ctr", "label")
    placed = global_rank(known, ["served_ctr", "log_id"], rank_col="place")
    total = placed.agg(F.count(F.lit(1)).alias("total"))  # one row
    binned = placed.crossJoin(F.broadcast(total)).groupBy((F.floor((F.col("place") - 1) * bins / F.col("total")) + 1).cast("int").alias("bin"))
    return binned.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("clicks"), F.min("served_ctr").alias("low"),
        F.max("served_ctr").alias("high"), F.avg("served_ctr").alias("predicted")).withColumn("actual", F.col("clicks") / F.col("n")).withColumn(
        "ratio", F.try_divide("predicted", "actual"))


def ctr_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether the served click probabilities can be taken at face value."""
    return calibration(ad_log(spark, root))


CTR_CALIBRATION_SQL = """
WITH a AS (SELECT DISTINCT ON (log_id) log_id, served_ctr, label FROM ad_log),
p AS (SELECT *, row_number() OVER (ORDER BY served_ctr, log_id) - 1 AS p, count(*) OVER () AS total
      FROM a WHERE served_ctr IS NOT NULL AND NOT isnan(served_ctr))
SELECT CAST(1 + 10 * p // total AS INT) AS bin, count(*) AS n, count(*) FILTER (label = 1) AS clicks, min(served_ctr) AS low,
       max(served_ctr) AS high, avg(served_ctr) AS predicted, clicks / n AS actual, CASE WHEN clicks > 0 THEN predicted / actual END AS ratio
FROM p GROUP BY 1
"""


def ctr_write_sparse_lines(spark: SparkSession, root: str) -> DataFrame:
    enc = ctr_encode_examples(spark, root)
    return enc.select("log_id", sparse_line(F.col("label"), F.col("feat_idx"), F.col("feat_val"), len(NUMERIC)).alias("line"))


def ctr_target_rate(spark: SparkSession, root: str) -> DataFrame:
    filled = filled_ad_log(spark, root)
    long = unpivot(filled, ["label"], CATEGORICAL, "field", "value")
    return long.groupBy("field", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum("label").cast("long").alias("clicks")
    ).withColumn("rate", F.col("clicks") / F.col("n"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return ad_log(spark, root).filter(F.col("served_ctr").isNotNull()).select(
        "log_id", "ts", "label", "served_ctr"
    )


def ctr_auc_logloss(spark: SparkSession, root: str) -> DataFrame:
    """The log is read once, into clicks and rows per day and score; days and the whole period
    are both worked out from these counts."""
    checkpoint_dir(spark)
    counts = _scored(spark, root).groupBy(F.to_date("ts").alias("day"), "served_ctr").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")).checkpoint()
    periods = counts.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "day", F.when(~F.col("whole"), F.col("day")))
    score = F.col("served_ctr")
    losses = F.coalesce("pos", F.lit(0)) * clipped_logloss(score, F.lit(1)) + F.coalesce("neg", F.lit(0)) * clipped_logloss(score, F.lit(0))
    loss = periods.groupBy("whole", "day").agg((F.sum(losses) / F.sum(F.col("pos") + F.col("neg"))).alias("logloss"))
    auc = auc_of_counts(periods, ["whole", "day"], "served_ctr", "pos", "neg")
    return auc.join(loss, F.equal_null(auc["day"], loss["day"]) & (auc["whole"] == loss["whole"])).select(
        auc["day"], "n", "positives", "auc", "logloss")


def ctr_normalized_gini(spark: SparkSession, root: str) -> DataFrame:
    return normalized_gini(_scored(spark, root), "served_ctr", "label", ["ts", "log_id"])


def _predicted(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).withColumn("pred", F.when(F.col("served_ctr") >= 0.5, 1).otherwise(0))


def ctr_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return classification_report(_predicted(spark, root), "label", "pred", beta=1.0)


def ctr_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix(_predicted(spark, root), "label", "pred", [0, 1])


def ctr_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    df = ad_log(spark, root)
    aggs = []
    for i, a in enumerate(NUMERIC):
        for b in NUMERIC[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                 F.count_if(both).cast("long").alias("n_pairs"),
                                 F.corr(a, b).alias("r")))
    pairs = df.agg(F.array(*aggs).alias("p")).select(F.explode("p").alias("p")).select("p.*")
    r = F.when(F.isnan("r"), F.lit(None)).otherwise(F.col("r"))
    upper = pairs.select("a", "b", "n_pairs", r.alias("r"))
    lower = upper.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n_pairs", "r")
    return upper.unionByName(lower)


def iqr_bounds(df: DataFrame, features: list[str], k: float) -> dict[str, tuple[float | None, float | None]]:
    """Per-feature (Q1 - k*IQR, Q3 + k*IQR) from exact interpolated quartiles."""
    long = unpivot(df, ["log_id"], features, "feature", "value", cast="double")
    q = exact_quantiles(long, ["feature"], "value", [0.25, 0.75]).collect()
    quart: dict[str, dict[float, float]] = {}
    for row in q:
        quart.setdefault(row["feature"], {})[row["q"]] = row["quantile"]
    out = {}
    for f in features:
        qs = quart.get(f)
        if not qs:
            out[f] = (None, None)
            continue
        iqr = qs[0.75] - qs[0.25]
        out[f] = (qs[0.25] - k * iqr, qs[0.75] + k * iqr)
    return out


def ctr_drop_outliers(spark: SparkSession, root: str, n: int = 2, k: float = 1.5) -> DataFrame:
    df = ad_log(spark, root)
    bounds = iqr_bounds(df, NUMERIC, k)
    flags = []
    for f in NUMERIC:
        lo, hi = bounds[f]
        if lo is None:
            continue
        flags.append(F.when((F.col(f) < F.lit(lo)) | (F.col(f) > F.lit(hi)), 1).otherwise(0))
    n_extreme = sum(flags[1:], flags[0]) if flags else F.lit(0)
    return df.select("log_id", n_extreme.cast("int").alias("n_extreme")).filter(F.col("n_extreme") <= n)


IMPUTE_STRATEGY = {**{f"i{i}": "mean" for i in range(1, 5)},
                   **{f"i{i}": "median" for i in range(5, 10)},
                   **{f"i{i}": "mode" for i in range(10, 14)}}


def impute_fills(df: DataFrame, strategies: dict[str, str]) -> dict[str, float | None]:
    """Fill value per column from non-null values: mean, interpolated median, or mode with
    ties to the smallest value."""
    fills: dict[str, float | None] = {c: None for c in strategies}
    means = [c for c, s in strategies.items() if s == "mean"]
    if means:
        row = df.agg(*[F.avg(c).alias(c) for c in means]).collect()[0]
        fills.update({c: row[c] for c in means})
    long = unpivot(df, ["log_id"], list(strategies), "feature", "value", cast="double")
    medians = [c for c, s in strategies.items() if s == "median"]
    if medians:
        for r in exact_quantiles(long.filter(F.col("feature").isin(medians)), ["feature"], "value", [0.5]).collect():
            fills[r["feature"]] = r["quantile"]
    modes = [c for c, s in strategies.items() if s == "mode"]
    if modes:
        vc = value_counts(long.filter(F.col("feature").isin(modes)), ["feature"], "value")
        best = vc.groupBy("feature").agg(F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("mode"))
        for r in best.collect():
            fills[r["feature"]] = r["mode"]
    return fills


def ctr_impute_numeric(spark: SparkSession, root: str) -> DataFrame:
    df = ad_log(spark, root)
    fills = impute_fills(df, IMPUTE_STRATEGY)
    long = unpivot(df, ["log_id"], NUMERIC, "feature", "value", cast="double")
    fill_map = F.create_map(*[x for c in NUMERIC for x in (F.lit(c), F.lit(fills[c]).cast("double"))])
    return long.select(
        "log_id", "feature",
        F.coalesce(F.col("value"), fill_map[F.col("feature")]).alias("value"),
        (F.col("value").isNull() & fill_map[F.col("feature")].isNotNull()).alias("filled"),
    )


def ctr_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    df = ad_log(spark, root)
    total = F.count(F.lit(1))
    num_long = unpivot(df, ["log_id"], NUMERIC, "column_name", "value", cast="double")
    str_long = unpivot(df, ["log_id"], CATEGORICAL, "column_name", "value", cast="string")
    out = []
    for long, numeric in ((num_long, True), (str_long, False)):
        base = long.groupBy("column_name").agg(
            F.count("value").cast("long").alias("n"),
            (total - F.count("value")).cast("long").alias("nulls"),
            *([F.skewness("value").alias("_g1"), F.var_pop("value").alias("_m2")] if numeric else []),
        )
        vc = value_counts(long, ["column_name"], "value")
        modes = vc.groupBy("column_name").agg(
            F.count(F.lit(1)).cast("long").alias("distinct"),
            F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).cast("string").alias("mode"),
        )
        j = base.join(modes, "column_name", "left").fillna(0, ["distinct"])
        if numeric:
            nn = F.col("n").cast("double")
            skew = F.when((F.col("n") >= 3) & (F.col("_m2") > 0),
                          F.sqrt(nn * (nn - 1)) / (nn - 2) * F.col("_g1"))
        else:
            skew = F.lit(None).cast("double")
        out.append(j.select("column_name", "n", "nulls", "distinct", "mode", skew.alias("skew")))
    return out[0].unionByName(out[1])


def ctr_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    df = ad_log(spark, root)

    def ln_pos(c):
        return F.when(F.col(c) > 0, F.log(F.col(c))).otherwise(F.lit(0.0))

    n_missing = sum([F.when(F.col(c).isNull(), 1).otherwise(0) for c in NUMERIC[1:]],
                    F.when(F.col(NUMERIC[0]).isNull(), 1).otherwise(0))
    n_minus = sum([F.when(F.col(c) == -1, 1).otherwise(0) for c in NUMERIC[1:]],
                  F.when(F.col(NUMERIC[0]) == -1, 1).otherwise(0))
    return df.select(
        "log_id", ln_pos("i1").alias("ln_i1"), ln_pos("i2").alias("ln_i2"), ln_pos("i3").alias("ln_i3"),
        F.when(F.col("i2") > -1, F.log1p("i2")).alias("log1p_i2"),
        n_missing.cast("int").alias("n_missing"), n_minus.cast("int").alias("n_minus_one"),
        (F.col("i1") * F.col("i2")).alias("i1_x_i2"),
    )


def ctr_scale_numeric(spark: SparkSession, root: str) -> DataFrame:
    df = ad_log(spark, root)
    stats = df.agg(*[x for c in NUMERIC for x in (
        F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd"),
        F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))]).collect()[0]
    rows = []
    for c in NUMERIC:
        x = F.col(c)
        mean, sd, lo, hi = (stats[f"{c}_{k}"] for k in ("mean", "sd", "min", "max"))
        z = F.lit(None).cast("double") if mean is None else (
            F.lit(0.0) if sd == 0 else (x - F.lit(mean)) / F.lit(sd))
        mm = F.lit(None).cast("double") if lo is None else (
            F.lit(0.0) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo))
        tm = F.lit(None).cast("double") if hi is None else (
            F.lit(0.0) if hi == 0 else x / F.lit(hi) - F.lit(0.5))
        nul = F.lit(None).cast("double")
        rows.append(F.struct(F.lit(c).alias("feature"),
                             F.when(x.isNull(), nul).otherwise(z).alias("z"),
                             F.when(x.isNull(), nul).otherwise(mm).alias("minmax"),
                             F.when(x.isNull(), nul).otherwise(tm).alias("to_max")))
    return df.select("log_id", F.explode(F.array(*rows)).alias("s")).select("log_id", "s.*")


def ctr_select_features(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    df = ad_log(spark, root)
    stats = df.agg(F.array(*[F.struct(F.lit(c).alias("feature"), F.var_pop(c).alias("variance"),
                                      F.corr(F.col(c), F.col("label").cast("double")).alias("r"))
                             for c in NUMERIC]).alias("s")).select(F.explode("s").alias("s")).select("s.*")
    stats = stats.withColumn("r", F.when(F.isnan("r"), None).otherwise(F.col("r")))
    # 13 rows: ranking them in one window is trivially small.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("selected", F.col("rank") <= k)


def _round_half_up(x: Fraction, digits: int) -> Fraction:
    scale = 10 ** digits
    return Fraction(math.floor(x * scale + Fraction(1, 2)), scale)


def ratio_quotas(pos: int, neg: int, size: int) -> tuple[int, int]:
    p = Fraction(pos, pos + neg)
    qp = math.ceil(size * (_round_half_up(p, 3) + Fraction(1, 1000)))
    qn = math.ceil(size * (_round_half_up(1 - p, 3) - Fraction(1, 1000)))
    return qp, qn


def ctr_ratio_batches(spark: SparkSession, root: str, size: int = 1024) -> DataFrame:
    df = ad_log(spark, root).select("log_id", "ts", "label")
    counts = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if pos + neg == 0:
        return spark.createDataFrame([], "batch BIGINT, log_id BIGINT, label INT")
    qp, qn = ratio_quotas(pos, neg, size)
    batches = min(pos // qp if qp > 0 else 0, neg // qn if qn > 0 else 0)
    ranked = rank_within(df, ["label"], ["ts", "log_id"], rank_col="_r")
    quota = F.when(F.col("label") == 1, F.lit(qp)).otherwise(F.lit(qn))
    return (
        ranked.withColumn("batch", F.floor((F.col("_r") - 1) / quota).cast("long"))
        .filter(F.col("batch") < batches)
        .select("batch", "log_id", "label")
    )


def ctr_shuffle_batches(spark: SparkSession, root: str, size: int = 256, seed: int = 7, epoch: int = 0) -> DataFrame:
    df = ad_log(spark, root).select("log_id")
    ranked = global_rank(df, [seeded_hash(seed, F.lit(epoch), F.col("log_id")), F.col("log_id")], rank_col="_r")
    n = df.count()
    return ranked.filter(F.col("_r") <= F.lit((n // size) * size)).select(
        F.floor((F.col("_r") - 1) / size).cast("long").alias("batch"), "log_id"
    )


def ctr_class_uniform_sample(spark: SparkSession, root: str, n: int = 10000, seed: int = 11) -> DataFrame:
    df = ad_log(spark, root).select("log_id", "label")
    counts = sorted((r["label"], r["n"]) for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect())
    labels = [c[0] for c in counts]
    sizes = F.create_map(*[x for lab, m in counts for x in (F.lit(lab), F.lit(m))])
    label_arr = F.array(*[F.lit(lab) for lab in labels])
    draws = spark.range(n).withColumnRenamed("id", "draw")
    draws = draws.withColumn("label", F.element_at(label_arr, (F.pmod(seeded_hash(seed, "draw", F.lit(0)), F.lit(len(labels))) + 1).cast("int")))
    draws = draws.withColumn("_r", F.pmod(seeded_hash(seed, "draw", F.lit(1)), sizes[F.col("label")]) + 1)
    ranked = rank_within(df, ["label"], ["log_id"], rank_col="_r")
    return draws.join(ranked, ["label", "_r"]).select("draw", "log_id", "label")


# Weights given as functions of the feature id, for scoring without a weight table.
def fm_linear_weight(i):
    return (F.pmod(i, F.lit(7)) - 3) / 10.0


def fm_factor_weight(i, f):
    return (F.pmod(i * (f + 3), F.lit(11)) - 5) / 10.0


FM_FACTORS = 4
FM_BIAS = 0.1


def _array_sum(arr):
    return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)


def fm_score(encoded: DataFrame, w, v, factors: int, bias: float) -> DataFrame:
    """Factorisation-machine score of encoded rows using the pair identity
    0.5*((sum v*x)^2 - sum (v*x)^2) per factor, computed on the arrays in place."""
    pairs = F.arrays_zip(F.col("feat_idx").alias("i"), F.col("feat_val").alias("x"))
    linear = F.lit(bias) + _array_sum(F.transform(pairs, lambda e: w(e["i"]) * e["x"]))
    pair_terms = []
    for f in range(factors):
        vx = F.transform(pairs, _vx(v, f))
        s = _array_sum(vx)
        q = _array_sum(F.transform(vx, lambda t: t * t))
        pair_terms.append(F.lit(0.5) * (s * s - q))
    pair = sum(pair_terms[1:], pair_terms[0])
    out = encoded.select("log_id", linear.alias("linear"), pair.alias("pair"))
    return out.withColumn("score", F.col("linear") + F.col("pair")).withColumn(
        "prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score")))
    )


def _vx(v, f):
    return lambda e: v(e["i"], f) * e["x"]


def ctr_fm_score(spark: SparkSession, root: str) -> DataFrame:
    return fm_score(ctr_encode_examples(spark, root), fm_linear_weight, fm_factor_weight, FM_FACTORS, FM_BIAS)


EMBED_DIM = 8


def embedding_value(i, d):
    return (F.pmod(i * 7 + d * 3, F.lit(13)) - 6) / 10.0


def ctr_embedding_bag(spark: SparkSession, root: str) -> DataFrame:
    enc = ctr_encode_examples(spark, root)
    pairs = F.arrays_zip(F.col("feat_idx").alias("i"), F.col("feat_val").alias("x"))
    groups = []
    for name, lo, hi in (("numeric", 1, len(NUMERIC)), ("categorical", len(NUMERIC) + 1, len(NUMERIC) + len(CATEGORICAL))):
        part = F.slice(pairs, lo, hi - lo + 1)
        sums = [
            _array_sum(F.transform(part, _ex(d))) for d in range(EMBED_DIM)
        ]
        wsum = _array_sum(F.transform(part, lambda e: e["x"]))
        sum_vec = F.array(*sums)
        mean_vec = F.when(wsum != 0, F.transform(sum_vec, lambda s: s / wsum))
        groups.append(F.struct(F.lit(name).alias("grp"), sum_vec.alias("sum_vec"), mean_vec.alias("mean_vec")))
    return enc.select("log_id", F.explode(F.array(*groups)).alias("g")).select("log_id", "g.*")


def _ex(d):
    return lambda e: e["x"] * embedding_value(e["i"], d)


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

_NUM_LIST = ", ".join(NUMERIC)
_CAT_LIST = ", ".join(CATEGORICAL)

AD_LOG_SQL = "SELECT * FROM ad_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ts) = 1"

FILLED_AD_LOG_SQL = (
    "SELECT log_id, ts, label, served_ctr, "
    + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in NUMERIC) + ", "
    + ", ".join(f"coalesce({c}, 'N/A') AS {c}" for c in CATEGORICAL)
    + f" FROM ({AD_LOG_SQL})"
)

CATEGORICAL_LONG_SQL = f"""
SELECT log_id, ts, label, field, value, CAST(substr(field, 2) AS INTEGER) AS fpos
FROM (UNPIVOT ({FILLED_AD_LOG_SQL}) ON {_CAT_LIST} INTO NAME field VALUE value)
"""

CTR_FEATURE_DICTIONARY_SQL = f"""
WITH firsts AS (
  SELECT field, value, fpos, ts, log_id FROM ({CATEGORICAL_LONG_SQL})
  QUALIFY row_number() OVER (PARTITION BY field, value ORDER BY ts, log_id) = 1
)
SELECT 'i' || CAST(i AS VARCHAR) AS field, CAST(NULL AS VARCHAR) AS value, CAST(i - 1 AS BIGINT) AS idx
FROM range(1, 14) t(i)
UNION ALL
SELECT field, value, CAST(12 + row_number() OVER (ORDER BY fpos, ts, log_id) AS BIGINT) AS idx FROM firsts
"""

CTR_ENCODE_EXAMPLES_SQL = f"""
WITH d AS ({CTR_FEATURE_DICTIONARY_SQL}),
coded AS (
  SELECT l.log_id, l.fpos, d.idx FROM ({CATEGORICAL_LONG_SQL}) l JOIN d ON l.field = d.field AND l.value = d.value
),
cats AS (SELECT log_id, list(idx ORDER BY fpos) AS cidx FROM coded GROUP BY log_id)
SELECT f.log_id, f.label,
       CAST([{", ".join(str(k) for k in range(13))}] AS BIGINT[]) || cats.cidx AS feat_idx,
       CAST([{_NUM_LIST}] AS DOUBLE[]) || CAST([{", ".join("1.0" for _ in CATEGORICAL)}] AS DOUBLE[]) AS feat_val
FROM ({FILLED_AD_LOG_SQL}) f JOIN cats USING (log_id)
"""

CTR_WRITE_SPARSE_LINES_SQL = f"""
SELECT log_id, CAST(label AS VARCHAR) || ' ' || array_to_string(
  list_transform(list_sort(list_zip(feat_idx, feat_val)),
    lambda e: CAST(e[1] AS VARCHAR) || ':' || CASE WHEN e[1] < 13 THEN CAST(e[2] AS VARCHAR) ELSE '1' END), ' ') AS line
FROM ({CTR_ENCODE_EXAMPLES_SQL})
"""

CTR_TARGET_RATE_SQL = f"""
SELECT field, value, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS clicks,
       sum(label) / count(*) AS rate
FROM ({CATEGORICAL_LONG_SQL}) GROUP BY field, value
"""

_SCORED_SQL = f"SELECT log_id, ts, label, served_ctr FROM ({AD_LOG_SQL}) WHERE served_ctr IS NOT NULL"

CTR_AUC_LOGLOSS_SQL = f"""
WITH s AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, label, served_ctr FROM ({_SCORED_SQL})),
g AS (SELECT day, label, served_ctr FROM s UNION ALL SELECT NULL, label, served_ctr FROM s),
r AS (
  SELECT day, label, served_ctr,
         rank() OVER (PARTITION BY day ORDER BY served_ctr)
           + (count(*) OVER (PARTITION BY day, served_ctr) - 1) / 2.0 AS avg_rank
  FROM g
)
SELECT day, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS positives,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
    / (sum(label) * sum(1 - label)) END AS auc,
  avg(-(label * ln(greatest(least(served_ctr, 1 - 1e-7), 1e-7))
        + (1 - label) * ln(1 - greatest(least(served_ctr, 1 - 1e-7), 1e-7)))) AS logloss
FROM r GROUP BY day
"""

CTR_NORMALIZED_GINI_SQL = f"""
WITH r AS (SELECT label, row_number() OVER (ORDER BY served_ctr DESC, ts, log_id) AS rk,
                  count(*) OVER () AS n FROM ({_SCORED_SQL})),
t AS (SELECT CAST(max(n) AS DOUBLE) AS n, CAST(sum(label) AS DOUBLE) AS p,
             sum(label * (n - rk + 1)) AS s FROM r),
g AS (SELECT n, p, CASE WHEN p > 0 THEN (s / p - (n + 1) / 2) / n END AS gini,
             CASE WHEN p > 0 THEN ((p * n - p * (p - 1) / 2) / p - (n + 1) / 2) / n END AS gp FROM t)
SELECT CAST(n AS BIGINT) AS n, gini, CASE WHEN gp <> 0 THEN gini / gp END AS gini_norm FROM g
"""

_PREDICTED_SQL = f"SELECT label, CASE WHEN served_ctr >= 0.5 THEN 1 ELSE 0 END AS pred FROM ({_SCORED_SQL})"

CTR_CONFUSION_MATRIX_SQL = f"""
WITH grid AS (SELECT a AS label, b AS pred FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b)),
c AS (SELECT label, pred, count(*) AS n FROM ({_PREDICTED_SQL}) GROUP BY ALL)
SELECT CAST(grid.label AS INTEGER) AS label, CAST(grid.pred AS INTEGER) AS pred, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c USING (label, pred)
"""

CTR_CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({_PREDICTED_SQL}),
classes AS (SELECT label AS c FROM p UNION SELECT pred FROM p),
per AS (
  SELECT c,
    (SELECT count(*) FROM p WHERE label = c AND pred = c) AS tp,
    (SELECT count(*) FROM p WHERE label = c) AS support,
    (SELECT count(*) FROM p WHERE pred = c) AS predicted
  FROM classes
),
m AS (
  SELECT c, support,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f FROM m),
acc AS (SELECT avg(CASE WHEN label = pred THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS total FROM p)
SELECT CAST(c AS INTEGER) AS class, CAST(support AS BIGINT) AS support, precision, recall, f, accuracy FROM f, acc
UNION ALL
SELECT NULL, CAST(max(total) AS BIGINT), avg(precision), avg(recall), avg(f), max(accuracy)
FROM f, acc WHERE support > 0
"""

CTR_CORRELATION_MATRIX_SQL = f"""
WITH d AS ({AD_LOG_SQL}),
pairs AS (
  {" UNION ALL ".join(
      f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs, "
      f"corr({a}, {b}) AS r FROM d" for a in NUMERIC for b in NUMERIC)}
)
SELECT a, b, CAST(n_pairs AS BIGINT) AS n_pairs, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM pairs
"""

_NUM_LONG_SQL = (
    "SELECT log_id, unnest([" + ", ".join(f"'{c}'" for c in NUMERIC) + "]) AS feature, "
    f"unnest([{_NUM_LIST}]) AS value FROM ({AD_LOG_SQL})"
)

_QUARTILES_SQL = f"""
SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
FROM ({_NUM_LONG_SQL}) WHERE value IS NOT NULL GROUP BY feature
"""

CTR_DROP_OUTLIERS_SQL = f"""
WITH b AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM ({_QUARTILES_SQL})),
e AS (
  SELECT l.log_id, CAST(sum(CASE WHEN l.value < b.lo OR l.value > b.hi THEN 1 ELSE 0 END) AS INTEGER) AS n_extreme
  FROM ({_NUM_LONG_SQL}) l LEFT JOIN b USING (feature) GROUP BY l.log_id
)
SELECT log_id, n_extreme FROM e WHERE n_extreme <= 2
"""

CTR_TRAINING_MANIFEST_SQL = f"""
WITH l AS (SELECT DISTINCT ON (log_id) * FROM ad_log),
labels AS (SELECT label IS NOT DISTINCT FROM 1 AS clicked, count(*) AS n, floor(count(*) * 0.2 + 0.5) AS valid FROM l GROUP BY label),
features AS ({" UNION ALL ".join(f"SELECT count(DISTINCT coalesce({c}, 'N/A')) AS n FROM l" for c in CATEGORICAL)})
SELECT {NUMERIC} AS numeric_fields, {CATEGORICAL} AS categorical_fields,
       (SELECT [{", ".join(f"max(coalesce({c}, 0.0))" for c in NUMERIC)}] FROM l) AS numeric_max,
       CAST(13 + (SELECT sum(n) FROM features) AS BIGINT) AS feature_size,
       CAST(sum(n - valid) FILTER (clicked) AS BIGINT) AS train_pos, CAST(sum(n - valid) FILTER (NOT clicked) AS BIGINT) AS train_neg,
       CAST(sum(valid) FILTER (clicked) AS BIGINT) AS valid_pos, CAST(sum(valid) FILTER (NOT clicked) AS BIGINT) AS valid_neg
FROM labels
"""

CTR_IMPUTE_NUMERIC_SQL = f"""
WITH l AS ({_NUM_LONG_SQL}),
nn AS (SELECT * FROM l WHERE value IS NOT NULL),
means AS (SELECT feature, avg(value) AS fill FROM nn WHERE feature IN ('i1','i2','i3','i4') GROUP BY feature),
meds AS (SELECT feature, quantile_cont(value, 0.5) AS fill FROM nn
         WHERE feature IN ('i5','i6','i7','i8','i9') GROUP BY feature),
vc AS (SELECT feature, value, count(*) AS c FROM nn WHERE feature IN ('i10','i11','i12','i13') GROUP BY ALL),
modes AS (SELECT feature, value AS fill FROM vc
          QUALIFY row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) = 1),
fills AS (SELECT * FROM means UNION ALL SELECT * FROM meds UNION ALL SELECT * FROM modes)
SELECT l.log_id, l.feature, coalesce(l.value, f.fill) AS value, (l.value IS NULL AND f.fill IS NOT NULL) AS filled
FROM l LEFT JOIN fills f USING (feature)
"""

CTR_PROFILE_COLUMNS_SQL = f"""
WITH d AS ({AD_LOG_SQL}),
nl AS (SELECT feature AS column_name, value FROM ({_NUM_LONG_SQL})),
sl AS (SELECT unnest([{", ".join(f"'{c}'" for c in CATEGORICAL)}]) AS column_name, unnest([{_CAT_LIST}]) AS value FROM d),
nvc AS (SELECT column_name, value, count(*) AS c FROM nl WHERE value IS NOT NULL GROUP BY ALL),
svc AS (SELECT column_name, value, count(*) AS c FROM sl WHERE value IS NOT NULL GROUP BY ALL),
nmode AS (SELECT column_name, CAST(value AS VARCHAR) AS mode FROM nvc
          QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) = 1),
smode AS (SELECT column_name, value AS mode FROM svc
          QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) = 1),
nst AS (
  SELECT column_name, count(value) AS n, count(*) - count(value) AS nulls, count(DISTINCT value) AS dist,
         avg(value) AS mu FROM nl GROUP BY column_name
),
mom AS (
  SELECT nl.column_name, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3
  FROM nl JOIN nst USING (column_name) WHERE value IS NOT NULL GROUP BY nl.column_name
),
sst AS (SELECT column_name, count(value) AS n, count(*) - count(value) AS nulls, count(DISTINCT value) AS dist
        FROM sl GROUP BY column_name)
SELECT nst.column_name, CAST(n AS BIGINT) AS n, CAST(nulls AS BIGINT) AS nulls, CAST(dist AS BIGINT) AS distinct,
       mode, CASE WHEN n >= 3 AND m2 > 0 THEN sqrt(n * (n - 1)) / (n - 2) * m3 / power(m2, 1.5) END AS skew
FROM nst LEFT JOIN mom USING (column_name) LEFT JOIN nmode USING (column_name)
UNION ALL
SELECT sst.column_name, CAST(n AS BIGINT), CAST(nulls AS BIGINT), CAST(dist AS BIGINT), mode, CAST(NULL AS DOUBLE)
FROM sst LEFT JOIN smode USING (column_name)
"""

CTR_NUMERIC_FEATURES_SQL = f"""
SELECT log_id,
  CASE WHEN i1 > 0 THEN ln(i1) ELSE 0.0 END AS ln_i1,
  CASE WHEN i2 > 0 THEN ln(i2) ELSE 0.0 END AS ln_i2,
  CASE WHEN i3 > 0 THEN ln(i3) ELSE 0.0 END AS ln_i3,
  CASE WHEN i2 > -1 THEN ln(1 + i2) END AS log1p_i2,
  CAST({" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in NUMERIC)} AS INTEGER) AS n_missing,
  CAST({" + ".join(f"CASE WHEN {c} = -1 THEN 1 ELSE 0 END" for c in NUMERIC)} AS INTEGER) AS n_minus_one,
  i1 * i2 AS i1_x_i2
FROM ({AD_LOG_SQL})
"""

CTR_SCALE_NUMERIC_SQL = f"""
WITH l AS ({_NUM_LONG_SQL}),
s AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM l GROUP BY feature)
SELECT l.log_id, l.feature,
  CASE WHEN l.value IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (l.value - mu) / sd END AS z,
  CASE WHEN l.value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (l.value - lo) / (hi - lo) END AS minmax,
  CASE WHEN l.value IS NULL THEN NULL WHEN hi = 0 THEN 0.0 ELSE l.value / hi - 0.5 END AS to_max
FROM l JOIN s USING (feature)
"""

CTR_SELECT_FEATURES_SQL = f"""
WITH d AS ({AD_LOG_SQL}),
s AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, var_pop({c}) AS variance, corr({c}, CAST(label AS DOUBLE)) AS r FROM d" for c in NUMERIC)}),
t AS (SELECT feature, variance, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM s)
SELECT feature, variance, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY r DESC NULLS LAST, feature) <= 5 AS selected
FROM t
"""

CTR_RATIO_BATCHES_SQL = f"""
WITH d AS (SELECT log_id, ts, label FROM ({AD_LOG_SQL})),
c AS (SELECT sum(label) AS p_n, count(*) - sum(label) AS n_n, sum(label) / count(*) AS p FROM d),
q AS (SELECT p_n, n_n, CAST(ceil(1024 * (round(p, 3) + 0.001)) AS BIGINT) AS qp,
             CAST(ceil(1024 * (round(1 - p, 3) - 0.001)) AS BIGINT) AS qn FROM c),
b AS (SELECT qp, qn, least(p_n // qp, n_n // qn) AS nb FROM q),
r AS (SELECT log_id, label, row_number() OVER (PARTITION BY label ORDER BY ts, log_id) AS rk FROM d)
SELECT CAST((rk - 1) // CASE WHEN label = 1 THEN qp ELSE qn END AS BIGINT) AS batch, log_id, label
FROM r, b WHERE (rk - 1) // CASE WHEN label = 1 THEN qp ELSE qn END < nb
"""

CTR_FM_SCORE_SQL = f"""
WITH e AS (SELECT log_id, list_zip(feat_idx, feat_val) AS p FROM ({CTR_ENCODE_EXAMPLES_SQL})),
t AS (
  SELECT log_id,
    0.1 + list_sum(list_transform(p, lambda e: (((e[1] % 7) - 3) / 10.0) * e[2])) AS linear,
    {" + ".join(
        f"0.5 * (power(list_sum(list_transform(p, lambda e: ((((e[1] * {f + 3}) % 11) - 5) / 10.0) * e[2])), 2) "
        f"- list_sum(list_transform(p, lambda e: power(((((e[1] * {f + 3}) % 11) - 5) / 10.0) * e[2], 2))))"
        for f in range(4))} AS pair
  FROM e
)
SELECT log_id, linear, pair, linear + pair AS score, 1.0 / (1.0 + exp(-(linear + pair))) AS prob FROM t
"""

CTR_EMBEDDING_BAG_SQL = f"""
WITH e AS (SELECT log_id, list_zip(feat_idx, feat_val) AS p FROM ({CTR_ENCODE_EXAMPLES_SQL})),
g AS (
  SELECT log_id, 'numeric' AS grp, p[1:13] AS q FROM e
  UNION ALL SELECT log_id, 'categorical', p[14:39] FROM e
),
s AS (
  SELECT log_id, grp,
    [{", ".join(f"list_sum(list_transform(q, lambda e: e[2] * ((((e[1] * 7 + {d * 3}) % 13) - 6) / 10.0)))" for d in range(8))}] AS sum_vec,
    list_sum(list_transform(q, lambda e: e[2])) AS w
  FROM g
)
SELECT log_id, grp, sum_vec, CASE WHEN w <> 0 THEN list_transform(sum_vec, lambda x: x / w) END AS mean_vec FROM s
"""
