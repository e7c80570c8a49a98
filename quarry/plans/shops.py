"""Shop-visit jobs: calendar and Wi-Fi features, per-user coordinate fill, completeness
filter and per-access-point strength filter."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.windows import forward_fill
from quarry.sources.tables import read_table

WIFI_SLOTS = 10


def visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_visits")


def ranked_wifi(wifi, slots: int = WIFI_SLOTS):
    """Access points by strength descending (nulls last), then bssid, cut or padded with
    nulls to exactly ``slots`` entries."""
    keyed = F.transform(wifi, lambda w: F.struct(
        F.coalesce(-w["strength"], F.lit(2**31 - 1)).alias("_k"), w["bssid"].alias("bssid"),
        w["strength"].alias("strength"), w["connected"].alias("connected")))
    ordered = F.slice(F.sort_array(F.coalesce(keyed, F.array())), 1, slots)
    pad = F.array_repeat(F.lit(None).cast("struct<_k:int,bssid:string,strength:int,connected:boolean>"),
                         F.greatest(F.lit(slots) - F.size(ordered), F.lit(0)))
    return F.concat(ordered, pad)


def shop_visit_features(spark: SparkSession, root: str) -> DataFrame:
    df = visits(spark, root)
    ts = F.try_to_timestamp(F.col("time_stamp"), F.lit("yyyy-MM-dd HH:mm"))
    slots = ranked_wifi(F.col("wifi"))
    return df.select(
        "visit_id",
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.weekday(ts).alias("weekday"),
        (F.hour(ts) * 60 + F.minute(ts)).cast("int").alias("minute_of_day"),
        "longitude", "latitude",
        F.transform(slots, lambda s: s["bssid"]).alias("wifi_ids"),
        F.transform(slots, lambda s: s["strength"]).alias("strengths"),
        F.transform(slots, lambda s: s["connected"]).alias("connected"),
        "shop_id",
    )


def shop_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    df = visits(spark, root).select("visit_id", "user_id", "time_stamp", "longitude", "latitude")
    filled = forward_fill(df, ["user_id"], ["time_stamp", "visit_id"],
                          ["longitude", "latitude"])
    return filled.select("visit_id", "longitude", "latitude")


def shop_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    df = visits(spark, root)
    complete = (F.col("time_stamp").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                & F.col("mall_id").isNotNull() & F.col("shop_id").isNotNull()
                & F.col("wifi").isNotNull() & (F.size("wifi") > 0))
    return df.filter(complete).select("visit_id")


def shop_above_group_mean(spark: SparkSession, root: str) -> DataFrame:
    df = visits(spark, root)
    obs = (
        df.select("visit_id", "mall_id", F.explode("wifi").alias("w"))
        .groupBy("visit_id", "mall_id", F.col("w.bssid").alias("bssid"))
        .agg(F.max("w.strength").alias("strength"))
    )
    # Means are one partial-then-final aggregate per access point, joined back; a busy
    # access point is a large join partition that adaptive execution can split.
    means = obs.groupBy("mall_id", "bssid").agg(F.avg("strength").alias("group_mean"))
    joined = obs.join(broadcast_if_small(means), ["mall_id", "bssid"])
    return joined.filter(F.col("strength") >= F.col("group_mean")).select("visit_id", "bssid", "strength", "group_mean")


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

SHOP_VISIT_FEATURES_SQL = """
WITH v AS (SELECT *, try_strptime(time_stamp, '%Y-%m-%d %H:%M') AS ts FROM shop_visits),
w AS (SELECT visit_id, unnest(wifi) AS w FROM shop_visits),
r AS (SELECT visit_id, w.bssid AS bssid, w.strength AS strength, w.connected AS connected,
             row_number() OVER (PARTITION BY visit_id ORDER BY w.strength DESC NULLS LAST, w.bssid) AS rk FROM w),
slots AS (SELECT v.visit_id, s.k FROM v, range(1, 11) s(k)),
f AS (SELECT slots.visit_id, list(r.bssid ORDER BY slots.k) AS wifi_ids,
             list(r.strength ORDER BY slots.k) AS strengths, list(r.connected ORDER BY slots.k) AS connected
      FROM slots LEFT JOIN r ON r.visit_id = slots.visit_id AND r.rk = slots.k GROUP BY slots.visit_id)
SELECT v.visit_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST((dayofweek(ts) + 6) % 7 AS INTEGER) AS weekday, CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day,
       v.longitude, v.latitude, f.wifi_ids, f.strengths, f.connected, v.shop_id
FROM v JOIN f USING (visit_id)
"""

SHOP_FORWARD_FILL_SQL = """
SELECT visit_id,
  last_value(longitude IGNORE NULLS) OVER w AS longitude,
  last_value(latitude IGNORE NULLS) OVER w AS latitude
FROM shop_visits
WINDOW w AS (PARTITION BY user_id ORDER BY time_stamp ASC NULLS FIRST, visit_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SHOP_DROP_INCOMPLETE_SQL = """
SELECT visit_id FROM shop_visits
WHERE time_stamp IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND mall_id IS NOT NULL
  AND shop_id IS NOT NULL AND wifi IS NOT NULL AND len(wifi) > 0
"""

SHOP_ABOVE_GROUP_MEAN_SQL = """
WITH o AS (SELECT visit_id, mall_id, w.bssid AS bssid, max(w.strength) AS strength
           FROM (SELECT visit_id, mall_id, unnest(wifi) AS w FROM shop_visits) GROUP BY ALL),
m AS (SELECT mall_id, bssid, avg(strength) AS group_mean FROM o GROUP BY ALL)
SELECT o.visit_id, o.bssid, o.strength, m.group_mean FROM o JOIN m USING (mall_id, bssid)
WHERE o.strength >= m.group_mean
"""


def _model_features(df: DataFrame) -> DataFrame:
    """Mall one-hot, ranked Wi-Fi strengths (missing as -120 dBm) and calendar fields
    (missing as -1) as one vector."""
    strengths = F.transform("strengths", lambda s: F.coalesce(s.cast("double"), F.lit(-120.0)))
    cal = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in ("month", "weekday", "minute_of_day")])
    base = df.withColumn("_wifi", array_to_vector(strengths)).withColumn("_cal", array_to_vector(cal))
    indexed = StringIndexer(inputCol="mall_id", outputCol="_mall_i", handleInvalid="keep").fit(base).transform(base)
    hot = OneHotEncoder(inputCol="_mall_i", outputCol="_mall_v", dropLast=False).fit(indexed).transform(indexed)
    return VectorAssembler(inputCols=["_mall_v", "_wifi", "_cal"], outputCol="features").transform(hot)


def shop_impute_by_model(spark: SparkSession, root: str, trees: int = 30, seed: int = 7) -> DataFrame:
    """Missing coordinates from a random forest per coordinate, fitted on visits with both. The
    forests learn a visit's place within the known extent of its mall, from 0 to 1, so malls of
    every size are learned together. A mall without known places takes the extent of all."""
    feats = shop_visit_features(spark, root).join(visits(spark, root).select("visit_id", "mall_id"), "visit_id")
    data = _model_features(feats)
    known = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    extent = [f(c).alias(f"{f.__name__}_{c}") for c in ("longitude", "latitude") for f in (F.min, F.max)]
    everywhere = data.filter(known).agg(*extent).first()
    malls = data.filter(known).groupBy("mall_id").agg(*extent)
    data = data.join(malls, "mall_id", "left").fillna({k: v for k, v in everywhere.asDict().items() if v is not None})
    complete, out = data.filter(known), data.filter(~known)
    filled = []
    for c in ("longitude", "latitude"):
        low, size = F.col(f"min_{c}"), F.col(f"max_{c}") - F.col(f"min_{c}")
        placed = complete.withColumn("place", F.when(size > 0, (F.col(c) - low) / size).otherwise(0.5))
        model = RandomForestRegressor(labelCol="place", predictionCol=f"place_{c}", numTrees=trees, seed=seed).fit(placed)
        out = model.transform(out)
        filled.append(F.coalesce(F.col(c), low + size * F.col(f"place_{c}")).alias(c))
    return complete.select("visit_id", "longitude", "latitude", F.lit(False).alias("imputed")).unionByName(
        out.select("visit_id", *filled, F.lit(True).alias("imputed")))
