"""Rule-hit reports over daily counts of fraud-rule hits per app package and channel.

Rule labels carry their ISO date after the last underscore (``ip_burst_2026-02-03``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.stats import exact_quantiles
from quarry.sources.tables import read_table

LABEL_PATTERN = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$"


def rule_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_daily")


def split_rule_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``rule_name`` and ``day``; rows whose label has no valid ISO date are returned
    separately as a quarantine."""
    day = F.try_to_date(F.regexp_extract("rule", LABEL_PATTERN, 2), "yyyy-MM-dd")
    tagged = df.withColumn("rule_name", F.regexp_extract("rule", LABEL_PATTERN, 1)).withColumn(
        "day", F.when(F.col("rule").rlike(LABEL_PATTERN), day)
    )
    return tagged.filter(F.col("day").isNotNull()), tagged.filter(F.col("day").isNull())


def rule_hit_report(spark: SparkSession, root: str) -> DataFrame:
    totals = rule_daily(spark, root).groupBy("package_name", "channel_id", "rule").agg(
        F.sum("hits").cast("long").alias("hits")
    )
    # Ranked after aggregation: a (package, channel) group holds at most one row per label.
    w = Window.partitionBy("package_name", "channel_id").orderBy(F.col("hits").desc(), F.col("rule"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_hits(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = split_rule_label(rule_daily(spark, root))
    return valid.groupBy("rule_name", "day").agg(F.sum("hits").cast("long").alias("hits"))


def rule_daily_series(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_hits(spark, root)
    totals = daily.groupBy("rule_name").agg(F.sum("hits").alias("_total"))
    return daily.join(broadcast_if_small(totals), "rule_name").select(
        "rule_name", "day", "hits", F.try_divide("hits", "_total").alias("share")
    )


def run_rule_daily_series(spark: SparkSession, input_root: str, output_root: str) -> None:
    """Batch entry point: the series, and the rows whose label has no valid date."""
    rule_daily_series(spark, input_root).write.mode("overwrite").parquet(f"{output_root}/rule_daily_series")
    split_rule_label(rule_daily(spark, input_root))[1].drop("rule_name", "day").write.mode("overwrite").parquet(
        f"{output_root}/rule_daily_quarantine")


def rule_box_summary(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    daily = daily_hits(spark, root).withColumn("x", F.col("hits").cast("double"))
    q = exact_quantiles(daily, ["rule_name"], "x", [0.25, 0.5, 0.75])
    quart = q.groupBy("rule_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    quart = quart.toDF("rule_name", "q1", "median", "q3")
    lo_fence = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    j = daily.join(broadcast_if_small(quart), "rule_name")
    inside = (F.col("x") >= lo_fence) & (F.col("x") <= hi_fence)
    return j.groupBy("rule_name", "q1", "median", "q3").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min(F.when(inside, F.col("x"))).alias("lo"),
        F.max(F.when(inside, F.col("x"))).alias("hi"),
        F.count_if(~inside).cast("long").alias("outliers"),
    ).select("rule_name", "n", "q1", "median", "q3", "lo", "hi", "outliers")


def rule_hit_distribution(spark: SparkSession, root: str, bins: int = 20, bandwidth: float = 0.5) -> DataFrame:
    valid, _ = split_rule_label(rule_daily(spark, root))
    rows = valid.select("rule_name", F.log(F.lit(1.0) + F.col("hits").cast("double")).alias("x"))
    stats = rows.groupBy("rule_name").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    grid = (
        stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .withColumn("lo", F.col("_min") + F.col("bin") * width)
        .withColumn("hi", F.when(F.col("bin") == bins - 1, F.col("_max")).otherwise(F.col("_min") + (F.col("bin") + 1) * width))
        .withColumn("_c", (F.col("lo") + F.col("hi")) / 2)
    )
    grid = broadcast_if_small(grid)
    binned = rows.join(broadcast_if_small(stats), "rule_name").withColumn(
        "bin",
        F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(
            # A value on a bin edge belongs to the upper bin; the 1e-9 keeps a last-bit
            # difference in the logarithm from moving it down.
            F.least(F.floor((F.col("x") - F.col("_min")) / ((F.col("_max") - F.col("_min")) / bins) + F.lit(1e-9)),
                    F.lit(bins - 1))
        ).cast("int"),
    )
    counts = binned.groupBy("rule_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    kernel = F.exp(-F.pow((F.col("_c") - F.col("x")) / bandwidth, 2) / 2) * norm
    dens = rows.join(grid.select("rule_name", "bin", "_c"), "rule_name").groupBy("rule_name", "bin").agg(
        F.avg(kernel).alias("density")
    )
    return (
        grid.select("rule_name", "bin", "lo", "hi")
        .join(counts, ["rule_name", "bin"], "left")
        .join(dens, ["rule_name", "bin"], "left")
        .select("rule_name", F.col("bin").cast("int").alias("bin"), "lo", "hi",
                F.coalesce("count", F.lit(0)).cast("long").alias("count"), "density")
    )


def rule_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = rule_daily(spark, root)
    valid, _ = split_rule_label(rows)
    counts = valid.groupBy("rule_name", "channel_id").agg(F.count(F.lit(1)).alias("n"))
    # The full table of rule names by channels is the requested output, so its size is the
    # product of the two distinct sets; the channel list is small and broadcast.
    channels = rows.select("channel_id").distinct()
    rules = valid.select("rule_name").distinct()
    grid = rules.crossJoin(broadcast_if_small(channels))
    cond = (grid["rule_name"] == counts["rule_name"]) & grid["channel_id"].eqNullSafe(counts["channel_id"])
    return grid.join(counts, cond, "left").select(
        grid["rule_name"], grid["channel_id"], F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n")
    )


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL.

_VALID_SQL = """
SELECT *, regexp_extract(rule, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS rule_name,
       CAST(try_strptime(regexp_extract(rule, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$', 2), '%Y-%m-%d') AS DATE) AS day
FROM rule_daily WHERE regexp_matches(rule, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$')
"""

RULE_HIT_REPORT_SQL = """
SELECT package_name, channel_id, rule, CAST(sum(hits) AS BIGINT) AS hits,
  CAST(row_number() OVER (PARTITION BY package_name, channel_id ORDER BY sum(hits) DESC, rule) AS INTEGER) AS rank
FROM rule_daily GROUP BY package_name, channel_id, rule
"""

_DAILY_SQL = f"SELECT rule_name, day, CAST(sum(hits) AS BIGINT) AS hits FROM ({_VALID_SQL}) WHERE day IS NOT NULL GROUP BY ALL"

RULE_DAILY_SERIES_SQL = f"""
SELECT rule_name, day, hits, hits / sum(hits) OVER (PARTITION BY rule_name) AS share FROM ({_DAILY_SQL})
"""

RULE_BOX_SUMMARY_SQL = f"""
WITH d AS ({_DAILY_SQL}),
q AS (SELECT rule_name, quantile_cont(hits, 0.25) AS q1, quantile_cont(hits, 0.5) AS median,
             quantile_cont(hits, 0.75) AS q3 FROM d GROUP BY rule_name)
SELECT rule_name, CAST(count(*) AS BIGINT) AS n, q1, median, q3,
  CAST(min(hits) FILTER (WHERE hits >= q1 - 1.5 * (q3 - q1) AND hits <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS lo,
  CAST(max(hits) FILTER (WHERE hits >= q1 - 1.5 * (q3 - q1) AND hits <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS hi,
  CAST(count(*) FILTER (WHERE hits < q1 - 1.5 * (q3 - q1) OR hits > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM d JOIN q USING (rule_name) GROUP BY rule_name, q1, median, q3
"""

RULE_HIT_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT rule_name, ln(1 + hits) AS x FROM ({_VALID_SQL}) WHERE day IS NOT NULL),
s AS (SELECT rule_name, min(x) AS mn, max(x) AS mx FROM r GROUP BY rule_name),
g AS (SELECT rule_name, b AS bin, mn + b * (mx - mn) / 20 AS lo,
             CASE WHEN b = 19 THEN mx ELSE mn + (b + 1) * (mx - mn) / 20 END AS hi
      FROM s, range(0, 20) t(b)),
c AS (SELECT r.rule_name, CASE WHEN s.mx = s.mn THEN 0 ELSE least(floor((r.x - s.mn) / ((s.mx - s.mn) / 20) + 1e-9), 19) END AS bin,
             count(*) AS n FROM r JOIN s USING (rule_name) GROUP BY ALL),
k AS (SELECT g.rule_name, g.bin, avg(exp(-power(((g.lo + g.hi) / 2 - r.x) / 0.5, 2) / 2) / (0.5 * sqrt(2 * pi()))) AS density
      FROM g JOIN r USING (rule_name) GROUP BY ALL)
SELECT g.rule_name, CAST(g.bin AS INTEGER) AS bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count, k.density
FROM g LEFT JOIN c ON g.rule_name = c.rule_name AND g.bin = c.bin
LEFT JOIN k ON g.rule_name = k.rule_name AND g.bin = k.bin
"""

RULE_CHANNEL_COUNTS_SQL = f"""
WITH v AS ({_VALID_SQL}),
grid AS (SELECT r.rule_name, c.channel_id FROM (SELECT DISTINCT rule_name FROM v) r, (SELECT DISTINCT channel_id FROM rule_daily) c),
n AS (SELECT rule_name, channel_id, count(*) AS n FROM v GROUP BY ALL)
SELECT grid.rule_name, grid.channel_id, CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN n ON grid.rule_name = n.rule_name AND grid.channel_id IS NOT DISTINCT FROM n.channel_id
"""
