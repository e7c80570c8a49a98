"""Search-log jobs: the result cache and its per-request outcomes, and result listings.

The cache semantics are sequential (in arrival order, a key is computed until one 'ok'
response stores it; later requests are hits), but they reduce to a per-key minimum: the
stored row of a key is its first 'ok' request in arrival order. That is one partial-then-
final aggregate, so a hot query is combined map-side instead of replayed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.session import path_exists
from quarry.sources.tables import read_table

WHITE = " \t\n\r\f\x0b"
BLANK = r"^[ \t\n\r\f\x0B]*$"


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Request log with repeated req_id rows once and the cache key (trimmed query)."""
    df = read_table(spark, root, "search_requests").dropDuplicates(["req_id"])
    return df.withColumn("key", F.btrim(F.col("query"), F.lit(WHITE)))


def _is_ok(status) -> F.Column:
    return F.lower(status) == "ok"


def cache_entries(reqs: DataFrame) -> DataFrame:
    """One row per stored key: its first 'ok' request in (arrived_at, req_id) order."""
    ok = reqs.filter(F.col("key").isNotNull() & (F.length("key") > 0) & _is_ok(F.col("status")))
    first = ok.groupBy("key").agg(F.min_by(
        F.struct("req_id", "redirect", "results", "arrived_at"), F.struct("arrived_at", "req_id")).alias("_f"))
    return first.select("key", F.col("_f.req_id").alias("req_id"),
                        F.coalesce(F.col("_f.redirect"), F.col("key")).alias("redirect"),
                        F.col("_f.results").alias("results"), F.col("_f.arrived_at").alias("stored_at"))


def request_outcomes(reqs: DataFrame, cache: DataFrame) -> DataFrame:
    """Per request: rejected (empty key), stored (the request that filled the cache),
    hit (after the key was stored) or failed (computed, nothing stored)."""
    stored = cache.select("key", F.col("req_id").alias("_sid"), "stored_at")
    j = reqs.join(broadcast_if_small(stored), "key", "left")
    after = (F.col("arrived_at") > F.col("stored_at")) | (
        (F.col("arrived_at") == F.col("stored_at")) & (F.col("req_id") > F.col("_sid")))
    outcome = (
        F.when(F.col("key").isNull() | (F.length("key") == 0), F.lit("rejected"))
        .when(F.col("req_id") == F.col("_sid"), F.lit("stored"))
        .when(after, F.lit("hit"))
        .otherwise(F.lit("failed"))
    )
    return j.select("req_id", "key", outcome.alias("outcome"))


def search_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    return cache_entries(requests(spark, root)).select("key", "req_id", "redirect", "results")


def merge_into_cache(spark: SparkSession, new_entries: DataFrame, cache_path: str) -> DataFrame:
    """Keys already in the cache keep their row (a stored key is never recomputed); new
    keys are appended. Returns the rows appended."""
    fresh = new_entries
    if path_exists(spark, cache_path):
        fresh = fresh.join(spark.read.parquet(cache_path).select("key"), "key", "left_anti")
    fresh.write.mode("append").parquet(cache_path)
    return fresh


def run_search_cache_refresh(spark: SparkSession, input_root: str, cache_path: str, outcomes_path: str) -> None:
    """Batch entry point: merge new keys into the cache table and write the outcomes."""
    reqs = requests(spark, input_root)
    entries = cache_entries(reqs)
    outcomes = request_outcomes(reqs, entries)
    if path_exists(spark, cache_path):  # what an earlier run stored is a hit from the first request on
        known = spark.read.parquet(cache_path).select("key").distinct().withColumn("_known", F.lit(True))
        outcomes = outcomes.join(reqs.select("req_id", "key").join(known, "key").select("req_id", "_known"), "req_id", "left").withColumn(
            "outcome", F.when(F.col("_known"), F.lit("hit")).otherwise(F.col("outcome"))).drop("_known")
    outcomes.write.mode("overwrite").parquet(outcomes_path)
    merge_into_cache(spark, entries.select("key", "req_id", "redirect", "results"), cache_path)


def search_listings(spark: SparkSession, root: str) -> DataFrame:
    reqs = requests(spark, root).filter(_is_ok(F.col("status")))
    blocks = reqs.select("req_id", F.coalesce(F.col("redirect"), F.col("key")).alias("query_used"),
                         F.posexplode("results").alias("p", "r"))
    good = (F.col("r.title").isNotNull() & ~F.col("r.title").rlike(BLANK)
            & F.col("r.link").isNotNull() & ~F.col("r.link").rlike(BLANK))
    return blocks.filter(good).select("req_id", (F.col("p") + 1).cast("int").alias("pos"), "query_used",
                                      F.col("r.title").alias("title"), F.col("r.link").alias("link"),
                                      F.col("r.summary").alias("summary"))


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

SEARCH_CACHE_REFRESH_SQL = """
WITH r AS (SELECT DISTINCT ON (req_id) *, trim(query, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS key FROM search_requests)
SELECT key, req_id, coalesce(redirect, key) AS redirect, results FROM r
WHERE key IS NOT NULL AND key <> '' AND lower(status) = 'ok'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY arrived_at, req_id) = 1
"""

SEARCH_LISTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (req_id) * FROM search_requests WHERE lower(status) = 'ok'),
b AS (SELECT req_id, coalesce(redirect, trim(query, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS query_used,
             unnest(results) AS blk, unnest(range(1, len(results) + 1)) AS pos FROM r)
SELECT req_id, CAST(pos AS INTEGER) AS pos, query_used, blk.title AS title, blk.link AS link, blk.summary AS summary
FROM b
WHERE blk.title IS NOT NULL AND NOT regexp_full_match(blk.title, '[ \\t\\n\\r\\f\\x0B]*')
  AND blk.link IS NOT NULL AND NOT regexp_full_match(blk.link, '[ \\t\\n\\r\\f\\x0B]*')
"""
