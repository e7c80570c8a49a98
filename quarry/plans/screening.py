"""Screening news text against a watch list.

Jobs (each ``(spark, root) -> DataFrame`` over the Parquet tables in ``root``):

- ``load_watchlist``: raw list lines -> one row per (list, reason, normalised term).
- ``terms_by_reason`` / ``reconcile_watchlists``: summaries and a live-versus-draft diff.
- ``normalize_news_text`` / ``scrub_news_text``: screening text and training text per doc.
- ``screen_news`` / ``screen_news_substrings``: hit counts per (doc, term, reason).
- ``watch_hits_by_source``: hits and documents per (source, reason, term).

Plan shape of the scan: Parquet scan (text columns only) -> dedupe aggregate -> regex
normalisation -> n-gram generator -> broadcast hash join with the size-checked term table
-> partial count -> one shuffle -> final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import screening_normalize, scrub_for_training
from quarry.operators.screening import parse_watchlist, scan_substrings, scan_watchlist
from quarry.plans.newsdocs import LATEST_NEWS_SQL, latest_documents
from quarry.sources.tables import read_table


def watchlist_terms(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return parse_watchlist(read_table(spark, root, "watch_terms"))


def load_watchlist(spark: SparkSession, root: str) -> DataFrame:
    terms, _ = watchlist_terms(spark, root)
    return terms.select("list_name", "reason", "term", "term_words")


def live_terms(spark: SparkSession, root: str) -> DataFrame:
    return load_watchlist(spark, root).filter(F.col("list_name") == "live")


def terms_by_reason(spark: SparkSession, root: str) -> DataFrame:
    live = live_terms(spark, root).select("reason", "term").distinct()
    return (
        live.groupBy("reason")
        .agg(F.array_sort(F.collect_list("term")).alias("terms"))
        .select("reason", "terms", F.size("terms").cast("int").alias("n_terms"))
    )


def reconcile_watchlists(spark: SparkSession, root: str) -> DataFrame:
    terms = load_watchlist(spark, root)
    live = terms.filter(F.col("list_name") == "live").select("reason", "term", F.lit(True).alias("in_live"))
    draft = terms.filter(F.col("list_name") == "draft").select("reason", "term", F.lit(True).alias("in_draft"))
    both = live.join(draft, ["reason", "term"], "full_outer")
    side = (
        F.when(F.col("in_live") & F.col("in_draft"), F.lit("both"))
        .when(F.col("in_live"), F.lit("live_only"))
        .otherwise(F.lit("draft_only"))
    )
    return both.select("reason", "term", side.alias("side"))


def normalize_news_text(spark: SparkSession, root: str) -> DataFrame:
    docs = latest_documents(spark, root, ["published_at"])
    return docs.select("doc_id", screening_normalize(F.col("text")).alias("clean_text"))


def scrub_news_text(spark: SparkSession, root: str) -> DataFrame:
    docs = latest_documents(spark, root, ["published_at"])
    return docs.select("doc_id", scrub_for_training(F.col("text")).alias("scrubbed"))


def screen_news(spark: SparkSession, root: str) -> DataFrame:
    return scan_watchlist(normalize_news_text(spark, root), live_terms(spark, root))


def screen_news_substrings(spark: SparkSession, root: str) -> DataFrame:
    return scan_substrings(normalize_news_text(spark, root), live_terms(spark, root))


def watch_hits_by_source(spark: SparkSession, root: str) -> DataFrame:
    docs = latest_documents(spark, root, ["source", "published_at"]).select(
        F.struct("doc_id", "source").alias("doc"), screening_normalize(F.col("text")).alias("clean_text"))
    return scan_watchlist(docs, live_terms(spark, root), id_col="doc").groupBy(
        F.col("doc_id.source").alias("source"), "reason", "term").agg(F.sum("cnt").alias("hits"), F.count(F.lit(1)).alias("docs"))


def screen_news_by_reason_daily(spark: SparkSession, root: str) -> DataFrame:
    """``(day, reason, hits, docs)``: hits and documents with a hit, for every day with a
    publication and every reason of the live list, so that a trend has no gaps. Documents
    without a date count on no day."""
    terms = live_terms(spark, root)
    docs = latest_documents(spark, root, ["published_at"]).select(
        F.struct("doc_id", F.to_date("published_at").alias("day")).alias("doc"), screening_normalize(F.col("text")).alias("clean_text"))
    found = scan_watchlist(docs, terms, id_col="doc").groupBy(F.col("doc_id.day").alias("day"), "reason").agg(
        F.sum("cnt").alias("hits"), F.count_distinct("doc_id.doc_id").alias("docs"))
    days = (read_table(spark, root, "news_docs").groupBy("doc_id").agg(F.to_date(F.max("published_at")).alias("day"))
            .select("day").dropna().distinct())
    # One row per calendar day and reason: both sides stay small however many documents there are.
    return (days.crossJoin(terms.select("reason").distinct()).join(found, ["day", "reason"], "left")
            .select("day", "reason", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"), F.coalesce("docs", F.lit(0)).cast("long").alias("docs")))


def run_screening(spark: SparkSession, input_root: str, output_root: str, list_name: str = "live") -> None:
    """Batch entry point: write the term table, its quarantine and the hit table."""
    terms, quarantine = watchlist_terms(spark, input_root)
    terms.write.mode("overwrite").parquet(f"{output_root}/watch_terms_table")
    quarantine.write.mode("overwrite").parquet(f"{output_root}/watch_terms_quarantine")
    chosen = terms.filter(F.col("list_name") == list_name)
    hits = scan_watchlist(normalize_news_text(spark, input_root), chosen)
    hits.write.mode("overwrite").parquet(f"{output_root}/screen_hits")


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

SCREEN_NORMALIZE_SQL_EXPR = (
    "regexp_replace(' ' || regexp_replace(regexp_replace({x}, "
    "'[~!@#$%^&*()_+,\\-./0-9:;<=>?{{}}|\\[\\]\\\\\"'']', ' ', 'g'), "
    "'[\\x{{1F600}}-\\x{{1F64F}}]', ' ', 'g') || ' ', '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g')"
)

WATCHLIST_TERMS_SQL = f"""
WITH items AS (
  SELECT trim(list_name) AS list_name, trim(reason) AS reason,
         unnest(string_split(coalesce(terms, ''), ',')) AS item
  FROM watch_terms
  WHERE list_name IS NOT NULL AND trim(list_name) <> '' AND reason IS NOT NULL AND trim(reason) <> ''
), norm AS (
  SELECT DISTINCT list_name, reason,
         regexp_replace({SCREEN_NORMALIZE_SQL_EXPR.format(x='item')}, '^ | $', '', 'g') AS term
  FROM items
)
SELECT list_name, reason, term, CAST(len(string_split(term, ' ')) AS INTEGER) AS term_words
FROM norm WHERE length(term) > 0
"""

TERMS_BY_REASON_SQL = f"""
WITH t AS ({WATCHLIST_TERMS_SQL})
SELECT reason, list_sort(list(DISTINCT term)) AS terms, CAST(count(DISTINCT term) AS INTEGER) AS n_terms
FROM t WHERE list_name = 'live' GROUP BY reason
"""

RECONCILE_WATCHLISTS_SQL = f"""
WITH t AS ({WATCHLIST_TERMS_SQL}),
l AS (SELECT DISTINCT reason, term FROM t WHERE list_name = 'live'),
d AS (SELECT DISTINCT reason, term FROM t WHERE list_name = 'draft')
SELECT coalesce(l.reason, d.reason) AS reason, coalesce(l.term, d.term) AS term,
       CASE WHEN l.term IS NOT NULL AND d.term IS NOT NULL THEN 'both'
            WHEN l.term IS NOT NULL THEN 'live_only' ELSE 'draft_only' END AS side
FROM l FULL OUTER JOIN d ON l.reason = d.reason AND l.term = d.term
"""

NORMALIZE_NEWS_TEXT_SQL = f"""
SELECT doc_id, {SCREEN_NORMALIZE_SQL_EXPR.format(x='text')} AS clean_text
FROM ({LATEST_NEWS_SQL})
"""

SCRUB_NEWS_TEXT_SQL = f"""
SELECT doc_id,
  regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(text, '[\\t\\n\\r]', '', 'g')),
    'https?://[^ \\t\\n\\r\\f\\x0B]*', '', 'g'), '[^ \\t\\n\\r\\f\\x0B]*@', '', 'g'),
    '[^\\x20-\\x7E]', '', 'g') AS scrubbed
FROM ({LATEST_NEWS_SQL})
"""

# Brute force over word positions: a hit of term t (k words) starts at word i when the
# k words from i, joined by one space, equal t.
SCREEN_NEWS_SQL = f"""
WITH docs AS (
  SELECT doc_id, string_split(trim(clean_text), ' ') AS words FROM ({NORMALIZE_NEWS_TEXT_SQL})
), live AS (
  SELECT DISTINCT reason, term, term_words FROM ({WATCHLIST_TERMS_SQL}) WHERE list_name = 'live'
), pos AS (
  SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS i FROM docs
), hits AS (
  SELECT p.doc_id, l.term, l.reason
  FROM pos p JOIN live l ON p.words[p.i] = string_split(l.term, ' ')[1]
  WHERE p.i + l.term_words - 1 <= len(p.words)
    AND array_to_string(p.words[p.i : p.i + l.term_words - 1], ' ') = l.term
)
SELECT doc_id, term, reason, CAST(count(*) AS BIGINT) AS cnt FROM hits GROUP BY doc_id, term, reason
"""

SCREEN_NEWS_BY_REASON_DAILY_SQL = f"""
WITH docs AS (SELECT doc_id, CAST(published_at AS DATE) AS day FROM ({LATEST_NEWS_SQL}) WHERE published_at IS NOT NULL),
hits AS (SELECT docs.day, h.* FROM ({SCREEN_NEWS_SQL}) h JOIN docs ON docs.doc_id IS NOT DISTINCT FROM h.doc_id),
reasons AS (SELECT DISTINCT reason FROM ({WATCHLIST_TERMS_SQL}) WHERE list_name = 'live')
SELECT d.day, r.reason, CAST(coalesce(sum(h.cnt), 0) AS BIGINT) AS hits, count(DISTINCT h.doc_id) AS docs
FROM (SELECT DISTINCT day FROM docs) d CROSS JOIN reasons r LEFT JOIN hits h ON h.day = d.day AND h.reason = r.reason
GROUP BY ALL
"""

SCREEN_NEWS_SUBSTRINGS_SQL = f"""
WITH docs AS (SELECT doc_id, clean_text FROM ({NORMALIZE_NEWS_TEXT_SQL})),
live AS (SELECT DISTINCT reason, term FROM ({WATCHLIST_TERMS_SQL}) WHERE list_name = 'live'),
pos AS (SELECT doc_id, clean_text, unnest(range(1, length(clean_text) + 1)) AS i FROM docs),
hits AS (
  SELECT p.doc_id, l.term, l.reason FROM pos p JOIN live l
    ON substring(p.clean_text, p.i, 1) = substring(l.term, 1, 1)
  WHERE substring(p.clean_text, p.i, length(l.term)) = l.term
)
SELECT doc_id, term, reason, CAST(count(*) AS BIGINT) AS cnt FROM hits GROUP BY doc_id, term, reason
"""

WATCH_HITS_BY_SOURCE_SQL = f"""
WITH hits AS ({SCREEN_NEWS_SQL}), docs AS (SELECT doc_id, source FROM ({LATEST_NEWS_SQL}))
SELECT d.source, h.reason, h.term, CAST(sum(h.cnt) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS docs
FROM hits h JOIN docs d USING (doc_id) GROUP BY d.source, h.reason, h.term
"""

LOAD_WATCHLIST_SQL = WATCHLIST_TERMS_SQL
