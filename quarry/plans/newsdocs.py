"""Shared loading of the news article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import joined_text
from quarry.operators.dedupe import keep_preferred
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

LABEL_TASKS = ("timeliness", "emotion", "taste", "region")


def latest_documents(spark: SparkSession, root: str, columns: list[str] | None = None, table: str = "news_docs") -> DataFrame:
    """One row per doc_id with ``text`` = title and body joined by a space, plus ``columns``
    (default: all stored columns), from a ``table`` of articles.

    Where a doc_id repeats, the row with the latest ``published_at``, then the longest
    text, then the larger text wins. Only the requested columns are read and shuffled.
    """
    news = read_table(spark, root, table)
    cols = [c for c in (columns or news.columns) if c not in ("doc_id", "text")]
    if "published_at" not in cols:
        cols.append("published_at")
    base = news.select("doc_id", *cols, joined_text("title", "body").alias("text"))
    return keep_preferred(base, ["doc_id"], [F.col("published_at"), F.length("text"), F.col("text")])


def latest_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels of the rows that :func:`latest_documents` keeps. Texts are compared only where
    rows of a document differ in their labels but not in time and length; elsewhere no text is
    shuffled."""
    checkpoint_dir(spark)
    labels = F.struct(*LABEL_TASKS)
    news = read_table(spark, root, "news_docs")
    order = F.struct("published_at", F.length(joined_text("title", "body")).alias("n"))
    newest = news.groupBy("doc_id", order.alias("place")).agg(F.min(labels).alias("low"), F.max(labels).alias("high")).groupBy(
        "doc_id").agg(F.max(F.struct("place", "low", "high")).alias("top")).select("doc_id", "top.*").checkpoint()
    settled = newest.where("low = high").select("doc_id", "low.*")
    unclear = newest.where("low <> high").select("doc_id")
    compared = news.join(unclear, "doc_id").select("doc_id", *LABEL_TASKS, "published_at", joined_text("title", "body").alias("text"))
    kept = keep_preferred(compared, ["doc_id"], [F.col("published_at"), F.length("text"), F.col("text")])
    return settled.unionByName(kept.select("doc_id", *LABEL_TASKS))


# DuckDB: the same preference rule, used by the SQL checks of the news jobs.
LATEST_NEWS_SQL = """
SELECT * FROM (
  SELECT *, coalesce(title, '') || ' ' || coalesce(body, '') AS text
  FROM news_docs
) QUALIFY row_number() OVER (PARTITION BY doc_id
                             ORDER BY published_at DESC, length(text) DESC, text DESC) = 1
"""
