"""Watch-list screening as equi-joins.

Every place of a text meets the terms that begin with the same word or characters, and the
rest of each term is compared there. Overlapping and nested hits all count, because every
start is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import screening_normalize, strip_padding


def parse_watchlist(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ``(list_name, reason, terms)`` lines into a term table and a quarantine.

    Terms are comma-separated items, normalised like screened text and stripped of the
    padding spaces; items that become empty are dropped. Lines with a null or blank list
    name or reason go to the quarantine with a reason code.
    """
    list_name = F.trim(F.col("list_name"))
    reason = F.trim(F.col("reason"))
    bad = (
        F.when(F.col("list_name").isNull() | (list_name == ""), F.lit("missing_list"))
        .when(F.col("reason").isNull() | (reason == ""), F.lit("missing_reason"))
    )
    tagged = raw.withColumn("_problem", bad)
    quarantine = tagged.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "problem")
    items = (
        tagged.filter(F.col("_problem").isNull())
        .select(list_name.alias("list_name"), reason.alias("reason"),
                F.explode(F.split(F.coalesce(F.col("terms"), F.lit("")), ",")).alias("item"))
        .select("list_name", "reason", strip_padding(screening_normalize(F.col("item"))).alias("term"))
        .filter(F.length("term") > 0)
        .distinct()
    )
    terms = items.withColumn("term_words", F.size(F.split("term", " ")).cast("int"))
    return terms, quarantine


def code_points(text: Column) -> Column:
    """The code points of ``text`` as an array of one-character strings."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _hits(starts: DataFrame, terms: DataFrame, ends: Column) -> DataFrame:
    """Count the terms found at each start. ``starts`` holds ``(doc_id, key, rest)``, ``terms``
    ``(key, term, reason)``; ``ends`` tells whether ``rest`` begins with the whole term."""
    found = starts.join(terms.select("key", "term").distinct(), "key").where(ends).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("cnt"))
    return found.join(terms.select("term", "reason").distinct(), "term").select("doc_id", "term", "reason", "cnt")


def _each_start(items: Column, item) -> Column:
    """One row for each place in ``items``, with the fields that ``item(place)`` gives."""
    places = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items))).otherwise(F.array().cast("array<int>"))
    return F.inline(F.transform(places, item))


def scan_watchlist(docs: DataFrame, terms: DataFrame, text_col: str = "clean_text",
                   id_col: str = "doc_id") -> DataFrame:
    """Whole-word and phrase hits: ``(doc_id, term, reason, cnt)``.

    ``docs`` holds single-spaced, padded text (see ``screening_normalize``); ``terms`` holds
    ``(reason, term, term_words)``. A hit is an occurrence of ' term ' in the text. Places meet
    terms on their first word; what follows is then compared up to the longest term.
    """
    longest = terms.agg(F.max("term_words")).first()[0] or 1
    words = F.col("words")
    starts = docs.select(F.col(id_col).alias("doc_id"), F.split(F.trim(F.col(text_col)), " ").alias("words")).select(
        "doc_id", _each_start(words, lambda i: F.struct(
            F.element_at(words, i).alias("key"), F.array_join(F.slice(words, i, longest), " ").alias("rest"))))
    keyed = terms.select(F.split("term", " ")[0].alias("key"), "term", "reason")
    return _hits(starts, keyed, (F.col("rest") == F.col("term")) | F.startswith("rest", F.concat("term", F.lit(" "))))


def scan_substrings(docs: DataFrame, terms: DataFrame, text_col: str = "clean_text",
                    id_col: str = "doc_id") -> DataFrame:
    """Raw substring hits, overlaps counted: ``(doc_id, term, reason, cnt)``. Places meet terms
    on as many characters as the shortest term has."""
    shortest, longest = terms.agg(F.min(F.length("term")), F.max(F.length("term"))).first()
    chars = F.col("chars")
    starts = docs.select(F.col(id_col).alias("doc_id"), code_points(F.col(text_col)).alias("chars")).select(
        "doc_id", _each_start(chars, lambda i: F.struct(
            F.array_join(F.slice(chars, i, shortest or 1), "").alias("key"),
            F.array_join(F.slice(chars, i, longest or 1), "").alias("rest"))))
    keyed = terms.select(F.substring("term", 1, shortest or 1).alias("key"), "term", "reason")
    return _hits(starts, keyed, F.startswith("rest", "term"))
