"""Small made-up rows whose right results are written by hand."""

import os

from pyspark.sql import functions as F

from quarry.functions.text import screening_normalize
from quarry.operators.screening import scan_substrings, scan_watchlist
from quarry.plans.images import average_hash, grey_grid
from quarry.plans.news import char_windows
from quarry.plans.rules import rule_channel_counts, rule_daily_series


def test_long_watchlists_lose_no_hit(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(700)]
    terms = spark.createDataFrame([("r", w, 1) for w in words] + [("r", " ".join(words[:9]), 9), ("q", words[3], 1)],
                                  "reason string, term string, term_words int")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "none here"), (3, "")], "doc_id long, t string").select(
        "doc_id", screening_normalize(F.col("t")).alias("clean_text"))
    got = scan_watchlist(docs, terms).collect()
    assert len(got) == 702 and {r.doc_id for r in got} == {1} and {r.cnt for r in got} == {1}
    assert scan_watchlist(docs, terms.limit(0)).count() == 0
    parts = spark.createDataFrame([("r", "aa"), ("r", "a")], "reason string, term string")
    text = spark.createDataFrame([(1, "aaa b")], "doc_id long, clean_text string")
    assert sorted((r.term, r.cnt) for r in scan_substrings(text, parts).collect()) == [("a", 3), ("aa", 2)]


def test_flat_images_set_every_bit(spark):
    rows = [(s, [v, (v * 7) % 256, (v * 3) % 256] * (s * s)) for v in range(0, 256, 17) for s in (9, 16, 23)]
    df = spark.createDataFrame(rows, "s int, rgb array<smallint>")
    assert {r[0] for r in df.select(average_hash(grey_grid(F.col("rgb"), F.col("s"), F.col("s")))).collect()} == {-1}


def test_rules_without_hits_and_channels_without_dates(spark, scratch):
    spark.createDataFrame([("p", "c1", "r_2026-01-05", 0), ("p", "c2", "undated", 4)],
                          "package_name string, channel_id string, rule string, hits long").write.parquet(os.path.join(scratch, "rule_daily.parquet"))
    assert [tuple(r)[2:] for r in rule_daily_series(spark, scratch).collect()] == [(0, None)]
    assert sorted(tuple(r) for r in rule_channel_counts(spark, scratch).collect()) == [("r", "c1", 1), ("r", "c2", 0)]


def test_empty_texts_add_no_character(spark):
    docs = spark.createDataFrame([(1, ""), (2, "abab")], "doc_id long, t string")
    assert [tuple(r) for r in char_windows(docs, "t", 3).collect()] == [(2, 0, [0, 1, 0], [1, 0, 1])]
