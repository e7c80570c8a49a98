"""News jobs: SQL comparisons plus the laws of the jobs whose rows are not fixed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import news
from sqlcheck import assert_matches_sql, duck

CHECKS = [
    (news.read_news_documents, news.READ_NEWS_DOCUMENTS_SQL),
    (news.news_label_distribution, news.NEWS_LABEL_DISTRIBUTION_SQL),
    (news.news_class_balance, news.NEWS_CLASS_BALANCE_SQL),
    (news.write_labelled_news, news.WRITE_LABELLED_NEWS_SQL),
    (news.downsample_news, news.DOWNSAMPLE_NEWS_SQL),
    (news.encode_news_tokens, news.ENCODE_NEWS_TOKENS_SQL),
    (news.next_char_windows, news.NEXT_CHAR_WINDOWS_SQL),
    (news.publish_news_documents, news.PUBLISH_NEWS_DOCUMENTS_SQL),
]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[fn.__name__ for fn, _ in CHECKS])
def test_news_job_matches_sql(spark, job, sql, scale):
    root = _root(scale)
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_is_exact_disjoint_and_complete(spark, scale):
    root = _root(scale)
    split = news.split_news_stratified(spark, root)
    rows = split.collect()
    ids = [r["doc_id"] for r in rows]
    assert len(ids) == len(set(ids))
    want = {r[0]: (r[1], r[2]) for r in duck(root).execute(news.SPLIT_COUNTS_SQL).fetchall()}
    assert len(ids) == sum(n for n, _ in want.values())
    for label, (n, n_test) in want.items():
        got = [r for r in rows if r["label"] == label]
        assert len(got) == n
        assert sum(1 for r in got if r["side"] == "test") == n_test


def test_split_does_not_depend_on_partitioning(spark):
    root = _root("sf0.01")
    a = {tuple(r) for r in news.split_news_stratified(spark, root).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in news.split_news_stratified(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


@pytest.mark.parametrize("cap", [7, 2000])
def test_oversample_reaches_cap_exactly(spark, cap):
    root = _root("sf0.01")
    out = news.oversample_news(spark, root, cap=cap)
    per_label = {r["label"]: r["n"] for r in out.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = news.split_news_stratified(spark, root).filter("side = 'train'")
    present = {r["label"] for r in train.select("label").distinct().collect()}
    assert set(per_label) == present
    assert all(n == cap for n in per_label.values())
    assert out.select("doc_id", "copy").distinct().count() == out.count()
    assert out.join(train.select("doc_id"), "doc_id", "left_anti").count() == 0


def test_labelled_lines_round_trip(spark, scratch):
    bad = news.run_write_labelled_news(spark, _root("odd"), os.path.join(scratch, "lines"))
    assert bad.count() == 0


def test_parse_labelled_lines_accepts_both_forms(spark):
    lines = spark.createDataFrame([("a b __label__2",), ("x__label__0",), ("no marker",)], "value string")
    got = {r["value"]: (r["text"], r["label"]) for r in news.parse_labelled_lines(lines).collect()}
    assert got == {"a b __label__2": ("a b", 2), "x__label__0": ("x", 0), "no marker": (None, None)}


def test_publish_appends(spark, scratch):
    sink = os.path.join(scratch, "sink")
    news.run_publish_news_documents(spark, _root("sf0.001"), sink, base_id=10, batch="b1")
    news.run_publish_news_documents(spark, _root("sf0.001"), sink, base_id=10, batch="b2")
    back = spark.read.parquet(sink)
    assert back.filter("batch = 'b1'").count() == back.filter("batch = 'b2'").count() > 0


def test_balance_keeps_a_missing_source_apart(spark):
    counts = spark.createDataFrame([(None, 0, 2), (None, 1, 4), ("a", 0, 10)], "source string, label int, n long")
    got = sorted(map(tuple, news.class_balance(counts).collect()), key=repr)
    assert got == sorted([(None, 0, 2, 2.0, 0.5), (None, 1, 4, 1.0, 2.0), ("a", 0, 10, 1.0, None),
                          (None, 0, 12, 1.0, 3.0), (None, 1, 4, 3.0, 4 / 12)], key=repr)


def test_character_windows_need_no_row_per_character(spark):
    docs = spark.createDataFrame([(1, "abcab\U0001F600cd"), (2, "ab"), (3, None), (4, "")], "doc_id long, text string")
    windows = news.char_windows(docs, "text", 2)
    assert sorted(map(tuple, windows.collect())) == [(1, 0, [0, 1], [1, 2]), (1, 1, [0, 1], [1, 4])]
    plan = windows._jdf.queryExecution().toString()
    assert "Join" not in plan and "Generate" not in plan
