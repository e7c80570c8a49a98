import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from quarry.plans import news
from quarry.sources.delimited import read_delimited, write_delimited
from quarry.sources.tables import read_table

SCHEMA = "a string, `b c` long, d double, t timestamp, day date, ok boolean, n decimal(20,3), raw binary"
TEXTS = [None, "", " ", "\\N", "\\\\N", "N", '"', '""', "a\tb", "a,b", "x\r\ny\rz\n", "\n", " ends ", "\u200b", "नमस्ते", "👍", "aΔb", "\\", '\\"', "#", "\u2028", "\\N\n"]


@pytest.mark.parametrize("separator,quote,encoding", [("\t", '"', "UTF-8"), ("Δ", '"', "UTF-16"), (",", "'", "UTF-8")])
def test_any_flat_table_comes_back(spark, scratch, separator, quote, encoding):
    """Made-up values with everything that delimited text tends to lose."""
    rows = [(x, i - 3 if i else None, [1.5, float("inf"), 1e-300, None][i % 4], dt.datetime(2026, 1, 5, 7, 8, 9, i) if i % 3 else None,
             dt.date(1, 1, 1) if i % 2 else None, [True, False, None][i % 3], Decimal("-1.250") if i % 2 else None, bytearray(b"\x00\xff\n"))
            for i, x in enumerate(TEXTS)] * 2
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    write_delimited(df, f"{scratch}/out", separator, quote, encoding, rows_per_file=7)
    back, bad = read_delimited(spark, f"{scratch}/out", df.schema, separator, quote, encoding)
    assert Counter(map(repr, back.collect())) == Counter(map(repr, df.collect()))
    assert bad.count() == 0


def test_records_that_do_not_fit_are_set_apart(spark, scratch):
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as f:
        f.write('a,n\n"x",1\n"y",one\n"z"\n"u",2,3\n,\n\\N,4\n')
    schema = spark.createDataFrame([], "a string, n int").schema
    rows, bad = read_delimited(spark, f"{scratch}/in", schema, ",")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([("x", 1), (None, None), (None, 4)], key=repr)
    assert sorted(map(tuple, bad.collect())) == [('"u",2,3', "number of fields"), ('"z"', "number of fields"), ("y,one", "n is no int")]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_news_round_trip(spark, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], table)
    given = read_table(spark, root, "news_docs")
    assert Counter(map(tuple, news.news_delimited_round_trip(spark, root).collect())) == Counter(map(tuple, given.collect()))
