import random

import numpy as np
import pytest

from quarry.llm import near_dedup as nd

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, size, percent):
    """(doc_id, set size, component, kept) by comparing all pairs of rows."""
    sets = []
    for _, t in rows:
        w = (t or "").translate(LOW).encode().split()
        k = min(size, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    least = {g: min(rows[i][0] for i, x in enumerate(label) if x == g) for g in set(label)}
    return sorted((rows[i][0], len(sets[i]), least[label[i]], rows[i][0] == least[label[i]]) for i in range(len(rows)))


def rows_with_edits():
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefghij") + rng.choice("klmno") * rng.randint(1, 4) for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(10**6)
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "one", "One", "one two", "TWO one", "é É", "x " * 5000, texts[0].upper(), texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [4096, 3])
def test_matches_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "_BLOCK", block)
    rows = rows_with_edits()
    df = spark.createDataFrame([(*r, "b") for r in rows], "doc_id long, text string, node string")
    assert sorted(tuple(r) for r in nd.near_duplicates(df, 3, 85).collect()) == brute(rows, 3, 85)


def test_one_row_of_each_group_stays(spark):
    rows = rows_with_edits()
    long = " ".join(map(str, range(50)))
    more = [(900, long), (900, long), (None, long + " x"), (None, ""), (None, "")]
    df = spark.createDataFrame([(*r, 1) for r in rows + more], "doc_id long, text string, _copies int")
    got = nd.drop_near_duplicates(df, 5, 80)
    assert got.columns == df.columns
    want = [r[0] for r in brute(rows, 5, 80) if r[3]] + [900, None, None]
    assert sorted((r.doc_id for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_columns_come_back_whole(spark):
    df = spark.createDataFrame([(2**60, "a b c", 7, 8, 9), (None, "d e f", 1, 2, 3)], "doc_id long, text string, _id long, _tag long, _copy int")
    assert sorted(map(tuple, nd.drop_near_duplicates(df).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(df).count() == 0 and nd.drop_near_duplicates(df).count() == 0


def test_signature_estimates_likeness():
    a = nd.mix(np.arange(3000, dtype=np.uint64))
    b = a[600:]
    assert abs((nd.signature(a, 600) == nd.signature(b, 600)).mean() - 0.8) < 0.06


def test_query_on_documents(spark, root):
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in nd.near_duplicate_groups(spark, root).collect()) == brute(rows, 3, 85)
