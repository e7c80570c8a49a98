import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import substring_dedup as sd


def brute(texts, window):
    """Kept words of each text, by comparing all windows."""
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append([x for i, x in enumerate(w) if i not in gone])
    return words, out


def corpus():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.choice((1, 2, 3))))
    passages = [[word() for _ in range(rng.choice((9, 10, 11, 14, 40)))] for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randint(1, 30))]
        texts.append(rng.choice((" ", "\n", "\t ")).join(parts))
    texts += [None, "", "  \n", "x " * 300, "x " * 9, "a b " * 200, texts[5], texts[5], "  one", " lead " + texts[7] + "  "]
    return texts


@pytest.mark.parametrize("window", [3, 10])
def test_matches_comparing_all_windows(spark, window):
    texts = corpus()
    rows = [(i, t, "s", 1.5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, name string, n_words double")
    got = {r.doc_id: r for r in sd.remove_repeats(df, window).collect()}
    words, kept = brute(texts, window)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert (got[i].text or "").encode().split() == kept[i], i
        assert (got[i].n_words, got[i].n_removed) == (len(words[i]), len(words[i]) - len(kept[i]))
        assert got[i].name == "s"
        assert (got[i].text is None) == (t is None)


def test_repeated_rows_null_ids_and_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(12))
    rows = [(None, long), (None, "p q"), (7, long + " tail"), (7, "alone here"), (7, "alone here")]
    got = sd.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 10)
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got.collect()) == [
        (0, "", 12), (0, "p q", 0), (7, "alone here", 0), (7, "alone here", 0), (7, "tail", 12)]
    assert sd.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_partition_of_null_and_blank_texts(spark):
    blank = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t")], "doc_id long, text string").coalesce(1)
    long = " ".join(f"w{i}" for i in range(12))
    worded = spark.createDataFrame([(4, long), (5, long + " tail")], "doc_id long, text string").coalesce(1)
    empty = [(1, None, 0, 0), (2, "", 0, 0), (3, " \n\t", 0, 0)]
    assert sorted(map(tuple, sd.remove_repeats(blank, 10).collect())) == empty
    assert sorted(map(tuple, sd.remove_repeats(blank.union(worded), 10).collect())) == empty + [(4, "", 12, 12), (5, "tail", 13, 12)]


def test_blank_texts_after_a_full_chunk(monkeypatch):
    monkeypatch.setattr(sd, "_CHUNK_WORDS", 3)
    batch = pa.RecordBatch.from_pydict({"_text": ["", "a b c", None, " ", "d", "e f", None]})
    assert [(c.num_rows, len(words), list(bounds)) for c, words, bounds in sd._chunks([batch])] == [
        (2, 3, [0, 0, 3]), (4, 3, [0, 0, 0, 1, 3])]


def test_equal_windows_pick_equal_anchors():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 40, 4000).astype(np.uint64)
    passage = rng.integers(1, 40, 60).astype(np.uint64)
    words[100:160] = words[900:960] = words[2500:2560] = passage
    starts, lo, hi = sd.window_anchors(words, np.array([0, 1000, 4000]), 35)
    at = {s: (a - s, b - s) for s, a, b in zip(starts, lo, hi)}
    for i in range(26):
        assert at[100 + i] == at[900 + i] == at[2500 + i]
    assert all(0 <= a < b <= 35 for a, b in at.values())


def test_query_on_documents(spark, root):
    got = {r.doc_id: r for r in sd.deduplicated_texts(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    words, kept = brute([r.text for r in rows], 35)
    for r, w, k in zip(rows, words, kept):
        assert got[r.doc_id][1:] == (len(w), len(w) - len(k), hashlib.sha256(b" ".join(k)).hexdigest())
