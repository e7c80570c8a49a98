import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup as ed
from quarry.sources.tables import read_table

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def brute(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault((text or "").translate(LOW), []).append(doc)
    return sorted((d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g)


def documents():
    rng = random.Random(6)
    texts = [None, "", " ", "One", "oNE", "one ", "É", "é", "long " * 100_000, "LONG " * 100_000] + ["t%d" % rng.randrange(9) for _ in range(60)]
    return list(enumerate(texts, 2**53))


def write(spark, rows, path, mode="append"):
    spark.createDataFrame([(*r, "en", "a", 1) for r in rows], SCHEMA).coalesce(1).write.mode(mode).parquet(f"{path}/documents.parquet")


@pytest.mark.parametrize("weak", [False, True])
def test_files_in_batches_with_a_restart(spark, scratch, monkeypatch, weak):
    """With a weak digest, texts that share it are told apart by their bytes."""
    rows = documents()
    if weak:
        monkeypatch.setattr(ed, "text_digest", lambda text: F.length(text).cast("string"))
    for part in (rows[:20], rows[20:45]):
        write(spark, part, scratch)
    paths = f"{scratch}/groups", f"{scratch}/progress"
    ed.run_exact_dedup(spark, scratch, *paths, files_per_batch=1)
    write(spark, rows[45:], scratch)
    ed.run_exact_dedup(spark, scratch, *paths, files_per_batch=1)
    docs, groups = read_table(spark, scratch, "documents"), ed.read_groups(spark, paths[0])
    got = ed.judge_documents(docs, groups).drop("place")
    assert sorted(tuple(r)[:4] for r in got.collect()) == [r[:4] for r in brute(rows)]
    if not weak:
        assert sorted(map(tuple, got.collect())) == brute(rows)
    left = ed.distinct_documents(docs, groups)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [r[0] for r in brute(rows) if r[3]]


def test_repeated_rows_and_null_ids(spark, scratch):
    write(spark, [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "B"), (None, None)], scratch)
    ed.run_exact_dedup(spark, scratch, f"{scratch}/groups", f"{scratch}/progress")
    got = ed.judge_documents(read_table(spark, scratch, "documents"), ed.read_groups(spark, f"{scratch}/groups"))
    assert sorted(got.where("kept").select("doc_id", "keep_id", "group_size").collect(), key=repr) == [(1, 1, 3), (None, None, 1), (None, None, 2)]


def test_empty_table(spark, scratch):
    write(spark, [], scratch)
    assert ed.exact_duplicates(spark, scratch).count() == 0


def test_query_on_documents(spark, root):
    rows = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, ed.exact_duplicates(spark, root).collect())) == brute(rows)
