import os

import numpy as np
import pytest

from quarry.operators import vector_index as vi
from quarry.plans import imagesearch


def clustered(rng, n, dim=24):
    centres = rng.normal(size=(30, dim))
    return centres[rng.integers(30, size=n)] + 0.6 * rng.normal(size=(n, dim)) + 1


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    stored, asked = clustered(rng, 6000), clustered(rng, 150)
    table = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, vec array<double>")
    path = str(tmp_path_factory.mktemp("index"))
    vi.write_index(table(stored), path)
    return path, table(asked), stored, asked


def test_recall_and_exact_similarities(spark, collection):
    path, queries, stored, asked = collection
    found = vi.search_index(spark, path, queries, 10).checkpoint()
    cosines = (asked @ stored.T) / np.outer(np.linalg.norm(asked, axis=1), np.linalg.norm(stored, axis=1))
    rows = found.collect()
    assert len(rows) == len({(r.qid, r.cid) for r in rows}) == 1500
    assert all(abs(r.score - cosines[r.qid, r.cid]) < 1e-9 for r in rows)
    last = np.sort(cosines, axis=1)[:, -10]
    share = np.mean([r.score >= last[r.qid] - 1e-9 for r in rows])
    truth = vi.search_index(spark, path, queries, 10, exact=True)
    assert {(r.qid, r["rank"]): r.cid for r in truth.collect()} == {
        (q, k + 1): c for q in range(len(asked)) for k, c in enumerate(np.lexsort((np.arange(len(stored)), -cosines[q]))[:10])}
    assert share >= 0.9 and vi.recall(found, truth, 10) == pytest.approx(share)


def test_fewer_vectors_than_asked_for(spark, scratch):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, vec array<double>")
    vi.write_index(few, scratch)
    assert [tuple(r) for r in vi.search_index(spark, scratch, few.where("id = 1"), 10).orderBy("rank").collect()] == [(1, 1, 1, 1.0), (1, 2, 2, 0.0)]


def test_buckets_give_back_only_the_best(spark, monkeypatch):
    """Three buckets; the first one is fuller than a group and half of it are copies."""
    monkeypatch.setattr(vi, "GROUP_ROWS", 50)
    rng = np.random.default_rng(2)
    vectors = np.vstack([np.tile(rng.normal(size=8), (100, 1)), rng.normal(size=(140, 8))])
    bucket = np.repeat([0, 1, 2], [200, 30, 10])
    rows = spark.createDataFrame([(i, v.tolist(), 0, int(b)) for i, (v, b) in enumerate(zip(vectors, bucket))],
                                 "id long, unit array<double>, table long, bucket long")
    found = vi.best_in_buckets(rows, rows, 4)
    assert found.count() <= 4 * (200 * 4 + 40)
    want = {(q, r + 1): c for q in range(240) for r, c in enumerate(
        sorted(np.flatnonzero(bucket == bucket[q]), key=lambda c: (-round(float(vectors[q] @ vectors[c]), 9), c))[:4])}
    assert {(r.qid, r["rank"]): r.cid for r in vi._ranked(found, 4).collect()} == want


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_job_reports_its_recall(spark, scratch, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], table)
    imagesearch.run_index_images(spark, root, f"{scratch}/index")
    imagesearch.run_answer_images(spark, root, f"{scratch}/index", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/image_match_recall").first().recall >= 0.9
    assert spark.read.parquet(f"{scratch}/out/image_matches").count() == imagesearch.image_search_job(spark, root, exact=True).count()
