"""Thumbnail and image-vector jobs against DuckDB, plus the exactness of the banded
near-duplicate join and of the blocked top-k search."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from quarry.operators import neighbours
from quarry.operators.clustering import radius_pairs
from quarry.operators.neighbours import BLOCK_BYTES, blocked_topk, cosine_kernel, rank_candidates, rows_of_block, sq_euclidean_kernel
from quarry.plans import images
from sqlcheck import assert_matches_sql

CHECKS = [
    (images.thumbnail_grey, images.THUMBNAIL_GREY_SQL),
    (images.thumbnail_histograms, images.THUMBNAIL_HISTOGRAMS_SQL),
    (images.thumbnail_histogram_topk, images.THUMBNAIL_HISTOGRAM_TOPK_SQL),
    (images.near_duplicate_thumbnails, images.NEAR_DUPLICATE_THUMBNAILS_SQL),
    (images.fused_image_search, images.FUSED_IMAGE_SEARCH_SQL),
    (images.image_cosine_topk, images.IMAGE_COSINE_TOPK_SQL),
    (images.image_stable_split, images.IMAGE_STABLE_SPLIT_SQL),
]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[fn.__name__ for fn, _ in CHECKS])
def test_image_job_matches_sql(spark, job, sql, scale):
    root = _root(scale)
    assert_matches_sql(job(spark, root), sql, root)


def test_stable_bucket_of_known_name(spark):
    df = spark.createDataFrame([(1, "http://x.invalid/imgs/a.jpg"), (2, "http://x.invalid/b/a.jpg_nohash_3")],
                               "image_id long, url string")
    rows = {r["image_id"]: r for r in images.stable_sides(df).collect()}
    assert rows[1]["name"] == "a.jpg" and rows[2]["name"] == "a.jpg"
    assert rows[1]["bucket"] == 109503085
    assert rows[1]["side"] == rows[2]["side"] == "training"


def test_banded_join_finds_every_close_pair(spark):
    rng = random.Random(3)
    hashes = []
    for i in range(120):
        base = rng.getrandbits(64) if i % 3 == 0 else hashes[-1][1]
        flips = rng.sample(range(64), rng.randint(0, 7))
        h = base
        for f in flips:
            h ^= 1 << f
        hashes.append((i, h))
    signed = [(i, h - (1 << 64) if h >= 1 << 63 else h) for i, h in hashes]
    df = spark.createDataFrame(signed, "image_id long, hash long")
    got = {(r["a"], r["b"]): r["hamming"] for r in images.near_duplicate_pairs(df, 5).collect()}
    want = {}
    for a, ha in hashes:
        for b, hb in hashes:
            d = bin(ha ^ hb).count("1")
            if a < b and d <= 5:
                want[(a, b)] = d
    assert got == want


def test_blocked_topk_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vecs = rng.random((150, 6))
    vecs[10] = vecs[11]  # exact copy: ties broken by id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    got = rank_candidates(blocked_topk(df, df, 4, cosine_kernel, ascending=False, block_rows=32), 4, ascending=False)
    got = {(r["qid"], r["rank"]): r["cid"] for r in got.collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    sims = unit @ unit.T
    for q in range(150):
        order = sorted(range(150), key=lambda c: (-round(sims[q, c], 12), c))[:4]
        assert [got[(q, r)] for r in range(1, 5)] == order


def test_vector_index_round_trip(spark, scratch):
    bad = images.run_write_vector_index(spark, _root("odd"), os.path.join(scratch, "index"))
    assert bad.count() == 0


def _hsv_bin_py(r, g, b):
    v, mn = max(r, g, b), min(r, g, b)
    d = v - mn
    s = d / v * 255.0 if v > 0 else 0.0
    if d == 0:
        h = 0.0
    elif v == r:
        h = 60.0 * (g - b) / d
    elif v == g:
        h = 120.0 + 60.0 * (b - r) / d
    else:
        h = 240.0 + 60.0 * (r - g) / d
    h = (h + 360.0 if h < 0 else h) / 2.0
    hb, sb, vb = min(int(h * 8 // 180), 7), min(int(s * 12 // 256), 11), min(int(v * 3 // 256), 2)
    return hb * 36 + sb * 3 + vb


def _region_py(x, y, w, h):
    cx, cy = w / 2.0, h / 2.0
    ax, ay = (w * 3 // 4) / 2.0, (h * 3 // 4) / 2.0
    if ax > 0 and ay > 0 and ((x - cx) / ax) ** 2 + ((y - cy) / ay) ** 2 <= 1.0:
        return 4
    if x < cx and y < cy:
        return 0
    if x >= cx and y < cy:
        return 1
    return 2 if x >= cx else 3


def test_region_descriptors_match_pixel_loop(spark):
    root = _root("odd")
    got = {r["image_id"]: np.array(r["descriptor"]) for r in images.thumbnail_region_descriptors(spark, root).collect()}
    valid, _ = images.thumbnail_table(spark, root)
    for row in valid.collect():
        w, h, rgb = row["width"], row["height"], row["rgb"]
        hist = np.zeros(5 * 288)
        for i in range(w * h):
            reg = _region_py(i % w, i // w, w, h)
            hist[reg * 288 + _hsv_bin_py(*rgb[3 * i:3 * i + 3])] += 1
        for reg in range(5):
            part = hist[reg * 288:(reg + 1) * 288]
            norm = np.sqrt((part * part).sum())
            if norm > 0:
                hist[reg * 288:(reg + 1) * 288] = part / norm
        assert got[row["image_id"]] == pytest.approx(hist, abs=1e-12)


def test_augment_laws(spark):
    root = _root("odd")
    valid, _ = images.thumbnail_table(spark, root)
    rows = images.augment_thumbnails(spark, root).collect()
    assert len(rows) == 2 * valid.count()
    assert len({(r["image_id"], r["copy"]) for r in rows}) == len(rows)
    assert all(len(r["rgb"]) == 768 and min(r["rgb"]) >= 0 and max(r["rgb"]) <= 255 for r in rows)
    fixed = images.augment(valid.filter("width = 16 and height = 16"), 1, 16, 1,
                           draws={"scale": 1.0, "fx": 0.0, "fy": 0.0, "mirror": False, "delta": 0})
    src = {r["image_id"]: list(r["rgb"]) for r in valid.filter("width = 16 and height = 16").collect()}
    got = {r["image_id"]: list(r["rgb"]) for r in fixed.collect()}
    assert got and got == src


def test_copies_of_rows_follow_the_cores():
    """Six times the rows in a search are copied to as many blocks, while the blocks fit a task."""
    blocks = [n / rows_of_block(n, n, 512, 12, 2048) for n in (250_000, 1_500_000)]
    assert blocks[1] == pytest.approx(blocks[0], rel=0.01) and blocks[1] < 14
    assert rows_of_block(250_000, 250_000, 20_480, 12, 2048) == BLOCK_BYTES // 20_480


@pytest.mark.parametrize("margin", [0.0, 0.05])
def test_large_blocks_are_compared_in_pieces(spark, monkeypatch, margin):
    monkeypatch.setattr(neighbours, "GROUPS_PER_CORE", 0.01)
    rng = np.random.default_rng(3)
    vecs = np.round(rng.normal(size=(150, 3)))  # many ties
    vecs[:, 0] += 5
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, vec array<double>")
    found = blocked_topk(df, df, 4, sq_euclidean_kernel, block_rows=32, margin=margin)
    dist = ((vecs[:, None] - vecs[None]) ** 2).sum(2)
    want = {(q, r + 1, int(c)) for q in range(150) for r, c in enumerate(np.lexsort((np.arange(150), dist[q]))[:4])}
    assert {(r.qid, r.rank, r.cid) for r in rank_candidates(found, 4).collect()} == want
    if not margin:
        assert found.count() == 4 * 150


@pytest.fixture
def many_partitions(spark):
    """Shuffles that stay in several partitions, as those of large tables do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_blocks_meet_in_many_partitions(spark, many_partitions):
    rng = np.random.default_rng(4)
    vecs = rng.normal(size=(200, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, vec array<double>")
    unit = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    sims = unit @ unit.T
    found = rank_candidates(blocked_topk(df, df, 3, cosine_kernel, ascending=False, block_rows=16), 3, ascending=False).collect()
    assert {(r.qid, r.rank, r.cid) for r in found} == {(q, r + 1, int(c)) for q in range(200) for r, c in enumerate(np.argsort(-sims[q])[:3])}
    pairs = {(r.a, r.b) for r in radius_pairs(df, 0.9, block_rows=16).collect()}
    assert pairs == {(int(a), int(b)) for a, b in np.argwhere(sims >= 0.9)}
