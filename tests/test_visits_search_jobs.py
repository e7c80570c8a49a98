"""Shop-visit, search-log and job-alert jobs against DuckDB, plus the forward fill across
range partitions and the cache merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import forward_fill
from quarry.plans import jobs, search, shops
from sqlcheck import assert_matches_sql

CHECKS = [
    (shops.shop_visit_features, shops.SHOP_VISIT_FEATURES_SQL),
    (shops.shop_forward_fill, shops.SHOP_FORWARD_FILL_SQL),
    (shops.shop_drop_incomplete, shops.SHOP_DROP_INCOMPLETE_SQL),
    (shops.shop_above_group_mean, shops.SHOP_ABOVE_GROUP_MEAN_SQL),
    (search.search_cache_refresh, search.SEARCH_CACHE_REFRESH_SQL),
    (search.search_listings, search.SEARCH_LISTINGS_SQL),
    (jobs.job_status_alerts, jobs.JOB_STATUS_ALERTS_SQL),
]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[fn.__name__ for fn, _ in CHECKS])
def test_job_matches_sql(spark, job, sql, scale):
    root = _root(scale)
    assert_matches_sql(job(spark, root), sql, root)


def _brute_ffill(rows, key, order, col):
    out, last = {}, {}
    for r in sorted(rows, key=lambda r: (r[key], *[(r[o] is not None, r[o]) for o in order])):
        k = r[key]
        if r[col] is not None:
            last[k] = r[col]
        out[r["id"]] = r[col] if r[col] is not None else last.get(k)
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_forward_fill_hot_key_spans_partitions(spark, partitions):
    # Made-up rows: key 0 holds most rows, values mostly null, some order values null.
    rows = []
    for i in range(400):
        key = 0 if i % 5 else i % 3 + 1
        val = float(i) if i % 9 == 0 else None
        t = None if i % 37 == 0 else (i * 7919) % 1000
        rows.append({"id": i, "k": key, "t": t, "v": val})
    df = spark.createDataFrame(rows, "id long, k long, t long, v double")
    got = {r["id"]: r["v"] for r in forward_fill(df, ["k"], ["t", "id"], ["v"], partitions=partitions).collect()}
    assert got == _brute_ffill(rows, "k", ["t", "id"], "v")


def test_forward_fill_without_key(spark):
    rows = [{"id": i, "k": 0, "t": i, "v": (float(i) if i % 4 == 1 else None)} for i in range(50)]
    df = spark.createDataFrame(rows, "id long, k long, t long, v double")
    got = {r["id"]: r["v"] for r in forward_fill(df, [], ["t"], ["v"], partitions=4).collect()}
    assert got == _brute_ffill(rows, "k", ["t"], "v")


def test_cache_merge_keeps_first_stored_row(spark, scratch):
    root = _root("odd")
    cache = os.path.join(scratch, "cache")
    outcomes = os.path.join(scratch, "outcomes")
    search.run_search_cache_refresh(spark, root, cache, outcomes)
    first = spark.read.parquet(outcomes).filter(F.col("outcome") == "stored").count()
    search.run_search_cache_refresh(spark, root, cache, outcomes)
    stored = spark.read.parquet(cache)
    assert first == stored.count()
    assert stored.count() == stored.select("key").distinct().count()
    assert stored.count() == search.search_cache_refresh(spark, root).count()
    kinds = {r["outcome"] for r in spark.read.parquet(outcomes).select("outcome").distinct().collect()}
    assert kinds <= {"rejected", "hit", "stored", "failed"}
    # A second run finds every key in the cache, so its requests are hits.
    assert spark.read.parquet(outcomes).filter(F.col("outcome") == "stored").count() == 0


def test_impute_by_model_keeps_known_and_fills_within_mall_range(spark):
    root = _root("sf0.01")
    got = {r["visit_id"]: r for r in shops.shop_impute_by_model(spark, root).collect()}
    raw = {r["visit_id"]: r for r in shops.visits(spark, root).collect()}
    assert set(got) == set(raw)
    ranges = {}
    for r in raw.values():
        if r["longitude"] is not None and r["latitude"] is not None:
            lo = ranges.setdefault(r["mall_id"], [[r["longitude"], r["latitude"]], [r["longitude"], r["latitude"]]])
            lo[0] = [min(lo[0][0], r["longitude"]), min(lo[0][1], r["latitude"])]
            lo[1] = [max(lo[1][0], r["longitude"]), max(lo[1][1], r["latitude"])]
    for vid, r in got.items():
        src = raw[vid]
        if src["longitude"] is not None:
            assert r["longitude"] == src["longitude"]
        if src["latitude"] is not None:
            assert r["latitude"] == src["latitude"]
        assert r["imputed"] == (src["longitude"] is None or src["latitude"] is None)
        if r["imputed"] and src["mall_id"] in ranges:
            (x0, y0), (x1, y1) = ranges[src["mall_id"]]
            wx, wy = 0.1 * (x1 - x0), 0.1 * (y1 - y0)
            assert x0 - wx <= r["longitude"] <= x1 + wx and y0 - wy <= r["latitude"] <= y1 + wy
