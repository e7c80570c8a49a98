import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import jobs, search
from quarry.streaming import alerts, search_cache
from sqlcheck import assert_matches_sql, rows_of_spark


def split_table(spark, root, out, name, parts):
    """The table as ``parts`` files, so that a stream can take them one at a time."""
    spark.read.parquet(f"{root}/{name}.parquet").repartition(parts, F.rand(3)).write.parquet(f"{out}/{name}.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(search_cache.search_cache_stream(spark, root), search.SEARCH_CACHE_REFRESH_SQL, root)
    assert_matches_sql(alerts.job_status_alerts(spark, root), jobs.JOB_STATUS_ALERTS_SQL, root)


def test_cache_in_small_batches_and_after_a_restart(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(spark, root, scratch, "search_requests", 3)
    paths = (f"{scratch}/cache", f"{scratch}/progress")
    search_cache.run_search_cache_stream(spark, scratch, *paths, files_per_batch=1)
    stored = spark.read.parquet(paths[0]).count()
    search_cache.run_search_cache_stream(spark, scratch, *paths)
    assert spark.read.parquet(paths[0]).count() == stored
    assert rows_of_spark(search_cache.read_cache(spark, paths[0]).drop("stored_at")) == rows_of_spark(
        search.search_cache_refresh(spark, root))


def test_repeated_batch_adds_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "cat\t", "ok", None, None, 5), (2, "cat", "OK", "c", None, 3), (3, " ", "ok", None, None, 1)],
                                 "req_id long, query string, status string, redirect string, "
                                 "results array<struct<title:string,link:string,summary:string>>, arrived_at long")
    search_cache.add_batch(rows.where("req_id = 1"), 0, f"{scratch}/cache")
    for _ in range(2):
        search_cache.add_batch(rows, 1, f"{scratch}/cache")
    assert spark.read.parquet(f"{scratch}/cache").count() == 2
    assert [(r.key, r.req_id, r.redirect) for r in search_cache.read_cache(spark, f"{scratch}/cache").collect()] == [("cat", 2, "c")]


def test_alerts_restart_and_late_events(spark, scratch):
    def arrive(mode, *events):
        spark.createDataFrame(events, "event_id long, app_id string, status string, event_ts string").select(
            "event_id", "app_id", F.lit("q").alias("queue"), "status", F.to_timestamp("event_ts").alias("event_ts"),
            F.current_timestamp().alias("arrived_at")).coalesce(1).write.mode(mode).parquet(f"{scratch}/job_events.parquet")

    def run():
        alerts.run_job_status_alerts(spark, scratch, f"{scratch}/alerts", f"{scratch}/progress")
        return sorted((r.app_id, r.status, r.event_id) for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect())

    arrive("overwrite", (2, "a", "running", "2026-01-01 10:00:00"), (4, "a", "FINISHED", "2026-01-01 12:00:00"),
           (5, "a", "RUNNING", "2026-01-01 12:05:00"))
    assert run() == [("a", "FINISHED", 4), ("a", "RUNNING", 2)]
    sent = spark.read.parquet(f"{scratch}/alerts").count()
    assert run() == [("a", "FINISHED", 4), ("a", "RUNNING", 2)]
    assert spark.read.parquet(f"{scratch}/alerts").count() == sent == 2
    # An earlier end arrives late: it ends the job before the other end, whose alert is withdrawn.
    arrive("append", (3, "a", "KILLED", "2026-01-01 11:00:00"), (6, "b", "ACCEPTED", "2026-01-01 13:00:00"))
    assert run() == [("a", "KILLED", 3), ("a", "RUNNING", 2), ("b", "ACCEPTED", 6)]
