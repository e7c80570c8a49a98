"""Cluster-job status alerts.

Per job, events in (event_ts, event_id) order: the first event of every watched status
alerts once, up to and including the first terminal event. The final alert set is a pair
of grouped minima (first terminal event per job; first event per job and status before
it), so it is computed with partial aggregates rather than by replaying each job's
events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WATCHED = ("ACCEPTED", "RUNNING", "FINISHED", "FAILED", "KILLED")
TERMINAL = ("FINISHED", "FAILED", "KILLED")


def job_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def status_alerts(events: DataFrame, watched=WATCHED, terminal=TERMINAL) -> DataFrame:
    """``(app_id, status, event_id, event_ts)``: one alert per job and watched status."""
    ev = events.dropDuplicates(["event_id"]).select(
        "app_id", "event_id", "event_ts", F.upper(F.col("status")).alias("status"))
    order = F.struct("event_ts", "event_id")
    ends = ev.filter(F.col("status").isin(*terminal)).groupBy("app_id").agg(F.min(order).alias("_end"))
    live = ev.filter(F.col("status").isin(*watched)).join(ends, "app_id", "left").filter(
        F.col("_end").isNull() | (order <= F.col("_end")))
    first = live.groupBy("app_id", "status").agg(F.min(order).alias("_f"))
    return first.select("app_id", "status", F.col("_f.event_id").alias("event_id"),
                        F.col("_f.event_ts").alias("event_ts"))


def job_status_alerts(spark: SparkSession, root: str) -> DataFrame:
    return status_alerts(job_events(spark, root))


def run_times(events: DataFrame, terminal=TERMINAL) -> DataFrame:
    """One row per job: its first queue, last status, when it was first seen, ran and ended, and the
    seconds between. Events after the first end are ignored; repeated events count once."""
    ev = events.dropDuplicates(["event_id"]).withColumn("status", F.upper("status"))
    order = F.struct("event_ts", "event_id")
    ends = ev.where(F.col("status").isin(*terminal)).groupBy("app_id").agg(F.min(order).alias("_end"))
    live = ev.join(ends, "app_id", "left").where(F.col("_end").isNull() | (order <= F.col("_end")))
    jobs = live.groupBy("app_id").agg(
        F.min_by("queue", order).alias("queue"), F.max_by("status", order).alias("state"), F.min("event_ts").alias("started_at"),
        F.min(F.when(F.col("status") == "RUNNING", F.col("event_ts"))).alias("running_at"), F.max("_end.event_ts").alias("ended_at"))
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / 1e6
    return jobs.withColumns({"wait_seconds": seconds("started_at", "running_at"), "run_seconds": seconds("running_at", "ended_at")})


def job_run_report(spark: SparkSession, root: str) -> DataFrame:
    """How every cluster job went: how long it waited and ran, and how it ended."""
    return run_times(job_events(spark, root))


JOB_RUN_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * REPLACE (upper(status) AS status) FROM job_events),
t AS (SELECT app_id, min((event_ts, event_id)) AS fin, min(event_ts) AS ended_at FROM e
      WHERE status IN ('FINISHED', 'FAILED', 'KILLED') GROUP BY app_id),
l AS (SELECT e.*, ended_at FROM e LEFT JOIN t USING (app_id) WHERE fin IS NULL OR (event_ts, event_id) <= fin),
j AS (SELECT app_id, first(queue ORDER BY event_ts, event_id) AS queue, last(status ORDER BY event_ts, event_id) AS state,
             min(event_ts) AS started_at, min(event_ts) FILTER (status = 'RUNNING') AS running_at, max(ended_at) AS ended_at
      FROM l GROUP BY app_id)
SELECT *, (epoch_us(running_at) - epoch_us(started_at)) / 1e6 AS wait_seconds, (epoch_us(ended_at) - epoch_us(running_at)) / 1e6 AS run_seconds FROM j
"""

JOB_STATUS_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) app_id, event_id, event_ts, upper(status) AS status FROM job_events),
t AS (SELECT app_id, min((event_ts, event_id)) AS fin FROM e
      WHERE status IN ('FINISHED', 'FAILED', 'KILLED') GROUP BY app_id),
l AS (SELECT e.* FROM e LEFT JOIN t USING (app_id)
      WHERE e.status IN ('ACCEPTED', 'RUNNING', 'FINISHED', 'FAILED', 'KILLED')
        AND (t.fin IS NULL OR (e.event_ts, e.event_id) <= t.fin))
SELECT app_id, status, event_id, event_ts FROM l
QUALIFY row_number() OVER (PARTITION BY app_id, status ORDER BY event_ts, event_id) = 1
"""
