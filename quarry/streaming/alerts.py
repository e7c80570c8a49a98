"""Alerts on job status, sent as events arrive.

The state of a job is the first event of each watched status, at most five, however long the
job runs. An alert goes out with the batch that brings its event. When an event that arrives
late changes which event came first, or which end, the corrected alert follows with a higher
revision; one that no longer holds is followed by a revision without event.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.plans.jobs import TERMINAL, WATCHED
from quarry.session import scratch_path
from quarry.streaming.source import stream_table

ALERT = "app_id string, status string, event_id long, at long, revision int"
STATE = "statuses array<string>, times array<long>, ids array<long>, revision int, latest long"
First = dict[str, tuple[int, int]]


def alerts_due(first: First) -> First:
    """The first events up to and including the earliest end."""
    end = min((first[s] for s in TERMINAL if s in first), default=None)
    return {s: e for s, e in first.items() if end is None or e <= end}


def follow_job(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update one job's first events and return the alerts that changed."""
    if state.hasTimedOut:
        state.remove()
        return
    statuses, times, ids, revision, latest = state.get if state.exists else ([], [], [], 0, 0)
    first = dict(zip(statuses, zip(times, ids)))
    before = alerts_due(first)
    for rows in batches:
        latest = max(latest, int(rows["at"].max()))
        ordered = rows.sort_values(["at", "event_id"]).drop_duplicates("status")
        for status, at, event in zip(ordered["status"], ordered["at"], ordered["event_id"]):
            first[status] = min(first.get(status, (at, event)), (int(at), int(event)))
    after = alerts_due(first)
    changed = [s for s in WATCHED if before.get(s) != after.get(s)]
    revision += 1
    state.update((list(first), [e[0] for e in first.values()], [e[1] for e in first.values()], revision, latest))
    state.setTimeoutTimestamp(max(latest // 1000, state.getCurrentWatermarkMs()) + 1)
    if changed:
        events = [after.get(s, (None, None)) for s in changed]
        yield pd.DataFrame({"app_id": key[0], "status": changed, "event_id": pd.array([e[1] for e in events], "Int64"),
                            "at": pd.array([e[0] for e in events], "Int64"), "revision": revision})


def run_job_status_alerts(spark: SparkSession, input_root: str, alerts_path: str, progress_path: str,
                          delay: str = "48 hours", files_per_batch: int | None = None) -> None:
    """Append the alerts of all events since the saved progress to ``alerts_path``.

    A job is forgotten once it has been silent for ``delay``, which must exceed both the
    latest arrival and the longest pause between a job's events. Events without a job, id
    or time raise no alert.
    """
    events = (stream_table(spark, input_root, "job_events", files_per_batch)
              .select("app_id", F.upper("status").alias("status"), "event_id", "event_ts", F.unix_micros("event_ts").alias("at"))
              .where(F.col("status").isin(*WATCHED)).dropna().withWatermark("event_ts", delay))
    (events.groupBy("app_id").applyInPandasWithState(follow_job, ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
     .writeStream.format("parquet").outputMode("append").option("checkpointLocation", progress_path)
     .trigger(availableNow=True).start(alerts_path).awaitTermination())


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """``(app_id, status, event_id, event_ts)``: the last revision of each alert that holds."""
    last = spark.read.schema(ALERT).parquet(alerts_path).groupBy("app_id", "status").agg(
        F.max_by(F.struct("event_id", "at"), "revision").alias("e"))
    return last.where("e.event_id IS NOT NULL").select(
        "app_id", "status", "e.event_id", F.timestamp_micros("e.at").alias("event_ts"))


def job_status_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts after all of ``job_events`` has passed through a new stream."""
    base = scratch_path(spark, f"job-alerts-{uuid.uuid4().hex}")
    run_job_status_alerts(spark, root, f"{base}/alerts", f"{base}/progress")
    return read_alerts(spark, f"{base}/alerts")
