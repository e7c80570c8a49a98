"""Parquet tables with declared schemas.

Every job reads its inputs through :func:`read_table`, so column types are fixed by the
code rather than inferred, and only the columns a job selects reach the scan (Parquet
column pruning and filter pushdown apply as usual).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_CTR_NUMERIC = ", ".join(f"i{i} DOUBLE" for i in range(1, 14))
_CTR_CATEGORICAL = ", ".join(f"c{i} STRING" for i in range(1, 27))

SCHEMAS: dict[str, str] = {
    "watch_terms": "list_name STRING, reason STRING, terms STRING",
    "news_docs": (
        "doc_id BIGINT, source STRING, lang STRING, published_at TIMESTAMP, title STRING, "
        "body STRING, timeliness INT, emotion INT, taste INT, region INT"
    ),
    "news_reports": (
        "doc_id BIGINT, source STRING, lang STRING, published_at TIMESTAMP, title STRING, "
        "body STRING, timeliness INT, emotion INT, taste INT, region INT"
    ),
    "ad_log": (
        f"log_id BIGINT, ts TIMESTAMP, user_id BIGINT, {_CTR_NUMERIC}, {_CTR_CATEGORICAL}, "
        "served_ctr DOUBLE, label INT"
    ),
    "device_regs": (
        "reg_id BIGINT, client_ip STRING, event_time_ms STRING, package_name STRING, "
        "version_code STRING, os_version STRING, network_type STRING, channel_id STRING, "
        "is_roaming STRING, device_model STRING, locale STRING, screen STRING, cpu_freq STRING, "
        "sim_country STRING"
    ),
    "rule_daily": "package_name STRING, channel_id STRING, rule STRING, hits BIGINT",
    "members": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING",
    "movie_ratings": "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT",
    "shop_visits": (
        "visit_id BIGINT, user_id BIGINT, time_stamp STRING, longitude DOUBLE, latitude DOUBLE, "
        "mall_id STRING, shop_id STRING, "
        "wifi ARRAY<STRUCT<bssid: STRING, strength: INT, connected: BOOLEAN>>"
    ),
    "image_vectors": "image_id BIGINT, url STRING, vec ARRAY<FLOAT>",
    "thumbnails": "image_id BIGINT, url STRING, width INT, height INT, rgb ARRAY<SMALLINT>",
    "search_requests": (
        "req_id BIGINT, requested_at TIMESTAMP, arrived_at TIMESTAMP, query STRING, "
        "status STRING, redirect STRING, "
        "results ARRAY<STRUCT<title: STRING, link: STRING, summary: STRING>>"
    ),
    "job_events": (
        "event_id BIGINT, app_id STRING, queue STRING, status STRING, event_ts TIMESTAMP, "
        "arrived_at TIMESTAMP"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "article_pages": "page_id BIGINT, url STRING, html STRING",
    "labelled_images": "image_id BIGINT, path STRING, vec ARRAY<FLOAT>",
    "rule_exports": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
