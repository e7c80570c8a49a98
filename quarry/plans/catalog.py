"""Product catalog responses: flatten product -> channel -> attributes JSON and keep the
channels whose group name carries a marker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = "struct<group_name: string, price: double, stock: int>"
CATALOG_SCHEMA = f"map<string, map<string, {ATTRIBUTES}>>"


def flatten_catalog(responses: DataFrame, json_col: str = "body", status_col: str = "status",
                    marker: str = "PROMO") -> DataFrame:
    """``(response_id, product, channel, group_name, price, stock)`` from successful
    responses (status 'ok' in any case) whose channel group name contains ``marker``.
    A body that is not valid JSON of the catalog shape yields no rows."""
    ok = responses.filter(F.lower(F.col(status_col)) == "ok")
    parsed = ok.select("response_id", F.from_json(F.col(json_col), CATALOG_SCHEMA).alias("_m"))
    products = parsed.select("response_id", F.explode("_m").alias("product", "_channels"))
    channels = products.select("response_id", "product", F.explode("_channels").alias("channel", "_a"))
    return channels.filter(F.col("_a.group_name").contains(marker)).select(
        "response_id", "product", "channel", F.col("_a.group_name").alias("group_name"),
        F.col("_a.price").alias("price"), F.col("_a.stock").alias("stock"))
