"""Tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet``, a file or a folder that gains files, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern: as a plain path, Spark's stream reader takes folders only.
    return reader.parquet(table_path(root, name) + "*")
