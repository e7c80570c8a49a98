"""Rule-hit files exported by three systems, each with its own delimiter, encoding and
quoting, read into one table. Malformed lines go to a quarantine with their place and reason."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.operators.ranking import rank_within
from quarry.sources.tables import read_table

FIELDS = ("package_name", "channel_id", "rule", "hits")
# File ending: separator of its fields. Both layouts start with a header and take quotes as text.
PLAIN_LAYOUTS = {".dat": "Δ", ".tsv": "\t"}
# Comma-separated files have no header; a field may stand in double quotes.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
QUOTED_FIELD = rf'(?:{QUOTED}|(?!")[^,]*+)'


def quoted_fields(line: Column) -> Column:
    """Fields of a comma-separated line; null when a quote isn't closed or text follows one."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf"(?s),({QUOTED_FIELD})"), 1)
    inner = F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.rlike(rf"(?s)\A{QUOTED_FIELD}(?:,{QUOTED_FIELD})*+\z"), inner)


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(hits, quarantine)`` from ``(line_id, file_name, line_no, line)``. Headers and empty or
    null lines give nothing; empty values become null."""
    ending = F.regexp_extract("file_name", r"\.[^.]*\z", 0)
    fields = F.when(ending == ".csv", quoted_fields(F.col("line")))
    for name, separator in PLAIN_LAYOUTS.items():
        fields = fields.when(ending == name, F.split("line", separator))
    header = ending.isin(*PLAIN_LAYOUTS) & (F.col("line_no") == 1)
    known = F.coalesce(ending.isin(".csv", *PLAIN_LAYOUTS), F.lit(False))
    content = lines.where((F.col("line") != "") & ~F.coalesce(header, F.lit(False))).withColumn("_fields", fields)
    reason = (F.when(~known, "unknown layout").when(F.col("_fields").isNull(), "unclosed quote")
              .when(F.size("_fields") != len(FIELDS), "field count")
              .when(~F.get("_fields", F.lit(3)).rlike(r"\A[0-9]{1,18}\z"), "hits are no whole number"))
    judged = content.withColumn("_reason", reason)
    values = [F.nullif(F.get("_fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(FIELDS[:3])]
    hits = judged.where("_reason IS NULL").select("line_id", "file_name", *values,
                                                  F.get("_fields", F.lit(3)).cast("long").alias("hits"))
    return hits, judged.where("_reason IS NOT NULL").select("file_name", "line_no", "line", F.col("_reason").alias("reason"))


def load_rule_exports(spark: SparkSession, root: str) -> DataFrame:
    return parse_exports(read_table(spark, root, "rule_exports"))[0]


@F.pandas_udf(StringType())
def _from_gbk(raw: pd.Series) -> pd.Series:
    return raw.map(lambda b: b.decode("gbk", "replace"), na_action="ignore")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, file_name, line_no, line)`` of all files in a folder. Files are split between
    tasks as usual; lines are numbered by the place of their split and their order in it."""
    raw = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"), F.col("value").cast("binary").alias("_raw"))
    text = raw.select("file_name", "_block", "line_id", F.when(F.endswith("file_name", F.lit(".csv")), _from_gbk("_raw"))
                      .otherwise(F.col("_raw").cast("string")).alias("line"))
    numbered = rank_within(text, ["file_name"], ["_block", "line_id"], rank_col="line_no")
    return numbered.select("line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def run_load_rule_exports(spark: SparkSession, input_folder: str, output_root: str) -> None:
    """Batch entry point: read exported files, write the rule table and the quarantine."""
    hits, quarantine = parse_exports(read_export_files(spark, input_folder))
    hits.write.mode("overwrite").parquet(os.path.join(output_root, "rule_hits"))
    quarantine.write.mode("overwrite").parquet(os.path.join(output_root, "rule_hits_quarantine"))


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

_FIELD_SQL = '("[^"]*(""[^"]*)*"|[^",][^,]*|)'

LOAD_RULE_EXPORTS_SQL = f"""
WITH f AS (
  SELECT line_id, file_name, CASE
    WHEN file_name LIKE '%.dat' AND line_no > 1 THEN string_split(line, 'Δ')
    WHEN file_name LIKE '%.tsv' AND line_no > 1 THEN string_split(line, chr(9))
    WHEN file_name LIKE '%.csv' AND regexp_full_match(line, '{_FIELD_SQL}(,{_FIELD_SQL})*') THEN
      list_transform(regexp_extract_all(',' || line, ',{_FIELD_SQL}', 1), lambda x:
        CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS v
  FROM rule_exports WHERE line <> '')
SELECT line_id, file_name, nullif(v[1], '') AS package_name, nullif(v[2], '') AS channel_id, nullif(v[3], '') AS rule,
       CAST(v[4] AS BIGINT) AS hits
FROM f WHERE len(v) = 4 AND regexp_full_match(v[4], '[0-9]{{1,18}}')
"""
