"""Tables as delimited text with a header, in any separator, quote character and encoding.

Every value but null is quoted, so line breaks, separators and white space come back as they
were; quotes inside a value are doubled. Null is written as ``\\N``, and values that look like it
get one more backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType, TimestampType, VariantType

NULL = "\\N"
_LIKE_NULL = r"(?s)\A(\\+N)\z"
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RECORD = "_record"


def _options(separator: str, quote: str, encoding: str) -> dict:
    return {"sep": separator, "quote": quote, "escape": quote, "encoding": encoding, "nullValue": NULL, "header": True, "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _text(column: Column, kind) -> Column:
    if isinstance(kind, (ArrayType, MapType, StructType, VariantType)):
        raise ValueError("nested columns have no place in delimited text")
    if isinstance(kind, StringType):
        return F.regexp_replace(column, _LIKE_NULL, r"\\$1")
    if isinstance(kind, TimestampType):
        return F.date_format(column, _TIME)
    return F.base64(column) if isinstance(kind, BinaryType) else column.cast("string")


def _value(column: Column, kind) -> Column:
    if isinstance(kind, StringType):
        return F.regexp_replace(column, r"(?s)\A\\(\\+N)\z", "$1")
    if isinstance(kind, BinaryType):
        return F.try_to_binary(column, F.lit("base64"))
    return column.try_cast(kind)


def write_delimited(df: DataFrame, path: str, separator: str = "\t", quote: str = '"', encoding: str = "UTF-8",
                    rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to files of at most ``rows_per_file`` rows. A file is read by one task, as a
    quoted value can hold line breaks."""
    texts = df.select(*[_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema])
    texts.write.mode("overwrite").options(**_options(separator, quote, encoding), quoteAll=True, emptyValue=2 * quote, maxRecordsPerFile=rows_per_file).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, separator: str = "\t", quote: str = '"',
                   encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from delimited files with a header and the columns of ``schema``.

    Records with another number of fields, or with a value that its column's type can't hold,
    go to the quarantine: ``record`` and ``reason``. An empty value without quotes is null.
    """
    raw = StructType([StructField(f.name, StringType()) for f in schema] + [StructField(RECORD, StringType())])
    read = spark.read.schema(raw).options(**_options(separator, quote, encoding), multiLine=True, mode="PERMISSIVE",
                                          columnNameOfCorruptRecord=RECORD, maxCharsPerColumn=-1).csv(path)
    values = [_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema]
    wrong = F.when(F.col(RECORD).isNotNull(), "number of fields")
    for f, value in zip(schema, values):
        wrong = wrong.when(F.col(f"`{f.name}`").isNotNull() & value.isNull(), f"{f.name} is no {f.dataType.simpleString()}")
    judged = read.withColumn("_reason", wrong)
    record = F.coalesce(RECORD, F.concat_ws(separator, *[F.coalesce(f"`{f.name}`", F.lit(NULL)) for f in schema]))
    return judged.where("_reason IS NULL").select(*values), judged.where("_reason IS NOT NULL").select(
        record.alias("record"), F.col("_reason").alias("reason"))
