"""Cut a corpus into shards along a Hilbert curve over its metadata.

Source, language and text length are each quantised to 16 levels. Documents are sorted by
their cell's place on the curve and the order is cut into runs of equal size, so a shard
covers a small range of all three and readers can skip shards by any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import copy_number, packed_rows, with_row_key
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

BITS = 4
#: Copies of one text stay in one shard if they fill no more than this share of it.
WHOLE_GROUP = 0.02
_KEYS = ["_cell", "_hash", "crc", "size", "_at", "_tag"]


def hilbert_place(point: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a grid point on the Hilbert curve through a grid of ``2**bits`` per side."""
    x, n = list(point), len(point)
    for level in reversed(range(1, bits)):  # undo the turns of each sub-cube, largest first
        low = (1 << level) - 1
        for i in range(n):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(1, bits):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    place = 0
    for level in reversed(range(bits)):
        for v in x:
            place = place << 1 | (v ^ flip) >> level & 1
    return place


def _with_level(rows: DataFrame, column: str) -> DataFrame:
    """Add ``_<column>``: the level of a value when all values in order share the levels by size."""
    every = Window.partitionBy()
    top = F.lit((1 << BITS) - 1)
    levels = rows.groupBy(F.col(column).alias("_value")).agg(F.sum("size").alias("n")).select(
        "_value", F.least(top, F.floor((F.sum("n").over(every.orderBy("_value")) - F.col("n") / 2) * (1 << BITS)
                                       / F.sum("n").over(every))).cast("int").alias(f"_{column}"))
    return rows.join(levels, F.equal_null(column, "_value")).drop("_value")


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place each row of ``docs`` in one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot`` and the row key. ``size`` is the text's
    UTF-8 length plus 16, with 0 bytes for a null text; ``slot`` counts from 0 in each shard.
    Equal texts lie next to each other, whatever their metadata, and share a shard unless they
    would fill more than 2 % of it. Null sources and languages are values of their own; an
    empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = with_row_key(docs.select("doc_id", "text", "source", "lang")).select(
        "doc_id", "_id", "_tag", "source", "lang", (length + 16).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("crc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash")).checkpoint()
    curve = [hilbert_place((a, b, c)) for a in range(1 << BITS) for b in range(1 << BITS) for c in range(1 << BITS)]
    length_level = F.least(F.lit((1 << BITS) - 1), F.greatest(F.lit(0), F.floor(F.log2("size")) - 4)).cast("int")
    cell = F.element_at(F.expr(f"array({','.join(map(str, curve))})"), (F.col("_source") * 256 + F.col("_lang") * 16 + length_level + 1).cast("int"))
    rows = _with_level(_with_level(rows, "source"), "lang").withColumn("_own", cell)

    # All copies of a text take the least cell among them.
    text = ["_hash", "crc", "size"]
    cells = rows.groupBy(*text).agg(F.min("_own").alias("_cell"), F.sum("size").alias("_group"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.join(cells, text).withColumn("_at", F.xxhash64("_id")).repartitionByRange(parts, *_KEYS)
              .select("doc_id", "_id", *_KEYS, "_group", F.spark_partition_id().alias("_part")).checkpoint())

    # Sizes and rows before each row: inside its range, plus all ranges before.
    every, order = Window.partitionBy(), Window.partitionBy("_part").orderBy(*_KEYS).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_part").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).select(
        "_part", (F.sum("b").over(every.orderBy("_part")) - F.col("b")).alias("_bytes"),
        (F.sum("n").over(every.orderBy("_part")) - F.col("n")).alias("_rows"), F.sum("b").over(every).alias("_all"))
    placed = ranged.withColumns({"_b": F.sum("size").over(order), "_n": F.count(F.lit(1)).over(order)}).join(totals, "_part").withColumns({
        "_begin": F.col("_bytes") + F.col("_b") - F.col("size"), "_row": F.col("_rows") + F.col("_n") - 1})
    starts = placed.groupBy(*text).agg(F.min("_begin").alias("_first"))
    whole = F.col("_group") * shards <= WHOLE_GROUP * F.col("_all")
    middle = F.when(whole, F.col("_first") + F.col("_group") / 2).otherwise(F.col("_begin") + F.col("size") / 2)
    cut = placed.join(starts, text).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("_all"))).cast("int")).select(
        "doc_id", "_id", "_tag", "size", F.col("crc").alias("text_crc32"), "shard", "_row").checkpoint()
    first = cut.groupBy("shard").agg(F.min("_row").alias("_from"))
    return cut.join(first, "shard").select("doc_id", "_id", "_tag", "size", "text_crc32", "shard", (F.col("_row") - F.col("_from")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write ``docs`` as Parquet under ``path``, a folder ``shard=N`` for each shard, its rows
    in the order of the curve. ``path`` must not exist yet."""
    copy = F.row_number().over(Window.partitionBy("_id", "_tag").orderBy("_place"))
    places = assign_shards(docs, shards).select("_id", "_tag", F.struct("shard", "slot").alias("_place")).withColumn("_copy", copy)
    (packed_rows(docs).withColumn("_copy", copy_number()).join(places, ["_id", "_tag", "_copy"])
     .repartition("_place.shard").sortWithinPartitions("_place")
     .select(*[F.col(f"_all.`{c}`").alias(c) for c in docs.columns if c != "shard"], "_place.shard")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
