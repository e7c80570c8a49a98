"""Mix sources to target weights by balanced sampling.

Every document starts with the fraction of itself that its source's target asks for. The
cube method then moves these fractions, three documents at a time, in the one direction that
changes neither the source's words nor its number of documents, until one of the three is
fully in or out. Blocks of a source do this apart and hold some short documents back. These and
the few documents that each leaves undecided meet in one last, small problem, where short
documents make up for what rounding a long one adds or takes away.
"""

from __future__ import annotations

import random
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import copy_number, packed_rows, with_row_key, word_count
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 50_000
SHORT_ROWS = 64  # held back by each block
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, rows, target)`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share the size of
    the whole corpus. No target exceeds ``most`` times its source's size; what that leaves
    over goes to the others by weight.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    full = every.orderBy(F.col("top") / F.col("weight"), "place")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
            .withColumn("place", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", weight.cast("double")).withColumn("top", F.col("source_size") * F.lit(float(most)))
            .withColumn("left", F.sum("source_size").over(every) - F.sum("top").over(full) + F.col("top"))
            .withColumn("sharing", F.sum("weight").over(every) - F.sum("weight").over(full) + F.col("weight"))
            .withColumn("capped", F.col("top") * F.col("sharing") < F.col("left") * F.col("weight"))
            .withColumn("target", F.when(F.col("capped"), F.col("top")).otherwise(
                F.col("weight") * F.max(F.when(~F.col("capped"), F.col("left") / F.col("sharing"))).over(every)))
            .select("source", "source_size", "rows", "target"))


def fly(sizes: list[float], parts: list[float], rng: random.Random) -> list[float]:
    """Move the fractions until at most two lie between 0 and 1. The sum of the fractions
    and the sum of fraction times size stay as they are."""
    parts, active = list(parts), []
    for i in range(len(parts)):
        if not _EDGE < parts[i] < 1 - _EDGE:
            parts[i] = float(round(parts[i]))
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[j] for j in active)
        step = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - parts[j] if s > 0 else parts[j]) / abs(s) for j, s in zip(active, step) if s)
        down = min((parts[j] if s > 0 else 1 - parts[j]) / abs(s) for j, s in zip(active, step) if s)
        by = up if rng.random() * (up + down) < down else -down
        for j, s in zip(active, step):
            parts[j] += by * s
            if not _EDGE < parts[j] < 1 - _EDGE:
                parts[j] = float(round(parts[j]))
        active = [j for j in active if 0 < parts[j] < 1]
    return parts


def land(sizes: list[float], parts: list[float]) -> list[float]:
    """Round the last fractions so that the sum of the sizes taken changes least."""
    loose = [i for i, p in enumerate(parts) if 0 < p < 1]
    want = sum(sizes[i] * parts[i] for i in loose)
    best = min(product((0.0, 1.0), repeat=len(loose)), key=lambda x: abs(sum(sizes[i] * v for i, v in zip(loose, x)) - want))
    parts = list(parts)
    for i, v in zip(loose, best):
        parts[i] = v
    return parts


def settle(sizes: list[float], parts: list[float], want: float) -> list[float]:
    """Take or drop whole documents, longest first, where that brings the total nearer to ``want``."""
    parts, miss = list(parts), want - sum(s * p for s, p in zip(sizes, parts))
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        change = sizes[i] * (1 - 2 * parts[i])
        if abs(miss - change) < abs(miss):
            parts[i], miss = 1 - parts[i], miss - change
    return parts


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies`` and the row key, one row
    for each row of ``docs``. ``size`` is the number of words, 0 for a null text. A null
    source is a source of its own. Equal input gives equal copies, whatever the
    partitioning; of rows repeated in full, any may be the one taken more often. An empty
    table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = with_row_key(docs.select("doc_id", "text", "source")).select(
        F.col("doc_id").isNull().alias("_none"), "_id", "_tag", "source", word_count(F.col("text")).alias("size")).checkpoint()
    goals = source_targets(rows, weights, most).withColumnRenamed("source", "_source")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    aimed = (rows.join(goals, F.equal_null("source", "_source")).drop("_source")
             .withColumn("whole", F.floor(ratio + _EDGE).cast("int")).withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "_id", "_tag"), F.ceil(F.col("rows") / BLOCK_ROWS)).cast("long")).drop("rows"))

    def solve(last: bool):
        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["size", "_id", "_tag"], ascending=False)
            sizes, given = pdf["size"].tolist(), pdf["part"].tolist()
            words = sum(s > 0 for s in sizes)
            short = range(max(words - SHORT_ROWS, 0), 0 if last else words)
            rest = [i for i in range(len(sizes)) if i not in short]
            parts = fly([sizes[i] for i in rest], [given[i] for i in rest], random.Random(f"{seed} {pdf['block'].iloc[0]} {len(pdf)}"))
            for i, part in zip(rest, parts):
                given[i] = part
            pdf["part"] = settle(sizes, land(sizes, given), sum(s * p for s, p in zip(sizes, pdf["part"]))) if last else given
            return pdf
        return run

    flown = aimed.groupBy("source", "block").applyInPandas(solve(False), aimed.schema).checkpoint()
    loose = F.col("part").between(_EDGE, 1 - _EDGE)
    landed = flown.where(loose).groupBy("source").applyInPandas(solve(True), aimed.schema)
    return flown.where(~loose).union(landed).select(
        F.when(~F.col("_none"), F.col("_id")).alias("doc_id"), "_id", "_tag", "source", "size", "source_size", "target", (F.col("whole") + F.col("part").cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it is taken, or not at all."""
    copy = F.row_number().over(Window.partitionBy("_id", "_tag").orderBy("copies"))
    taken = mix_sources(docs, weights, most).select("_id", "_tag", "copies").withColumn("_copy", copy).where("copies > 0")
    return (packed_rows(docs).withColumn("_copy", copy_number()).join(taken, ["_id", "_tag", "_copy"])
            .withColumn("_time", F.explode(F.expr("sequence(1, copies)"))).select("_all.*"))


def words_taken(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all documents takes from each."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
