"""What single thumbnails look like: colour palettes, and colours and textures by region.

One image is a small array, so each is described whole, with NumPy, in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.neighbours import blocked_topk, rank_candidates, vectors
from quarry.plans.images import thumbnail_table

GRID = 4
#: Bins of red, green and blue, and of the texture codes; all cover 0 to 255.
COLOUR_BINS = (32, 64, 32)
TEXTURE_BINS = 32
#: The four cells in the middle count twice.
CELL_WEIGHTS = np.pad(np.full((2, 2), 2.0), 1, constant_values=1.0).ravel()
NEIGHBOURS = ((0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1), (1, 0), (1, 1))


def per_image(spark: SparkSession, root: str, describe: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """One or more rows for each valid thumbnail: ``image_id`` and the columns of equal
    length that ``describe`` returns for its pixels (height x width x 3). Images with
    missing values give no rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for images in batches:
            for image in images.itertuples():
                pixels = np.asarray(image.rgb, dtype=np.int64).reshape(image.height, image.width, 3)
                yield pd.DataFrame({"image_id": image.image_id, **describe(pixels)})

    valid, _ = thumbnail_table(spark, root)
    whole = valid.where(F.col("image_id").isNotNull() & F.forall("rgb", lambda v: v.isNotNull()))
    return whole.select("image_id", "width", "height", "rgb").mapInPandas(run, f"image_id long, {schema}")


def palette(pixels: np.ndarray, k: int = 5, max_iter: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(centres, shares, ranks)``: up to ``k`` colours by falling share, and the place of
    each pixel's colour among them, from 1. K-means starts from the first distinct colours."""
    points = pixels.reshape(-1, 3).astype(float)
    starts = np.sort(np.unique(points, axis=0, return_index=True)[1])[:k]
    centres, member = points[starts], None
    for _ in range(max_iter):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if member is not None and (nearest == member).all():
            break
        member = nearest
        for j in np.unique(member):
            centres[j] = points[member == j].mean(axis=0)
    count = np.bincount(member, minlength=len(centres))
    order = np.argsort(-count, kind="stable")
    return centres[order], count[order] / len(points), np.argsort(order)[member] + 1


def thumbnail_palettes(spark: SparkSession, root: str, k: int = 5, max_iter: int = 30) -> DataFrame:
    """``(image_id, rank, r, g, b, share)``: the main colours of each image."""
    def describe(pixels: np.ndarray) -> dict:
        centres, shares, _ = palette(pixels, k, max_iter)
        return {"rank": np.arange(1, len(shares) + 1), "r": centres[:, 0], "g": centres[:, 1], "b": centres[:, 2], "share": shares}
    return per_image(spark, root, describe, "rank int, r double, g double, b double, share double")


def thumbnail_segments(spark: SparkSession, root: str, k: int = 5, max_iter: int = 30) -> DataFrame:
    """``(image_id, segments)``: for every pixel, row by row, the rank of its palette colour."""
    return per_image(spark, root, lambda pixels: {"segments": [palette(pixels, k, max_iter)[2]]}, "segments array<int>")


def run_thumbnail_palettes(spark: SparkSession, input_root: str, output_root: str) -> None:
    """Batch entry point: write the palettes and each pixel's segment."""
    thumbnail_palettes(spark, input_root).write.mode("overwrite").parquet(f"{output_root}/palettes")
    thumbnail_segments(spark, input_root).write.mode("overwrite").parquet(f"{output_root}/segments")


def texture_codes(pixels: np.ndarray) -> np.ndarray:
    """Local binary pattern: bit i is set where neighbour i is at least as bright as the
    pixel. Beyond the edge all is black."""
    grey = (pixels @ np.array([299, 587, 114]) + 500) // 1000
    height, width = grey.shape
    around = np.pad(grey, 1)
    return sum((around[1 + dy:1 + dy + height, 1 + dx:1 + dx + width] >= grey).astype(int) << i
               for i, (dy, dx) in enumerate(NEIGHBOURS))


def cell_histograms(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Colour (16 x 128) and texture (16 x 32) histograms of the grid's cells, row by row.
    Each channel's bins sum to 1; a cell without pixels has zeros."""
    height, width, _ = pixels.shape
    cell = (np.arange(height) * GRID // height)[:, None] * GRID + np.arange(width) * GRID // width
    size = np.maximum(np.bincount(cell.ravel(), minlength=GRID * GRID), 1)[:, None]

    def histogram(values: np.ndarray, bins: int) -> np.ndarray:
        place = cell * bins + values * bins // 256
        return np.bincount(place.ravel(), minlength=GRID * GRID * bins).reshape(-1, bins) / size

    colour = np.hstack([histogram(pixels[:, :, c], bins) for c, bins in enumerate(COLOUR_BINS)])
    return colour, histogram(texture_codes(pixels), TEXTURE_BINS)


def thumbnail_grid_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """``(image_id, cell, weight, colour, texture)``: histograms of each cell of a 4 x 4 grid."""
    def describe(pixels: np.ndarray) -> dict:
        colour, texture = cell_histograms(pixels)
        return {"cell": np.arange(GRID * GRID), "weight": CELL_WEIGHTS, "colour": list(colour), "texture": list(texture)}
    return per_image(spark, root, describe, "cell int, weight double, colour array<double>, texture array<double>")


def weighted_units(cells: np.ndarray) -> np.ndarray:
    """Cells as one vector. The product of two such vectors is the sum of the cells' weighted
    cosines divided by the number of cells."""
    length = np.linalg.norm(cells, axis=1, keepdims=True)
    return (cells / np.where(length > 0, length, 1.0) * np.sqrt(CELL_WEIGHTS / len(cells))[:, None]).ravel()


def thumbnail_regional_similarity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """``(image_id, rank, match_id, total, colour, texture)``: the ``k`` images most alike
    region by region, and how alike they are in colour and in texture alone. As central
    cells count twice, equal images score 1.25."""
    def describe(pixels: np.ndarray) -> dict:
        colour, texture = cell_histograms(pixels)
        return {"vec": [weighted_units(np.hstack([colour, texture]))], "colour": [weighted_units(colour)],
                "texture": [weighted_units(texture)]}

    images = per_image(spark, root, describe, "vec array<double>, colour array<double>, texture array<double>").withColumnRenamed("image_id", "id")
    corpus = images.select("id", "vec").dropDuplicates(["id"])
    near = rank_candidates(blocked_topk(corpus, corpus, k, lambda q, c: np.round(vectors(q["vec"]) @ vectors(c["vec"]).T, 9),
                                        ascending=False, include_self=False), k, ascending=False)
    parts = images.select("id", "colour", "texture").dropDuplicates(["id"])

    def product(name: str):
        return F.round(F.aggregate(F.zip_with(f"q.{name}", f"c.{name}", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v), 9).alias(name)

    return (near.join(parts.alias("q"), F.col("qid") == F.col("q.id")).join(parts.alias("c"), F.col("cid") == F.col("c.id"))
            .select(F.col("qid").alias("image_id"), "rank", F.col("cid").alias("match_id"), F.col("score").alias("total"),
                    product("colour"), product("texture")))
