"""Colour histograms of a thumbnail's corners and centre in whole numbers, as an exact measure
to hold other region descriptors against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.images import thumbnail_table

ELLIPSE = 4


def divided(a: Column, b: Column | int) -> Column:
    """Whole-number quotient, rounded down; exact for the small numbers of a pixel."""
    return F.floor(a / b)


def regions_of(x: Column, y: Column, width: Column, height: Column) -> Column:
    """Regions of a pixel: 4 in the central ellipse, else its corners from 0 at the top left,
    clockwise. The middle column and row belong to the corners on both sides."""
    cx, cy = divided(width, 2), divided(height, 2)
    ax, ay = divided(divided(width * 3, 4), 2), divided(divided(height * 3, 4), 2)
    dx, dy = x - cx, y - cy
    inside = (F.abs(dx) <= ax) & (F.abs(dy) <= ay) & (dx * dx * ay * ay + dy * dy * ax * ax <= ax * ax * ay * ay)
    corners = [(dx <= 0) & (dy <= 0), (dx >= 0) & (dy <= 0), (dx >= 0) & (dy >= 0), (dx <= 0) & (dy >= 0)]
    return F.when(inside, F.array(F.lit(ELLIPSE))).otherwise(
        F.array_compact(F.array(*[F.when(corner, k) for k, corner in enumerate(corners)])))


def hsv_bins(r: Column, g: Column, b: Column) -> list[Column]:
    """Bins of half the hue angle (8), saturation (12) and value (3), after rounding half up."""
    high, spread = F.greatest(r, g, b), F.greatest(r, g, b) - F.least(r, g, b)

    def half_angle(start: int, a: Column, c: Column) -> Column:
        return F.pmod(start + divided((a - c) * 60 + spread, spread * 2), F.lit(180))

    hue = (F.when(spread == 0, 0).when(high == r, half_angle(0, g, b)).when(high == g, half_angle(60, b, r))
           .otherwise(half_angle(120, r, g)))
    saturation = F.when(high == 0, 0).otherwise(divided(spread * 510 + high, high * 2))
    return [divided(hue * 8, 180), divided(saturation * 12, 256), divided(high * 3, 256)]


def thumbnail_region_colours(spark: SparkSession, root: str) -> DataFrame:
    """Pixels and weight of each filled bin in each region; a region's weights have length 1."""
    images = thumbnail_table(spark, root)[0].dropDuplicates(["image_id"]).where("forall(rgb, v -> v IS NOT NULL AND v BETWEEN 0 AND 255)")
    pixels = images.select("image_id", "width", "height", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("width") * F.col("height") - 1), lambda i: F.struct(
            i.alias("i"), *[F.get("rgb", i * 3 + k).cast("int").alias(c) for k, c in enumerate("rgb")]))).alias("p"))
    x, y = F.col("p.i") % F.col("width"), divided(F.col("p.i"), F.col("width"))
    names = ["hue_bin", "sat_bin", "val_bin"]
    bins = [c.cast("int").alias(n) for n, c in zip(names, hsv_bins(F.col("p.r"), F.col("p.g"), F.col("p.b")))]
    counts = pixels.select("image_id", F.explode(regions_of(x, y, F.col("width"), F.col("height"))).alias("region"), *bins).groupBy(
        "image_id", "region", *names).agg(F.count(F.lit(1)).alias("pixels"))
    length = F.sqrt(F.sum(F.col("pixels") * F.col("pixels")).over(Window.partitionBy("image_id", "region")))
    return counts.withColumn("weight", F.col("pixels") / length)
