"""Thumbnail and image-vector jobs: grey 8x8 grids, colour histograms, average hashes,
near-duplicate pairs, histogram and fused search, cosine search, stable splits.

Every per-image computation is a column expression over the image's own ``rgb`` array
(higher-order array functions), so images are processed where they are read, with no
shuffle; only the histogram bin counts and the searches move data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_uniform
from quarry.operators.neighbours import (blocked_topk, cosine_kernel, rank_candidates, symmetric_chi2_kernel,
                                         vectors)
from quarry.sources.tables import read_table
from quarry.sources.textio import read_vector_index, vector_line
from quarry.sources.textio import write_vector_index as write_index

GRID = 8
HIST_BINS = 8
HASH_BITS = GRID * GRID


def thumbnail_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: an image is valid when ``rgb`` holds width*height*3 values."""
    df = read_table(spark, root, "thumbnails")
    ok = (F.col("width") > 0) & (F.col("height") > 0) & (F.size("rgb") == F.col("width") * F.col("height") * 3)
    valid = df.filter(ok)
    quarantine = df.filter(~ok | ok.isNull()).select("image_id", "url", "width", "height",
                                                      F.size("rgb").alias("n_values"),
                                                      F.lit("rgb length is not width*height*3").alias("reason"))
    return valid, quarantine


def _grey_at(rgb: Column, width: Column, x: Column, y: Column) -> Column:
    base = (y * width + x) * 3
    return (F.lit(0.299) * F.element_at(rgb, base + 1) + F.lit(0.587) * F.element_at(rgb, base + 2)
            + F.lit(0.114) * F.element_at(rgb, base + 3))


def grey_grid(rgb: Column, width: Column, height: Column, size: int = GRID) -> Column:
    """Array of ``size*size`` grey values (index 8y + x): each target pixel is the
    area-weighted mean of the source pixels its box [x*W/8, (x+1)*W/8) x [y*H/8,
    (y+1)*H/8) overlaps, partial pixels weighted by overlap."""
    w = width.cast("double")
    h = height.cast("double")

    def cell(c):
        cx, cy = c % size, F.floor(c / size)
        x0, x1 = cx * w / size, (cx + 1) * w / size
        y0, y1 = cy * h / size, (cy + 1) * h / size
        xs = F.sequence(F.floor(x0).cast("int"), (F.ceil(x1) - 1).cast("int"))
        ys = F.sequence(F.floor(y0).cast("int"), (F.ceil(y1) - 1).cast("int"))

        def row(acc, yy):
            inner = F.aggregate(xs, F.lit(0.0), lambda a2, xx: a2 + _grey_at(rgb, width, xx, yy) * (
                F.least(xx + 1, x1) - F.greatest(xx, x0)))
            return acc + inner * (F.least(yy + 1, y1) - F.greatest(yy, y0))

        return F.aggregate(ys, F.lit(0.0), row) / ((x1 - x0) * (y1 - y0))

    return F.transform(F.sequence(F.lit(0), F.lit(size * size - 1)), cell)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable. The optimiser
    inlines a projected column into every reference to it; binding keeps a costly array
    (a grey grid) from being recomputed per element of an array function."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: More than the rounding error of a mean, less than any true difference of two greys.
ROUNDING = 1e-9


def average_hash(grid: Column) -> Column:
    """64-bit hash: bit i set when grid[i] is at least the mean of the grid."""
    def with_grid(g):
        def with_mean(mean):
            return F.aggregate(
                F.sequence(F.lit(0), F.lit(HASH_BITS - 1)), F.lit(0).cast("long"),
                lambda acc, i: acc.bitwiseOR(F.when(F.element_at(g, i + 1) >= mean - ROUNDING,
                                                    F.call_function("shiftleft", F.lit(1).cast("long"), i))
                                             .otherwise(F.lit(0).cast("long"))))
        return bind(F.aggregate(g, F.lit(0.0), lambda a, v: a + v) / F.lit(HASH_BITS), with_mean)
    return bind(grid, with_grid)


def grids(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = thumbnail_table(spark, root)
    return valid.select("image_id", grey_grid(F.col("rgb"), F.col("width"), F.col("height")).alias("grid"))


def thumbnail_grey(spark: SparkSession, root: str) -> DataFrame:
    g = grids(spark, root)
    return g.select("image_id", F.posexplode("grid").alias("i", "grey")).select(
        "image_id", (F.col("i") % GRID).cast("int").alias("x"), F.floor(F.col("i") / GRID).cast("int").alias("y"),
        "grey")


def image_hashes(spark: SparkSession, root: str) -> DataFrame:
    return grids(spark, root).select("image_id", average_hash(F.col("grid")).alias("hash"))


def colour_histograms(valid: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """``(image_id, hist)``: joint histogram of ``bins``^3 cells, min-max normalised.
    Bin counts are a partial-then-final aggregate of (image, bin) pairs."""
    step = 256 // bins
    n_cells = bins ** 3
    def bin_of(i):
        return (F.floor(F.element_at("rgb", i * 3 + 1) / step) * bins * bins
                + F.floor(F.element_at("rgb", i * 3 + 2) / step) * bins
                + F.floor(F.element_at("rgb", i * 3 + 3) / step)).cast("int")

    # Bins are computed inside each image row; only (image_id, bin) pairs are exploded.
    pixel_bins = F.transform(F.sequence(F.lit(0), F.col("width") * F.col("height") - 1), bin_of)
    counts = (valid.select("image_id", F.explode(pixel_bins).alias("bin"))
              .groupBy("image_id", "bin").agg(F.count(F.lit(1)).alias("n")))
    per_image = counts.groupBy("image_id").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m"))
    full = per_image.select("image_id", F.transform(F.sequence(F.lit(0), F.lit(n_cells - 1)),
                                                    lambda j: F.coalesce(F.col("m")[j], F.lit(0)).cast("double")).alias("c"))
    def normalise(c):
        def with_range(r):
            lo, hi = r["lo"], r["hi"]
            return F.transform(c, lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo)))
        return bind(F.struct(F.array_min(c).alias("lo"), F.array_max(c).alias("hi")), with_range)

    return full.select("image_id", bind(F.col("c"), normalise).alias("hist"))


def thumbnail_histograms(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = thumbnail_table(spark, root)
    return colour_histograms(valid)


def thumbnail_histogram_topk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    h = thumbnail_histograms(spark, root).select(F.col("image_id").alias("id"), F.col("hist").alias("vec"))
    cand = blocked_topk(h, h, k, symmetric_chi2_kernel, ascending=True, include_self=False)
    ranked = rank_candidates(cand, k)
    return ranked.select(F.col("qid").alias("image_id"), "rank", F.col("cid").alias("match_id"),
                         F.col("score").alias("dist"))


def hash_bands(max_distance: int) -> list[tuple[int, int]]:
    """Split 64 bits into ``max_distance + 1`` contiguous bands (start, width). Two hashes
    within the distance agree exactly on at least one band (pigeonhole)."""
    n = max_distance + 1
    base, extra = divmod(HASH_BITS, n)
    out, start = [], 0
    for b in range(n):
        width = base + (1 if b < extra else 0)
        out.append((start, width))
        start += width
    return out


def near_duplicate_pairs(hashes: DataFrame, max_distance: int = 5) -> DataFrame:
    """``(a, b, hamming)`` for a < b with Hamming distance at most ``max_distance``.
    Candidates come from an equi-join on (band, band value), which every qualifying pair
    satisfies, so the result is exact; only pairs sharing a band are compared."""
    bands = hash_bands(max_distance)
    keyed = hashes.select("image_id", "hash", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"),
                 F.shiftrightunsigned(F.col("hash"), start).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i, (start, width) in enumerate(bands)])).alias("bv")).select("image_id", "hash", "bv.band", "bv.value")
    left = keyed.select(F.col("image_id").alias("a"), F.col("hash").alias("ha"), "band", "value")
    right = keyed.select(F.col("image_id").alias("b"), F.col("hash").alias("hb"), "band", "value")
    pairs = left.join(right, ["band", "value"]).filter(F.col("a") < F.col("b"))
    scored = pairs.select("a", "b", F.bit_count(F.col("ha").bitwiseXOR(F.col("hb"))).cast("int").alias("hamming"))
    return scored.filter(F.col("hamming") <= max_distance).dropDuplicates(["a", "b"])


def near_duplicate_thumbnails(spark: SparkSession, root: str, max_distance: int = 5) -> DataFrame:
    return near_duplicate_pairs(image_hashes(spark, root), max_distance)


def _fused_kernel(q: pd.DataFrame, c: pd.DataFrame) -> np.ndarray:
    a, b = vectors(q["vec"]), vectors(c["vec"])
    qh = q["hash"].to_numpy(dtype=np.int64).view(np.uint64)
    ch = c["hash"].to_numpy(dtype=np.int64).view(np.uint64)
    ham = np.bitwise_count(qh[:, None] ^ ch[None, :]).astype(np.float64)
    out = np.empty((len(a), len(b)))
    for i in range(len(a)):
        d = a[i][None, :] - b
        chi = (d * d / (a[i][None, :] + 1e-10)).sum(axis=1)
        out[i] = np.sqrt(ham[i] ** 2 + chi ** 2)
    return out


def fused_image_search(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    feats = image_hashes(spark, root).join(thumbnail_histograms(spark, root), "image_id").select(
        F.col("image_id").alias("id"), F.col("hist").alias("vec"), "hash")
    # Raw distances within 1e-4 of the k-th may tie with it after rounding to 4 places.
    cand = blocked_topk(feats, feats, k, _fused_kernel, ascending=True, include_self=False, margin=1e-4)
    ranked = rank_candidates(cand.withColumn("score", F.round("score", 4)), k)
    review = (F.col("rank") == 1) & (F.col("score") > 2) & (F.col("score") <= 3)
    return ranked.select(F.col("qid").alias("image_id"), "rank", F.col("cid").alias("match_id"),
                         F.col("score").alias("dist"), review.alias("review"))


def usable_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Image vectors in double without null vectors or zero norms: ``(id, vec)``."""
    df = read_table(spark, root, "image_vectors").filter(F.col("vec").isNotNull())
    vec = F.transform("vec", lambda v: v.cast("double"))
    norm2 = F.aggregate(vec, F.lit(0.0), lambda a, v: a + v * v)
    return df.select(F.col("image_id").alias("id"), vec.alias("vec")).filter(norm2 > 0)


def image_cosine_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    vecs = usable_vectors(spark, root)
    cand = blocked_topk(vecs, vecs, k, cosine_kernel, ascending=False, include_self=True)
    ranked = rank_candidates(cand, k, ascending=False)
    return ranked.select(F.col("qid").alias("image_id"), "rank", F.col("cid").alias("match_id"),
                         F.col("score").alias("cos"))


SPLIT_MODULUS = 2 ** 27


def stable_bucket(name: Column) -> Column:
    """SHA-1 of the UTF-8 name modulo 2^27: the low 27 bits of its last 7 hex digits."""
    tail = F.conv(F.substring(F.sha1(F.encode(name, "UTF-8")), 34, 7), 16, 10).cast("long")
    return F.pmod(tail, F.lit(SPLIT_MODULUS))


def stable_sides(df: DataFrame, url: str = "url", valid_pct: float = 10, test_pct: float = 10) -> DataFrame:
    """Adds name, bucket and side; a name keeps its side however the data grows."""
    last = F.substring_index(F.col(url), "/", -1)
    name = F.regexp_replace(last, "_nohash_.*$", "")
    p = F.col("bucket").cast("double") * F.lit(100.0) / F.lit(float(SPLIT_MODULUS - 1))
    side = (F.when(p < valid_pct, F.lit("validation")).when(p < valid_pct + test_pct, F.lit("test"))
            .otherwise(F.lit("training")))
    return df.withColumn("name", name).withColumn("bucket", stable_bucket(F.col("name"))).withColumn("side", side)


def image_stable_split(spark: SparkSession, root: str, valid_pct: float = 10, test_pct: float = 10) -> DataFrame:
    df = read_table(spark, root, "thumbnails").select("image_id", "url")
    return stable_sides(df, "url", valid_pct, test_pct).select("image_id", "name", "bucket", "side")


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

_VALID_THUMBS_SQL = "SELECT * FROM thumbnails WHERE width > 0 AND height > 0 AND len(rgb) = width * height * 3"

THUMBNAIL_GREY_SQL = f"""
WITH t AS ({_VALID_THUMBS_SQL}),
cells AS (SELECT image_id, CAST(width AS DOUBLE) AS w, CAST(height AS DOUBLE) AS h, width, rgb, c % 8 AS cx, c // 8 AS cy
          FROM t, range(0, 64) r(c)),
box AS (SELECT *, cx * w / 8 AS x0, (cx + 1) * w / 8 AS x1, cy * h / 8 AS y0, (cy + 1) * h / 8 AS y1 FROM cells),
px AS (SELECT b.*, xx, yy FROM box b,
       LATERAL (SELECT unnest(range(CAST(floor(x0) AS BIGINT), CAST(ceil(x1) AS BIGINT))) AS xx),
       LATERAL (SELECT unnest(range(CAST(floor(y0) AS BIGINT), CAST(ceil(y1) AS BIGINT))) AS yy))
SELECT image_id, CAST(cx AS INTEGER) AS x, CAST(cy AS INTEGER) AS y,
       sum((CAST(0.299 AS DOUBLE) * rgb[(yy * width + xx) * 3 + 1] + CAST(0.587 AS DOUBLE) * rgb[(yy * width + xx) * 3 + 2]
            + CAST(0.114 AS DOUBLE) * rgb[(yy * width + xx) * 3 + 3])
           * (least(xx + 1, x1) - greatest(xx, x0)) * (least(yy + 1, y1) - greatest(yy, y0)))
         / ((x1 - x0) * (y1 - y0)) AS grey
FROM px GROUP BY image_id, cx, cy, x0, x1, y0, y1
"""

THUMBNAIL_HISTOGRAMS_SQL = f"""
WITH t AS ({_VALID_THUMBS_SQL}),
p AS (SELECT image_id, rgb, unnest(range(0, width * height)) AS i FROM t),
b AS (SELECT image_id, CAST((rgb[i * 3 + 1] // 32) * 64 + (rgb[i * 3 + 2] // 32) * 8 + rgb[i * 3 + 3] // 32 AS INTEGER) AS bin FROM p),
c AS (SELECT image_id, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT i.image_id, k.bin, CAST(coalesce(c.n, 0) AS DOUBLE) AS n
      FROM (SELECT DISTINCT image_id FROM t) i CROSS JOIN range(0, 512) k(bin)
      LEFT JOIN c ON c.image_id = i.image_id AND c.bin = k.bin),
m AS (SELECT image_id, min(n) AS lo, max(n) AS hi FROM g GROUP BY image_id)
SELECT g.image_id, list(CASE WHEN m.hi = m.lo THEN 0.0 ELSE (g.n - m.lo) / (m.hi - m.lo) END ORDER BY g.bin) AS hist
FROM g JOIN m USING (image_id) GROUP BY g.image_id
"""

THUMBNAIL_HISTOGRAM_TOPK_SQL = f"""
WITH h AS ({THUMBNAIL_HISTOGRAMS_SQL}),
d AS (SELECT a.image_id, b.image_id AS match_id,
             0.5 * list_sum(list_transform(range(1, 513),
                   lambda i: (a.hist[i] - b.hist[i]) ^ 2 / (a.hist[i] + b.hist[i] + 1e-10))) AS dist
      FROM h a JOIN h b ON a.image_id <> b.image_id)
SELECT image_id, CAST(row_number() OVER (PARTITION BY image_id ORDER BY dist, match_id) AS INTEGER) AS rank,
       match_id, dist FROM d
QUALIFY rank <= 5
"""

IMAGE_STABLE_SPLIT_SQL = """
WITH n AS (SELECT image_id, regexp_replace(string_split(url, '/')[-1], '_nohash_.*$', '') AS name FROM thumbnails),
b AS (SELECT image_id, name, CAST(('0x' || right(sha1(name), 7))::BIGINT % 134217728 AS BIGINT) AS bucket FROM n)
SELECT image_id, name, bucket,
       CASE WHEN bucket * 100.0 / 134217727 < 10 THEN 'validation'
            WHEN bucket * 100.0 / 134217727 < 20 THEN 'test' ELSE 'training' END AS side
FROM b
"""

IMAGE_COSINE_TOPK_SQL = """
WITH v AS (SELECT image_id, CAST(vec AS DOUBLE[]) AS vec FROM image_vectors WHERE vec IS NOT NULL),
u AS (SELECT * FROM v WHERE list_sum(list_transform(vec, lambda x: x * x)) > 0),
c AS (SELECT a.image_id, b.image_id AS match_id,
             list_sum(list_transform(range(1, len(a.vec) + 1), lambda i: a.vec[i] * b.vec[i]))
             / (sqrt(list_sum(list_transform(a.vec, lambda x: x * x))) * sqrt(list_sum(list_transform(b.vec, lambda x: x * x)))) AS cos
      FROM u a JOIN u b ON true)
SELECT image_id, CAST(row_number() OVER (PARTITION BY image_id ORDER BY cos DESC, match_id) AS INTEGER) AS rank,
       match_id, cos FROM c
QUALIFY rank <= 10
"""

IMAGE_HASHES_SQL = f"""
WITH g AS ({THUMBNAIL_GREY_SQL}),
m AS (SELECT image_id, avg(grey) AS mean FROM g GROUP BY image_id)
SELECT g.image_id, CAST(sum(CASE WHEN g.grey >= m.mean - 1e-9 THEN CAST(1 AS UBIGINT) << (8 * g.y + g.x) ELSE 0 END) AS UBIGINT) AS h
FROM g JOIN m USING (image_id) GROUP BY g.image_id
"""

NEAR_DUPLICATE_THUMBNAILS_SQL = f"""
WITH h AS ({IMAGE_HASHES_SQL})
SELECT a.image_id AS a, b.image_id AS b, CAST(bit_count(xor(a.h, b.h)) AS INTEGER) AS hamming
FROM h a JOIN h b ON a.image_id < b.image_id
WHERE bit_count(xor(a.h, b.h)) <= 5
"""

FUSED_IMAGE_SEARCH_SQL = f"""
WITH h AS ({IMAGE_HASHES_SQL}), s AS ({THUMBNAIL_HISTOGRAMS_SQL}),
f AS (SELECT h.image_id, h.h, s.hist FROM h JOIN s USING (image_id)),
d AS (SELECT q.image_id, c.image_id AS match_id,
             round(sqrt(CAST(bit_count(xor(q.h, c.h)) AS DOUBLE) ^ 2
                        + list_sum(list_transform(range(1, 513),
                            lambda i: (q.hist[i] - c.hist[i]) ^ 2 / (q.hist[i] + 1e-10))) ^ 2), 4) AS dist
      FROM f q JOIN f c ON q.image_id <> c.image_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY image_id ORDER BY dist, match_id) AS INTEGER) AS rank FROM d)
SELECT image_id, rank, match_id, dist, rank = 1 AND dist > 2 AND dist <= 3 AS review FROM r WHERE rank <= 3
"""


def write_vector_index(spark: SparkSession, root: str) -> DataFrame:
    """``(image_id, line)`` of the vector index text file: id then every value."""
    df = read_table(spark, root, "image_vectors").filter(F.col("vec").isNotNull())
    return df.select("image_id", vector_line(F.col("image_id"), F.col("vec")).alias("line"))


def run_write_vector_index(spark: SparkSession, input_root: str, path: str) -> DataFrame:
    """Batch entry point: write the index, read it back and return the ids whose values
    did not come back identical (empty for a faithful file)."""
    df = read_table(spark, input_root, "image_vectors").filter(F.col("vec").isNotNull()).select("image_id", "vec")
    write_index(df, path)
    back = read_vector_index(spark, path).withColumnRenamed("vec", "back")
    joined = df.join(back, "image_id", "full_outer")
    return joined.filter(~F.coalesce(F.col("vec") == F.col("back"), F.lit(False))).select("image_id")


# Region descriptors: HSV bins per channel (hue 0-179, saturation and value 0-255).
HSV_BINS = (8, 12, 3)
REGIONS = ("top_left", "top_right", "bottom_right", "bottom_left", "centre")


def _hsv_bin(r: Column, g: Column, b: Column, bins=HSV_BINS) -> Column:
    """Joint HSV bin of 8-bit RGB, hue on the 0-179 half-degree scale."""
    r, g, b = r.cast("double"), g.cast("double"), b.cast("double")
    v = F.greatest(r, g, b)
    mn = F.least(r, g, b)
    d = v - mn
    s = F.when(v > 0, d / v * 255.0).otherwise(0.0)
    h = (F.when(d == 0, 0.0).when(v == r, 60.0 * (g - b) / d).when(v == g, 120.0 + 60.0 * (b - r) / d)
         .otherwise(240.0 + 60.0 * (r - g) / d))
    h = F.when(h < 0, h + 360.0).otherwise(h) / 2.0
    hb = F.least(F.floor(h * bins[0] / 180.0), F.lit(bins[0] - 1))
    sb = F.least(F.floor(s * bins[1] / 256.0), F.lit(bins[1] - 1))
    vb = F.least(F.floor(v * bins[2] / 256.0), F.lit(bins[2] - 1))
    return (hb * bins[1] * bins[2] + sb * bins[2] + vb).cast("int")


def _region(x: Column, y: Column, w: Column, h: Column) -> Column:
    """0-3 for the corners outside the central ellipse (axes 75% of the size), 4 inside."""
    cx, cy = w / 2.0, h / 2.0
    ax, ay = F.floor(w * 0.75) / 2.0, F.floor(h * 0.75) / 2.0
    inside = (ax > 0) & (ay > 0) & ((F.pow((x - cx) / ax, 2) + F.pow((y - cy) / ay, 2)) <= 1.0)
    corner = (F.when((x < cx) & (y < cy), 0).when((x >= cx) & (y < cy), 1)
              .when((x >= cx) & (y >= cy), 2).otherwise(3))
    return F.when(inside, 4).otherwise(corner)


def thumbnail_region_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """``(image_id, descriptor)``: per region (four corners outside the central ellipse,
    then the ellipse) an HSV histogram of 8 x 12 x 3 bins, each L2-normalised, 1,440
    values. Counts are a partial-then-final aggregate of (image, region, bin)."""
    valid, _ = thumbnail_table(spark, root)
    per = int(np.prod(HSV_BINS))
    w, h = F.col("width"), F.col("height")

    def cell(i):
        x, y = i % w, F.floor(i / w)
        rgb = F.col("rgb")
        return F.struct(_region(x, y, w, h).alias("region"),
                        _hsv_bin(F.element_at(rgb, i * 3 + 1), F.element_at(rgb, i * 3 + 2),
                                 F.element_at(rgb, i * 3 + 3)).alias("bin"))

    cells = valid.select("image_id", F.explode(F.transform(F.sequence(F.lit(0), w * h - 1), cell)).alias("c"))
    counts = cells.groupBy("image_id", "c.region", "c.bin").agg(F.count(F.lit(1)).cast("double").alias("n"))
    norms = counts.groupBy("image_id", "region").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("_l2"))
    scaled = counts.join(norms, ["image_id", "region"]).select(
        "image_id", (F.col("region") * per + F.col("bin")).alias("k"), (F.col("n") / F.col("_l2")).alias("v"))
    per_image = scaled.groupBy("image_id").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("m"))
    return per_image.select("image_id", F.transform(F.sequence(F.lit(0), F.lit(per * len(REGIONS) - 1)),
                                                    lambda j: F.coalesce(F.col("m")[j], F.lit(0.0))).alias("descriptor"))


def augment(valid: DataFrame, copies: int = 2, size: int = 16, seed: int = 17, draws: dict | None = None) -> DataFrame:
    """``(image_id, copy, mirrored, rgb)``: each copy samples a window of the source of
    (W/scale) x (H/scale) at a crop offset, nearest pixel per output cell, optionally
    mirrored left-right, with a brightness change clamped to 0..255. Draws are pure
    functions of (seed, image_id, copy); ``draws`` fixes them (scale, fx, fy, mirror,
    delta) for checks."""
    df = valid.select("image_id", "width", "height", "rgb",
                      F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))

    def u(k):
        return seeded_uniform(seed, F.col("image_id"), F.col("copy"), F.lit(k))

    d = draws or {}
    scale = F.lit(d["scale"]) if "scale" in d else F.lit(1.0) + u(0) * 0.2
    fx = F.lit(d["fx"]) if "fx" in d else u(1)
    fy = F.lit(d["fy"]) if "fy" in d else u(2)
    mirror = F.lit(d["mirror"]) if "mirror" in d else u(3) < 0.5
    delta = F.lit(d["delta"]) if "delta" in d else F.floor(u(4) * 41).cast("int") - 20
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    drawn = df.select("image_id", "copy", "width", "rgb", mirror.alias("mirrored"), delta.cast("int").alias("delta"),
                      (w / scale).alias("cw"), (h / scale).alias("ch"),
                      (fx * (w - w / scale)).alias("dx"), (fy * (h - h / scale)).alias("dy"))

    def value(j):
        p = F.floor(j / 3).cast("int")
        c = j % 3
        ox = p % size
        oy = F.floor(p / size).cast("int")
        ox = F.when(F.col("mirrored"), F.lit(size - 1) - ox).otherwise(ox)
        sx = F.least(F.floor(F.col("dx") + (ox + 0.5) * F.col("cw") / size), F.col("width") - 1).cast("int")
        sy = F.floor(F.col("dy") + (oy + 0.5) * F.col("ch") / size).cast("int")
        v = F.element_at(F.col("rgb"), (sy * F.col("width") + sx) * 3 + c + 1).cast("int") + F.col("delta")
        return F.least(F.greatest(v, F.lit(0)), F.lit(255))

    return drawn.select("image_id", F.col("copy").cast("int").alias("copy"), "mirrored",
                        F.transform(F.sequence(F.lit(0), F.lit(size * size * 3 - 1)), value).alias("rgb"))


def augment_thumbnails(spark: SparkSession, root: str, copies: int = 2, seed: int = 17) -> DataFrame:
    valid, _ = thumbnail_table(spark, root)
    return augment(valid, copies, 16, seed)
