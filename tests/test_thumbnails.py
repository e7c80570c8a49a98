import math
from collections import Counter

import numpy as np

from quarry.plans import thumbnails


def made_up_image(seed, height=9, width=6):
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3))


def write_images(spark, folder, images):
    rows = [(i, "u", p.shape[1], p.shape[0], [int(v) for v in p.ravel()]) for i, p in images.items()]
    rows += [(90, "u", 2, 2, [1, 2, 3]), (91, "u", 1, 1, [None, 2, 3]), (92, None, None, None, None)]
    spark.createDataFrame(rows, "image_id long, url string, width int, height int, rgb array<short>").write.parquet(
        f"{folder}/thumbnails.parquet")


def test_palettes(spark, scratch):
    red, blue = [200, 0, 0], [0, 0, 100]
    write_images(spark, scratch, {1: np.array([[red, blue, blue, blue]]), 2: np.array([[red]])})
    got = sorted(tuple(r) for r in thumbnails.thumbnail_palettes(spark, scratch).collect())
    assert got == [(1, 1, 0.0, 0.0, 100.0, 0.75), (1, 2, 200.0, 0.0, 0.0, 0.25), (2, 1, 200.0, 0.0, 0.0, 1.0)]
    segments = {r.image_id: r.segments for r in thumbnails.thumbnail_segments(spark, scratch).collect()}
    assert segments == {1: [2, 1, 1, 1], 2: [1]}


def test_palette_merges_close_colours():
    centres, shares, ranks = thumbnails.palette(np.array([[[0, 0, 0], [100, 0, 0], [102, 0, 0], [104, 0, 0]]]), k=2)
    assert centres.tolist() == [[102.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
    assert shares.tolist() == [0.75, 0.25] and ranks.tolist() == [2, 1, 1, 1]


def histograms_by_loop(pixels):
    """Counts pixel by pixel: {(cell, channel, bin): share of the cell's pixels}."""
    height, width, _ = pixels.shape
    grey = [[(299 * int(r) + 587 * int(g) + 114 * int(b) + 500) // 1000 for r, g, b in line] for line in pixels]
    counts, sizes = Counter(), Counter()
    for y in range(height):
        for x in range(width):
            code = 0
            for bit, (dy, dx) in enumerate(thumbnails.NEIGHBOURS):
                inside = 0 <= y + dy < height and 0 <= x + dx < width
                code |= ((grey[y + dy][x + dx] if inside else 0) >= grey[y][x]) << bit
            cell = y * 4 // height * 4 + x * 4 // width
            sizes[cell] += 1
            for channel, (value, bins) in enumerate(zip([*pixels[y][x], code], (32, 64, 32, 32))):
                counts[cell, channel, int(value) * bins // 256] += 1
    return {key: n / sizes[key[0]] for key, n in counts.items()}


def test_grid_descriptors_match_a_pixel_loop(spark, scratch):
    images = {1: made_up_image(1), 2: made_up_image(2, 3, 3)}
    write_images(spark, scratch, images)
    got = {i: {} for i in images}
    for r in thumbnails.thumbnail_grid_descriptors(spark, scratch).collect():
        for k, v in enumerate(r.colour + r.texture):
            channel = 0 if k < 32 else 1 if k < 96 else 2 if k < 128 else 3
            if v:
                got[r.image_id][r.cell, channel, k - (0, 32, 96, 128)[channel]] = v
    for i, pixels in images.items():
        assert got[i] == histograms_by_loop(pixels)


def test_regional_similarity(spark, scratch):
    images = {1: made_up_image(1), 2: made_up_image(1), 3: made_up_image(3), 4: made_up_image(4)}
    write_images(spark, scratch, images)
    got = {(r.image_id, r.match_id): r for r in thumbnails.thumbnail_regional_similarity(spark, scratch, k=3).collect()}
    assert len(got) == 12 and got[1, 2].rank == 1 and got[1, 2].total == got[1, 2].texture == 1.25

    def score(a, b):
        cosines = [x @ y / math.sqrt((x @ x) * (y @ y)) for x, y in zip(a, b)]
        return sum((2 if c in (5, 6, 9, 10) else 1) * v for c, v in enumerate(cosines)) / 16

    a, b = (thumbnails.cell_histograms(images[i]) for i in (1, 3))
    for name, want in (("colour", score(a[0], b[0])), ("texture", score(a[1], b[1])), ("total", score(np.hstack(a), np.hstack(b)))):
        assert math.isclose(got[1, 3][name], want, abs_tol=1e-8)
