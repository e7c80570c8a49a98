"""Region colours of thumbnails against a plain loop over pixels."""

from __future__ import annotations

import os
from collections import Counter
from fractions import Fraction
from math import floor, sqrt

import numpy as np
import pytest

from quarry.plans import regions


def half_up(value):
    return floor(Fraction(value) + Fraction(1, 2))


def plain(width, height, rgb):
    cx, cy, ax, ay = width // 2, height // 2, 3 * width // 4 // 2, 3 * height // 4 // 2
    found = Counter()
    for i in range(width * height):
        x, y = i % width, i // width
        r, g, b = rgb[3 * i:3 * i + 3]
        high, d = max(r, g, b), max(r, g, b) - min(r, g, b)
        if d == 0:
            angle = Fraction(0)
        elif high == r:
            angle = Fraction(60 * (g - b), d) % 360
        elif high == g:
            angle = 120 + Fraction(60 * (b - r), d)
        else:
            angle = 240 + Fraction(60 * (r - g), d)
        hue = half_up(angle / 2) % 180
        saturation = half_up(Fraction(255 * d, high)) if high else 0
        if (x - cx) ** 2 * ay ** 2 + (y - cy) ** 2 * ax ** 2 <= ax ** 2 * ay ** 2 and abs(x - cx) <= ax and abs(y - cy) <= ay:
            places = [4]
        else:
            places = [k for k, (sx, sy) in enumerate([(-1, -1), (1, -1), (1, 1), (-1, 1)]) if (x - cx) * sx >= 0 and (y - cy) * sy >= 0]
        for place in places:
            found[place, hue * 8 // 180, saturation * 12 // 256, high * 3 // 256] += 1
    return found


def test_region_colours(spark, scratch):
    rng = np.random.default_rng(4)
    images = [(1, 16, 16, [90] * 768), (2, 7, 5, rng.integers(0, 256, 105).tolist()), (3, 12, 1, rng.integers(0, 4, 36).tolist())]
    odd = [(2, *images[1][1:]), (4, 1, 1, [1, 2]), (5, 1, 1, [1, 2, 300]), (6, 1, 1, [1, None, 3]), (7, 1, 1, None)]
    spark.createDataFrame([(i, "u", w, h, v) for i, w, h, v in images + odd],
                          "image_id long, url string, width int, height int, rgb array<smallint>") \
        .write.parquet(os.path.join(scratch, "thumbnails.parquet"))
    rows = regions.thumbnail_region_colours(spark, scratch).collect()
    want = {(i, *key): n for i, w, h, v in images for key, n in plain(w, h, v).items()}
    assert {tuple(r)[:5]: r["pixels"] for r in rows} == want
    assert [want[1, k, 0, 0, 1] for k in range(5)] == [46, 37, 29, 37, 113]
    for r in rows:
        length = sqrt(sum(n * n for key, n in want.items() if key[:2] == (r["image_id"], r["region"])))
        assert r["weight"] == pytest.approx(r["pixels"] / length)
