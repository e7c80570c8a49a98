import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, tree string"


def brute(rows, every, most=5, percent=80, scale=256):
    """All hard negatives by scoring every row against every anchor."""
    rows = [(i, y, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, y, v in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in {r[0]: r for r in rows if r[0] % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in rows)
        for top, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:most]:
            fit = [s for s in scored if s[2] != label and -percent * top <= -100 * s[0] <= -100 * top][:most]
            out += [(anchor, positive, k + 1, i, -top, -s) for k, (s, i, _) in enumerate(fit)]
    return sorted(out)


def vectors():
    """Clusters of several widths, copies, ties and unusual rows, made up for the test."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    made = [centres[i % 12] + rng.normal(size=8) * 10.0 ** -rng.integers(0, 4) for i in range(600)]
    rows = [(i, int(rng.integers(3)), (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(made)]
    rows += [(600 + i, i % 3, rows[5][2]) for i in range(90)] + [(700, 1, [0.0] * 8), (701, 2, [])]
    return rows + [(710, None, [1.0] * 8), (None, 1, [1.0] * 8), (720, 1, None), (730, 1, [1.0, None]), (740, 1, [float("nan")] * 8), (750, 1, [float("inf")] * 8)]


@pytest.mark.parametrize("tree_rows", [8192, 100])
def test_matches_scoring_all_rows(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hn, "TREE_ROWS", tree_rows)
    rows = vectors()
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(map(tuple, hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute(rows, 10) and len(got) > 500


def test_tree_covers_its_rows_and_skips_others():
    rng = np.random.default_rng(5)
    v = np.floor(256 * (np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + 0.01 * rng.normal(size=(2000, 16))))
    tree = hn.CoverTree.unpack(hn.CoverTree.build(np.arange(2000), np.zeros(2000), v).pack())
    assert sorted(tree.ids) == list(range(2000))
    units = np.column_stack([tree.vectors, np.sqrt(tree.length ** 2 - (tree.vectors ** 2).sum(axis=1))]) / tree.length
    for i in np.flatnonzero(tree.below >= 0):
        rows = slice(tree.start[tree.below[i]], tree.start[tree.below[i] + 1])
        assert (hn._angles(units[rows] @ units[i]) <= tree.reach[i] + 1e-6).all()
    seen = []
    tree.vectors = type("Seen", (), {"shape": v.shape, "__getitem__": lambda s, at, x=tree.vectors: (seen.append(at[0]), x[at])[1]})()
    tree.best(v[0], np.ones(2000, bool), -math.inf, math.inf, 5)
    assert sum(s.stop - s.start for s in seen) < 500


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(0, 1, [1.0], ""), (0, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 0, [0.9], ""), (2, 0, [0.9], "")], SCHEMA)
    got = sorted(map(tuple, hn.mine_hard_negatives(df, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert hn.mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
