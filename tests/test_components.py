import random

from quarry.operators.components import connected_components


def brute(edges):
    label = {n: n for e in edges for n in e}
    moved = True
    while moved:
        moved = False
        for a, b in edges:
            low = min(label[a], label[b])
            for n in (a, b):
                moved |= label[n] != low
                label[n] = low
    return label


def test_matches_label_spreading(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(70)] + [(500 + i, 501 + i) for i in range(0, 60)] + [(900, 900)]
    edges += [(1000, 1000 + i) for i in range(40)] + edges[:5]
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "src long, dst long")
    assert {r.node: r.component for r in connected_components(df).collect()} == brute(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
