import random
from collections import Counter, defaultdict

from quarry.llm import mixing


def brute_targets(sizes):
    """Share the total by weight, cap, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        out = {s: 3.0 * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if out[s] > 3 * sizes[s] + 1e-9 and s not in capped}
        if not above:
            return out
        capped |= above


def test_targets_are_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)
    rng = random.Random(1)
    sources = ["a", "B", "é", None, "b", "tiny", "c"]
    rows = [(i, "w " * rng.choice((0, 1, 5, 30, 200)), rng.choices(sources, (90, 20, 5, 9, 4, 1, 30))[0], 0) for i in range(900)]
    rows += [(None, None, None, 0), (5, "x y", "a", 0), (5, "x y", "a", 0), (7, "", "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(df).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    want = brute_targets(sizes)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= (200 if s == "tiny" else 40), s
    again = mixing.mix_sources(df.repartition(5)).collect()
    assert Counter((r.doc_id, r.copies) for r in got) == Counter((r.doc_id, r.copies) for r in again)
    out = mixing.mixed_documents(df)
    assert out.columns == df.columns
    assert Counter(r.doc_id for r in out.collect()) == +Counter({k: sum(r.copies for r in got if r.doc_id == k) for k in {r.doc_id for r in got}})


def test_ids_and_columns_come_back_whole(spark):
    """Ids above 2^53 next to a null id, and columns named like inner ones."""
    rows = [(2**62 + i, "w " * 9, "a", i, -i) for i in range(50)] + [(None, "w " * 9, "a", 1, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, _tag long")
    assert {r.doc_id for r in mixing.mix_sources(df).collect()} == {r[0] for r in rows}
    assert sorted(map(tuple, mixing.mixed_documents(df).collect()), key=repr) == sorted(rows, key=repr)


def test_flight_keeps_both_totals():
    rng = random.Random(2)
    sizes = [float(rng.randint(1, 900)) for _ in range(500)]
    parts = mixing.fly(sizes, [0.37] * 500, rng)
    assert sum(0 < p < 1 for p in parts) <= 2
    assert abs(sum(parts) - 185) < 1e-6
    assert abs(sum(s * p for s, p in zip(sizes, parts)) - 0.37 * sum(sizes)) < 1e-3


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(df).count() == 0 and mixing.mixed_documents(df).count() == 0


def test_query_on_documents(spark, root):
    rows = mixing.words_taken(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= max(10, 0.01 * target) for (_, target), n in taken.items()), taken
