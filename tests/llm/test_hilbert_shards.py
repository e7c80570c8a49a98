import os
import zlib
from collections import Counter, defaultdict
from itertools import product

from quarry.llm import hilbert_shards as hs


def test_curve_visits_every_cell_in_single_steps():
    for n, bits in ((2, 3), (3, 4)):
        path = sorted(product(range(1 << bits), repeat=n), key=lambda p: hs.hilbert_place(p, bits))
        assert [hs.hilbert_place(p, bits) for p in path] == list(range(len(path)))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def check(rows, texts, shards, spread):
    sizes, slots, where = [0] * shards, defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes) - min(sizes) <= spread
    return where


def test_shards_are_even_and_keep_small_groups(spark, scratch):
    texts = {i: "t%d " % (i if i % 5 else 0) * (1 + i % 40) for i in range(3000)} | {3000: None, 3001: "", 3003: "pair", 3004: "pair", 3002: "x" * 900}
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, None if i % 11 == 0 else "en", 9) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
    where = check(hs.assign_shards(df, 7).collect(), texts, 7, 2500)
    copies = Counter((t or "").encode() for t in texts.values())
    total = sum(len(t) * n + 16 * n for t, n in copies.items())
    small = [t for t, n in copies.items() if n > 1 and 7 * n * (len(t) + 16) <= hs.WHOLE_GROUP * total]
    assert small and all(len(where[t]) == 1 for t in small)
    hs.write_shards(df, os.path.join(scratch, "out"), 7)
    back = spark.read.parquet(os.path.join(scratch, "out"))
    assert sorted((r.doc_id, r.text) for r in back.collect() if r.text) == sorted((i, t) for i, t in texts.items() if t)
    assert hs.assign_shards(df.limit(0)).count() == 0


def test_query_on_documents(spark, root):
    texts = dict(map(tuple, spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()))
    rows = hs.sharded_documents(spark, root).collect()
    assert len(rows) == len(texts)
    check(rows, texts, 40, 2 * max(len((t or "").encode()) for t in texts.values()))
