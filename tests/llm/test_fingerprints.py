import hashlib

import numpy as np

from quarry.llm import fingerprints as fp


def expected(rows):
    """Length and edited text of each row, by walking the sorted rows."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "") if r[0] is not None else (True, 0, r[1] or ""))
    for i, (doc, text) in enumerate(rows):
        text, other = text or "", rows[(i + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        yield doc, len(text), text[: len(text) - cut] + other[:cut], text, other


def test_edits_and_neighbours(spark):
    rows = [(i * 7 % 101, "".join(f"w{j * i % 50}é " for j in range(i * 3))) for i in range(60)]
    rows += [(500, None), (501, ""), (502, "𝄞𝄞𝄞𝄞 x"), (502, "𝄞𝄞𝄞𝄞 x"), (None, "no id here"), (-5, "first of all words")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int").repartition(3)
    got = sorted((tuple(r) for r in fp.compare_with_edits(df, 16, 2).collect()), key=repr)
    want = []
    for doc, n, edited, text, other in expected(rows):
        a, b, c = (fp.sketch(t, 16, 2) for t in (text, edited, other))
        want.append((doc, n, edited, fp.to_text(a), fp.to_text(b), fp.resemblance(a, b, 16), fp.resemblance(a, c, 16)))
    assert got == sorted(want, key=repr)
    one = spark.createDataFrame([(3, "a b c d e f")], "doc_id long, text string")
    assert [r.near_next for r in fp.compare_with_edits(one).collect()] == [1.0]
    assert fp.compare_with_edits(one.limit(0)).count() == 0 and fp.fingerprint_documents(df).count() == len(rows)


def test_estimates_and_merging():
    words = [f"w{i}" for i in range(6000)]
    a, b = (fp.sketch(" ".join(w), 1024, 1) for w in (words[:4000], words[1000:]))
    assert abs(fp.resemblance(a, b, 1024) - 0.5) < 0.06
    assert abs(fp.containment(a, b, 1024) - 0.75) < 0.1
    assert abs(fp.distinct_shingles(a, 1024) / 4000 - 1) < 0.12
    assert (fp.merge(a, b, 1024) == fp.sketch(" ".join(words), 1024, 1)).all()
    assert (fp.from_text(fp.to_text(a)) == a).all() and fp.distinct_shingles(np.empty(0, np.uint64)) == 0


def test_query_on_documents(spark, root):
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_chars, r.edited_sha256) for r in fp.edited_fingerprints(spark, root).collect()}
    assert got == {d: (n, hashlib.sha256(e.encode()).hexdigest()) for d, n, e, _, _ in expected(rows)}
