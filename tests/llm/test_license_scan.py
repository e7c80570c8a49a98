import re

from quarry.llm import license_scan as ls

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(text):
    """Word count, places and labels of the phrases, by looking at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))
    found = [(i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_and_notices(spark):
    notice = " ".join(f"* {w}\n" for w in ls.NOTICES[2][1].upper().split())
    texts = ["Apache LICENSE, the MIT-License; cc  BY cc by", "apachelicense", None, "", "MIT é license mit license",
             "gnu general public gnu general public license license", notice, "x " * 30000 + "Apache License",
             "software copy granted permission", "the license of the software", "CC\x00BY\x7fNC ÀPACHE license"]
    df = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in ls.scan_licenses(df).collect()}
    for i, t in enumerate(texts):
        assert tuple(got[i])[1:6] == brute(t), i
        assert 0 <= got[i].score <= 1
    assert got[6].labels == "mit-notice" and got[6].score == 1.0
    assert got[0].labels == "apache,cc-by,mit" and got[8].labels == got[9].labels == ""
    assert ls.scan_licenses(df.limit(0)).count() == 0


def test_query_on_documents(spark, root):
    texts = dict(map(tuple, spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()))
    rows = ls.document_licenses(spark, root).collect()
    assert len(rows) == len(texts) and all(tuple(r)[1:6] == brute(texts[r.doc_id]) for r in rows)
    assert any(r.n_base for r in rows)
