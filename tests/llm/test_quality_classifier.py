import zlib

import numpy as np

from quarry.llm import quality_classifier as qc


def test_model_learns_features_and_pairs():
    rng = np.random.default_rng(5)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5) | (x[:, 2] > 0.9)).astype(float)
    model = qc.AdditiveModel().fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.95
    assert next(iter(model.pairs)) == (0, 1)


def test_odd_rows(spark):
    texts = ["Good words stand here. They are fine." * 9, "BAD!! " * 60] * 40 + [None, "", " ", "x" * 200000, "Good words stand here."]
    df = spark.createDataFrame([(i if i < 80 else None, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (3, None), (5, 0)], "doc_id long, quality int")
    got = qc.score_quality(df, qc.fit_quality(df, labels)).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in got if r.doc_id is not None)
    kept = qc.keep_good(df, labels)
    assert kept.columns == df.columns and 40 <= kept.count() <= 45 and kept.first()["score"] == "s"
    assert qc.score_quality(df.limit(0), qc.fit_quality(df, labels.limit(0))).count() == 0


def test_held_out_accuracy(spark, root):
    truth = dict(map(tuple, spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").collect()))
    rows = qc.scored_documents(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    unseen = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert np.mean(unseen) > 0.95


def test_large_label_tables_are_sampled_by_id(spark, monkeypatch):
    """Only texts of the sample are described, and the sample doesn't depend on the partitioning."""
    seen = spark.sparkContext.accumulator(0)
    plain = qc._features
    monkeypatch.setattr(qc, "_features", lambda b: (seen.add(b.num_rows), plain(b))[1])
    docs = spark.range(4000).selectExpr("id as doc_id", "concat(if(id % 2 = 0, 'Fine words. ', 'BAD!! '), id) as text")
    labels = spark.range(4000).selectExpr("id as doc_id", "1 - id % 2 as quality")
    a, b = qc.fit_quality(docs, labels, rows=300), qc.fit_quality(docs.repartition(7), labels, rows=300)
    assert 600 <= seen.value <= 900 and (a.tables == b.tables).all()
