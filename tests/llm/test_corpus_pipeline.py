import corpus_pipeline


def test_stages_keep_their_promises(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    truth = {r.doc_id: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, root).checkpoint()
        counts.append(docs.count())
        assert docs.dtypes == before.dtypes, name
        if name == "quality classifier":
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            good = [i for i, r in truth.items() if r.quality == 1]
            assert sum(i in kept for i in good) > 0.97 * len(good)
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0


def test_whole_run(spark, root):
    rows = corpus_pipeline.run(spark, root)
    assert rows.count() > 0 and rows.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048
