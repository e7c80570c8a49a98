"""Labels from folders, and the image classifier against the most frequent label."""

from __future__ import annotations

import os
from collections import Counter

from quarry.plans import imageclasses


def test_labels_of_folders(spark, scratch):
    # Made up for the test: folder spellings, endings and a file outside any folder.
    names = ["x/Red Maple/a.jpg", "x/red--maple/b.JPEG", "x/Moss #2/c.png", "x/moss/notes.txt", "alone.jpg"]
    got = imageclasses.labelled_files(spark.createDataFrame([(n,) for n in names], "path string")).collect()
    assert {r["path"]: r["label"] for r in got} == {names[0]: "red maple", names[1]: "red maple", names[2]: "moss 2"}
    os.makedirs(os.path.join(scratch, "Oak_Gate"))
    for name in ("a_nohash_1.jpg", "a_nohash_2.jpg", "b.gif"):
        with open(os.path.join(scratch, "Oak_Gate", name), "wb") as out:
            out.write(b"x")
    found = imageclasses.scan_image_folder(spark, scratch).collect()
    assert [r["label"] for r in found] == ["oak gate"] * 2 and len({r["side"] for r in found}) == 1


def test_classifier_beats_the_most_frequent_label(spark, root, scratch):
    images = imageclasses.labelled_vectors(spark, root).select("label", "side").collect()
    training = Counter(r["label"] for r in images if r["side"] == "training")
    test = [r["label"] for r in images if r["side"] == "test"]
    rows = imageclasses.image_classifier_job(spark, root).collect()
    assert len(rows) == len(test) and {r["pred"] for r in rows} <= set(training)
    assert sum(r["pred"] == r["label"] for r in rows) > test.count(training.most_common(1)[0][0])
    imageclasses.run_image_classifier_job(spark, root, scratch)
    wrong = spark.read.parquet(os.path.join(scratch, "misclassified_images")).count()
    assert wrong == sum(r["pred"] != r["label"] for r in rows)
