"""Batches, draws and written training sets of the ad log."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from quarry.plans import ctr


@pytest.fixture(scope="module")
def labels(spark, root):
    return {r.log_id: r.label for r in ctr.ad_log(spark, root).select("log_id", "label").collect()}


def test_shuffled_batches_are_equal_and_change_with_the_epoch(spark, root, labels):
    first, again, other = ([tuple(r) for r in ctr.ctr_shuffle_batches(spark, root, size=100, epoch=e).collect()] for e in (0, 0, 1))
    assert set(Counter(b for b, _ in first).values()) == {100} and {b for b, _ in first} == set(range(len(labels) // 100))
    ids = [i for _, i in first]
    assert len(set(ids)) == len(ids) and set(ids) <= labels.keys()
    assert sorted(first) == sorted(again) != sorted(other)
    in_order = {i: b for b in range(len(labels) // 100) for i in sorted(labels)[100 * b: 100 * b + 100]}
    assert sum(in_order.get(i) == b for b, i in first) < 0.1 * len(first)


def test_both_classes_are_drawn_equally(spark, root, labels):
    draws = ctr.ctr_class_uniform_sample(spark, root, n=4000).collect()
    assert sorted(r.draw for r in draws) == list(range(4000))
    assert all(labels[r.log_id] == r.label for r in draws)
    clicks = sum(r.label for r in draws)
    assert abs(clicks - 2000) <= 4 * 1000 ** 0.5
    drawn = Counter(r.log_id for r in draws if r.label)
    assert max(drawn.values()) <= 8 + 4 * clicks / sum(labels.values())


def test_training_set_is_written_whole(spark, root, labels, scratch):
    ctr.run_training_set(spark, root, scratch)
    examples = spark.read.parquet(os.path.join(scratch, "examples")).collect()
    assert {r.log_id: r.label for r in examples} == labels and len(examples) == len(labels)
    size = spark.read.parquet(os.path.join(scratch, "feature_dictionary")).count()
    assert all(len(r.feat_idx) == 39 and max(r.feat_idx) < size for r in examples)
    manifest = json.loads(spark.read.text(os.path.join(scratch, "manifest")).first().value)
    assert manifest["feature_size"] == size
    sides = Counter((r.side, r.label) for r in examples)
    assert [manifest[k] for k in ("train_pos", "train_neg", "valid_pos", "valid_neg")] == [
        sides["train", 1], sides["train", 0], sides["valid", 1], sides["valid", 0]]
