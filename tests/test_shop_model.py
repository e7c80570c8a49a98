"""Shop predictions against each mall's most visited shop."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from quarry.plans import shopmodel
from quarry.plans.shops import visits


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_beats_the_most_visited_shop(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sides = shopmodel.sided_visits(visits(spark, root)).select("visit_id", "mall_id", "shop_id", "side").collect()
    shops = defaultdict(Counter)
    for r in sides:
        if r["side"] == "train" and r["shop_id"] is not None:
            shops[r["mall_id"]][r["shop_id"]] += 1
    malls = {r["visit_id"]: r["mall_id"] for r in sides if r["side"] == "test"}
    rows = shopmodel.train_shop_classifier(spark, root).collect()
    assert sorted(r["visit_id"] for r in rows) == sorted(malls)
    usual = 0
    for r in rows:
        seen = shops.get(malls[r["visit_id"]], Counter())
        if not seen or malls[r["visit_id"]] is None:
            assert r["pred"] is None
            continue
        assert r["pred"] == r["top3"][0] and set(r["top3"]) <= set(seen) and len(r["top3"]) >= min(3, len(seen))
        assert 0 <= r["prob"] <= 1
        usual += seen.most_common(1)[0][0] == r["shop_id"]
    right = sum(r["pred"] == r["shop_id"] for r in rows if r["shop_id"] is not None)
    print("right", right, "most visited", usual, "of", len(rows))
    assert right > usual


def test_visit_without_access_points_can_get_any_shop(spark):
    # Made-up mall of six shops in a row; the last two are the least visited.
    rows = []
    for shop in range(6):
        for i in range(14 - shop):
            wifi = [(f"ap{shop}", -50)] if i % 2 else []
            rows.append((f"t{shop}-{i}", "m", f"s{shop}", 120.0 + shop + i / 100, 30.0, wifi, i % 7, 600, "train"))
    rows.append(("none", "m", None, 125.05, 30.0, [], 2, 600, "test"))
    rows.append(("new", "m", None, 124.05, 30.0, [("unseen", -60)], 2, 600, "test"))
    rows.append(("elsewhere", "m", None, 125.05, 30.0, [("ap0", -95)], 2, 600, "test"))
    sided = spark.createDataFrame(rows, "visit_id string, mall_id string, shop_id string, longitude double, latitude double, "
                                        "wifi array<struct<bssid string, strength int>>, weekday int, minute_of_day int, side string")
    pairs = shopmodel.candidate_shops(sided).cache()
    compared = defaultdict(set)
    for r in pairs.where("side = 'test'").collect():
        compared[r["visit_id"]].add(r["candidate"])
    assert compared == {v: {f"s{i}" for i in range(6)} for v in ("none", "new", "elsewhere")}
    pred = {r["visit_id"]: r["pred"] for r in shopmodel.predict_shops(shopmodel.fit_shop_model(pairs), sided, pairs).collect()}
    assert (pred["none"], pred["new"]) == ("s5", "s4")
