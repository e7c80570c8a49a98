"""Catalog flattening on made-up responses."""

from __future__ import annotations

from quarry.plans.catalog import flatten_catalog


def test_flatten_keeps_marked_channels_of_ok_responses(spark):
    # Made-up catalog responses for the test.
    good = ('{"kettle": {"web": {"group_name": "home PROMO", "price": 9.5, "stock": 3},'
            ' "shop": {"group_name": "home", "price": 10.0, "stock": 1}},'
            ' "lamp": {"web": {"group_name": "PROMO light", "price": 20.0, "stock": 0}}}')
    rows = [(1, "ok", good), (2, "FAIL", good), (3, "OK", "not json"), (4, "Ok", "{}")]
    df = spark.createDataFrame(rows, "response_id long, status string, body string")
    got = sorted(tuple(r) for r in flatten_catalog(df).collect())
    assert got == [(1, "kettle", "web", "home PROMO", 9.5, 3), (1, "lamp", "web", "PROMO light", 20.0, 0)]
