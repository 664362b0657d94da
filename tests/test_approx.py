"""Approximate aggregates stay within their stated error of brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from estatefold.functions.text import fold_key
from estatefold.operators import approx as A
from estatefold.operators.listing_model import listing_model_from_feed
from estatefold.sources.tables import read_feed


def test_price_quantiles_within_one_percent_of_rank(spark, sf_mid):
    model = listing_model_from_feed(read_feed(spark, sf_mid)).model
    got = {r["property_type"]: r for r in A.approx_price_quantiles_by_type(model).collect()}
    groups: dict[str, list] = {}
    first_spelling: dict[str, tuple] = {}
    for r in model.property.select("property_id", "property_type", "price").collect():
        key = r["property_type"].lower()
        groups.setdefault(key, [])
        if r["price"] is not None:
            groups[key].append(r["price"])
        if key not in first_spelling or r["property_id"] < first_spelling[key][0]:
            first_spelling[key] = (r["property_id"], r["property_type"])
    assert len(got) == len(groups)
    for key, prices in groups.items():
        row = got[first_spelling[key][1]]
        prices.sort()
        n = len(prices)
        assert row["priced"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            if n == 0:
                assert row[col] is None
                continue
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (key, col)


def test_distinct_agents_within_five_percent(spark, sf_mid):
    model = listing_model_from_feed(read_feed(spark, sf_mid)).model
    got = {r["state"]: r["agents"] for r in A.approx_distinct_agents_by_state(model).collect()}
    exact = (
        model.listing.join(model.property, "property_id")
        .join(model.city, "city_id")
        .groupBy(fold_key("state").alias("k"))
        .agg(F.min_by("state", "city_id").alias("state"), F.count_distinct("agent_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est = got[r["state"]]
        if r["n"] < 100:
            assert est == r["n"]
        else:
            assert abs(est - r["n"]) <= 0.05 * r["n"]
