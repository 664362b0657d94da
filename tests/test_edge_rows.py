"""First-wins, grain, key modes and defaults on a handful of invented records."""

from __future__ import annotations

import pytest

from estatefold.operators import reports as R
from estatefold.operators.bridge_model import bridge_records, build_bridge_model
from estatefold.operators.listing_model import build_listing_model, model_records
from estatefold.schemas import FEED_TEXT_COLUMNS

# Invented records: (row_ord, price, address, city, zipcode, state, bedrooms,
# days_on_market, property_type, mls_id, listing_agent, status).
EDGE = [
    (0, "$100,000", "1 Ash St", "Alton", "02134", "MA", "2 bds", "10", "Condo", "M1", "Agent A", "For Sale"),
    (1, "$999,999", "1 Ash St", "Alton", "02134", "MA", "5 bds", "99", "House", "M1", "Agent A", "Withdrawn"),
    (2, "$888,888", "1 Ash St", "Alton", "02134", "MA", "4 bds", "88", "House", "M2", "Agent B", "Sold"),
    (3, "$400,000", "2 Bay Rd", "Alton", "02135", "MA", "2 bds", "30", "House", "M3", "", ""),
    (4, "call", "1 Ash St", "Brook", "10001", "NY", "Studio", "7.0", "", "M1", "Agent B", "Pending"),
    (5, "$220,000", "3 Elm Ct", "", "", "", "3 bds", "20", "Condo", "", "Agent A", "2.9"),
    (6, "$700,000", "2 BAY RD", "ALTON", "02135", "MA", "3 bds", "40", "House", "m3", "unknown", "Active"),
]


@pytest.fixture(scope="module")
def feed(spark):
    cols = ["row_ord", "price", "address", "city", "zipcode", "state", "bedrooms", "days_on_market",
            "property_type", "mls_id", "listing_agent", "status"]
    rows = []
    for r in EDGE:
        rec = dict(zip(cols, r))
        rows.append(tuple([rec["row_ord"], 1] + [rec.get(c, "") for c in FEED_TEXT_COLUMNS]))
    schema = "row_ord long, batch_id long, " + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _first_ords(build, name, id_col):
    # The row_ord of each row's first record, in id order.
    keyed = {"listing": build.keyed["listing_new"], "property": build.keyed["property_new"]}
    if name in keyed:
        rows = keyed[name].select(id_col, "row_ord").collect()
    else:
        rows = build.keyed[name].select(id_col).collect()
        return len(rows)
    return [r["row_ord"] for r in sorted(rows, key=lambda r: r[id_col])]


@pytest.mark.parametrize(
    "mode,cities,agents,properties,listings",
    [
        ("ci_ai", 4, 3, [0, 3, 4, 5], [0, 2, 3, 4, 5]),
        ("exact", 5, 4, [0, 3, 4, 5, 6], [0, 2, 3, 4, 5, 6]),
    ],
)
def test_first_appearance_rows(spark, feed, mode, cities, agents, properties, listings):
    build = build_listing_model(model_records(feed, mode), key_mode=mode)
    assert build.model.city.count() == cities
    assert build.model.agent.count() == agents
    assert build.model.status.count() == 7
    assert _first_ords(build, "property", "property_id") == properties
    assert _first_ords(build, "listing", "listing_id") == listings
    ids = sorted(r["city_id"] for r in build.model.city.collect())
    assert ids == list(range(1, cities + 1))


def test_grains_differ(spark, feed):
    model = build_listing_model(model_records(feed)).model
    a1 = {(r["city"], r["state"]): r["avg_price"] for r in R.top_cities_by_price(model).collect()}
    a6 = {(r["city"], r["state"]): r["avg_price"] for r in R.wide_top_cities_by_price(R.listing_wide(model)).collect()}
    assert a1[("Alton", "MA")] == 250000.0
    assert a6[("Alton", "MA")] == 200000.0
    assert a1[("", "")] == a6[("", "")] == 220000.0
    assert a1[("Brook", "NY")] is None
    assert list(a1)[-1] == ("Brook", "NY")


def test_first_values_win_and_unused_statuses_stay(spark, feed):
    model = build_listing_model(model_records(feed)).model
    dom = {r["status"]: r["avg_dom"] for r in R.days_on_market_by_status(model).collect()}
    assert dom == {"Unknown": 30.0, "2.9": 20.0, "For Sale": 10.0, "Sold": 10.0, "Pending": None}
    statuses = {r["status"] for r in model.status.collect()}
    assert {"Withdrawn", "Active"} <= statuses
    assert {r["status"] for r in R.listings_by_status(model).collect()} == {"Unknown", "2.9", "For Sale", "Sold", "Pending"}


@pytest.mark.parametrize(
    "mode,addresses,mls,codes",
    [
        ("ci_ai", 3, 4, {0: 2, 3: 1, 2: 1}),
        ("exact", 4, 5, {0: 2, 3: 1, 2: 1, 1: 1}),
    ],
)
def test_bridge_model(spark, feed, mode, addresses, mls, codes):
    model = build_bridge_model(bridge_records(feed, None, mode))
    assert model.address.count() == addresses
    assert model.mls.count() == mls
    got = {}
    for r in model.address_mls.collect():
        got[r["status_code"]] = got.get(r["status_code"], 0) + 1
    assert got == codes


def test_empty_feed_gives_empty_tables(spark, feed):
    build = build_listing_model(model_records(feed.where("row_ord < 0")))
    assert all(df.count() == 0 for df in build.model.tables().values())
    assert R.table_counts(build.model).where("cnt > 0").count() == 0
    assert R.price_histogram(R.listing_wide(build.model)).count() == 0


def test_over_long_records_are_left_out(spark, feed):
    long_row = feed.limit(1).selectExpr(
        "100 AS row_ord", "batch_id", *[f"repeat('x', 256) AS {c}" if c == "address" else c for c in FEED_TEXT_COLUMNS]
    )
    build = build_listing_model(model_records(feed.unionByName(long_row)))
    assert build.model.property.where("length(address) > 255").count() == 0
    assert build.model.property.count() == 4
