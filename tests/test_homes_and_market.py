"""Homes, their history and market comparisons: reference SQL and hand-worked rows."""

from __future__ import annotations

import random
import statistics
import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatefold.operators.homes import merged_tables, property_history, split_homes
from estatefold.operators.listing_model import listing_model_from_feed, model_records, report_model_from_feed
from estatefold.operators.market import monthly_market_trend, price_against_comparables, same_home_price_index
from estatefold.plans import market_jobs as J
from estatefold.plans import market_sql as S
from estatefold.schemas import FEED_TEXT_COLUMNS
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (J.merge_split_properties, S.MERGE_SPLIT_PROPERTIES_SQL),
    (J.property_history, S.PROPERTY_HISTORY_SQL),
    (J.price_against_comparables, S.PRICE_AGAINST_COMPARABLES_SQL),
    (J.monthly_market_trend, S.MONTHLY_MARKET_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _feed(spark, records):
    """Feed rows with the given text fields; row_ord counts from 1 unless given."""
    fields = ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS)
    rows = [
        (r.get("row_ord", i), 1, r.get("received_at", datetime(2025, 1, 6)), *[r.get(c) for c in FEED_TEXT_COLUMNS])
        for i, r in enumerate(records, 1)
    ]
    return spark.createDataFrame(rows, f"row_ord long, batch_id long, received_at timestamp_ntz, {fields}")


def test_blank_fields_join_the_only_home_that_fits(spark):
    place = lambda address, city, state, zipcode, agent="A": dict(address=address, city=city, state=state, zipcode=zipcode, listing_agent=agent)
    feed = _feed(spark, [
        place("1 Elm St", "", "", "", "B"),  # 1: fits 2 and 3, so it stays alone
        place("1 Elm St", "Rye", "NY", "10580"),  # 2
        place("1 Elm St", "Troy", "NY", "12180"),  # 3
        place("1 ELM st", "rye", "", "10580-1234"),  # 4: only 2 fits
        place("2 Oak Av", "", "MA", "1234", "B"),  # 5: 6 fits, with its leading zero
        place("2 Oak Av", "Lée", "MA", "01234", "B"),  # 6
        place("2 Oak Av", "LEE", "ma", "1234-5"),  # 7: the same as 6
        place("", "Rye", "NY", "10580"), place("", "Rye", "NY", ""),  # no address, so no home
        place("3 Fir Ln", "Rye", "", ""), place("3 Fir Ln", "", "NY", ""),  # no complete row to join
    ])
    model = listing_model_from_feed(feed).model
    homes = split_homes(model)
    assert sorted(tuple(r) for r in homes.collect()) == [(2, 2), (4, 2), (5, 6), (6, 6), (7, 6)]
    merged = merged_tables(model, homes)
    assert sorted(r.property_id for r in merged["property"].collect()) == [1, 2, 3, 6, 8, 9, 10, 11]
    listings = {(r.listing_id, r.property_id) for r in merged["listing"].collect()}
    assert listings == {(1, 1), (2, 2), (3, 3), (5, 6), (7, 6), (8, 8), (9, 9), (10, 10), (11, 11)}


def test_history_orders_late_records_and_reopens_returning_values(spark):
    at = lambda day, hour=0: datetime(2025, 3, day, hour)
    seen = lambda row_ord, when, price, status: dict(row_ord=row_ord, received_at=when, price=price, status=status, address="1 Elm St")
    feed = _feed(spark, [
        seen(1, at(1), "$10", "For Sale"), seen(2, at(1, 5), "10", "for sale"),
        seen(3, at(9), "$10", "For Sale"), seen(4, at(9, 1), "$9", "For Sale"),
        seen(5, at(4), "$8", "For Sale"),  # late: between the first and the third
        seen(6, at(12), None, "Sold"), seen(7, at(13), "ask", "SOLD"), seen(7, at(13), "ask", "SOLD"), seen(8, at(14), "$9", "Sold"),
    ])
    found = property_history(listing_model_from_feed(feed)).drop("property_id").orderBy("version").collect()
    assert [(r.version, r.price and int(r.price), r.status, r.valid_from, r.valid_to, r.records) for r in found] == [
        (1, 10, "For Sale", at(1), at(4), 2),
        (2, 8, "For Sale", at(4), at(9), 1),
        (3, 10, "For Sale", at(9), at(9, 1), 1),
        (4, 9, "For Sale", at(9, 1), at(12), 1),
        (5, None, "Sold", at(12), at(14), 2),
        (6, 9, "Sold", at(14), None, 1),
    ]


def test_one_large_group_has_exact_medians_of_the_others(spark):
    draw = random.Random(4)
    prices = [draw.choice([-5, 0, 1, 7, 7.5, draw.randint(1, 300)]) for _ in range(1501)]
    feed = _feed(spark, [dict(address=f"{i} Elm St", city="Rye", price=str(p), bedrooms="Studio") for i, p in enumerate(prices)])
    for size in (1, 2, 3, 1500, 1501):
        model = listing_model_from_feed(feed.where(F.col("row_ord") <= size)).model
        for row in price_against_comparables(model).collect():
            others = prices[:row.property_id - 1] + prices[row.property_id:size]
            median = statistics.median(others) if others else None
            assert (row.comparables, row.median_price) == (size - 1, median)
            assert row.ratio == (float(row.price) / median if median else None)


def test_months_without_listings_leave_the_next_change_empty(spark):
    new = lambda month, price: dict(address=f"{month} {price}", state="NY", price=price, received_at=datetime(2025, month, 3))
    feed = _feed(spark, [new(1, "100"), new(2, "150"), new(4, "300"), new(5, "ask"), new(6, "10"), new(7, "0"), new(8, "5")])
    found = monthly_market_trend(report_model_from_feed(feed)).orderBy("month").collect()
    assert [(r.month.month, r.avg_price, r.change_pct) for r in found] == [
        (1, 100, None), (2, 150, 50), (4, 300, None), (5, None, None), (6, 10, None), (7, 0, -100), (8, 5, None)
    ]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_price_index_is_the_least_squares_fit_to_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {r.month: r for r in J.same_home_price_index(spark, data_dir).collect()}
    steps = duckdb_rows(data_dir, S.SAME_HOME_PAIRS_SQL)[1]
    months, pairs = sorted({m for m, *_ in steps}), [s for s in steps if s[1]]
    assert sorted(found) == months
    sides = [m for earlier, later, _ in pairs for m in (earlier, later)]
    assert {m: r.pairs for m, r in found.items()} == {m: sides.count(m) for m in months}
    design = np.array([[(m == later) - (m == earlier) for m in months] for earlier, later, _ in pairs], float).reshape(-1, len(months))
    fit = np.linalg.lstsq(design, np.array([change for *_, change in pairs]), rcond=None)[0]
    base = max(months, key=lambda m: (sides.count(m), -months.index(m)))
    for month, level in zip(months, fit):
        if found[month].price_index is not None:
            assert np.isclose(found[month].price_index, 100 * np.exp(level - fit[months.index(base)]))


def test_price_index_spans_gaps_and_leaves_unlinked_months_empty(spark):
    seen = lambda address, month, price, day=3: dict(address=address, price=price, received_at=datetime(2025, month, day))
    feed = _feed(spark, [
        seen("1 Elm", 1, "$50"), seen("1 ELM", 1, "$100", 9), seen("1 Elm", 1, "ask", 20), seen("1 Elm", 2, "$110"), seen("1 Elm", 5, "$220"),
        seen("2 Oak", 1, "$10"), seen("2 Oak", 2, "0"), seen("2 Oak", 2, "$11"), seen("3 Fir", 3, "$7"), seen("3 Fir", 4, "$14"), seen("4 Ash", 6, "$1"),
    ])
    found = same_home_price_index(model_records(feed)).orderBy("month").collect()
    index = [(r.month.month, r.pairs, r.price_index and round(r.price_index, 6)) for r in found]
    assert index == [(1, 2, round(100 / 1.1, 6)), (2, 3, 100), (3, 1, None), (4, 1, None), (5, 1, 200), (6, 0, None)]
    assert same_home_price_index(model_records(feed.limit(0))).count() == 0
