"""Plan shape checks and properties that must hold for any input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from estatefold.operators import reports as R
from estatefold.operators.feed_profile import conflicting_duplicates, property_status_links
from estatefold.operators.homes import property_history
from estatefold.operators.listing_model import listing_model_from_feed, properties_from_feed
from estatefold.operators.market import price_against_comparables
from estatefold.sources.tables import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_feed_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    feed = read_feed(spark, sf_small).where(F.col("batch_id") == 3).select("row_ord", "price")
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,3)]" in plan
    assert "ReadSchema: struct<row_ord:bigint,batch_id:bigint,price:string>" in plan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioning_of_the_input_changes_nothing(spark, sf_small):
    feed = read_feed(spark, sf_small)
    few = listing_model_from_feed(feed.repartition(2)).model
    many = listing_model_from_feed(feed.repartition(13, "address")).model
    for name, df in few.tables().items():
        assert _rows(df) == _rows(getattr(many, name)), name


def test_histogram_counts_add_up_and_shares_sum_to_100(spark, odd_dir):
    model = listing_model_from_feed(read_feed(spark, odd_dir)).model
    wide = R.listing_wide(model)
    priced = wide.where("price IS NOT NULL").count()
    hist = R.price_histogram(wide)
    assert hist.agg(F.sum("cnt")).first()[0] == priced
    bins = hist.select("bin_start", "bin_end").distinct().collect()
    widths = {round(r["bin_end"] - r["bin_start"], 6) for r in bins}
    assert len(widths) == 1
    width = widths.pop()
    lo, hi = wide.agg(F.min("price"), F.max("price")).first()
    assert width * 20 >= float(hi - lo)
    digits = f"{width:e}"
    mantissa, exponent = int(digits[0]), int(digits.split("e")[1])
    smaller = {1: 0.5 * 10**exponent, 2: 10**exponent, 5: 2 * 10**exponent}[mantissa]
    assert smaller * 20 < float(hi - lo)
    assert abs(R.type_share(model).agg(F.sum("pct")).first()[0] - 100.0) < 1e-9
    assert abs(R.wide_type_share(wide).agg(F.sum("pct")).first()[0] - 100.0) < 1e-9
    assert R.top_agents(model).count() <= 10


@pytest.mark.parametrize(
    "lo,hi,width",
    [("0", "0", "1"), ("100000", "1400000", "100000"), ("0.01", "0.02", "0.0005"), ("-5", "95", "5"),
     ("1", "41", "2"), ("0", "2000", "100"), ("0", "2001", "200")],
)
def test_histogram_width_rule(lo, hi, width):
    from decimal import Decimal

    assert R.histogram_width(Decimal(lo), Decimal(hi)) == Decimal(width)


def _shuffles(df, capsys) -> list[tuple[int, str]]:
    """Columns and hashed keys of each shuffle by key in the plan."""
    df.explain("formatted")
    found = re.findall(r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    return [(int(columns), keys) for columns, keys in found]


def test_conflicting_duplicates_shuffle_the_records_once(spark, sf_small, capsys):
    build = properties_from_feed(read_feed(spark, sf_small))
    shuffles = _shuffles(conflicting_duplicates(build), capsys)
    assert shuffles and not [keys for _, keys in shuffles if "k_agent" in keys and "row_ord" in keys]


@pytest.mark.parametrize("statuses", [False, True])
def test_properties_alone_equal_those_of_the_whole_model(spark, odd_dir, statuses):
    feed = read_feed(spark, odd_dir)
    whole, alone = listing_model_from_feed(feed).model.tables(), properties_from_feed(feed, statuses=statuses).model.tables()
    assert set(alone) == {"city", "property"} | ({"status"} if statuses else set())
    for name, df in alone.items():
        assert df.columns == whole[name].columns and _rows(df) == _rows(whole[name]), name


def test_history_is_the_same_without_listings(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    found = property_history(properties_from_feed(feed, statuses=True))
    assert sorted(map(str, found.collect())) == sorted(map(str, property_history(listing_model_from_feed(feed)).collect()))


def test_status_links_are_the_same_without_listings(spark, sf_small):
    feed = read_feed(spark, sf_small)
    assert _rows(property_status_links(properties_from_feed(feed, statuses=True))) == _rows(property_status_links(listing_model_from_feed(feed)))


def test_comparables_are_the_same_without_listings(spark, sf_small):
    feed = read_feed(spark, sf_small)
    alone, whole = (price_against_comparables(build(feed).model) for build in (properties_from_feed, listing_model_from_feed))
    assert sorted(map(str, alone.collect())) == sorted(map(str, whole.collect()))
