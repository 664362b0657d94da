"""The listing model's build stays lean: what it shuffles, numbers and compiles."""

from __future__ import annotations

import re

import pytest

from estatefold.functions.text import CI_AI
from estatefold.operators import listing_model
from estatefold.plans import dashboard_jobs
from estatefold.schemas import FEED_SCHEMA


@pytest.fixture
def records(spark):
    return listing_model.model_records(spark.createDataFrame([], FEED_SCHEMA))


def _plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_first_records_take_one_shuffle(records, monkeypatch, capsys):
    monkeypatch.setattr(listing_model, "written", lambda df, purpose: df)
    firsts = listing_model._first_records(records, CI_AI)
    assert _plan(firsts, capsys).count("Exchange") == 1


def test_records_are_read_by_methods_that_the_jvm_compiles(records, tmp_path, spark, capsys):
    path = str(tmp_path / "feed")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(path)
    plan = _plan(listing_model.model_records(spark.read.parquet(path)), capsys, "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("report", [dashboard_jobs.sql_dashboard_reports, dashboard_jobs.wide_view_dashboard_reports])
def test_dashboards_number_no_rows(report, spark, tmp_path, monkeypatch):
    def numbered(*args, **kwargs):
        raise AssertionError("no report shows ids")

    monkeypatch.setattr(listing_model, "assign_dense_ids_many", numbered)
    # One listing made up for the test.
    row = {"row_ord": 1, "price": "$100,000", "address": "1 Ash St", "city": "Alton", "state": "MA", "bedrooms": "2 bds", "status": "Sold"}
    feed = spark.createDataFrame([tuple(row.get(c) for c in FEED_SCHEMA.names)], FEED_SCHEMA)
    feed.write.parquet(str(tmp_path / "listing_feed.parquet"))
    rows = {(r["report"], r["label"]): r["value"] for r in report(spark, str(tmp_path)).collect()}
    assert rows["listings_by_status", "Sold"] == 1
    assert rows["price_by_bedrooms", "2"] == 100000
