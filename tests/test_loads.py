"""Incremental, idempotent and all-or-nothing behaviour of the model loads."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from estatefold.operators.listing_model import listing_model_from_feed
from estatefold.plans import load_jobs
from estatefold.session import together
from estatefold.sources.tables import read_feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_if_absent_agrees_with_append(spark, sf_small):
    feed = read_feed(spark, sf_small)
    last = feed.agg(F.max("batch_id")).first()[0]
    new_keys = load_jobs.insert_if_absent(spark, sf_small).count()
    before = listing_model_from_feed(feed.where(F.col("batch_id") < last)).model.property.count()
    after = listing_model_from_feed(feed).model.property.count()
    assert new_keys == after - before


def test_model_tables_pass_constraint_checks(spark, odd_dir):
    report = load_jobs.check_constraints(spark, odd_dir).collect()
    assert len(report) == 8
    for r in report:
        assert r["rows"] > 0
        assert (r["pk_duplicates"], r["key_duplicates"], r["orphan_refs"], r["null_keys"], r["over_length"]) == (
            0, 0, 0, 0, 0
        ), r


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_together_keep_their_order_and_raise_errors():
    assert together([lambda: 1, lambda: 2]) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        together([lambda: 1, lambda: 1 // 0])
