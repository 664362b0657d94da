"""Jobs on homes and markets over all of a folder's feed; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatefold.operators import homes as H
from estatefold.operators import market as M
from estatefold.operators.listing_model import listing_model_from_feed, model_records, properties_from_feed, report_model_from_feed
from estatefold.session import fresh_dir, written
from estatefold.sources.store import ModelStore
from estatefold.sources.tables import read_feed


def merge_split_properties(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge property rows that mean one home: the rows concerned and which one stays.

    The property and listing tables with merged homes become the current version of a store, by
    default a new one in the shared folder.
    """
    model = listing_model_from_feed(read_feed(spark, data_dir)).model
    homes = written(H.split_homes(model), "split-homes")
    store = ModelStore(spark, store_root or fresh_dir(spark, "merged-model"), mode="replace")
    store.publish(H.merged_tables(model, homes))
    return homes


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's price and status over time."""
    return H.property_history(properties_from_feed(read_feed(spark, data_dir), statuses=True))


def price_against_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced property against similar ones in its city."""
    return M.price_against_comparables(properties_from_feed(read_feed(spark, data_dir)).model)


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings and average price per state and month."""
    return M.monthly_market_trend(report_model_from_feed(read_feed(spark, data_dir)))


def same_home_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of home prices, each home compared only with itself."""
    return M.same_home_price_index(model_records(read_feed(spark, data_dir)))
