"""Jobs explaining the feed-to-model mapping, and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatefold.operators import approx as A
from estatefold.operators import feed_profile as P
from estatefold.operators.listing_model import ModelBuild, listing_model_from_feed, properties_from_feed, report_model_from_feed
from estatefold.sources.tables import read_feed


def feed_build(spark: SparkSession, data_dir: str) -> ModelBuild:
    """The listing model built from the folder's feed, with its keyed intermediates."""
    return listing_model_from_feed(read_feed(spark, data_dir))


def report_build(spark: SparkSession, data_dir: str) -> ModelBuild:
    """The same for results that show no ids."""
    return report_model_from_feed(read_feed(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties whose repeated records disagree on price, status or agent."""
    return P.conflicting_duplicates(properties_from_feed(read_feed(spark, data_dir)))


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings merged into one city, agent or status key."""
    return P.key_spelling_variants(feed_build(spark, data_dir))


def feed_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: records, re-deliveries, late records, new rows."""
    feed = read_feed(spark, data_dir)
    return P.feed_batch_summary(feed, report_model_from_feed(feed))


def property_status_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status each property carried in the feed."""
    return P.property_status_links(properties_from_feed(read_feed(spark, data_dir), statuses=True))


def approx_price_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per property type."""
    return A.approx_price_quantiles_by_type(report_build(spark, data_dir).model)


def approx_distinct_agents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct agents with listings per state."""
    return A.approx_distinct_agents_by_state(report_build(spark, data_dir).model)


def approx_heavy_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents with at least 1% of all feed records."""
    return A.heavy_agents(report_build(spark, data_dir))


def estimate_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated list price of every property from its features (80/20 split by id)."""
    from estatefold.operators.pricing import estimate_prices

    return estimate_prices(properties_from_feed(read_feed(spark, data_dir)).model)
