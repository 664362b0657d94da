"""Jobs over the bridge model (address, mls, address_mls) built from a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatefold.operators.bridge_model import (
    BridgeModel,
    bridge_records,
    build_bridge_model,
)
from estatefold.operators.bridge_model import (
    bridge_status_code_counts as code_counts_of,
)
from estatefold.operators.components import address_mls_components as components_of
from estatefold.sources.tables import read_feed, read_status_codes


def feed_bridge_model(spark: SparkSession, data_dir: str) -> BridgeModel:
    """The bridge model built from all of the folder's feed and its status codes."""
    codes = read_status_codes(spark, data_dir)
    return build_bridge_model(bridge_records(read_feed(spark, data_dir), codes))


def build_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address table: one row per distinct address text."""
    return feed_bridge_model(spark, data_dir).address


def build_mls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MLS table: one row per distinct MLS id."""
    return feed_bridge_model(spark, data_dir).mls


def build_address_mls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address-to-MLS links with the first record's status code."""
    return feed_bridge_model(spark, data_dir).address_mls


def bridge_status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per status code."""
    return code_counts_of(feed_bridge_model(spark, data_dir))


def address_mls_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped by chains of shared MLS ids."""
    model = feed_bridge_model(spark, data_dir)
    return components_of(model.address, model.address_mls)
