"""Jobs that build the listing model from a feed folder and report on it.

Each job takes a Spark session and the folder holding ``listing_feed.parquet``
and returns a DataFrame. Jobs that return ids number the model's rows; the others
aggregate straight from the feed's first records. A deployment that has already loaded
the model can call the report functions in ``estatefold.operators.reports`` on the
stored tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatefold.operators import reports as R
from estatefold.operators.listing_model import ListingModel, listing_model_from_feed, report_model_from_feed
from estatefold.session import written
from estatefold.sources.tables import read_feed


def feed_model(spark: SparkSession, data_dir: str) -> ListingModel:
    """The five listing-model tables built from all of the folder's feed."""
    return listing_model_from_feed(read_feed(spark, data_dir)).model


def report_model(spark: SparkSession, data_dir: str) -> ListingModel:
    """The model over the feed's first records, for reports that show no ids."""
    return report_model_from_feed(read_feed(spark, data_dir)).model


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide listing view over the feed's first records, for reports that show no ids."""
    return R.listing_wide(report_model(spark, data_dir))


def top_cities_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten (city, state) groups with the highest average property price."""
    return R.top_cities_by_price(report_model(spark, data_dir))


def listings_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per status, largest first."""
    return R.listings_by_status(report_model(spark, data_dir))


def properties_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties per property-type group, largest first."""
    return R.properties_by_type(report_model(spark, data_dir))


def days_on_market_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average days on market of listed properties per status."""
    return R.days_on_market_by_status(report_model(spark, data_dir))


def price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average property price per bedroom count."""
    return R.price_by_bedrooms(report_model(spark, data_dir))


def price_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average property price per state group."""
    return R.price_by_state(report_model(spark, data_dir))


def days_on_market_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average days on market per state group."""
    return R.days_on_market_by_state(report_model(spark, data_dir))


def price_by_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property count and average price per build year."""
    return R.price_by_year_built(report_model(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten agents with the most listings and their share."""
    return R.top_agents(report_model(spark, data_dir))


def top_agents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three agents with the most listings per state group."""
    return R.top_agents_by_state(report_model(spark, data_dir))


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property type's percentage of all properties."""
    return R.type_share(report_model(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each listing-model table."""
    return R.table_counts(report_model(spark, data_dir))


def property_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property rows with their city, state and zipcode."""
    return R.property_with_city(feed_model(spark, data_dir))


def property_city_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-to-city links."""
    return R.property_city_links(feed_model(spark, data_dir))


def property_agent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-to-agent links, one per listing."""
    return R.property_agent_links(feed_model(spark, data_dir))


def build_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city table."""
    return feed_model(spark, data_dir).city


def build_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent table."""
    return feed_model(spark, data_dir).agent


def build_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status table."""
    return feed_model(spark, data_dir).status


def build_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property table."""
    return feed_model(spark, data_dir).property


def build_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table."""
    return feed_model(spark, data_dir).listing


# ----------------------------------------------------------------- wide view


def wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide listing view (listing_id plus the dashboard columns)."""
    return R.listing_wide(feed_model(spark, data_dir))


def listing_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per listing."""
    return wide_view(spark, data_dir)


def wide_top_cities_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten exact (city, state) with the highest average listing price."""
    return R.wide_top_cities_by_price(report_view(spark, data_dir))


def wide_listings_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per exact status."""
    return R.wide_listings_by_status(report_view(spark, data_dir))


def wide_listings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per exact property type."""
    return R.wide_listings_by_type(report_view(spark, data_dir))


def wide_days_on_market_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average days on market per exact status over listings."""
    return R.wide_days_on_market_by_status(report_view(spark, data_dir))


def wide_price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average listing price per bedroom count."""
    return R.wide_price_by_bedrooms(report_view(spark, data_dir))


def wide_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exact property type's percentage of listings."""
    return R.wide_type_share(report_view(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per property type and shared price bin."""
    model = report_model(spark, data_dir)
    return R.price_histogram(R.listing_wide(model), prices=model.property)


def price_by_area_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and average price per band of stored area."""
    return R.price_by_area_band(written(report_view(spark, data_dir).select("area_sqft", "price"), "areas"))


def preview_wide_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n wide-view rows in listing order, as a quick look at the dashboard data."""
    return wide_view(spark, data_dir).orderBy("listing_id").limit(n)


def price_vs_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price against stored area, one point per listing."""
    return R.price_vs_area(wide_view(spark, data_dir))
