"""Dashboard jobs: several result sets over one materialised model or wide view.

The model (or the wide view) is built once and written to the shared
folder, then every result set reads it; the results are returned together in
one long table (report, rank, label, value) that a chart layer can split.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatefold.operators import reports as R
from estatefold.operators.bridge_model import bridge_records, build_bridge_model
from estatefold.operators.listing_model import ListingModel, listing_model_from_feed, report_model_from_feed
from estatefold.operators.sql_access import DASHBOARD_SQL, run_sql
from estatefold.session import together, written
from estatefold.sources.tables import read_feed, read_status_codes

LONG_COLUMNS = ["report", "rank", "label", "value"]


def _long(report: str, df: DataFrame, label, value, order: list) -> DataFrame:
    # Reports are aggregated rows, so one ordering window over them is small.
    w = F.row_number().over(Window.orderBy(*order))
    return df.select(
        F.lit(report).alias("report"),
        w.cast("int").alias("rank"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def materialized_model(spark: SparkSession, data_dir: str) -> ListingModel:
    """The listing model built from the feed, for reports that show no ids; each table written once."""
    tables = report_model_from_feed(read_feed(spark, data_dir)).model.tables()
    stored = together([partial(written, df, f"report-{name}") for name, df in tables.items()])
    return ListingModel(**dict(zip(tables, stored)))


def sql_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table counts and the grouped price, status, type and days-on-market reports."""
    model = materialized_model(spark, data_dir)
    tables = model.tables()
    parts = [
        _long("table_counts", run_sql(spark, tables, DASHBOARD_SQL["table_counts"]),
              F.col("table_name"), F.col("cnt"), [F.col("table_name")]),
        _long("top_cities_by_price", R.top_cities_by_price(model), F.col("label"), F.col("avg_price"),
              [F.col("avg_price").desc_nulls_last(), F.col("city"), F.col("state")]),
        _long("listings_by_status", run_sql(spark, tables, DASHBOARD_SQL["listings_by_status"]),
              F.col("status"), F.col("cnt"), [F.col("cnt").desc(), F.col("status")]),
        _long("properties_by_type", R.properties_by_type(model), F.col("property_type"), F.col("cnt"),
              [F.col("cnt").desc(), F.col("property_type")]),
        _long("days_on_market_by_status", run_sql(spark, tables, DASHBOARD_SQL["days_on_market_by_status"]),
              F.col("status"), F.col("avg_dom"), [F.col("avg_dom").desc_nulls_last(), F.col("status")]),
        _long("price_by_bedrooms", run_sql(spark, tables, DASHBOARD_SQL["price_by_bedrooms"]),
              F.col("bedrooms"), F.col("avg_price"), [F.col("bedrooms")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wide_view_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view built once, then its six dashboard result sets."""
    wide = written(R.listing_wide(report_model_from_feed(read_feed(spark, data_dir)).model), "wide-view")
    histogram = R.price_histogram(wide)
    parts = [
        _long("top_cities_by_price", R.wide_top_cities_by_price(wide), F.col("label"), F.col("avg_price"),
              [F.col("avg_price").desc_nulls_last(), F.col("city"), F.col("state")]),
        _long("listings_by_status", R.wide_listings_by_status(wide), F.col("status"), F.col("num_listings"),
              [F.col("num_listings").desc(), F.col("status")]),
        _long("listings_by_type", R.wide_listings_by_type(wide), F.col("property_type"), F.col("cnt"),
              [F.col("cnt").desc(), F.col("property_type")]),
        _long("days_on_market_by_status", R.wide_days_on_market_by_status(wide), F.col("status"),
              F.col("avg_dom"), [F.col("avg_dom").desc_nulls_last(), F.col("status")]),
        _long("price_by_bedrooms", R.wide_price_by_bedrooms(wide), F.col("bedrooms"), F.col("avg_price"),
              [F.col("bedrooms")]),
        _long("price_histogram", histogram,
              F.format_string("%s [%s, %s)", F.col("property_type"), F.col("bin_start"), F.col("bin_end")),
              F.col("cnt"), [F.col("property_type"), F.col("bin_start")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXAMPLE_SQL = """
SELECT c.state, count(*) AS listings, CAST(sum(p.price) AS DOUBLE) / count(p.price) AS avg_price
FROM listing l
JOIN property p ON l.property_id = p.property_id
JOIN city c ON p.city_id = c.city_id
WHERE p.price >= :min_price AND p.bedrooms >= :min_bedrooms
GROUP BY c.state
ORDER BY listings DESC, c.state
"""


def query_model(
    spark: SparkSession, data_dir: str, sql: str = EXAMPLE_SQL, args: dict | list | None = None
) -> DataFrame:
    """Run a SELECT over the eight model tables, with bound parameters if it has any.

    Without a statement: listings and price per state for properties of at least 300,000
    with at least three bedrooms.
    """
    if sql == EXAMPLE_SQL and args is None:
        args = {"min_price": 300000, "min_bedrooms": 3}
    feed = read_feed(spark, data_dir)
    listing = listing_model_from_feed(feed).model.tables()
    bridge = build_bridge_model(bridge_records(feed, read_status_codes(spark, data_dir))).tables()
    return run_sql(spark, {**listing, **bridge}, sql, args)
