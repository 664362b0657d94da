"""Load jobs: write the listing and bridge models into a versioned store.

``store_root`` names the store folder; when omitted, a fresh folder under the
session's shared checkpoint folder is used, so each run starts empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatefold.operators import loads as L
from estatefold.operators.bridge_model import bridge_records, build_bridge_model
from estatefold.operators.constraints import check_constraints as check_tables
from estatefold.operators.listing_model import listing_model_from_feed
from estatefold.operators.reports import dashboard_figures
from estatefold.schemas import BRIDGE_MODEL_TABLES, LISTING_MODEL_TABLES
from estatefold.session import fresh_dir
from estatefold.sources.store import ModelStore
from estatefold.sources.tables import read_feed, read_status_codes, read_table

ADDED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_added", T.LongType())]
)
APPEND_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_added", T.LongType()),
    ]
)
ROWS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]
)


def _store(spark: SparkSession, store_root: str | None, purpose: str, mode: str = "append") -> ModelStore:
    return ModelStore(spark, store_root or fresh_dir(spark, purpose), mode=mode)


def load_listing_model(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load the whole feed into the listing-model store; rows added per table."""
    store = _store(spark, store_root, "listing-model")
    added = L.load_listing_model(store, read_feed(spark, data_dir))
    return spark.createDataFrame(
        [(name, int(added.get(name, 0))) for name in LISTING_MODEL_TABLES], ADDED_SCHEMA
    )


def _last_batch(feed: DataFrame) -> int:
    return int(feed.agg(F.max("batch_id")).first()[0])


def append_batch_load(
    spark: SparkSession, data_dir: str, batch: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Load all batches before ``batch`` (default: the last one), then append ``batch``."""
    feed = read_feed(spark, data_dir)
    b = _last_batch(feed) if batch is None else batch
    store = _store(spark, store_root, "listing-model")
    if not store.commits():
        L.load_listing_model(store, feed.where(F.col("batch_id") < b), tag=f"until-{b - 1}")
    before = {name: store.table(name).count() for name in LISTING_MODEL_TABLES}
    added = L.load_listing_model(store, feed.where(F.col("batch_id") == b), tag=f"batch-{b}")
    return spark.createDataFrame(
        [(name, before[name], int(added.get(name, 0))) for name in LISTING_MODEL_TABLES],
        APPEND_SCHEMA,
    )


def insert_if_absent(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """First records of batch ``batch`` (default: the last) that create new property keys."""
    feed = read_feed(spark, data_dir)
    b = _last_batch(feed) if batch is None else batch
    return L.new_property_keys(
        feed.where(F.col("batch_id") < b), feed.where(F.col("batch_id") == b)
    )


def load_bridge_model(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    database: str | None = "estatefold",
) -> DataFrame:
    """Fully refresh the bridge tables; row count per table."""
    store = _store(spark, store_root, "bridge-model", mode="replace")
    codes = read_status_codes(spark, data_dir)
    rows = L.load_bridge_model(store, read_feed(spark, data_dir), codes)
    if database:
        L.register_tables(spark, store, database, BRIDGE_MODEL_TABLES)
    return spark.createDataFrame(
        [(name, int(rows.get(name, 0))) for name in BRIDGE_MODEL_TABLES], ROWS_SCHEMA
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the eight model tables built from the feed."""
    feed = read_feed(spark, data_dir)
    listing = listing_model_from_feed(feed).model.tables()
    codes = read_status_codes(spark, data_dir)
    bridge = build_bridge_model(bridge_records(feed, codes)).tables()
    return check_tables({**listing, **bridge})


def load_quarantine(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the feed and return the records that the load held back, each with its reason."""
    store = _store(spark, store_root, "listing-model")
    L.load_listing_model(store, read_feed(spark, data_dir))
    return store.quarantine()


def load_export_files(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load all CSV and JSON export files into the listing-model store; what became of each file."""
    store = _store(spark, store_root, "export-model")
    return L.load_exports(store, read_table(spark, data_dir, "feed_csv_lines"), read_table(spark, data_dir, "feed_json_docs"))


def refresh_dashboard(
    spark: SparkSession, data_dir: str, batch: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Append ``batch`` (default: the last one) to the stored model; each dashboard figure before and after.

    A new store first gets all earlier batches. Figures come from the stored tables alone. A
    commit never changes earlier files, so the state before the load stays readable.
    """
    feed = read_feed(spark, data_dir)
    b = _last_batch(feed) if batch is None else batch
    store = _store(spark, store_root, "dashboard-model")
    if not store.commits():
        L.load_listing_model(store, feed.where(F.col("batch_id") < b), tag=f"until-{b - 1}")
    before = dashboard_figures(L.stored_listing_model(store)).withColumnRenamed("value", "before")
    L.load_listing_model(store, feed.where(F.col("batch_id") == b), tag=f"batch-{b}")
    after = dashboard_figures(L.stored_listing_model(store)).withColumnRenamed("value", "after")
    return before.join(after, ["report", "item", "state"], "full")
