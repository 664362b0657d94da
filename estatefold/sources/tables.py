"""Readers for the feed tables stored as Parquet in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing feed: row_ord, batch_id, received_at and 16 text fields."""
    return read_table(spark, data_dir, "listing_feed")


def read_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status text to code lookup table (status, code)."""
    return read_table(spark, data_dir, "status_codes")
