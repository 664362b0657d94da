"""Jobs that read raw exports and write positional JSON.

Output folders default to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatefold.operators.cleaning import distinct_records, normalize_text
from estatefold.schemas import FEED_TEXT_COLUMNS
from estatefold.session import fresh_dir
from estatefold.sources.csv_feed import (
    header_positions,
    missing_headers,
    parse_csv_lines,
    parsed_headers,
)
from estatefold.sources.positional_json import parse_positional_json, write_positional_json
from estatefold.sources.tables import read_feed, read_table

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType(
    [T.StructField("export", T.StringType()), T.StructField("records", T.LongType())]
)


def read_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed records of the CSV export lines in ``feed_csv_lines``."""
    return parse_csv_lines(read_table(spark, data_dir, "feed_csv_lines"))


def read_positional_json(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Records of the positional JSON files in ``feed_json_docs``.

    What cannot be loaded is written as Parquet to ``quarantine_dir``, by default a new
    folder under the shared one: file_name, position and reason of each item.
    """
    records, quarantine = parse_positional_json(read_table(spark, data_dir, "feed_json_docs"))
    folder = quarantine_dir or fresh_dir(spark, "json-quarantine")
    quarantine.write.parquet(folder)
    log.warning("JSON input that cannot be loaded is listed in %s", folder)
    return records


def positional_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and records of ``feed_json_docs`` that cannot be loaded, with the reason."""
    return parse_positional_json(read_table(spark, data_dir, "feed_json_docs"))[1]


def _export_rows(spark: SparkSession, full: int, subset: int) -> DataFrame:
    return spark.createDataFrame([("full", full), ("subset", subset)], EXPORT_SCHEMA)


def convert_csv_feed_to_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, subset_records: int = 12
) -> DataFrame:
    """CSV export lines to ordered positional JSON shards and a subset file."""
    records = parse_csv_lines(read_table(spark, data_dir, "feed_csv_lines"))
    out = out_dir or fresh_dir(spark, "csv-to-json")
    full, subset = write_positional_json(
        records, ["file_name", "line_no"], out, FEED_TEXT_COLUMNS, subset_records=subset_records
    )
    return _export_rows(spark, full, subset)


def export_feed_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, subset_records: int = 12
) -> DataFrame:
    """The feed's distinct records, stripped, as ordered positional JSON shards."""
    records = normalize_text(distinct_records(read_feed(spark, data_dir)).select("row_ord", *FEED_TEXT_COLUMNS))
    out = out_dir or fresh_dir(spark, "feed-json")
    full, subset = write_positional_json(
        records, ["row_ord"], out, FEED_TEXT_COLUMNS, subset_records=subset_records
    )
    return _export_rows(spark, full, subset)


def csv_missing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV export file, each expected header it lacks or spells differently."""
    return missing_headers(header_positions(parsed_headers(read_table(spark, data_dir, "feed_csv_lines"))))
