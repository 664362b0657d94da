"""CSV listing exports: lines of headed, quoted CSV files to conformed records.

Input is a DataFrame of (file_name, line_no, line) with line 1 the header;
``read_csv_files`` builds that shape from real files. Fields are comma
separated, a double-quoted field may hold commas, and a doubled quote inside it
stands for one quote. Columns are matched by exact header text per file, so
files with reordered, renamed, missing or extra columns are conformed
correctly: a missing or differently spelled header gives '' for that column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatefold.functions.text import strip_text
from estatefold.schemas import CSV_HEADERS, FEED_TEXT_COLUMNS, NA_WORDS

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _field_capacity(lines: DataFrame) -> int:
    """An upper bound on the fields of any of the lines: their largest comma count plus one."""
    widest = lines.agg(F.max(F.size(F.split("line", ",", -1)))).first()[0]
    return max(1, int(widest or 1))


def _parse(lines: DataFrame, capacity: int) -> DataFrame:
    schema = ", ".join(f"f{i} string" for i in range(capacity))
    parsed = F.from_csv(F.col("line"), schema, _CSV_OPTIONS)
    return lines.select(
        "file_name", "line_no", "line", F.array(*[parsed[f"f{i}"] for i in range(capacity)]).alias("fields")
    )


def header_positions(headers: DataFrame) -> DataFrame:
    """Per file, the 1-based position of each expected header (0 when absent)."""
    return headers.select(
        "file_name",
        *[
            F.array_position("fields", F.lit(h)).cast("int").alias(f"_pos_{c}")
            for h, c in zip(CSV_HEADERS, FEED_TEXT_COLUMNS)
        ],
    )


def missing_headers(positions: DataFrame) -> DataFrame:
    """(file_name, header) for each expected header a file lacks."""
    pairs = F.array(
        *[
            F.when(F.col(f"_pos_{c}") == 0, F.lit(h))
            for h, c in zip(CSV_HEADERS, FEED_TEXT_COLUMNS)
        ]
    )
    return positions.select(
        "file_name", F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("header")
    )


def conform_field(value) -> F.Column:
    """NULL or an NA word becomes ''; then outer white space is stripped."""
    blanked = F.when(value.isNull() | value.isin(NA_WORDS), F.lit("")).otherwise(value)
    return strip_text(blanked)


def parsed_headers(lines: DataFrame) -> DataFrame:
    """The header line of each file, split into fields."""
    headers = lines.where(F.col("line_no") == 1)
    return _parse(headers, _field_capacity(headers))


def parse_csv_lines(lines: DataFrame, warn: bool = True) -> DataFrame:
    """Conformed 16-field records, one per non-blank data line, keyed by file and line."""
    capacity = _field_capacity(lines.where(F.col("line_no") == 1))  # later fields have no header
    parsed = _parse(lines, capacity)
    positions = header_positions(parsed.where(F.col("line_no") == 1))
    if warn:
        _warn_missing(positions)
    data = parsed.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    joined = data.join(positions, "file_name")
    return joined.select(
        "file_name",
        "line_no",
        *[
            conform_field(
                F.when(
                    F.col(f"_pos_{c}") > 0, F.try_element_at("fields", F.col(f"_pos_{c}"))
                )
            ).alias(c)
            for c in FEED_TEXT_COLUMNS
        ],
    )


def _warn_missing(positions: DataFrame) -> None:
    per_file = missing_headers(positions).groupBy("file_name").agg(F.array_sort(F.collect_list("header")).alias("headers"))
    for row in per_file.toLocalIterator():  # one partition at a time on the driver
        log.warning("%s lacks the expected CSV headers %s", row["file_name"], ", ".join(row["headers"]))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files as (file_name, line_no, line), numbered in file order.

    A line's place is its file split (``_metadata.file_block_start``) and its
    row index within the scan partition. Lines of one split are consecutive in
    a partition, so counting lines per split and a running total over the few
    splits of each file give dense 1-based line numbers without ever putting a
    whole file into one task. The scan of a file source is deterministic, so
    the two passes see the same row indexes.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = text.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    return text.join(offsets, ["_path", "_block"]).select(
        F.element_at(F.split("_path", "/"), -1).alias("file_name"),
        (F.col("_offset") + F.col("_id") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        "line",
    )
