"""Data-quality views of the raw feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.functions.parse import (
    parse_area,
    parse_bathrooms,
    parse_leading_int,
    parse_price,
    parse_whole_int,
)
from estatefold.functions.text import strip_text
from estatefold.schemas import FEED_TEXT_COLUMNS

# The parser whose NULL marks a non-blank value as unparsable, per column.
_PARSERS = {
    "price": parse_price,
    "bedrooms": parse_leading_int,
    "bathrooms": parse_bathrooms,
    "area": parse_area,
    "lot_size": parse_area,
    "year_built": parse_whole_int,
    "days_on_market": parse_whole_int,
}


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """One row per raw text column: records, nulls, blanks, unparsable.

    A record's checks are the bits of one number, so only row_ord and that number are
    shuffled and held in memory to drop re-delivered copies. One aggregation counts every
    bit before ``stack`` turns the counts into 16 rows.
    """
    checks: dict[str, Column] = {}
    for c in FEED_TEXT_COLUMNS:
        raw = F.col(c)
        stripped = strip_text(c)
        checks[f"{c}__nulls"] = raw.isNull()
        checks[f"{c}__blanks"] = raw.isNotNull() & (stripped == F.lit(""))
        if c in _PARSERS:
            checks[f"{c}__unparsable"] = (stripped != F.lit("")) & _PARSERS[c](stripped).isNull()
    bits = [F.when(cond, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, cond in enumerate(checks.values())]
    flags = reduce(Column.bitwiseOR, bits)
    per_record = feed.select("row_ord", flags.alias("flags")).groupBy("row_ord").agg(F.max("flags").alias("flags"))
    totals = per_record.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.getbit("flags", F.lit(i)) == 1).alias(name) for i, name in enumerate(checks)],
    )
    for c in FEED_TEXT_COLUMNS:
        if c not in _PARSERS:
            totals = totals.withColumn(f"{c}__unparsable", F.lit(None).cast("long"))
    stack_args = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__unparsable`" for c in FEED_TEXT_COLUMNS
    )
    return totals.selectExpr(
        "records",
        f"stack({len(FEED_TEXT_COLUMNS)}, {stack_args}) AS (column_name, nulls, blanks, unparsable)",
    ).select(
        "column_name",
        F.col("records").cast("long").alias("records"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("blanks").cast("long").alias("blanks"),
        F.col("unparsable").cast("long").alias("unparsable"),
    )
