"""Cleaning steps: raw feed records to stripped text and typed listing fields.

All steps are single projections of native expressions; none shuffles except
``distinct_records``, which removes exact re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.functions.parse import (
    parse_area,
    parse_bathrooms,
    parse_leading_int,
    parse_price,
    parse_whole_int,
)
from estatefold.functions.status import encode_status, numeric_status_code
from estatefold.functions.text import WHITESPACE, blank_to_unknown, strip_text
from estatefold.schemas import FEED_TEXT_COLUMNS, LENGTH_LIMITS, LOT_SIZE_TYPE, UNKNOWN


def distinct_records(feed: DataFrame, key: str = "row_ord") -> DataFrame:
    """One row per ``key``; rows sharing it are exact copies, so any one is kept."""
    return feed.dropDuplicates([key])


def normalize_text(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every text field as stripped text (NULL becomes ''); other columns pass through."""
    cols = FEED_TEXT_COLUMNS if columns is None else columns
    return feed.select(
        *[strip_text(c).alias(c) if c in cols else F.col(c) for c in feed.columns]
    )


def typed_fields(stripped: dict[str, Column], area_source: str = "lot_size") -> dict[str, Column]:
    """Typed listing fields from stripped text fields.

    ``area_source`` chooses the field stored as ``area_sqft``: the listing
    model fills it from the lot size text and leaves ``lot_size`` NULL
    (``"lot_size"``, the default); ``"area"`` fills each from its own field.
    """
    if area_source == "lot_size":
        area_sqft = parse_area(stripped["lot_size"])
        lot_size = F.lit(None).cast(LOT_SIZE_TYPE)
    elif area_source == "area":
        area_sqft = parse_area(stripped["area"])
        lot_size = parse_area(stripped["lot_size"]).cast(LOT_SIZE_TYPE)
    else:
        raise ValueError(f"area_source must be 'lot_size' or 'area', not {area_source!r}")
    return {
        "address": stripped["address"],
        "city": stripped["city"],
        "state": stripped["state"],
        "zipcode": stripped["zipcode"],
        "price": parse_price(stripped["price"]),
        "bedrooms": parse_leading_int(stripped["bedrooms"]),
        "bathrooms": parse_bathrooms(stripped["bathrooms"]),
        "area_sqft": area_sqft,
        "lot_size": lot_size,
        "year_built": parse_whole_int(stripped["year_built"]),
        "days_on_market": parse_whole_int(stripped["days_on_market"]),
        "property_type": stripped["property_type"],
        "listing_agent": blank_to_unknown(stripped["listing_agent"], UNKNOWN),
        "status": blank_to_unknown(stripped["status"], UNKNOWN),
        "listing_url": stripped["listing_url"],
    }


CLEAN_COLUMNS = [
    "address",
    "city",
    "state",
    "zipcode",
    "price",
    "bedrooms",
    "bathrooms",
    "area_sqft",
    "lot_size",
    "year_built",
    "days_on_market",
    "property_type",
    "listing_agent",
    "status",
    "listing_url",
]


def _stripped(feed: DataFrame) -> dict[str, Column]:
    return {c: strip_text(c) for c in FEED_TEXT_COLUMNS}


def stripped_records(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """row_ord, ``keep`` columns and the 16 text fields stripped, each computed once."""
    return feed.select("row_ord", *keep, *[strip_text(c).alias(c) for c in FEED_TEXT_COLUMNS])


def clean_listings(
    feed: DataFrame, area_source: str = "lot_size", keep: tuple[str, ...] = ()
) -> DataFrame:
    """row_ord and the 15 typed listing fields the model loads, one row per input row."""
    return typed_records(stripped_records(feed, keep), area_source, keep)


def typed_records(
    stripped: DataFrame, area_source: str = "lot_size", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed listing fields of ``stripped_records`` output."""
    fields = typed_fields({c: F.col(c) for c in FEED_TEXT_COLUMNS}, area_source)
    return stripped.select("row_ord", *keep, *[fields[c].alias(c) for c in CLEAN_COLUMNS])


def _limited_lengths(stripped: dict[str, Column]) -> dict[str, Column]:
    checked = dict(stripped)
    checked["listing_agent"] = blank_to_unknown(stripped["listing_agent"], UNKNOWN)
    checked["status"] = blank_to_unknown(stripped["status"], UNKNOWN)
    return {f: F.char_length(checked[f]) for f in LENGTH_LIMITS}


def within_limits(feed: DataFrame) -> Column:
    """TRUE when no stored text field of the raw record exceeds its length limit.

    Stripping only shortens text and a blank agent or status becomes the short
    'Unknown', so a raw value within its limit is always valid; the stripped
    length is computed only for the rare longer values.
    """
    ok = F.lit(True)
    for field, limit in LENGTH_LIMITS.items():
        text = feed[field]
        fits = (F.char_length(text) <= limit) | (F.char_length(F.trim(text, F.lit(WHITESPACE))) <= limit)
        ok = ok & F.coalesce(fits, F.lit(True))
    return ok


def over_length_fields() -> Column:
    """The names of a raw record's fields over their length limits, in feed order, joined by commas."""
    lengths = _limited_lengths({c: strip_text(c) for c in FEED_TEXT_COLUMNS})
    over = [F.when(lengths[f] > F.lit(LENGTH_LIMITS[f]), F.lit(f)) for f in FEED_TEXT_COLUMNS if f in LENGTH_LIMITS]
    return F.concat_ws(",", *over)


def length_violations(feed: DataFrame) -> DataFrame:
    """One row per distinct record and field over its length limit.

    Columns: row_ord, field, length, row_limit. Violations are rare, so the
    explode runs before the de-duplication of re-delivered copies.
    """
    lengths = _limited_lengths(_stripped(feed))
    checks = F.array(
        *[
            F.when(
                lengths[f] > F.lit(limit),
                F.struct(
                    F.lit(f).alias("field"),
                    lengths[f].cast("int").alias("length"),
                    F.lit(limit).alias("row_limit"),
                ),
            )
            for f, limit in LENGTH_LIMITS.items()
        ]
    )
    exploded = feed.select("row_ord", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
    return exploded.select("row_ord", "v.field", "v.length", "v.row_limit").dropDuplicates(
        ["row_ord", "field"]
    )


def bridge_fields(
    feed: DataFrame,
    codes: dict[str, int] | DataFrame | None = None,
    fields: tuple[str, ...] = ("address", "mls_id"),
) -> DataFrame:
    """row_ord, the given stripped text fields, and the encoded status of each input row.

    ``codes`` is a small status->code dict (inlined as a literal map) or, for a
    lookup table too large to inline, a (status, code) DataFrame that is joined.
    """
    texts = [strip_text(f).alias(f) for f in fields]
    if not isinstance(codes, DataFrame):
        return feed.select(
            "row_ord", *texts, encode_status(strip_text("status"), codes).alias("status_code")
        )
    base = feed.select("row_ord", *texts, strip_text("status").alias("_status"))
    lookup = codes.select(F.col("status").alias("_status"), F.col("code").cast("int").alias("_code"))
    return base.join(lookup, "_status", "left").select(
        "row_ord",
        *fields,
        F.coalesce(numeric_status_code("_status"), F.col("_code"), F.lit(0)).alias("status_code"),
    )
