"""Column lists, table schemas, key definitions and limits of the listing data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 text fields of a raw listing record, in feed (and positional JSON) order.
FEED_TEXT_COLUMNS = [
    "price",
    "address",
    "city",
    "zipcode",
    "state",
    "bedrooms",
    "bathrooms",
    "area",
    "lot_size",
    "year_built",
    "days_on_market",
    "property_type",
    "mls_id",
    "listing_agent",
    "status",
    "listing_url",
]

# Expected CSV export headers, matched exactly (case included), in the order of
# FEED_TEXT_COLUMNS.
CSV_HEADERS = [
    "Price",
    "Address",
    "City",
    "Zipcode",
    "State",
    "Bedrooms",
    "Bathrooms",
    "Area (sqft)",
    "Lot Size",
    "Year Built",
    "Days on Market",
    "Property Type",
    "MLS ID",
    "Listing Agent",
    "Status",
    "Listing URL",
]

# CSV field values read as missing (pandas' default NA tokens); such a field
# becomes the empty string.
NA_WORDS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Text length limits of the stored model, in characters.
LENGTH_LIMITS = {
    "address": 255,
    "city": 100,
    "state": 50,
    "zipcode": 20,
    "property_type": 50,
    "mls_id": 100,
    "listing_agent": 100,
    "status": 50,
    "listing_url": 255,
}

# Status text to bridge status code, used when no status_codes table is given.
# Any other text (including "For Sale") encodes as 0.
DEFAULT_STATUS_CODES = {"Active": 1, "Pending": 2, "Sold": 3, "Inactive": 0}

# Replacement for a blank listing agent or status.
UNKNOWN = "Unknown"

# Day of delivery batch 1; batch b is delivered on this day plus b - 1 days.
FIRST_BATCH_DAY = "2025-01-06"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_ord", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

PRICE_TYPE = T.DecimalType(15, 2)
BATHROOMS_TYPE = T.DecimalType(3, 1)
LOT_SIZE_TYPE = T.DecimalType(10, 2)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]
)
AGENT_SCHEMA = T.StructType(
    [T.StructField("agent_id", T.LongType()), T.StructField("listing_agent", T.StringType())]
)
STATUS_SCHEMA = T.StructType(
    [T.StructField("status_id", T.LongType()), T.StructField("status", T.StringType())]
)
PROPERTY_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("bathrooms", BATHROOMS_TYPE),
        T.StructField("area_sqft", T.IntegerType()),
        T.StructField("lot_size", LOT_SIZE_TYPE),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("days_on_market", T.IntegerType()),
        T.StructField("property_type", T.StringType()),
    ]
)
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
    ]
)
ADDRESS_SCHEMA = T.StructType(
    [T.StructField("address_id", T.LongType()), T.StructField("address", T.StringType())]
)
MLS_SCHEMA = T.StructType(
    [T.StructField("mls_key", T.LongType()), T.StructField("mls_id", T.StringType())]
)
ADDRESS_MLS_SCHEMA = T.StructType(
    [
        T.StructField("address_id", T.LongType()),
        T.StructField("mls_key", T.LongType()),
        T.StructField("status_code", T.IntegerType()),
    ]
)

LISTING_MODEL_TABLES = ["city", "agent", "status", "property", "listing"]
BRIDGE_MODEL_TABLES = ["address", "mls", "address_mls"]

TABLE_SCHEMAS = {
    "city": CITY_SCHEMA,
    "agent": AGENT_SCHEMA,
    "status": STATUS_SCHEMA,
    "property": PROPERTY_SCHEMA,
    "listing": LISTING_SCHEMA,
    "address": ADDRESS_SCHEMA,
    "mls": MLS_SCHEMA,
    "address_mls": ADDRESS_MLS_SCHEMA,
}
