"""Views that explain how the feed's records became model rows.

All of them aggregate on natural keys first and attach ids afterwards, so the
per-record work is one hash aggregation and only the aggregated rows are
joined to the model's keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatefold.functions.parse import parse_price
from estatefold.functions.text import strip_text
from estatefold.operators.listing_model import (
    AGENT_KEY,
    CITY_KEY,
    PROPERTY_KEY,
    STATUS_KEY,
    ModelBuild,
)
from estatefold.schemas import FIRST_BATCH_DAY


def conflicting_duplicates(build: ModelBuild) -> DataFrame:
    """Properties whose records disagree on price, status or agent, with value counts.

    The records are shuffled once, by property. Only one row per different set of values is
    shuffled again to count them.
    """
    price = parse_price(strip_text("raw_price")).alias("price")
    records = build.records.select(*PROPERTY_KEY, price, *STATUS_KEY, *AGENT_KEY, "row_ord").repartition(*PROPERTY_KEY)
    alike = records.groupBy(*PROPERTY_KEY, "price", *STATUS_KEY, *AGENT_KEY).agg(F.count_distinct("row_ord").alias("records"))
    per_key = alike.groupBy(*PROPERTY_KEY).agg(
        F.sum("records").alias("records"),
        F.count_distinct("price").alias("prices"),
        F.count_distinct(*STATUS_KEY).alias("statuses"),
        F.count_distinct(*AGENT_KEY).alias("agents"),
    )
    conflicts = per_key.where((F.col("prices") > 1) | (F.col("statuses") > 1) | (F.col("agents") > 1))
    return conflicts.join(build.keyed["property"], PROPERTY_KEY).select(
        "property_id",
        F.col("records").cast("long").alias("records"),
        F.col("prices").cast("long").alias("prices"),
        F.col("statuses").cast("long").alias("statuses"),
        F.col("agents").cast("long").alias("agents"),
    )


def _variants(records: DataFrame, keys: list[str], spelling, ids: DataFrame, id_col: str, table: str):
    spelled = records.groupBy(*keys, spelling.alias("spelling")).agg(
        F.count_distinct("row_ord").alias("records")
    )
    w = Window.partitionBy(*keys)
    multi = spelled.withColumn("_spellings", F.count(F.lit(1)).over(w)).where("_spellings > 1")
    return multi.join(ids.select(id_col, *keys), keys).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("id"),
        "spelling",
        F.col("records").cast("long").alias("records"),
    )


def key_spelling_variants(build: ModelBuild) -> DataFrame:
    """Exact spellings merged into one city, agent or status key, with record counts."""
    r = build.records
    city_spelling = F.concat(F.col("city"), F.lit(", "), F.col("state"), F.lit(" "), F.col("zipcode"))
    parts = [
        _variants(r, CITY_KEY, city_spelling, build.keyed["city"], "city_id", "city"),
        _variants(r, AGENT_KEY, F.col("listing_agent"), build.keyed["agent"], "agent_id", "agent"),
        _variants(r, STATUS_KEY, F.col("status"), build.keyed["status"], "status_id", "status"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def batch_day(batch_id) -> F.Column:
    """Delivery day of a batch: the first batch day plus batch_id - 1 days."""
    return F.date_add(F.lit(FIRST_BATCH_DAY).cast("date"), (batch_id - F.lit(1)).cast("int"))


def feed_batch_summary(feed: DataFrame, build: ModelBuild) -> DataFrame:
    """Per batch: records, re-deliveries, late records, new properties and listings."""
    per_record = feed.groupBy("batch_id", "row_ord").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("received_at").alias("_received")
    )
    late = F.to_date("_received") < batch_day(F.col("batch_id"))
    per_batch = per_record.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_copies").alias("_rows"),
        F.count_if(late).alias("late"),
    )
    new_props = build.keyed["property_new"].groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_properties")
    )
    new_listings = build.keyed["listing_new"].groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_listings")
    )
    return (
        per_batch.join(new_props, "batch_id", "left")
        .join(new_listings, "batch_id", "left")
        .select(
            "batch_id",
            F.col("records").cast("long").alias("records"),
            (F.col("_rows") - F.col("records")).cast("long").alias("redelivered"),
            F.col("late").cast("long").alias("late"),
            F.coalesce("new_properties", F.lit(0)).cast("long").alias("new_properties"),
            F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
        )
    )


def property_status_links(build: ModelBuild) -> DataFrame:
    """Every (property, status) pair any input record carried, each once."""
    pairs = build.records.select(*PROPERTY_KEY, *STATUS_KEY).distinct()
    return (
        pairs.join(build.keyed["property"], PROPERTY_KEY)
        .join(build.keyed["status"].select("status_id", *STATUS_KEY), STATUS_KEY)
        .select("property_id", "status_id")
    )
