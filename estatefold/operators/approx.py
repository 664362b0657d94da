"""Approximate and heavy-hitter aggregates over the listing model.

Quantiles use Spark's mergeable percentile sketch and distinct counts use
DataSketches HLL sketches, so every group is summarised by a bounded-size
sketch that is merged map-side before the shuffle; a type or state holding a
third of all rows costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.functions.text import CI_AI, text_key
from estatefold.operators.listing_model import AGENT_KEY, ListingModel, ModelBuild
from estatefold.operators.reports import state_spellings


def approx_price_quantiles_by_type(
    model: ListingModel, key_mode: str = CI_AI, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of property price per type group.

    With ``accuracy`` a, the rank error is at most n / a (0.01% by default).
    """
    keyed = model.property.select(
        "property_id", "property_type", "price", text_key("property_type", key_mode).alias("_kt")
    )
    spellings = (
        keyed.groupBy("_kt", "property_type")
        .agg(F.min("property_id").alias("_first"))
        .groupBy("_kt")
        .agg(F.min_by("property_type", "_first").alias("property_type"))
    )
    sketches = keyed.groupBy("_kt").agg(
        F.count("price").alias("priced"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return sketches.join(spellings, "_kt").select(
        F.col("property_type").cast("string").alias("property_type"),
        "priced",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def approx_distinct_agents_by_state(
    model: ListingModel, key_mode: str = CI_AI, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct agents with listings per state group.

    An HLL sketch with 2^lg_k buckets has about 1.04 / 2^(lg_k/2) relative
    standard error (0.8% at the default) and counts small sets exactly.
    """
    per_listing = model.listing.select("property_id", "agent_id").join(
        model.property.select("property_id", "city_id"), "property_id"
    )
    states = state_spellings(model, key_mode)
    return (
        per_listing.join(states, "city_id")
        .groupBy("_ks")
        .agg(
            F.first("state_group").alias("state"),
            F.hll_sketch_estimate(F.hll_sketch_agg("agent_id", lg_k)).alias("agents"),
        )
        .select("state", F.col("agents").cast("long").alias("agents"))
    )


def heavy_agents(build: ModelBuild, share: float = 0.01) -> DataFrame:
    """Agents carrying at least ``share`` of all distinct valid feed records.

    Counts are exact: a two-stage hash aggregation (record, then agent) with
    map-side partial counts, so a hot agent is combined before the shuffle.
    """
    per_record = build.records.groupBy(*AGENT_KEY, "row_ord").agg(F.count(F.lit(1)).alias("_copies"))
    per_agent = per_record.groupBy(*AGENT_KEY).agg(F.count(F.lit(1)).alias("_c"))
    total = per_agent.agg(F.sum("_c")).scalar()
    heavy = per_agent.where(F.col("_c") >= F.lit(share) * total)
    return heavy.join(build.keyed["agent"], AGENT_KEY).select(
        "listing_agent", F.col("_c").cast("long").alias("est_records")
    )
