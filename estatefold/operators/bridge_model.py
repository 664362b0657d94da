"""The bridge model: address, mls and the many-to-many address_mls links.

Addresses (city ignored) and MLS ids are deduplicated first-wins under the key
mode; each (address, mls) pair keeps the status code of its first record. As in
the listing model, the pair firsts are found over all records and the address
and MLS firsts over the pair firsts only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.functions.text import CI_AI, text_key
from estatefold.operators.cleaning import bridge_fields, within_limits
from estatefold.operators.keys import assign_dense_ids_many, first_wins
from estatefold.schemas import BRIDGE_MODEL_TABLES


@dataclass
class BridgeModel:
    """The three bridge-model tables as DataFrames."""

    address: DataFrame
    mls: DataFrame
    address_mls: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BRIDGE_MODEL_TABLES}


def bridge_records(
    feed: DataFrame, codes: dict[str, int] | DataFrame | None = None, key_mode: str = CI_AI
) -> DataFrame:
    """Length-checked bridge fields of the feed with their comparison keys."""
    fields = bridge_fields(feed.where(within_limits(feed)), codes)
    return fields.select(
        "*",
        text_key("address", key_mode).alias("k_address"),
        text_key("mls_id", key_mode).alias("k_mls"),
    )


def build_bridge_model(records: DataFrame) -> BridgeModel:
    """Build the three tables from ``bridge_records`` output."""
    # Address and MLS firsts both derive from the pair firsts, and the links
    # are built from them: keep them instead of shuffling the records again.
    pairs = first_wins(records, ["k_address", "k_mls"]).select(
        "row_ord", "address", "mls_id", "status_code", "k_address", "k_mls"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pair_first = pairs.checkpoint(eager=True)
    finally:
        pairs.unpersist()
    numbered = assign_dense_ids_many(
        {
            "address": first_wins(pair_first.select("row_ord", "address", "k_address"), ["k_address"]),
            "mls": first_wins(pair_first.select("row_ord", "mls_id", "k_mls"), ["k_mls"]),
        },
        "row_ord",
        {"address": "address_id", "mls": "mls_key"},
    )
    address, mls = numbered["address"], numbered["mls"]
    links = (
        pair_first.join(address.select("address_id", "k_address"), "k_address")
        .join(mls.select("mls_key", "k_mls"), "k_mls")
        .select("address_id", "mls_key", F.col("status_code").cast("int").alias("status_code"))
    )
    return BridgeModel(
        address=address.select("address_id", "address"),
        mls=mls.select("mls_key", "mls_id"),
        address_mls=links,
    )


def bridge_status_code_counts(model: BridgeModel) -> DataFrame:
    """Number of links per status code."""
    return model.address_mls.groupBy("status_code").agg(F.count(F.lit(1)).alias("links"))
