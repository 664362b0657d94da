"""The listing model: city, agent, status, property and listing tables.

Each table holds one row per natural key, with the spelling and values of the
key's first record (lowest ``row_ord``) and a dense id in first-appearance
order. Text keys compare under a key mode (case- and accent-insensitive by
default, see ``estatefold.functions.text``).

First records are found once and written to the shared folder, each coarser key
over the first records of the finer one:

* listing key  = address, city, state, zipcode, agent   (over all records)
* property key = address, city, state, zipcode          (over listing firsts)
* city key     = city, state, zipcode                   (over property firsts)
* agent key    = agent                                  (over listing firsts)
* status key   = status                                 (over all records)

This is sound because the first record of a coarser key is also the first
record of the finer key it belongs to. Ids are then resolved on the (much
smaller) first-record tables, never per input record.

The same code performs incremental loads: keys already stored keep their rows
and ids, and new keys are numbered after the stored maximum.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatefold.functions.text import CI_AI, text_key
from estatefold.functions.text import blank_to_unknown, strip_text
from estatefold.operators.cleaning import typed_fields, within_limits
from estatefold.schemas import UNKNOWN
from estatefold.operators.keys import assign_dense_ids_many, first_wins, matching, max_id
from estatefold.schemas import LISTING_MODEL_TABLES, TABLE_SCHEMAS
from estatefold.session import together, written

CITY_KEY = ["k_city", "k_state", "k_zipcode"]
PROPERTY_KEY = ["k_address", *CITY_KEY]
AGENT_KEY = ["k_agent"]
STATUS_KEY = ["k_status"]
LISTING_KEY = [*PROPERTY_KEY, *AGENT_KEY]
ORIGIN = ["batch_id", "received_at"]
"""Columns that tell where a first record comes from, kept where the feed has them."""


@dataclass
class ListingModel:
    """The five listing-model tables as DataFrames; None for those that were not built."""

    city: DataFrame
    agent: DataFrame | None
    status: DataFrame | None
    property: DataFrame
    listing: DataFrame | None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LISTING_MODEL_TABLES if getattr(self, name) is not None}


@dataclass
class ModelBuild:
    """Result of a build: all rows, the rows this build added, and keyed tables."""

    model: ListingModel
    added: ListingModel
    keyed: dict[str, DataFrame] = field(default_factory=dict)
    records: DataFrame | None = None
    key_mode: str = CI_AI


RAW_MEASURES = ["price", "bedrooms", "bathrooms", "area", "lot_size", "year_built", "days_on_market"]
TEXT_FIELDS = ["address", "city", "state", "zipcode", "property_type", "listing_url"]
DEFAULTED_FIELDS = ["listing_agent", "status"]
KEY_FIELDS = {
    "k_address": "address",
    "k_city": "city",
    "k_state": "state",
    "k_zipcode": "zipcode",
    "k_agent": "listing_agent",
    "k_status": "status",
}
"""The comparison keys of a record and the texts that they are made from."""


def model_records(feed: DataFrame, key_mode: str = CI_AI) -> DataFrame:
    """Length-checked input records: stripped text, raw measures and comparison keys.

    Records over a length limit are left out (they are quarantined by the
    load). Exact re-deliveries are kept: they tie on ``row_ord`` with
    identical values, so first-wins picks the same values either way. The
    measures stay raw text (``raw_price``, ...) and are parsed only for the
    first records that become properties (see ``property_measures``).
    """
    keep = [c for c in ORIGIN if c in feed.columns]
    stripped = feed.where(within_limits(feed)).select(
        "row_ord",
        *keep,
        *[strip_text(c).alias(c) for c in TEXT_FIELDS],
        *[strip_text(c).alias(c) for c in DEFAULTED_FIELDS],
        *[F.col(m).alias(f"raw_{m}") for m in RAW_MEASURES],
    )
    return _with_keys(stripped.withColumns({c: blank_to_unknown(c, UNKNOWN) for c in DEFAULTED_FIELDS}), key_mode)


def _with_keys(records: DataFrame, key_mode: str) -> DataFrame:
    return records.select("*", *[text_key(c, key_mode).alias(k) for k, c in KEY_FIELDS.items()])


def _by_property(records: DataFrame, key_mode: str) -> DataFrame:
    """The records with all of a property's in one partition.

    A key is about as long as its text, so keys are left out of the shuffle and made again after it.
    """
    dealt = records.drop(*KEY_FIELDS).repartition(*[text_key(KEY_FIELDS[k], key_mode) for k in PROPERTY_KEY])
    return _with_keys(dealt, key_mode)


def property_measures(area_source: str = "lot_size") -> list:
    """Typed property columns parsed from the raw measures of a record."""
    stripped = {m: strip_text(f"raw_{m}") for m in RAW_MEASURES}
    fields = typed_fields({**stripped, **{c: F.col(c) for c in TEXT_FIELDS},
                           "listing_agent": F.col("listing_agent"), "status": F.col("status")}, area_source)
    return [fields[c].alias(c) for c in ("price", "bedrooms", "bathrooms", "area_sqft", "lot_size",
                                         "year_built", "days_on_market")]


def keyed_tables(model: ListingModel, key_mode: str = CI_AI) -> dict[str, DataFrame]:
    """Stored tables with their natural keys recomputed from the stored spellings."""
    city = model.city.select(
        "*",
        text_key("city", key_mode).alias("k_city"),
        text_key("state", key_mode).alias("k_state"),
        text_key("zipcode", key_mode).alias("k_zipcode"),
    )
    prop = model.property.join(city.select("city_id", *CITY_KEY), "city_id").select(
        "property_id", text_key("address", key_mode).alias("k_address"), *CITY_KEY
    )
    agent = model.agent.select("*", text_key("listing_agent", key_mode).alias("k_agent"))
    status = model.status.select("*", text_key("status", key_mode).alias("k_status"))
    return {"city": city, "property": prop, "agent": agent, "status": status}


def _new_keys(firsts: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    if stored is None:
        return firsts
    return firsts.join(stored.select(*keys), keys, "left_anti")


def _union(stored: DataFrame | None, new: DataFrame, cols: list[str]) -> DataFrame:
    new = new.select(*cols)
    return new if stored is None else stored.select(*cols).unionByName(new)


ID_COLUMNS = {
    "city": "city_id",
    "agent": "agent_id",
    "status": "status_id",
    "property": "property_id",
    "listing": "listing_id",
}


def _first_records(records: DataFrame, key_mode: str) -> DataFrame:
    """The first record of each listing, with its property's first ``row_ord`` as ``property_ord``.

    One shuffle serves both. They are written to the shared folder, as all tables are made from them.
    """
    firsts = first_wins(_by_property(records, key_mode), LISTING_KEY)
    firsts = firsts.withColumn("property_ord", F.min("row_ord").over(Window.partitionBy(*PROPERTY_KEY)))
    return written(firsts, "first-records")


def _spelled_keys(rows: DataFrame, keys: list[str], columns: list[str], id_col: str) -> DataFrame:
    """One row per key: its first record's ``row_ord`` as id, and that record's spelling."""
    spellings = rows.groupBy(*keys, *columns).agg(F.min("row_ord").alias("row_ord"))
    firsts = spellings.groupBy(*keys).agg(F.min("row_ord").alias(id_col), F.min_by(F.struct(*columns), "row_ord").alias("_spelling"))
    return firsts.select(id_col, *[F.col("_spelling")[c].alias(c) for c in columns], *keys)


def _stored_properties(home: DataFrame, stored: DataFrame) -> DataFrame:
    """property_ord and stored id of the properties that a store has already."""
    homes = home.select("property_ord", *PROPERTY_KEY)
    return written(matching(stored, homes, PROPERTY_KEY).join(homes, PROPERTY_KEY).select("property_ord", "property_id"), "stored-properties")


def _stored_listings(firsts: DataFrame, known: DataFrame, agent: DataFrame, listing: DataFrame) -> DataFrame:
    """row_ord of the first records whose listing a store has already."""
    ids = ["property_id", "agent_id"]
    pairs = firsts.select("row_ord", "property_ord", *AGENT_KEY).join(known, "property_ord")
    pairs = pairs.join(agent.select("agent_id", *AGENT_KEY), AGENT_KEY).select("row_ord", *ids)
    return pairs.join(matching(listing.select(*ids), pairs, ids), ids, "left_semi").select("row_ord")


def build_listing_model(
    records: DataFrame,
    existing: ListingModel | None = None,
    key_mode: str = CI_AI,
    area_source: str = "lot_size",
) -> ModelBuild:
    """Build (or extend) the five listing-model tables from ``model_records`` output.

    With ``existing`` the stored rows are kept unchanged and only keys not yet
    stored are added, numbered after the stored maximum id of each table. The
    new rows are written to the shared folder, so using them often costs little.
    """
    stored = keyed_tables(existing, key_mode) if existing is not None else {}
    origin = [c for c in ORIGIN if c in records.columns]
    firsts = _first_records(records, key_mode)
    home = firsts.where("row_ord = property_ord")
    city_first = _spelled_keys(home, CITY_KEY, ["city", "state", "zipcode"], "row_ord")
    agent_first = _spelled_keys(firsts, AGENT_KEY, ["listing_agent"], "row_ord")
    status_first = _spelled_keys(records, STATUS_KEY, ["status"], "row_ord")

    # Of the two large tables only row_ord is sorted and numbered.
    new = {
        "city": _new_keys(city_first, stored.get("city"), CITY_KEY),
        "agent": _new_keys(agent_first, stored.get("agent"), AGENT_KEY),
        "status": _new_keys(status_first, stored.get("status"), STATUS_KEY),
        "property": home.select("row_ord"),
        "listing": firsts.select("row_ord"),
    }
    starts = {}
    if existing is not None:
        known = _stored_properties(home, stored["property"])
        new["property"] = _new_keys(new["property"], known.withColumnRenamed("property_ord", "row_ord"), ["row_ord"])
        new["listing"] = _new_keys(new["listing"], _stored_listings(firsts, known, stored["agent"], existing.listing), ["row_ord"])
        starts = dict(zip(ID_COLUMNS, together([partial(max_id, getattr(existing, name), col) for name, col in ID_COLUMNS.items()])))
    numbered = assign_dense_ids_many(new, "row_ord", ID_COLUMNS, starts)

    city_new, agent_new, status_new = numbered["city"], numbered["agent"], numbered["status"]
    city_cols = ["city_id", "city", "state", "zipcode"]
    city_all = _union(stored.get("city"), city_new, [*city_cols, *CITY_KEY])
    agent_all = _union(stored.get("agent"), agent_new, ["agent_id", "listing_agent", *AGENT_KEY])
    status_all = _union(stored.get("status"), status_new, ["status_id", "status", *STATUS_KEY])

    property_cols = TABLE_SCHEMAS["property"].fieldNames()
    # Measures are parsed before the joins, so numbers are shuffled instead of texts.
    measured = home.select("row_ord", *origin, "address", "property_type", *property_measures(area_source), *PROPERTY_KEY)
    property_new = measured.join(numbered["property"], "row_ord").join(city_all.select("city_id", *CITY_KEY), CITY_KEY)
    property_new = property_new.select(*property_cols, "row_ord", *origin, *PROPERTY_KEY)

    property_ids = numbered["property"].withColumnRenamed("row_ord", "property_ord")
    if existing is not None:
        property_ids = property_ids.unionByName(known)
    listing_new = (
        firsts.join(numbered["listing"], "row_ord")
        .join(property_ids, "property_ord")
        .join(agent_all.select("agent_id", *AGENT_KEY), AGENT_KEY)
        .join(status_all.select("status_id", *STATUS_KEY), STATUS_KEY)
    )
    listing_new = listing_new.select(
        "listing_id",
        "property_id",
        "agent_id",
        "status_id",
        "listing_url",
        F.lit(None).cast("date").alias("list_date"),
        F.lit(None).cast("date").alias("close_date"),
        "row_ord",
        *origin,
    )
    property_new, listing_new = together(
        [partial(written, property_new, "new-properties"), partial(written, listing_new, "new-listings")]
    )

    added = ListingModel(
        city=city_new.select(*city_cols),
        agent=agent_new.select("agent_id", "listing_agent"),
        status=status_new.select("status_id", "status"),
        property=property_new.select(*property_cols),
        listing=listing_new.select(*TABLE_SCHEMAS["listing"].fieldNames()),
    )
    if existing is None:
        model = added
    else:
        model = ListingModel(
            **{
                name: getattr(existing, name).select(*TABLE_SCHEMAS[name].fieldNames()).unionByName(getattr(added, name))
                for name in LISTING_MODEL_TABLES
            }
        )
    keyed = {
        "city": city_all,
        "agent": agent_all,
        "status": status_all,
        "property": _union(stored.get("property"), property_new, ["property_id", *PROPERTY_KEY]),
        "property_new": property_new,
        "listing_new": listing_new,
    }
    return ModelBuild(model=model, added=added, keyed=keyed, records=records, key_mode=key_mode)


def listing_model_from_feed(feed: DataFrame, key_mode: str = CI_AI, area_source: str = "lot_size") -> ModelBuild:
    """Build the whole listing model from a raw feed DataFrame."""
    return build_listing_model(model_records(feed, key_mode), key_mode=key_mode, area_source=area_source)


def properties_from_feed(
    feed: DataFrame, key_mode: str = CI_AI, area_source: str = "lot_size", statuses: bool = False
) -> ModelBuild:
    """The property and city tables alone, for results that show no listings.

    Rows and ids are those of the whole model. ``statuses`` adds the status table, which takes
    one more pass over the feed.
    """
    records = model_records(feed, key_mode)
    home = written(first_wins(_by_property(records, key_mode), PROPERTY_KEY), "first-records")
    new = {"city": _spelled_keys(home, CITY_KEY, ["city", "state", "zipcode"], "row_ord"), "property": home.select("row_ord")}
    if statuses:
        new["status"] = _spelled_keys(records, STATUS_KEY, ["status"], "row_ord")
    numbered = assign_dense_ids_many(new, "row_ord", ID_COLUMNS)
    measured = home.select("row_ord", "address", "property_type", *property_measures(area_source), *PROPERTY_KEY)
    keyed_property = measured.join(numbered["property"], "row_ord")
    model = ListingModel(
        city=numbered["city"].select(*TABLE_SCHEMAS["city"].fieldNames()),
        agent=None,
        status=numbered["status"].select(*TABLE_SCHEMAS["status"].fieldNames()) if statuses else None,
        property=keyed_property.join(numbered["city"].select("city_id", *CITY_KEY), CITY_KEY)
        .select(*TABLE_SCHEMAS["property"].fieldNames()),
        listing=None,
    )
    keyed = numbered | {"property": keyed_property.select("property_id", *PROPERTY_KEY)}
    return ModelBuild(model=model, added=model, keyed=keyed, records=records, key_mode=key_mode)


def report_model_from_feed(feed: DataFrame, key_mode: str = CI_AI, area_source: str = "lot_size") -> ModelBuild:
    """The listing model for reports that show no ids.

    One pass over the feed reduces it to the first record of each listing, which is written to
    the shared folder. All tables are lazy plans over these rows, and only the status spellings
    read the feed once more. A row's id is the ``row_ord`` of its first record, which rises in
    the same order as the dense ids of a stored model.
    """
    records = model_records(feed, key_mode)
    listing = _first_records(records, key_mode).withColumnRenamed("property_ord", "property_id")
    home = listing.where("row_ord = property_id")
    city = _spelled_keys(home, CITY_KEY, ["city", "state", "zipcode"], "city_id")
    agent = _spelled_keys(listing, AGENT_KEY, ["listing_agent"], "agent_id")
    status = _spelled_keys(records, STATUS_KEY, ["status"], "status_id")
    model = ListingModel(
        city=city.drop(*CITY_KEY),
        agent=agent.drop(*AGENT_KEY),
        status=status.drop(*STATUS_KEY),
        property=home.select("property_id", "address", "property_type", *property_measures(area_source), *CITY_KEY)
        .join(city.select("city_id", *CITY_KEY), CITY_KEY)
        .drop(*CITY_KEY),
        listing=listing.join(agent.select("agent_id", *AGENT_KEY), AGENT_KEY)
        .join(status.select("status_id", *STATUS_KEY), STATUS_KEY)
        .select(F.col("row_ord").alias("listing_id"), "property_id", "agent_id", "status_id", "listing_url"),
    )
    keyed = {"city": city, "agent": agent, "status": status, "property_new": home, "listing_new": listing}
    return ModelBuild(model=model, added=model, keyed=keyed, records=records, key_mode=key_mode)
