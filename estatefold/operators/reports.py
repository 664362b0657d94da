"""Market reports over the listing model.

Two grains exist side by side. Model reports count each property once and
group text case- and accent-insensitively, spelling a group as its member with
the lowest id. Wide-view reports count one row per listing (a property listed
by two agents counts twice) and group exact text, leaving out NULL keys.

Averages are the exact sum of the non-NULL values divided by their count,
returned as DOUBLE (NULL when there are none). Large inputs are always reduced
by an aggregation on an integer id before any text grouping, so the
case-insensitive regrouping and the spelling choice run on small tables.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatefold.functions.text import CI_AI, text_key
from estatefold.operators.listing_model import ListingModel


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Exact sum divided by the non-NULL count, as DOUBLE; NULL when the count is 0."""
    s = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(s.cast("double"), n.cast("double"))


def order_by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Largest measure first, NULL measures last, ties by the keys ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc() for k in keys])


def top_k(df: DataFrame, measure: str, k: int, *keys: str) -> DataFrame:
    """The k rows with the largest measure (a top-k plan, not a full sort)."""
    return order_by_measure(df, measure, *keys).limit(k)


def city_label(city: Column | str, state: Column | str) -> Column:
    """'city, state'; NULL if either part is NULL."""
    return F.concat(F.col(city) if isinstance(city, str) else city, F.lit(", "),
                    F.col(state) if isinstance(state, str) else state)


# ---------------------------------------------------------------- model grain


def _per_city(model: ListingModel, measure: str) -> DataFrame:
    """Sum and count of a property measure per city_id, joined to the city row."""
    per_city = model.property.groupBy("city_id").agg(
        F.sum(measure).alias("_sum"), F.count(measure).alias("_n")
    )
    return per_city.join(model.city, "city_id")


def top_cities_by_price(model: ListingModel, k: int = 10, key_mode: str = CI_AI) -> DataFrame:
    """Top k (city, state) groups by average property price, zipcodes merged."""
    groups = (
        _per_city(model, "price")
        .groupBy(text_key("city", key_mode).alias("_kc"), text_key("state", key_mode).alias("_ks"))
        .agg(
            F.sum("_sum").alias("_sum"),
            F.sum("_n").alias("_n"),
            F.min_by(F.struct("city", "state"), "city_id").alias("_spell"),
        )
        .select(
            F.col("_spell.city").cast("string").alias("city"),
            F.col("_spell.state").cast("string").alias("state"),
            mean_of("_sum", "_n").alias("avg_price"),
        )
    )
    return top_k(groups, "avg_price", k, "city", "state").select(
        "city", "state", "avg_price", city_label("city", "state").alias("label")
    )


def _by_state(model: ListingModel, measure: str, out: str, key_mode: str) -> DataFrame:
    groups = (
        _per_city(model, measure)
        .groupBy(text_key("state", key_mode).alias("_ks"))
        .agg(
            F.sum("_sum").alias("_sum"),
            F.sum("_n").alias("_n"),
            F.min_by("state", "city_id").alias("state"),
        )
        .select(F.col("state").cast("string").alias("state"), mean_of("_sum", "_n").alias(out))
    )
    return order_by_measure(groups, out, "state")


def price_by_state(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """Average property price per state group, highest first."""
    return _by_state(model, "price", "avg_price", key_mode)


def days_on_market_by_state(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """Average days on market per state group over properties, highest first."""
    return _by_state(model, "days_on_market", "avg_dom", key_mode)


def listings_by_status(model: ListingModel) -> DataFrame:
    """Listings per referenced status, largest first."""
    counts = model.listing.groupBy("status_id").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.join(model.status, "status_id").select("status", "cnt")
    return order_by_measure(out, "cnt", "status")


def properties_by_type(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """Properties per property-type group, largest first."""
    spellings = model.property.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("property_id").alias("_first")
    )
    groups = spellings.groupBy(text_key("property_type", key_mode).alias("_kt")).agg(
        F.sum("_cnt").alias("cnt"), F.min_by("property_type", "_first").alias("property_type")
    )
    out = groups.select(F.col("property_type").cast("string").alias("property_type"), "cnt")
    return order_by_measure(out, "cnt", "property_type")


def type_share(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """properties_by_type with each group's percentage of all properties."""
    total = model.property.agg(F.count(F.lit(1))).scalar()
    out = properties_by_type(model, key_mode).withColumn(
        "pct", F.lit(100.0) * F.col("cnt") / total.cast("double")
    )
    return order_by_measure(out, "cnt", "property_type")


def days_on_market_by_status(model: ListingModel) -> DataFrame:
    """Average of the property's days on market over listings, per status."""
    joined = model.listing.select("property_id", "status_id").join(
        model.property.select("property_id", "days_on_market"), "property_id"
    )
    per_status = joined.groupBy("status_id").agg(
        F.sum("days_on_market").alias("_sum"), F.count("days_on_market").alias("_n")
    )
    out = per_status.join(model.status, "status_id").select(
        "status", mean_of("_sum", "_n").alias("avg_dom")
    )
    return order_by_measure(out, "avg_dom", "status")


def price_by_bedrooms(model: ListingModel) -> DataFrame:
    """Average property price per non-NULL bedroom count, ascending."""
    out = (
        model.property.where(F.col("bedrooms").isNotNull())
        .groupBy("bedrooms")
        .agg(mean_of(F.sum("price"), F.count("price")).alias("avg_price"))
    )
    return out.orderBy("bedrooms")


def price_by_year_built(model: ListingModel) -> DataFrame:
    """Property count and average price per non-NULL build year, ascending."""
    out = (
        model.property.where(F.col("year_built").isNotNull())
        .groupBy("year_built")
        .agg(
            F.count(F.lit(1)).alias("properties"),
            mean_of(F.sum("price"), F.count("price")).alias("avg_price"),
        )
    )
    return out.orderBy("year_built")


def top_agents(model: ListingModel, k: int = 10) -> DataFrame:
    """The k agents with the most listings and their share of all listings."""
    total = model.listing.agg(F.count(F.lit(1))).scalar()
    counts = model.listing.groupBy("agent_id").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.join(model.agent, "agent_id").select(
        "listing_agent", "cnt", (F.lit(100.0) * F.col("cnt") / total.cast("double")).alias("pct")
    )
    return top_k(out, "cnt", k, "listing_agent")


def state_spellings(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """city_id with its state group key and the group's spelling (lowest city_id)."""
    keyed = model.city.select("city_id", "state", text_key("state", key_mode).alias("_ks"))
    spelled = keyed.groupBy("_ks").agg(F.min_by("state", "city_id").alias("_state"))
    return keyed.join(spelled, "_ks").select(
        "city_id", "_ks", F.col("_state").cast("string").alias("state_group")
    )


def top_agents_by_state(model: ListingModel, k: int = 3, key_mode: str = CI_AI) -> DataFrame:
    """The k agents with the most listings in each state group."""
    per_city = (
        model.listing.select("property_id", "agent_id")
        .join(model.property.select("property_id", "city_id"), "property_id")
        .groupBy("city_id", "agent_id")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    per_state = (
        per_city.join(state_spellings(model, key_mode), "city_id")
        .groupBy("_ks", "agent_id")
        .agg(F.sum("_cnt").alias("cnt"), F.first("state_group").alias("state"))
        .join(model.agent, "agent_id")
    )
    w = Window.partitionBy("_ks").orderBy(F.col("cnt").desc(), F.col("listing_agent").asc())
    ranked = per_state.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "listing_agent", "cnt")


def table_counts(model: ListingModel) -> DataFrame:
    """Row count of each listing-model table (0 for an empty table)."""
    parts = [
        getattr(model, name).agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit(name).alias("table_name"), "cnt"
        )
        for name in ("property", "listing", "city", "agent", "status")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def property_with_city(model: ListingModel) -> DataFrame:
    """Every property row with the city, state and zipcode of its city row."""
    return model.property.join(model.city, "city_id").select(
        "property_id",
        "address",
        "city_id",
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
    )


def property_city_links(model: ListingModel) -> DataFrame:
    """Property-to-city links, one per property."""
    return model.property.select("property_id", "city_id")


def property_agent_links(model: ListingModel) -> DataFrame:
    """Every (property, agent) pair that a listing joins; unique by construction."""
    return model.listing.select("property_id", "agent_id")


def dashboard_figures(model: ListingModel) -> DataFrame:
    """The dashboard's six reports as one table: report, item, state ('' but for cities) and value."""
    reports = {
        "table_counts": (table_counts(model), "table_name", "cnt"),
        "top_cities_by_price": (top_cities_by_price(model), "city", "avg_price"),
        "listings_by_status": (listings_by_status(model), "status", "cnt"),
        "properties_by_type": (properties_by_type(model), "property_type", "cnt"),
        "days_on_market_by_status": (days_on_market_by_status(model), "status", "avg_dom"),
        "price_by_bedrooms": (price_by_bedrooms(model), "bedrooms", "avg_price"),
    }
    parts = [
        rows.select(
            F.lit(name).alias("report"), F.col(item).cast("string").alias("item"),
            (F.col("state") if "state" in rows.columns else F.lit("")).alias("state"), F.col(value).cast("double").alias("value"),
        )
        for name, (rows, item, value) in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------------- wide grain


def listing_wide(model: ListingModel) -> DataFrame:
    """One row per listing with its property measures, city, state and status."""
    return (
        model.listing.select("listing_id", "property_id", "status_id")
        .join(
            model.property.select(
                "property_id",
                "city_id",
                "price",
                "area_sqft",
                "bedrooms",
                "days_on_market",
                "property_type",
            ),
            "property_id",
        )
        .join(model.city.select("city_id", "city", "state"), "city_id")
        .join(model.status, "status_id")
        .select(
            "listing_id",
            "price",
            "area_sqft",
            "bedrooms",
            "days_on_market",
            "property_type",
            "city",
            "state",
            "status",
        )
    )


def wide_top_cities_by_price(wide: DataFrame, k: int = 10) -> DataFrame:
    """Top k exact (city, state) by average listing price."""
    out = (
        wide.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city", "state")
        .agg(mean_of(F.sum("price"), F.count("price")).alias("avg_price"))
    )
    return top_k(out, "avg_price", k, "city", "state").select(
        "city", "state", "avg_price", city_label("city", "state").alias("label")
    )


def wide_listings_by_status(wide: DataFrame, by: str = "count") -> DataFrame:
    """Listings per exact status, by count (default) or by status text."""
    out = (
        wide.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("num_listings"))
    )
    return order_by_measure(out, "num_listings", "status") if by == "count" else out.orderBy("status")


def wide_listings_by_type(wide: DataFrame) -> DataFrame:
    """Listings per exact property type, largest first."""
    out = (
        wide.where(F.col("property_type").isNotNull())
        .groupBy("property_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return order_by_measure(out, "cnt", "property_type")


def wide_type_share(wide: DataFrame) -> DataFrame:
    """wide_listings_by_type with each type's percentage of typed listings."""
    total = wide.where(F.col("property_type").isNotNull()).agg(F.count(F.lit(1))).scalar()
    out = wide_listings_by_type(wide).withColumn(
        "pct", F.lit(100.0) * F.col("cnt") / total.cast("double")
    )
    return order_by_measure(out, "cnt", "property_type")


def wide_days_on_market_by_status(wide: DataFrame, by: str = "mean") -> DataFrame:
    """Average days on market per exact status, by mean (default) or by status."""
    out = (
        wide.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(mean_of(F.sum("days_on_market"), F.count("days_on_market")).alias("avg_dom"))
    )
    return order_by_measure(out, "avg_dom", "status") if by == "mean" else out.orderBy("status")


def wide_price_by_bedrooms(wide: DataFrame) -> DataFrame:
    """Average listing price per non-NULL bedroom count, ascending."""
    out = (
        wide.where(F.col("bedrooms").isNotNull())
        .groupBy("bedrooms")
        .agg(mean_of(F.sum("price"), F.count("price")).alias("avg_price"))
    )
    return out.orderBy("bedrooms")


def price_vs_area(wide_with_id: DataFrame) -> DataFrame:
    """Scatter points: listings with both a price and a stored area."""
    return wide_with_id.where(F.col("price").isNotNull() & F.col("area_sqft").isNotNull()).select(
        "listing_id", "area_sqft", "price", "property_type", "city", "state", "status"
    )


def histogram_width(lo: Decimal, hi: Decimal, nbins: int = 20) -> Decimal:
    """Smallest 1, 2 or 5 times a power of ten that is at least (hi - lo) / nbins.

    Computed exactly in decimal arithmetic; 1 when all prices are equal.
    """
    span = Decimal(hi) - Decimal(lo)
    if span <= 0:
        return Decimal(1)
    exponent = (span / nbins).adjusted()
    for power in (exponent - 1, exponent, exponent + 1):
        for mantissa in (1, 2, 5):
            width = Decimal(mantissa).scaleb(power)
            if width * nbins >= span:
                return width
    return Decimal(1).scaleb(exponent + 2)


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("property_type", T.StringType()),
        T.StructField("bin_start", T.DoubleType()),
        T.StructField("bin_end", T.DoubleType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def price_histogram(wide: DataFrame, nbins: int = 20, prices: DataFrame | None = None) -> DataFrame:
    """Listings per (property type, price bin) on bins shared by all types.

    ``prices`` may name a table with the same lowest and highest price that is cheaper to
    read than the wide view: the property table, as every property is listed.

    The price range is one tiny aggregate row read on the driver; the bin
    width is then an exact decimal literal and the binning is a hash
    aggregation on (type, bin index).
    """
    priced = wide.where(F.col("price").isNotNull())
    lo, hi = (wide if prices is None else prices).agg(F.min("price"), F.max("price")).first()
    if lo is None:
        return wide.sparkSession.createDataFrame([], HISTOGRAM_SCHEMA)
    width = histogram_width(lo, hi, nbins)
    scale = max(0, -width.as_tuple().exponent)
    int_digits = max(1, width.adjusted() + 1)
    width_lit = F.lit(format(width, "f")).cast(T.DecimalType(min(38, int_digits + scale), scale))
    index = F.floor(F.col("price") / width_lit).cast("long")
    counts = priced.groupBy("property_type", index.alias("_bin")).agg(F.count(F.lit(1)).alias("cnt"))
    def edge(i: Column) -> Column:
        return (i.cast("decimal(20,0)") * width_lit).cast("double")

    return counts.select(
        "property_type",
        edge(F.col("_bin")).alias("bin_start"),
        edge(F.col("_bin") + 1).alias("bin_end"),
        "cnt",
    ).orderBy("property_type", "bin_start")


def price_by_area_band(wide: DataFrame, bands: int = 20) -> DataFrame:
    """Listings and average price per band of stored area, on about ``bands`` round bands.

    The width is 1, 2 or 5 times a power of ten. Bands without listings are absent.
    """
    sized = wide.where(F.col("area_sqft").isNotNull())
    lo, hi = sized.agg(F.min("area_sqft"), F.max("area_sqft")).first()
    width = 1 if lo is None else max(1, int(histogram_width(Decimal(lo), Decimal(hi), bands)))
    band = F.floor(F.col("area_sqft") / width).cast("long") * width
    return (
        sized.groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("cnt"), mean_of(F.sum("price"), F.count("price")).alias("avg_price"))
        .select("band_start", (F.col("band_start") + width).alias("band_end"), "cnt", "avg_price")
        .orderBy("band_start")
    )
