"""Homes behind property rows: rows that mean one home, and what the feed told of each over time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatefold.functions.parse import parse_price
from estatefold.functions.text import CI_AI, strip_text, text_key
from estatefold.operators.keys import first_wins
from estatefold.operators.listing_model import PROPERTY_KEY, STATUS_KEY, ListingModel, ModelBuild

PLACE = ["k_city", "k_state", "k_zipcode"]


def plain_zipcode(zipcode: Column | str) -> Column:
    """The part before the first '-', with leading zeros up to five characters; '' stays ''."""
    short = F.substring_index(zipcode, "-", 1)
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(5) - F.char_length(short), F.lit(0))), short)
    return F.when(short == "", short).otherwise(padded)


def split_homes(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """Property rows that mean one home: property_id and kept_id, for homes of two rows or more.

    Rows with an address, city, state and zipcode are one home if all four agree. A row that
    leaves some of the last three blank joins the home that agrees in the others, unless none or
    more than one does. The kept row is the home's complete row with the lowest id.

    A home is found by equality only: for each choice of blank fields, homes are grouped by the
    fields left, and those that are alone in their group can be joined by rows with these blanks.
    """
    rows = model.property.select("property_id", "address", "city_id").join(model.city, "city_id").select(
        "property_id",
        text_key("address", key_mode).alias("k_address"),
        text_key("city", key_mode).alias("k_city"),
        text_key("state", key_mode).alias("k_state"),
        text_key(plain_zipcode("zipcode"), key_mode).alias("k_zipcode"),
    ).where("k_address <> ''")
    blanks = F.concat_ws(",", *[F.when(F.col(c) == "", F.lit(c)) for c in PLACE])
    rows = rows.withColumn("blanks", blanks)
    complete = rows.where("blanks = ''")
    homes = complete.groupBy("k_address", *PLACE).agg(F.min("property_id").alias("kept_id"))

    choices = [c for n in (1, 2, 3) for c in combinations(PLACE, n)]
    without = F.explode(
        F.array(*[
            F.struct(F.lit(",".join(choice)).alias("blanks"), *[F.lit("").alias(c) if c in choice else F.col(c) for c in PLACE])
            for choice in choices
        ])
    )
    only = (
        homes.select("k_address", "kept_id", without.alias("seen")).select("k_address", "kept_id", "seen.*")
        .groupBy("k_address", "blanks", *PLACE).agg(F.count(F.lit(1)).alias("homes"), F.min("kept_id").alias("kept_id"))
        .where("homes = 1")
    )
    joined = rows.where("blanks <> ''").join(only, ["k_address", "blanks", *PLACE]).select("property_id", "kept_id")
    members = complete.join(homes, ["k_address", *PLACE]).select("property_id", "kept_id").unionByName(joined)
    several = members.groupBy("kept_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return members.join(several, "kept_id").select("property_id", "kept_id")


def merged_tables(model: ListingModel, homes: DataFrame) -> dict[str, DataFrame]:
    """The property and listing tables with each home as its kept row.

    Listings of dropped rows move to the kept one; of an agent's listings there the one with the
    lowest id stays.
    """
    dropped = homes.where("property_id <> kept_id")
    listing = model.listing.join(dropped, "property_id", "left").withColumn("property_id", F.coalesce("kept_id", "property_id"))
    return {
        "property": model.property.join(dropped, "property_id", "left_anti").select(*model.property.columns),
        "listing": first_wins(listing, ["property_id", "agent_id"], "listing_id").select(*model.listing.columns),
    }


def property_history(build: ModelBuild) -> DataFrame:
    """Each property's price and status over time, as periods of unchanged values.

    Records count by received_at, ties by row_ord, and copies once. Returns property_id, version
    (1, 2, ...), price, status, valid_from, valid_to (NULL for the last period) and records.

    Runs of equal records are found within each day, and the days of a property are then put
    together. So no task sorts all records of a property, however many it has.
    """
    day = Window.partitionBy("property_id", "day")
    in_day = day.orderBy("received_at", "row_ord")
    before = lambda c: F.lag(c).over(in_day)
    same = F.col("price").eqNullSafe(before("price")) & F.col("k_status").eqNullSafe(before("k_status"))
    records = build.records.select(
        *PROPERTY_KEY, *STATUS_KEY, "row_ord", "received_at", F.to_date("received_at").alias("day"), parse_price(strip_text("raw_price")).alias("price")
    )
    runs = (
        records.join(build.keyed["property"], PROPERTY_KEY)
        .withColumn("starts", (before("row_ord").isNull() | ~same).cast("int"))
        .withColumn("again", F.col("row_ord").eqNullSafe(before("row_ord")))
        .withColumn("run", F.sum("starts").over(in_day))
        .groupBy("property_id", "day", "run")
        .agg(
            F.min("received_at").alias("since"), F.min("price").alias("price"), F.min("k_status").alias("k_status"),
            F.count_if(~F.col("again")).alias("records"),
        )
        .withColumn("until", F.lead("since").over(day.orderBy("run")))
    )

    values = F.struct("price", "k_status")
    days = runs.groupBy("property_id", "day").agg(
        F.min_by(values, "run").alias("first"), F.max_by(values, "run").alias("last"), F.max("run").alias("runs"),
        F.min(F.when(F.col("run") == 1, F.col("since"))).alias("first_since"),
        F.min(F.when(F.col("run") == 2, F.col("since"))).alias("second_since"),
    )
    by_day = Window.partitionBy("property_id").orderBy("day")
    days = (
        days.withColumn("goes_on", F.coalesce(F.col("first") == F.lag("last").over(by_day), F.lit(False)).cast("int"))
        .withColumn("change", F.when(F.col("goes_on") == 1, F.col("second_since")).otherwise(F.col("first_since")))
        .select(
            "property_id", "day", "goes_on",
            F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
            F.min("change").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next_change"),
        )
    )
    periods = runs.join(days, ["property_id", "day"]).groupBy(
        "property_id", (F.col("earlier") + F.col("run") - F.col("goes_on")).cast("int").alias("version")
    ).agg(
        F.min("price").alias("price"), F.min("k_status").alias("k_status"), F.min("since").alias("valid_from"),
        F.max(F.coalesce("until", "next_change")).alias("valid_to"), F.sum("records").alias("records"),
    )
    return periods.join(build.keyed["status"].select("status", *STATUS_KEY), STATUS_KEY).select(
        "property_id", "version", "price", "status", "valid_from", "valid_to", "records"
    )
