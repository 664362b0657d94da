"""Market comparisons: properties against similar ones, and states from month to month."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatefold.functions.parse import parse_price
from estatefold.functions.text import CI_AI, strip_text, text_key
from estatefold.operators.listing_model import PROPERTY_KEY, ListingModel, ModelBuild
from estatefold.operators.reports import mean_of, state_spellings
from estatefold.session import written

ALIKE = ["k_city", "k_state", "k_type", "bedrooms"]


def price_against_comparables(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """Each priced property against the median of the others of its city, state, type and bedrooms.

    Taking one price out of a sorted group moves its median by one place at most, so the median
    of the others follows from the three prices at the middle of the whole group. These are found
    by adding up how often each price occurs; no property meets another. Returns property_id,
    price, comparables (the others), median_price and ratio (price to median); NULL bedrooms agree.
    """
    priced = model.property.where("price IS NOT NULL").join(model.city, "city_id").select(
        "property_id", "price",
        text_key("city", key_mode).alias("k_city"),
        text_key("state", key_mode).alias("k_state"),
        text_key("property_type", key_mode).alias("k_type"),
        F.coalesce("bedrooms", F.lit(-1)).alias("bedrooms"),  # parsed counts are never negative
    )
    priced = written(priced, "priced-properties")
    group = Window.partitionBy(*ALIKE)
    prices = priced.groupBy(*ALIKE, "price").agg(F.count(F.lit(1)).alias("times"))
    prices = prices.withColumn("upto", F.sum("times").over(group.orderBy("price"))).withColumn("size", F.sum("times").over(group))
    middle = F.floor(F.col("size") / 2)
    place = lambda i: F.max(F.when((F.col("upto") - F.col("times") < middle + i) & (middle + i <= F.col("upto")), F.col("price")))
    middles = prices.groupBy(*ALIKE, "size").agg(place(0).alias("a"), place(1).alias("b"), place(2).alias("c"))

    low = F.when(F.col("price") > F.col("a"), F.col("a")).otherwise(F.col("b"))
    high = F.when(F.col("price") > F.col("b"), F.col("b")).otherwise(F.col("c"))
    median = F.when(F.col("size") % 2 == 0, low.cast("double")).otherwise((low + high).cast("double") / 2)
    return priced.join(middles, ALIKE).select(
        "property_id", "price", (F.col("size") - 1).alias("comparables"), F.when(F.col("size") > 1, median).alias("median_price")
    ).withColumn("ratio", F.try_divide(F.col("price").cast("double"), "median_price"))


def monthly_market_trend(build: ModelBuild, key_mode: str = CI_AI) -> DataFrame:
    """New listings and their average price per state and month, and its change on the month before.

    A listing counts in the month in which its first record was received. change_pct is NULL if
    the calendar month before has no average price or one of 0.
    """
    month = F.trunc(F.to_date("received_at"), "month")
    new = build.keyed["listing_new"].select("property_id", month.alias("month"))
    per_city = new.join(build.model.property.select("property_id", "city_id", "price"), "property_id").groupBy("city_id", "month").agg(
        F.count(F.lit(1)).alias("new_listings"), F.sum("price").alias("total"), F.count("price").alias("priced")
    )
    months = per_city.join(state_spellings(build.model, key_mode), "city_id").groupBy("_ks", "month").agg(
        F.first("state_group").alias("state"), F.sum("new_listings").alias("new_listings"),
        mean_of(F.sum("total"), F.sum("priced")).alias("avg_price"),
    )
    by_month = Window.partitionBy("_ks").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    before = F.when(follows, F.lag("avg_price").over(by_month))
    change = F.lit(100.0) * (F.try_divide(F.col("avg_price"), before) - 1)
    return months.select("state", "month", "new_listings", "avg_price", change.alias("change_pct"))


def _month_levels(months: list[date], changes: list[tuple[date, date, int, float]]) -> list[tuple[date, int, float | None]]:
    """Per month, its number of pairs and its price index, from (month, later month, pairs, summed log change)."""
    at = {month: i for i, month in enumerate(months)}
    weights, pull = np.zeros((len(months), len(months))), np.zeros(len(months))
    for earlier, later, pairs, change in changes:
        i, j = at[earlier], at[later]
        weights[i, j] += pairs
        weights[j, i] += pairs
        pull[i] -= change
        pull[j] += change
    pairs = weights.sum(axis=1)
    linked = np.arange(len(months)) == pairs.argmax()  # the base month, the first of equals
    while (more := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    free = np.flatnonzero(linked & (np.arange(len(months)) != pairs.argmax()))
    levels = np.zeros(len(months))
    levels[free] = np.linalg.solve((np.diag(pairs) - weights)[np.ix_(free, free)], pull[free])
    return [(m, int(n), float(100 * np.exp(b)) if known else None) for m, n, b, known in zip(months, pairs, levels, linked, strict=True)]


def same_home_price_index(records: DataFrame) -> DataFrame:
    """A monthly price index that compares each home only with itself, from ``model_records``.

    A home's price in a month is that of its last record there with a price above 0. Each such
    month and the home's next one form a pair. The index is the least-squares fit to the
    logarithms of all pairs' price changes, 100 in the month in most pairs (ties: the earliest) and
    NULL where no chain of pairs leads there. Returns month, pairs and price_index.

    Spark adds up the pairs per two months; only these sums, at most the square of the number of
    calendar months, are solved on the driver.
    """
    priced = records.select(*PROPERTY_KEY, "received_at", "row_ord", parse_price(strip_text("raw_price")).alias("price")).where("price > 0")
    homes = priced.groupBy(*PROPERTY_KEY, F.trunc(F.to_date("received_at"), "month").alias("month")).agg(
        F.max_by("price", F.struct("received_at", "row_ord")).cast("double").alias("price")
    )
    by_month = Window.partitionBy(*PROPERTY_KEY).orderBy("month")
    steps = homes.select("month", F.lead("month").over(by_month).alias("later"), F.ln(F.lead("price").over(by_month) / F.col("price")).alias("change"))
    sums = steps.groupBy("month", "later").agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change")).orderBy("month", "later").collect()
    months = sorted({r.month for r in sums})
    levels = _month_levels(months, [tuple(r) for r in sums if r.later]) if months else []
    return records.sparkSession.createDataFrame(levels, "month date, pairs long, price_index double")
