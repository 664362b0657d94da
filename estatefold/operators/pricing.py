"""List-price estimation from property features with Spark MLlib.

A linear model of log price on property type, state, bedrooms, bathrooms,
stored area and build year. Categorical features are one-hot encoded; missing
numbers are replaced by the training mean plus a missing-value indicator, so
every property gets an estimate. Training is a distributed L-BFGS fit (tree
aggregation of gradients), and scoring is a per-row projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.functions.text import CI_AI, text_key
from estatefold.operators.listing_model import ListingModel
from estatefold.session import written

NUMERIC = ["bedrooms", "bathrooms", "area_sqft", "year_built"]
CATEGORICAL = ["type_key", "state_key"]


def _category(key) -> F.Column:
    # MLlib feature metadata cannot name a category '', so blanks get a label.
    return F.when(key == F.lit(""), F.lit("(blank)")).otherwise(key)


def property_features(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """One row per property: id, price, split and raw features."""
    return model.property.join(model.city.select("city_id", "state"), "city_id").select(
        "property_id",
        F.col("price").cast("double").alias("price"),
        _category(text_key("property_type", key_mode)).alias("type_key"),
        _category(text_key("state", key_mode)).alias("state_key"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        # A stable 80/20 split of the properties by id.
        F.when(F.abs(F.xxhash64("property_id")) % 5 == 0, F.lit("holdout"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def _prepared(features: DataFrame, means: dict[str, float]) -> DataFrame:
    cols = []
    for c in NUMERIC:
        cols.append(F.coalesce(F.col(c), F.lit(means.get(c) or 0.0)).alias(f"{c}_filled"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    return features.select("*", *cols)


def fit_price_model(features: DataFrame, reg_param: float = 0.01) -> tuple[PipelineModel, dict]:
    """Fit the log-price model on the training split of properties with a positive price."""
    train = features.where((F.col("split") == "train") & (F.col("price") > 0))
    means = train.agg(*[F.avg(c).alias(c) for c in NUMERIC]).first().asDict()
    prepared = _prepared(train, means).withColumn("label", F.log("price"))
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(
            inputCols=[f"{c}_vec" for c in CATEGORICAL]
            + [f"{c}_filled" for c in NUMERIC]
            + [f"{c}_missing" for c in NUMERIC],
            outputCol="features",
        ),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(prepared), means


def estimate_prices(model: ListingModel, key_mode: str = CI_AI) -> DataFrame:
    """property_id, split, price and estimated_price for every property."""
    # Read several times by the fit and once more for the estimates.
    features = written(property_features(model, key_mode), "price-features")
    fitted, means = fit_price_model(features)
    scored = fitted.transform(_prepared(features, means))
    return scored.select(
        "property_id",
        "split",
        F.col("price").cast("decimal(15,2)").alias("price"),
        F.round(F.exp("prediction"), 2).cast("decimal(15,2)").alias("estimated_price"),
    )
