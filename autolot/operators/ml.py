"""Price estimation and market segments with Spark ML pipelines."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.functions.parse import year_from_text

CATEGORICAL = ["model", "body_style", "origin", "condition", "location"]


def listing_features(staging: DataFrame, reference_year: int = 2024) -> DataFrame:
    """Model inputs of staging listings: categorical texts, age and km, and log price."""
    year = year_from_text("year_raw")
    return staging.select(
        "listing_id", "link", "price",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
        F.coalesce(year, F.lit(reference_year)).cast("double").alias("year"),
        F.coalesce(F.col("km"), F.lit(0)).cast("double").alias("km"),
    ).withColumn("label", F.when(F.col("price") > 0, F.log(F.col("price").cast("double"))))


def fit_price_model(train: DataFrame, max_iter: int = 40, seed: int = 11):
    """Gradient-boosted trees on indexed categories, year and km, predicting log price."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    indexers = [i.fit(train) for i in indexers]
    # A tree needs a bin for every value of a category, and one for values not seen in training.
    bins = max(512, *(len(i.labels) + 1 for i in indexers))
    assembler = VectorAssembler(inputCols=[f"{c}_i" for c in CATEGORICAL] + ["year", "km"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5, maxBins=bins,
                       seed=seed)
    return Pipeline(stages=[*indexers, assembler, gbt]).fit(train)


def price_estimates(staging: DataFrame, holdout_fraction: float = 0.2, seed: int = 11) -> tuple[DataFrame, dict]:
    """Estimated prices of unpriced listings, and held-out accuracy of the model.

    Priced listings are split by a hash of the link into training and held-out
    parts (deterministic); the model is scored on the held-out part by median
    absolute percentage error, then refit on all priced listings.
    """
    feats = listing_features(staging)
    priced = feats.filter(F.col("label").isNotNull())
    bucket = F.pmod(F.xxhash64("link"), F.lit(100)) < int(holdout_fraction * 100)
    train, test = priced.filter(~bucket), priced.filter(bucket)
    model = fit_price_model(train, seed=seed)
    scored = model.transform(test).select(
        F.abs(F.exp("prediction") - F.col("price")) / F.col("price")).toDF("ape")
    mape = scored.agg(F.percentile_approx("ape", 0.5, 10000).alias("m")).first()["m"]
    final = fit_price_model(priced, seed=seed)
    unpriced = feats.filter(F.col("label").isNull())
    out = final.transform(unpriced).select(
        "listing_id", "link", *CATEGORICAL, F.col("year").cast("int").alias("year"), F.col("km").cast("long").alias("km"),
        F.round(F.exp("prediction")).cast("long").alias("estimated_price"))
    return out, {"holdout_median_ape": mape}


def price_segments(staging: DataFrame, k: int = 6, reference_year: int = 2024, seed: int = 5) -> DataFrame:
    """k-means segments of priced listings over log price, age and km (standardised)."""
    feats = listing_features(staging, reference_year).filter(F.col("label").isNotNull()).withColumn(
        "age", F.lit(float(reference_year)) - F.col("year"))
    assembler = VectorAssembler(inputCols=["label", "age", "km"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select(
        "listing_id", "link", "model", "price", F.col("age").cast("int").alias("age"),
        F.col("km").cast("long").alias("km"), F.col("segment").cast("int").alias("segment"))
