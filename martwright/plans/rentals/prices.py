"""Estimate nightly prices from listing features, to impute missing prices and detect outliers.

Log price is modeled as a sum of effects, one per feature: property type, bedrooms, neighborhood and each amenity.
Feature cardinality grows with the data, so the effects are held in DataFrames and fitted to the residuals in a few
iterations of joins and aggregations. Predictions are out-of-fold: each listing is estimated from the other folds
only, so its own price never leaks into its estimate.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numerals import is_finite
from martwright.operators.joins import lookup
from martwright.session import materialize
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ESTIMATES = "rentals.price_estimates"
ERRORS = "audit.price_errors"

NUM_FOLDS = 5
MIN_EXAMPLES = 10
NUM_ITERATIONS = 4
# Shrinks each feature's effect toward zero, as if this many extra listings with zero residual had the feature.
PRIOR_WEIGHT = 1
# Variance in the effects below this threshold is floating-point noise.
MIN_VARIANCE = 1e-12


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Return ``listing_id``, ``price`` and ``estimated_price``, which is null only if there are too few examples."""
    features = _extract_features(listings)
    examples = features.dropna(subset=["log_price"])
    if len(examples.select("listing_id").distinct().take(MIN_EXAMPLES)) < MIN_EXAMPLES:
        return listings.select(
            "listing_id", "price", F.lit(None).cast("double").alias("estimated_price")
        )

    # Each fold needs training examples from other folds. If they all hash to one fold, retry with the next seed.
    for seed in count():
        predictions = features.withColumn(
            "fold",
            F.pmod(F.xxhash64(F.lit(seed), "listing_id"), F.lit(NUM_FOLDS)).cast("int"),
        )
        target_means = predictions.select(
            [F.avg(_training_target(k)) for k in range(NUM_FOLDS)]
        ).first()
        if None not in tuple(target_means):
            break
    predictions = predictions.withColumn("fits", F.lit(list(target_means)))
    for _ in range(NUM_ITERATIONS):
        predictions = _run_boosting_iteration(predictions)

    # Round to mask nondeterministic floating-point summation order, and clamp to keep exp finite and positive.
    estimate = F.exp(
        F.least(
            F.greatest(F.round(F.get("fits", "fold"), 6), F.lit(-700.0)), F.lit(700.0)
        )
    )
    return predictions.select("listing_id", "price", estimate.alias("estimated_price"))


def _extract_features(listings: DataFrame) -> DataFrame:
    amenities = F.transform(
        F.array_compact("amenities"), lambda name: F.concat(F.lit("has="), name)
    )
    base_features = [
        F.concat_ws("=", F.lit(name), name)
        for name in ("property_type", "bedrooms", "neighborhood_id")
    ]
    features = F.array_union(F.array(base_features), F.coalesce(amenities, F.array()))
    return listings.select(
        "listing_id",
        "price",
        F.transform(features, lambda feature: F.xxhash64(feature)).alias("traits"),
        F.when(is_finite(F.col("price")), F.log("price")).alias("log_price"),
    )


def _training_target(fold: int) -> Column:
    """Return the log price for rows in the training set of ``fold``, and null for its held-out rows."""
    return F.when(F.col("fold") != fold, F.col("log_price"))


def _run_boosting_iteration(predictions: DataFrame) -> DataFrame:
    """Estimate each feature's effect as its smoothed mean residual, and update each fold's ``fits`` with their sum.

    Correlated features would count the same residual several times, so the step size is fitted by least squares.
    """
    residuals = [_training_target(k) - F.col("fits")[k] for k in range(NUM_FOLDS)]
    exploded = predictions.withColumn("trait", F.explode("traits"))
    means = [
        F.coalesce(F.sum(residual) / (F.count(residual) + PRIOR_WEIGHT), F.lit(0.0))
        for residual in residuals
    ]
    effects = materialize(
        exploded.groupBy("trait").agg(F.array(means).alias("effects")), "price-effects"
    )
    effect_sums = F.array([F.sum(F.col("effects")[k]) for k in range(NUM_FOLDS)]).alias(
        "moves"
    )
    updates = (
        lookup(exploded.select("listing_id", "trait"), effects, "trait")
        .groupBy("listing_id")
        .agg(effect_sums)
    )

    observation, metrics = Observation(), []
    for k, residual in enumerate(residuals):
        update = F.when(residual.isNotNull(), F.col("moves")[k])
        step_size = F.covar_pop(residual, update) / (F.var_pop(update) + MIN_VARIANCE)
        metrics += [
            step_size.alias(f"step_{k}"),
            (F.avg(residual) - step_size * F.avg(update)).alias(f"offset_{k}"),
        ]
    with_updates = materialize(
        predictions.join(updates, "listing_id").observe(observation, *metrics),
        "price-fits",
    )
    coefs = observation.get
    fits = [
        F.col("fits")[k] + coefs[f"offset_{k}"] + coefs[f"step_{k}"] * F.col("moves")[k]
        for k in range(NUM_FOLDS)
    ]
    return with_updates.withColumn("fits", F.array(fits)).drop("moves")


def price_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error in log price of the estimates and of a median-price baseline."""
    examples = estimates.where((F.col("price") > 0) & is_finite(F.col("price")))
    median = examples.select(F.percentile_approx("price", 0.5)).scalar()
    return examples.withColumn("median", median).select(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.log("estimated_price") - F.log("price"))).alias("held_out_error"),
        F.avg(F.abs(F.log("median") - F.log("price"))).alias("constant_error"),
    )


def store_estimates(draft: Draft, listings: DataFrame) -> Counts:
    """Store the price estimates, along with the model and baseline error metrics."""
    row_counts = draft.write(replace(ESTIMATES, estimate_prices(listings)))
    draft.write(replace(ERRORS, price_errors(draft.read(ESTIMATES))))
    log.info("Price estimates: %s", draft.read(ERRORS).first().asDict())
    return {"listings": row_counts[ESTIMATES]}


def estimate_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's actual price and the price estimated from its features."""
    warehouse = Warehouse.scratch(spark, "prices")
    warehouse.apply(store_estimates, read_table(spark, data_dir, "listings"))
    return warehouse.read(ESTIMATES)
