"""Predict business closures to identify listings with a stale `is_open` flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnull,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from starledger.functions.ratings import BAD_RATING_THRESHOLD, valid_stars
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.unions import union_by_name
from starledger.plans.models.training import feature_vector, fit_classifier, log_count
from starledger.session import run_concurrently
from starledger.workspace import materialize_with_metrics

NUM_FOLDS = 5
# Use this quantile of the businesses' last activity dates as the reference date, to ignore outliers.
REFERENCE_DAY_QUANTILE = 0.99


def _build_training_data(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return the `closed` label, listing attributes and activity metrics per business with a valid `is_open`."""
    listings = (
        filter_not_null(businesses, "business_id")
        .groupBy("business_id")
        .agg(
            (F.max(when(col("is_open").isin(0, 1), col("is_open"))) == 0).alias(
                "closed"
            ),
            F.max(valid_stars()).alias("stored_stars"),
            F.max("review_count").alias("stored_count"),
        )
    )
    epoch_day = unix_date("date")
    activity = (
        union_by_name(
            [
                reviews.select("business_id", "date", "stars"),
                tips.select("business_id", "date"),
            ]
        )
        .groupBy("business_id")
        .agg(
            count(epoch_day).alias("events"),
            F.min(epoch_day).alias("first_day"),
            avg(epoch_day).alias("mean_day"),
            F.max(epoch_day).alias("last_day"),
            avg(valid_stars()).alias("review_stars"),
        )
    )
    return balanced_join(
        filter_not_null(listings, "closed"), activity, ["business_id"], "left"
    )


def _build_features(reference_day: float) -> Column:
    days_inactive = greatest(reference_day - col("last_day"), lit(0))
    # Events expected during the inactive period at the historical rate; adding 90 days smooths short histories.
    expected_events = (
        days_inactive * col("events") / (col("last_day") - col("first_day") + 90)
    )
    return feature_vector(
        isnull("last_day"),
        days_inactive,
        log_count(days_inactive),
        log_count(expected_events),
        reference_day - col("mean_day"),
        reference_day - col("first_day"),
        log_count("events"),
        log_count("stored_count"),
        col("stored_stars") - BAD_RATING_THRESHOLD,
        col("review_stars") - BAD_RATING_THRESHOLD,
    )


def predict_business_closures(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return each business's `closed` label and closure probability, given deduplicated reviews and tips.

    Predictions are out-of-fold to avoid label leakage: businesses are hashed into folds by ID,
    and each fold is scored by a model trained on the other folds.
    """
    training_data, metrics = materialize_with_metrics(
        _build_training_data(businesses, reviews, tips),
        present_day=f"percentile(last_day, {REFERENCE_DAY_QUANTILE})",
    )
    examples = training_data.select(
        "business_id", "closed", _build_features(metrics.present_day or 0)
    )
    fold = pmod(xxhash64("business_id"), lit(NUM_FOLDS))

    def score_fold(fold_index: int) -> DataFrame:
        predict = fit_classifier(
            examples.filter(fold != fold_index), col("closed"), penalty=0.01
        )
        return predict(examples.filter(fold == fold_index))

    predictions = union_by_name(
        run_concurrently(businesses.sparkSession, score_fold, range(NUM_FOLDS))
    )
    return predictions.select(
        "business_id", "closed", col("probability").alias("closed_probability")
    )
