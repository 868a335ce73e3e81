"""Model jobs: adjusted ratings, predictions, recommendations, segments, forecasts, topics and anomaly scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.models import (
    closures,
    forecast,
    manipulation,
    ratings,
    recommendations,
    review_scores,
    segments,
    topics,
)
from starledger.plans.models.training import FIRST_SCORED_DAY
from starledger.sources.tables import read_distinct, read_distinct_pruned, read_table


def adjusted_business_ratings(
    spark: SparkSession, data_dir: str, shrinkage: float = ratings.SHRINKAGE
) -> DataFrame:
    """Compute business ratings adjusted for user bias and low review counts."""
    return ratings.compute_adjusted_business_ratings(
        read_distinct_pruned(spark, data_dir, "reviews"), shrinkage
    )


def rating_prediction(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict a user's star rating for a business from historical ratings."""
    return ratings.predict_ratings(
        read_distinct_pruned(spark, data_dir, "reviews"), first_scored_day
    )


def business_recommendations(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    length: int = recommendations.LIST_LENGTH,
) -> DataFrame:
    """Recommend to each user with review history the top `length` businesses they have not reviewed."""
    return recommendations.recommend_businesses(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
        first_scored_day,
        length,
    )


def review_label_classifier(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train a text classifier to label reviews as bad or good, and score later reviews."""
    return review_scores.predict_review_labels(
        read_distinct(spark, data_dir, "reviews"), first_scored_day
    )


def review_usefulness_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict which new reviews will be voted useful, so that they can be shown first."""
    return review_scores.predict_review_usefulness(
        read_distinct(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "users"),
        first_scored_day,
    )


def user_segments(
    spark: SparkSession, data_dir: str, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster users by review activity and engagement received."""
    return segments.cluster_users(read_table(spark, data_dir, "users"), count)


def business_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each business's closure probability to identify stale `is_open` flags."""
    return closures.predict_business_closures(
        read_table(spark, data_dir, "businesses"),
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_distinct_pruned(spark, data_dir, "tips"),
    )


def review_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = forecast.FIRST_FORECAST_DAY,
    days: int = forecast.FORECAST_DAYS,
) -> DataFrame:
    """Forecast each state's daily review volume and return it with the actual counts."""
    return forecast.forecast_review_volume(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
        first_day,
        days,
    )


def review_topics(
    spark: SparkSession, data_dir: str, themes: int = topics.THEMES
) -> DataFrame:
    """Extract review topics and report which drive each business's good and bad ratings."""
    return topics.compute_review_topics(
        read_distinct(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
        themes,
    )


def suspicious_reviewer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users for rating manipulation based on review timing, ratings, account age and friend count."""
    return manipulation.score_suspicious_reviewers(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "users"),
        read_distinct_pruned(spark, data_dir, "businesses"),
    )
