"""Extracts: selected rows and columns of the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from starledger.operators.filters import filter_not_null, filter_by_values
from starledger.operators.profile import columns_of_type
from starledger.plans.reports.enrichment import REVIEW_AUTHOR_DETAILS
from starledger.plans.reports.history import PREVIEW_ROWS
from starledger.plans.reports.listings import (
    DEFAULT_CITY,
    DEFAULT_STATE,
    sort_by_popularity,
)
from starledger.sources.tables import read_distinct, read_distinct_pruned


def business_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and postal address of every business."""
    businesses = read_distinct_pruned(spark, data_dir, "businesses")
    return businesses.select(
        "business_id", "name", "address", "city", "state", "postal_code"
    )


def state_businesses(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Extract the full business records for one state."""
    return filter_by_values(read_distinct(spark, data_dir, "businesses"), state=state)


def city_businesses(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Extract the full business records for one city, excluding cities of the same name in other states."""
    return filter_by_values(
        read_distinct(spark, data_dir, "businesses"), state=state, city=city
    )


def unrated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract businesses with a null rating, which the label reports count as good."""
    return read_distinct(spark, data_dir, "businesses").filter(isnull("stars"))


def business_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all businesses by review count, then rating, in descending order."""
    return sort_by_popularity(read_distinct_pruned(spark, data_dir, "businesses"))


def most_reviewed_businesses(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top N businesses by review count, then rating, without a full sort."""
    return business_league_table(spark, data_dir).limit(count)


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract user profiles, renaming columns to avoid collisions with business columns."""
    profiles = read_distinct_pruned(spark, data_dir, "users").select(
        "user_id", *REVIEW_AUTHOR_DETAILS
    )
    return profiles.withColumnsRenamed(REVIEW_AUTHOR_DETAILS)


def user_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all integer counter columns from the users table, excluding identifying columns."""
    users = read_distinct_pruned(spark, data_dir, "users")
    return users.select(*columns_of_type(users))


def tip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tips without the text column."""
    return read_distinct_pruned(spark, data_dir, "tips")


def rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reviews with a non-null rating and ID, as used by the running report, without the text column."""
    return filter_not_null(
        read_distinct_pruned(spark, data_dir, "reviews"), "stars", "review_id"
    )
