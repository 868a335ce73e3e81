"""Businesses: ratings by location, category, attribute and chain; opening hours, traffic and competitors."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.businesses import competitors, listings, similarity, traffic
from starledger.sources.tables import read_distinct_pruned, read_table


def location_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and label counts by city, with state and overall totals."""
    return listings.location_rating_rollup(
        read_distinct_pruned(spark, data_dir, "businesses")
    )


def top_businesses_per_city(
    spark: SparkSession, data_dir: str, count: int = listings.TOP_N_PER_CITY
) -> DataFrame:
    """Return the top-ranked businesses in each city."""
    return listings.top_businesses_per_city(
        read_distinct_pruned(spark, data_dir, "businesses"), count
    )


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the categories in each state by business count and rating."""
    return listings.category_ratings(
        read_distinct_pruned(spark, data_dir, "businesses")
    )


def attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business ratings by attribute and value."""
    return listings.attribute_ratings(
        read_distinct_pruned(spark, data_dir, "businesses", keep="attributes")
    )


def weekly_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's open days and minutes per week."""
    return listings.weekly_opening_hours(
        read_distinct_pruned(spark, data_dir, "businesses", keep="hours")
    )


def chain_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify chains by business name and summarise ratings across their locations."""
    return listings.chain_ratings(read_distinct_pruned(spark, data_dir, "businesses"))


def business_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reviews, tips and check-ins of each business."""
    return traffic.compute_business_engagement(
        read_table(spark, data_dir, "businesses"),
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_distinct_pruned(spark, data_dir, "tips"),
        read_table(spark, data_dir, "checkins"),
    )


def checkin_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's check-ins by day of week and hour."""
    return traffic.compute_checkin_weekly_profile(
        read_table(spark, data_dir, "checkins")
    )


def nearby_competitors(
    spark: SparkSession, data_dir: str, metres: float = competitors.SHORT_WALK_METRES
) -> DataFrame:
    """Count each business's same-category competitors within a given radius."""
    return competitors.nearby_competitors(
        read_table(spark, data_dir, "businesses"), metres
    )


def similar_businesses(
    spark: SparkSession, data_dir: str, min_shared: int = similarity.MIN_SHARED_USERS
) -> DataFrame:
    """Find pairs of businesses with shared reviewers and compute their Jaccard similarity."""
    return similarity.similar_businesses(
        read_table(spark, data_dir, "reviews"), min_shared
    )
