"""Activity jobs: review trends, repeat visits, user cohorts and word usage."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.activity import authors, relationships, trends, visitors, wording
from starledger.sources.tables import read_distinct, read_distinct_pruned, read_table


def business_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly review count, useful votes and mean rating for each business."""
    return trends.business_monthly_ratings(
        read_distinct_pruned(spark, data_dir, "reviews")
    )


def rolling_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily review series per state, with rolling 28-day volume and mean rating."""
    return trends.rolling_review_trend(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )


def review_bursts(
    spark: SparkSession, data_dir: str, min_reviews: int = trends.MIN_BURST_REVIEWS
) -> DataFrame:
    """Detect the days on which a business's review volume spikes."""
    return trends.review_bursts(
        read_distinct_pruned(spark, data_dir, "reviews"), min_reviews
    )


def user_business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, ratings, tips and compliments for each user-business pair."""
    return relationships.user_business_totals(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_distinct_pruned(spark, data_dir, "tips"),
    )


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how a user's rating of a business changes from one review date to the next."""
    return relationships.rating_revisions(
        read_distinct_pruned(spark, data_dir, "reviews")
    )


def tip_prior_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tip to its author's latest rating of the business as of the tip date."""
    return relationships.tip_prior_review(
        read_distinct_pruned(spark, data_dir, "tips"),
        read_distinct_pruned(spark, data_dir, "reviews"),
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for each sign-up cohort, based on review and tip activity."""
    users, reviews, tips = (
        read_table(spark, data_dir, table) for table in ("users", "reviews", "tips")
    )
    return authors.signup_cohort_activity(users, reviews, tips)


def elite_review_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reviews written while the author had elite status with all other reviews, by year."""
    return authors.elite_review_comparison(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "users"),
    )


def review_words_by_label(
    spark: SparkSession, data_dir: str, min_reviews: int = wording.MIN_WORD_REVIEWS
) -> DataFrame:
    """Show which words are associated with negative and positive reviews."""
    return wording.review_words_by_label(
        read_distinct(spark, data_dir, "reviews"), min_reviews
    )


def local_visitor_ratings(
    spark: SparkSession,
    data_dir: str,
    min_businesses: int = visitors.MIN_HOME_BUSINESSES,
) -> DataFrame:
    """Infer each user's home state from their activity and compare how locals and visitors rate each business."""
    tips, businesses = (
        read_table(spark, data_dir, table) for table in ("tips", "businesses")
    )
    return visitors.local_visitor_ratings(
        read_distinct_pruned(spark, data_dir, "reviews"),
        tips,
        businesses,
        min_businesses,
    )
