"""Rule-based review validation and reconciliation of businesses against their reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from starledger.functions.ratings import (
    BAD_RATING_THRESHOLD,
    is_valid_rating,
    valid_stars,
)
from starledger.operators.filters import filter_not_null, filter_by_values
from starledger.operators.joins import balanced_join, flag_unknown
from starledger.sources.tables import replace_table

REQUIRED_REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "date")
REVIEW_RULES = (
    "missing_value",
    "bad_stars",
    "negative_votes",
    "unknown_business",
    "unknown_user",
)


def flag_reviews(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Append a non-null violation flag for each rule. Null values can only violate `missing_value`."""
    return (
        reviews.select(
            "*",
            greatest(*map(isnull, REQUIRED_REVIEW_COLUMNS)).alias("missing_value"),
            coalesce(~is_valid_rating(), lit(False)).alias("bad_stars"),
            (least("useful", "funny", "cool", lit(0)) < 0).alias("negative_votes"),
        )
        .transform(flag_unknown, businesses, "business_id", "unknown_business")
        .transform(flag_unknown, users, "user_id", "unknown_user")
    )


def split_reviews(flagged: DataFrame, path: str) -> DataFrame:
    """Write flagged reviews to the `verdict=valid` and `verdict=quarantined` partitions and return the latter.

    A single partitioned write validates each review once and puts it in exactly one partition.
    """
    status = when(greatest(*REVIEW_RULES), "quarantined").otherwise("valid")
    written = replace_table(
        flagged.withColumn("verdict", status), path, partition_by="verdict"
    )
    return filter_by_values(written, verdict="quarantined").drop("verdict")


def compute_stored_rating_drift(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare the stored and recomputed review count and rating for each business row with a non-null id."""
    review_stats = reviews.groupBy("business_id").agg(
        count("*").alias("counted_reviews"), avg(valid_stars()).alias("counted_stars")
    )
    actual_count = coalesce("counted_reviews", lit(0))
    return balanced_join(
        filter_not_null(businesses, "business_id"),
        review_stats,
        ["business_id"],
        "left",
    ).select(
        "business_id",
        col("review_count").alias("stored_count"),
        actual_count.alias("counted_reviews"),
        (col("review_count") - actual_count).alias("count_gap"),
        col("stars").alias("stored_stars"),
        "counted_stars",
        (
            (col("stars") < BAD_RATING_THRESHOLD)
            != (col("counted_stars") < BAD_RATING_THRESHOLD)
        ).alias("label_differs"),
    )
