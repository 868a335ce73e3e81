"""Estimates: distinct user counts, percentiles and heavy hitters from sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starledger.operators.dedup import drop_duplicate_rows
from starledger.plans.estimates import sketches
from starledger.sources.tables import read_table, replace_table
from starledger.workspace import output_folder


def approx_city_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who reviewed businesses in each city."""
    return sketches.approx_city_reviewers(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly user sketches and use them to estimate monthly and trailing 12-month active users."""
    reviews = read_table(spark, data_dir, "reviews")
    tips = read_table(spark, data_dir, "tips")
    monthly_sketches = sketches.build_monthly_user_sketches(reviews, tips)
    return sketches.estimate_active_user_trend(
        replace_table(
            monthly_sketches, f"{output_folder(spark, output_dir)}/monthly_users"
        )
    )


def approx_review_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of useful votes and text length for good and bad reviews."""
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "text_length", length("text")
    )
    return sketches.estimate_review_percentiles(drop_duplicate_rows(reviews, ["text"]))


def approx_dominant_ids(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy hitters: businesses and users that account for at least a given share of the stored reviews."""
    return sketches.approx_dominant_ids(
        read_table(spark, data_dir, "reviews"), ["business_id", "user_id"], share
    )
