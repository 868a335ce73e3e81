"""Comparisons of review and tip activity across user cohorts and segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    explode_outer,
    isnull,
    when,
    year,
)

from starledger.functions.ratings import valid_stars
from starledger.functions.text import list_entries
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join


def get_activity_dates(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Return `user_id` and `date` for every review and tip where both are non-null, keeping duplicates."""
    return filter_not_null(
        reviews.select("user_id", "date").union(tips.select("user_id", "date")),
        "user_id",
        "date",
    )


def signup_cohort_activity(
    users: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Count the users in each sign-up cohort who wrote a review or tip, per year from their sign-up year onwards."""
    cohorts = (
        filter_not_null(users, "user_id", "member_since")
        .groupBy("user_id")
        .agg(year(F.min("member_since")).alias("cohort_year"))
    )
    active_years = (
        get_activity_dates(reviews, tips)
        .select("user_id", year("date").alias("activity_year"))
        .distinct()
    )
    active_user_counts = (
        balanced_join(active_years, cohorts, ["user_id"])
        .filter("activity_year >= cohort_year")
        .groupBy("cohort_year", "activity_year")
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_year").agg(count("*").alias("cohort_size"))
    return balanced_join(active_user_counts, cohort_sizes, ["cohort_year"]).select(
        "cohort_year",
        "activity_year",
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("active_share"),
    )


def elite_review_comparison(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate deduplicated reviews by year and the author's status that year: elite, regular or unknown."""
    valid_years = F.filter(
        list_entries("elite"), lambda entry: entry.rlike(r"\A[0-9]{4}\z")
    )
    # The collected set holds only four-digit years, so it stays small however many rows a user ID has.
    authors = (
        users.select(
            "user_id", explode_outer(valid_years.cast("array<int>")).alias("year")
        )
        .groupBy("user_id")
        .agg(collect_set("year").alias("elite_years"))
    )
    status = (
        when(isnull("elite_years"), "unknown")
        .when(array_contains("elite_years", year("date")), "elite")
        .otherwise("regular")
    )
    return (
        balanced_join(filter_not_null(reviews, "date"), authors, ["user_id"], "left")
        .groupBy(year("date").alias("review_year"), status.alias("author_status"))
        .agg(
            count("*").alias("review_count"),
            avg(valid_stars()).alias("stars_avg"),
            avg("useful").alias("useful_avg"),
        )
    )
