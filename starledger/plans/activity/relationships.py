"""User-business interactions. All transforms expect deduplicated reviews and tips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, when

from starledger.functions.ratings import is_valid_rating, valid_stars
from starledger.functions.totals import sum_or_zero
from starledger.operators.filters import filter_not_null
from starledger.operators.timelines import as_of_join
from starledger.operators.unions import union_by_name
from starledger.sources.schemas import USER_BUSINESS_KEY


def user_business_totals(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Aggregate reviews and tips for each user-business pair with at least one review or tip."""
    events = union_by_name(
        [
            reviews.select(
                *USER_BUSINESS_KEY, "date", "stars", lit(True).alias("review")
            ),
            tips.select(
                *USER_BUSINESS_KEY, "date", "compliment_count", lit(True).alias("tip")
            ),
        ]
    )
    return (
        filter_not_null(events, *USER_BUSINESS_KEY)
        .groupBy(*USER_BUSINESS_KEY)
        .agg(
            count("review").alias("review_count"),
            avg(valid_stars()).alias("stars_avg"),
            count("tip").alias("tip_count"),
            sum_or_zero("compliment_count").alias("compliments"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _compute_daily_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the mean `rating` per user, business and date, ignoring invalid ratings."""
    valid_reviews = filter_not_null(reviews, *USER_BUSINESS_KEY, "date").filter(
        is_valid_rating()
    )
    return valid_reviews.groupBy(*USER_BUSINESS_KEY, "date").agg(
        avg("stars").alias("rating")
    )


def rating_revisions(reviews: DataFrame) -> DataFrame:
    """Label a user's repeat ratings of a business as up, down or same relative to their previous review date."""
    date_window = Window.partitionBy(*USER_BUSINESS_KEY).orderBy("date")
    rating = col("rating")
    previous = lag("rating").over(date_window)
    rating_changes = _compute_daily_ratings(reviews).select(
        *USER_BUSINESS_KEY,
        "date",
        lag("date").over(date_window).alias("previous_date"),
        rating,
        previous.alias("previous_rating"),
        when(rating > previous, "up")
        .when(rating < previous, "down")
        .otherwise("same")
        .alias("direction"),
    )
    return filter_not_null(rating_changes, "previous_date")


def tip_prior_review(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return every tip with its author's latest rating of the business on or before the tip date, if any."""
    ratings = _compute_daily_ratings(reviews).select(
        *USER_BUSINESS_KEY,
        "date",
        col("date").alias("review_date"),
        col("rating").alias("review_stars"),
    )
    return as_of_join(
        tips.select(*USER_BUSINESS_KEY, "date", "compliment_count"),
        ratings,
        USER_BUSINESS_KEY,
    )
