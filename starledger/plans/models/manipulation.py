"""Heuristic detection of rating manipulation.

No single signal is conclusive, and there is no labelled training data. The score is a weighted sum
of signals, which are returned alongside it, and is intended to prioritise users for manual review.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    least,
    lit,
    nvl2,
    try_divide,
)

from starledger.functions.ratings import MAX_STARS, MIN_STARS, valid_stars
from starledger.operators.joins import balanced_join, enrich
from starledger.plans.activity.trends import review_bursts
from starledger.plans.models.ratings import filter_valid_ratings
from starledger.plans.social.friendships import count_friends, build_friend_edges
from starledger.sources.schemas import USER_BUSINESS_KEY
from starledger.workspace import materialize

NEW_ACCOUNT_DAYS = 30
# A business's stored rating counts as this many reviews in the consensus rating.
STORED_RATING_WEIGHT = 3
# Pseudo-count of normal reviews added per user, so a single anomalous review has limited impact.
SCORE_SMOOTHING = 1.0
FULL_DEVIATION_STARS = 3.0
SIGNAL_WEIGHTS = {
    "burst_share": 0.30,
    "deviation": 0.25,
    "new_account_share": 0.15,
    "extreme_share": 0.10,
    "repeat_share": 0.10,
    "isolation": 0.10,
}


def _aggregate_user_business_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate ratings per user and business, with counts of extreme, burst and new-account ratings."""
    signup_dates = users.groupBy("user_id").agg(
        F.min("member_since").alias("member_since")
    )
    bursts = review_bursts(ratings).select(
        "business_id", "date", lit(True).alias("in_burst")
    )
    return (
        balanced_join(ratings, bursts, ["business_id", "date"], "left")
        .transform(balanced_join, signup_dates, ["user_id"], "left")
        .groupBy(*USER_BUSINESS_KEY)
        .agg(
            F.count("*").alias("ratings"),
            F.sum("stars").alias("stars_sum"),
            F.count("in_burst").alias("in_bursts"),
            count_if(col("stars").isin(MIN_STARS, MAX_STARS)).alias("extremes"),
            count_if(datediff("date", "member_since") <= NEW_ACCOUNT_DAYS).alias(
                "while_new"
            ),
        )
    )


def _with_deviation(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add the absolute deviation of the user's mean rating from the leave-one-out consensus, or null if none."""
    totals = pairs.groupBy("business_id").agg(
        F.sum("ratings").alias("crowd"), F.sum("stars_sum").alias("crowd_stars")
    )
    stored_ratings = businesses.groupBy("business_id").agg(
        avg(valid_stars()).alias("stars")
    )
    stored_weight = nvl2("stored_stars", lit(STORED_RATING_WEIGHT), lit(0))
    consensus = try_divide(
        col("crowd_stars")
        - col("stars_sum")
        + stored_weight * coalesce("stored_stars", lit(0)),
        col("crowd") - col("ratings") + stored_weight,
    )
    business_stats = enrich(
        totals, stored_ratings, "business_id", {"stars": "stored_stars"}
    )
    deviation = F.abs(col("stars_sum") / col("ratings") - consensus)
    return balanced_join(pairs, business_stats, ["business_id"]).withColumn(
        "deviation", deviation
    )


def score_suspicious_reviewers(
    reviews: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute a `suspicion_score` from 0 to 1 for each user with a valid rating, given deduplicated reviews.

    The share columns are the fractions of a user's ratings that were posted during a review burst,
    posted in the account's first month, one or five stars, or repeat ratings of the same business.
    """
    ratings = materialize(
        filter_valid_ratings(reviews).select(*USER_BUSINESS_KEY, "date", "stars")
    )
    pairs = _with_deviation(
        materialize(_aggregate_user_business_ratings(ratings, users)), businesses
    )

    def share_of_ratings(count: Column) -> Column:
        return F.sum(count) / F.sum("ratings")

    signals = pairs.groupBy("user_id").agg(
        F.sum("ratings").alias("review_count"),
        share_of_ratings(col("in_bursts")).alias("burst_share"),
        share_of_ratings(col("while_new")).alias("new_account_share"),
        share_of_ratings(col("extremes")).alias("extreme_share"),
        share_of_ratings(col("ratings") - 1).alias("repeat_share"),
        coalesce(avg("deviation"), lit(0.0)).alias("stars_deviation"),
    )
    features = balanced_join(
        signals, count_friends(build_friend_edges(users)), ["user_id"], "left"
    ).fillna({"friend_count": 0})
    scaled = features.withColumns(
        {
            "deviation": least(col("stars_deviation") / FULL_DEVIATION_STARS, lit(1.0)),
            "isolation": 1 / (1 + col("friend_count")),
        }
    )
    raw_score = sum(col(signal) * weight for signal, weight in SIGNAL_WEIGHTS.items())
    confidence = col("review_count") / (col("review_count") + SCORE_SMOOTHING)
    return scaled.select(
        *features.columns, (raw_score * confidence).alias("suspicion_score")
    )
