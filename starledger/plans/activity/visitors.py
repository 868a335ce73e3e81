"""Compare local and visitor ratings, inferring each user's home state from their activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, max_by, when

from starledger.functions.ratings import is_valid_rating
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.sources.schemas import USER_BUSINESS_KEY

MIN_HOME_BUSINESSES = 2


def _resolve_business_states(businesses: DataFrame) -> DataFrame:
    """Return the `state` of each business that has exactly one distinct non-empty state."""
    grouped = businesses.filter("state != ''").groupBy("business_id")
    return (
        grouped.agg(F.min("state").alias("state"), F.max("state").alias("last"))
        .filter("state = last")
        .drop("last")
    )


def _infer_home_states(
    visits: DataFrame, business_states: DataFrame, min_businesses: int
) -> DataFrame:
    """Infer each user's `home` state from the businesses with a known state that they visited.

    The home state must account for a strict majority of those businesses and for at least
    `min_businesses` of them. Users with no such state are omitted.
    """
    return (
        balanced_join(
            filter_not_null(visits, *USER_BUSINESS_KEY).distinct(),
            business_states,
            ["business_id"],
        )
        .groupBy("user_id", "state")
        .count()
        .groupBy("user_id")
        .agg(
            max_by("state", "count").alias("home"),
            F.max("count").alias("at_home"),
            F.sum("count").alias("overall"),
        )
        .filter(
            (2 * col("at_home") > col("overall")) & (col("at_home") >= min_businesses)
        )
        .select("user_id", "home")
    )


def local_visitor_ratings(
    reviews: DataFrame,
    tips: DataFrame,
    businesses: DataFrame,
    min_businesses: int = MIN_HOME_BUSINESSES,
) -> DataFrame:
    """Compute local and visitor review counts and average ratings for each business with a known state.

    Expects deduplicated reviews and counts only those with a valid rating. Reviews by users with no
    known home state are counted separately.
    """
    business_states = _resolve_business_states(businesses)
    home_states = _infer_home_states(
        reviews.select(*USER_BUSINESS_KEY).union(tips.select(*USER_BUSINESS_KEY)),
        business_states,
        min_businesses,
    )
    is_local = col("home") == col("state")
    return (
        balanced_join(
            reviews.filter(is_valid_rating()), business_states, ["business_id"]
        )
        .transform(balanced_join, home_states, ["user_id"], "left")
        .groupBy("business_id", "state")
        .agg(
            count_if(is_local).alias("local_reviews"),
            count_if(~is_local).alias("visitor_reviews"),
            count_if(is_local.isNull()).alias("unknown_reviews"),
            avg(when(is_local, col("stars"))).alias("local_stars_avg"),
            avg(when(~is_local, col("stars"))).alias("visitor_stars_avg"),
        )
    )
