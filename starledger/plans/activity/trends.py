"""Review volume and ratings over time. All transforms expect deduplicated reviews.

Reviews are pre-aggregated by day or month, so window partition sizes are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, try_divide

from starledger.functions.ratings import valid_stars
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.timelines import day_range_window, fill_missing_days, so_far

TREND_WINDOW_DAYS = 28
MIN_BURST_REVIEWS = 5


def _period_aggregates() -> list[Column]:
    return [
        count("*").alias("review_count"),
        F.sum(valid_stars()).alias("stars_sum"),
        count(valid_stars()).alias("stars_count"),
    ]


def _mean_stars(window: WindowSpec | None = None) -> Column:
    """Return the mean review rating for a single period, or across all periods in `window` if given."""
    if window is None:
        return try_divide("stars_sum", "stars_count")
    return try_divide(
        F.sum("stars_sum").over(window), F.sum("stars_count").over(window)
    )


def business_monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the review count, useful votes, mean rating and cumulative mean rating per business and month."""
    monthly_totals = (
        filter_not_null(reviews, "business_id", "date")
        .groupBy("business_id", trunc("date", "month").alias("month_start"))
        .agg(*_period_aggregates(), F.sum("useful").alias("usefulness_sum"))
    )
    return monthly_totals.select(
        "business_id",
        "month_start",
        "review_count",
        "usefulness_sum",
        _mean_stars().alias("stars_avg"),
        _mean_stars(so_far(["business_id"], "month_start")).alias("stars_avg_to_date"),
    )


def state_daily_totals(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Aggregate reviews by state and date. A review counts once in each state that its business is listed in."""
    business_states = (
        filter_not_null(businesses, "state").select("business_id", "state").distinct()
    )
    reviews_with_state = balanced_join(
        filter_not_null(reviews, "business_id", "date"),
        business_states,
        ["business_id"],
    )
    return reviews_with_state.groupBy("state", "date").agg(*_period_aggregates())


def rolling_review_trend(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per state, with rolling 28-day review volume and mean rating."""
    daily_totals = fill_missing_days(
        state_daily_totals(reviews, businesses), ["state"]
    ).fillna({"review_count": 0})
    rolling_window = day_range_window(["state"], 1 - TREND_WINDOW_DAYS, 0)
    return daily_totals.select(
        "state",
        "date",
        "review_count",
        F.sum("review_count").over(rolling_window).alias("reviews_28d"),
        _mean_stars(rolling_window).alias("stars_avg_28d"),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = MIN_BURST_REVIEWS
) -> DataFrame:
    """Return days on which a business's review count is at least `min_reviews` and exceeds its prior 28-day total."""
    daily_totals = (
        filter_not_null(reviews, "business_id", "date")
        .groupBy("business_id", "date")
        .agg(*_period_aggregates())
    )
    lookback_window = day_range_window(["business_id"], -TREND_WINDOW_DAYS, -1)
    totals_with_baseline = daily_totals.select(
        "business_id",
        "date",
        "review_count",
        coalesce(F.sum("review_count").over(lookback_window), lit(0)).alias(
            "prior_count"
        ),
        _mean_stars().alias("stars_avg"),
        _mean_stars(lookback_window).alias("prior_stars_avg"),
    )
    return totals_with_baseline.filter(
        (col("review_count") >= min_reviews)
        & (col("review_count") > col("prior_count"))
    )
