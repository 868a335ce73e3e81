"""Approximate distinct counts, percentiles and heavy hitters. Each task emits one small sketch per group."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    trunc,
    when,
    xxhash64,
)

from starledger.functions.ratings import bad_or_good, is_valid_rating
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.plans.activity.authors import get_activity_dates

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
PERCENTILES = (50, 90, 99)
# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
HEAVY_HITTER_SHARE = 0.001
MONTHS_PER_YEAR = 12


def _user_sketch_agg() -> Column:
    # Hash the IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)


def approx_city_reviewers(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who reviewed businesses in each city."""
    business_locations = businesses.select("business_id", "state", "city").distinct()
    return (
        balanced_join(
            filter_not_null(reviews, "user_id", "business_id"),
            business_locations,
            ["business_id"],
        )
        .groupBy("state", "city")
        .agg(hll_sketch_estimate(_user_sketch_agg()).alias("reviewers_estimate"))
    )


def build_monthly_user_sketches(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (`users`) of each month's review and tip authors."""
    activity_by_month = get_activity_dates(reviews, tips).groupBy(
        trunc("date", "month").alias("month_start")
    )
    return activity_by_month.agg(_user_sketch_agg().alias("users"))


def estimate_users_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct active users over an inclusive range of months by merging the monthly sketches."""
    sketches_in_range = sketches.filter(
        col("month_start").between(first_month.replace(day=1), last_month)
    )
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("users")
    )


def estimate_active_user_trend(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active users for each month and for the trailing 12-month window that includes it."""
    current_month_users = when(col("age") == 0, hll_sketch_estimate("users"))
    estimates = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(MONTHS_PER_YEAR - 1))))
        .groupBy(add_months("month_start", "age").alias("month_start"))
        .agg(
            F.max(current_month_users).alias("month_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("year_users"),
        )
    )
    return filter_not_null(estimates, "month_users")


def estimate_review_percentiles(reviews: DataFrame) -> DataFrame:
    """Estimate `useful` and `text_length` percentiles for good and bad reviews. Expects deduplicated input."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    unpivoted = (
        reviews.filter(is_valid_rating())
        .select(bad_or_good(), "useful", "text_length")
        .unpivot("bad_or_good", None, "measure", "value")
    )
    stats = (
        filter_not_null(unpivoted, "value")
        .groupBy("bad_or_good", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                col("value").cast("long"), quantiles, PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    estimates_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return stats.select(
        "*", explode(estimates_by_percentile).alias("percentile", "estimate")
    ).select("bad_or_good", "measure", "percentile", "value_count", "estimate")


def approx_dominant_ids(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the IDs in each of `columns` that account for at least `min_share` of all rows, with row counts.

    A frequent-items sketch yields at most 1 / `min_share` candidates per column, with no false negatives.
    A second scan counts only those candidates, so the long tail of IDs is never shuffled.
    """
    frequent_items = (
        df.freqItems(list(columns), min_share)
        .toDF(*columns)
        .unpivot([], None, "column_name", "ids")
    )
    candidates = frequent_items.select("column_name", explode("ids").alias("record_id"))
    ids = df.select(*columns).unpivot([], None, "column_name", "record_id")
    return (
        ids.join(broadcast(candidates), ["column_name", "record_id"], "left_semi")
        .groupBy("column_name", "record_id")
        .agg(count("*").alias("rows_estimate"))
        .filter(col("rows_estimate") / df.agg(count("*")).scalar() >= min_share)
    )
