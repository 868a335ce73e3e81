"""The three time series reports on reviews and tips. Each expects deduplicated inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.ordering import sort_rows, get_top_rows
from starledger.operators.timelines import with_running_totals
from starledger.plans.reports.enrichment import review_view, tip_view
from starledger.sources.schemas import USER_BUSINESS_KEY

PREVIEW_ROWS = 10
DAILY_REPORT_COLUMNS = ("date", "stars_avg", "usefulness_sum", "review_id_count")


def _with_join_multiplicity(
    rows: DataFrame, dimension: DataFrame, key: str, name: str
) -> DataFrame:
    """Append each row's fan-out for a left join to `dimension` as column `name`, without expanding the rows.

    Only the few keys with multiple dimension rows are joined; all others default to 1.
    """
    duplicate_keys = (
        dimension.groupBy(key).agg(count("*").alias(name)).filter(col(name) > 1)
    )
    return balanced_join(rows, duplicate_keys, [key], "left").fillna({name: 1})


def compute_daily_review_totals(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the sums and counts for the daily report. They are additive across disjoint sets of reviews.

    Each review is weighted by the number of rows it produces in `reviews_with_business`.
    """
    weight = col("listings")

    def weighted_count(name: str) -> Column:
        return F.sum(when(col(name).isNull(), 0).otherwise(weight))

    return (
        _with_join_multiplicity(reviews, businesses, "business_id", "listings")
        .groupBy("date")
        .agg(
            F.sum(col("stars").cast("double") * weight).alias("stars_sum"),
            weighted_count("stars").alias("stars_count"),
            F.sum(col("useful") * weight).alias("usefulness_sum"),
            weighted_count("review_id").alias("review_id_count"),
        )
    )


def with_daily_mean(totals: DataFrame) -> DataFrame:
    """Derive `stars_avg` from the output of `compute_daily_review_totals`."""
    return totals.withColumn("stars_avg", try_divide("stars_sum", "stars_count"))


def daily_review_stats(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the mean rating, useful votes and review count per day, newest first with null dates last."""
    daily_stats = with_daily_mean(compute_daily_review_totals(reviews, businesses))
    return daily_stats.select(*DAILY_REPORT_COLUMNS).orderBy(desc("date"))


def _repeat_count_sort_order() -> list[Column | str]:
    return [desc("num_user_business_reviews"), *USER_BUSINESS_KEY, "review_id"]


def running_review_stats(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the rated rows of `review_view` with a running mean rating and review count per user and business.

    The running aggregates are computed before enrichment, so each dimension is joined only once.
    """
    rated = filter_not_null(reviews, "stars", "review_id")
    running = with_running_totals(
        rated, USER_BUSINESS_KEY, "date", _stars=F.sum("stars"), _reviews=count("*")
    )
    running_avg = running.withColumn("_stars", expr("_stars / _reviews"))
    stats = review_view(running_avg, businesses, users, "_reviews").selectExpr(
        "* EXCEPT (_stars, _reviews)",
        "_stars AS avg_user_business_stars",
        "_reviews AS num_user_business_reviews",
    )
    return sort_rows(stats, *_repeat_count_sort_order())


def top_repeat_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the top `limit` rows of `running_review_stats` without computing the full report.

    A user-business pair's running count peaks at its total, so the top rows all belong to the `limit`
    pairs with the largest totals. Running counts are computed only for those pairs.
    """
    rated = filter_not_null(reviews, "stars", "review_id").select(
        *USER_BUSINESS_KEY, "review_id", "date"
    )
    top_pairs = (
        rated.groupBy(*USER_BUSINESS_KEY)
        .count()
        .transform(_with_join_multiplicity, businesses, "business_id", "listings")
        .transform(_with_join_multiplicity, users, "user_id", "profiles")
        .selectExpr(
            *USER_BUSINESS_KEY,
            "listings * profiles AS repeats",
            "listings * profiles * count AS total"
        )
        .orderBy(desc("total"), *USER_BUSINESS_KEY)
        .limit(limit)
    )
    candidates = balanced_join(rated, top_pairs, USER_BUSINESS_KEY, nulls_match=True)
    running = with_running_totals(
        candidates,
        USER_BUSINESS_KEY,
        "date",
        num_user_business_reviews=F.sum("repeats"),
    )
    exploded = running.withColumn(
        "repeat", explode(sequence(lit(1), least("repeats", lit(limit))))
    )
    return get_top_rows(
        exploded.select(*rated.columns, "num_user_business_reviews"),
        _repeat_count_sort_order(),
        limit,
    )


def running_tip_compliments(
    tips: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the rows of `tip_view` with a running compliment total per user and business.

    Tips with a null `compliment_count` are excluded.
    """
    valid_tips = filter_not_null(tips, "compliment_count")
    running = with_running_totals(
        valid_tips, USER_BUSINESS_KEY, "date", _total=F.sum("compliment_count")
    )
    stats = tip_view(running, businesses, users, "_total").selectExpr(
        "* EXCEPT (_total)", "_total AS user_business_total_compliments"
    )
    return sort_rows(
        stats, desc("user_business_total_compliments"), *USER_BUSINESS_KEY, "date"
    )
