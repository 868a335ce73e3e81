"""Incrementally maintained reports. Each applies only the changes from the current micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, to_date

from starledger.functions.ratings import BAD_RATING_THRESHOLD, valid_stars
from starledger.operators.dedup import deduplicate_stream_rows
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.timelines import so_far
from starledger.operators.unions import union_and_sum
from starledger.plans.reports.history import (
    DAILY_REPORT_COLUMNS,
    compute_daily_review_totals,
    with_daily_mean,
)
from starledger.plans.reports.listings import label_counts
from starledger.plans.upkeep.merging import filter_newer_records, get_or_create_target
from starledger.sources.schemas import USER_BUSINESS_KEY
from starledger.sources.stored import KeyedTable
from starledger.streaming.runner import StreamJob
from starledger.workspace import cached

MIN_BUSY_REVIEWS = 5


def daily_review_stats(
    reviews: DataFrame, businesses: DataFrame, folder: str
) -> StreamJob:
    """Maintain the daily review report and its underlying totals. Late reviews count toward their review date."""
    deduped_reviews = deduplicate_stream_rows(reviews, ["text"])
    daily_stats = with_daily_mean(
        compute_daily_review_totals(deduped_reviews, businesses)
    )
    table = KeyedTable.like(daily_stats, f"{folder}/days", ["date"], buckets=1)

    def write_batch(batch: DataFrame, step: int) -> None:
        totals = union_and_sum(
            [compute_daily_review_totals(batch, businesses), table.read(before=step)],
            table.keys,
        )
        table.overwrite(with_daily_mean(totals), step)

    return StreamJob(
        deduped_reviews,
        folder,
        write_batch,
        lambda: table.read().select(*DAILY_REPORT_COLUMNS),
    )


def _aggregate_daily_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(*USER_BUSINESS_KEY, "date").agg(
        F.sum("stars").alias("day_stars"), count("*").alias("day_reviews")
    )


def _with_running_stats(daily_totals: DataFrame) -> DataFrame:
    stars_sum, review_count = (
        F.sum(name).over(so_far(USER_BUSINESS_KEY))
        for name in ("day_stars", "day_reviews")
    )
    return daily_totals.withColumns(
        {
            "avg_user_business_stars": stars_sum / review_count,
            "num_user_business_reviews": review_count,
        }
    )


def running_review_stats(reviews: DataFrame, folder: str) -> StreamJob:
    """Maintain the running average rating and review count per user and business, by date.

    Daily totals are stored alongside the running values. When a review arrives, only the rows for
    that user and business on or after the review date are updated.
    """
    deduped_reviews = deduplicate_stream_rows(
        filter_not_null(reviews, "stars", "review_id"), ["text"]
    )
    running_stats = _with_running_stats(_aggregate_daily_totals(deduped_reviews))
    table = KeyedTable.like(
        running_stats,
        f"{folder}/days",
        [*USER_BUSINESS_KEY, "date"],
        bucket_by=USER_BUSINESS_KEY,
    )

    def write_batch(batch: DataFrame, step: int) -> None:
        with cached(_aggregate_daily_totals(batch)) as deltas:
            existing = table.read(
                before=step, among=deltas.select(*USER_BUSINESS_KEY).distinct()
            ).select(*deltas.columns)
            daily_totals = union_and_sum(
                [deltas.withColumn("news", lit(1)), existing], table.keys
            )
            updated = _with_running_stats(daily_totals).withColumn(
                "news", F.sum("news").over(so_far(USER_BUSINESS_KEY))
            )
            table.upsert(filter_not_null(updated, "news"), step)

    return StreamJob(
        deduped_reviews,
        folder,
        write_batch,
        lambda: table.read().drop("day_stars", "day_reviews"),
    )


def tip_compliments(tips: DataFrame, folder: str) -> StreamJob:
    """Maintain the tip count, total compliments and latest tip date per user and business."""
    totals = (
        deduplicate_stream_rows(filter_not_null(tips, "compliment_count"), ["text"])
        .groupBy(*USER_BUSINESS_KEY)
        .agg(
            count("*").alias("tip_count"),
            F.sum("compliment_count").alias("user_business_total_compliments"),
            F.max("date").alias("last_date"),
        )
    )
    table = KeyedTable.like(totals, f"{folder}/totals", USER_BUSINESS_KEY)
    return StreamJob(totals, folder, table.upsert, table.read, "update")


def busy_businesses(
    reviews: DataFrame, folder: str, min_reviews: int = MIN_BUSY_REVIEWS
) -> StreamJob:
    """Track ratings of businesses with at least `min_reviews` reviews in four-week windows starting each Monday."""
    # Windows are aligned to the Unix epoch, a Thursday, so a four-day offset starts them on Mondays.
    window = F.window(
        col("date").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
    ).alias("period")
    window_stats = (
        deduplicate_stream_rows(
            filter_not_null(reviews, "business_id", "date"), ["text"]
        )
        .groupBy(window, "business_id")
        .agg(count("*").alias("review_count"), avg(valid_stars()).alias("stars_avg"))
        .filter(col("review_count") >= min_reviews)
        .select(
            to_date("period.start").alias("period_start"),
            "business_id",
            "review_count",
            "stars_avg",
        )
    )
    table = KeyedTable.like(
        window_stats, f"{folder}/periods", ["period_start", "business_id"]
    )
    return StreamJob(window_stats, folder, table.upsert, table.read, "update")


def label_counts_by_state(
    updates: DataFrame,
    businesses: DataFrame,
    folder: str,
    bad_below: float = BAD_RATING_THRESHOLD,
) -> StreamJob:
    """Maintain good and bad business counts per state by applying `updates` to deduplicated `businesses`.

    An update newer than a business's stored rows retracts those rows from the counts and is counted
    in their place. The stored rows provide all the history needed, so the streaming query is stateless.
    """
    initial_rows = filter_not_null(businesses, "business_id").select(
        "business_id", "state", "stars"
    )
    listings_table = get_or_create_target(
        initial_rows, "business_id", f"{folder}/listings"
    )

    def count_labels(df: DataFrame) -> DataFrame:
        return label_counts(df, "state", bad_below=bad_below)

    counts_table = KeyedTable.like(
        count_labels(initial_rows),
        f"{folder}/counts",
        ["state", "bad_or_good"],
        buckets=1,
    )
    counts_table.initialise(count_labels(listings_table.read()))

    def write_batch(batch: DataFrame, step: int) -> None:
        existing = listings_table.read(
            before=step, among=batch.select("business_id").distinct()
        )
        with cached(existing), cached(
            filter_newer_records(existing, batch, "business_id")
        ) as upserts:
            listings_table.upsert(upserts, step)
            replaced_counts = count_labels(
                balanced_join(existing, upserts, ["business_id"], "left_semi")
            )
            retractions = replaced_counts.withColumn(
                "businesses_number", -col("businesses_number")
            )
            updated = union_and_sum(
                [counts_table.read(before=step), count_labels(upserts), retractions],
                counts_table.keys,
            )
            counts_table.overwrite(updated.filter("businesses_number > 0"), step)

    return StreamJob(
        updates.select(*listings_table.schema.names),
        folder,
        write_batch,
        counts_table.read,
    )
