"""Streaming entry points. Each backfills a job from the stored tables and returns its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.ratings import BAD_RATING_THRESHOLD
from starledger.sources.tables import read_distinct_pruned
from starledger.streaming import records, reports
from starledger.streaming.feeds import backfill
from starledger.workspace import materialize, output_folder


def _stream_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_folder(spark, output_dir)}/streams/{name}"


def _load_static_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated businesses to avoid recomputing them for every micro-batch."""
    return materialize(read_distinct_pruned(spark, data_dir, "businesses"))


def stream_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming JSON Lines files into typed tables and quarantine malformed lines."""
    return backfill(
        spark,
        data_dir,
        ["raw_lines"],
        _stream_folder(spark, output_dir, "json_ingest"),
        records.json_ingest,
    )


def stream_reviews_with_business(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming reviews, enrich them with business details and append them to a table."""
    build_job = partial(
        records.reviews_with_business,
        businesses=_load_static_businesses(spark, data_dir),
    )
    return backfill(
        spark,
        data_dir,
        ["reviews"],
        _stream_folder(spark, output_dir, "reviews_with_business"),
        build_job,
    )


def stream_review_tip_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_days: int = records.TIP_WITHIN_DAYS,
) -> DataFrame:
    """Join the review and tip streams to find tips left soon after the same user's review of a business."""
    build_job = partial(records.review_tip_pairs, within_days=within_days)
    return backfill(
        spark,
        data_dir,
        ["reviews", "tips"],
        _stream_folder(spark, output_dir, "review_tip_pairs"),
        build_job,
    )


def stream_late_review_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_days: int = records.LATE_AFTER_DAYS,
) -> DataFrame:
    """Route late-arriving reviews to a backfill directory and monitor delivery delay."""
    build_job = partial(records.late_review_routing, late_after_days=late_after_days)
    return backfill(
        spark,
        data_dir,
        ["review_updates"],
        _stream_folder(spark, output_dir, "late_review_routing"),
        build_job,
    )


def stream_daily_review_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily review report incrementally, including late-arriving reviews."""
    build_job = partial(
        reports.daily_review_stats, businesses=_load_static_businesses(spark, data_dir)
    )
    return backfill(
        spark,
        data_dir,
        ["reviews"],
        _stream_folder(spark, output_dir, "daily_review_stats"),
        build_job,
    )


def stream_running_review_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running rating per user and business, recomputing later dates when a review arrives late."""
    folder = _stream_folder(spark, output_dir, "running_review_stats")
    return backfill(spark, data_dir, ["reviews"], folder, reports.running_review_stats)


def stream_tip_compliments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain total tip compliments per user and business as tips arrive."""
    return backfill(
        spark,
        data_dir,
        ["tips"],
        _stream_folder(spark, output_dir, "tip_compliments"),
        reports.tip_compliments,
    )


def stream_busy_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reviews: int = reports.MIN_BUSY_REVIEWS,
) -> DataFrame:
    """Track frequently reviewed businesses and their average ratings over four-week sliding windows."""
    build_job = partial(reports.busy_businesses, min_reviews=min_reviews)
    return backfill(
        spark,
        data_dir,
        ["reviews"],
        _stream_folder(spark, output_dir, "busy_businesses"),
        build_job,
    )


def stream_label_counts_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bad_below: float = BAD_RATING_THRESHOLD,
) -> DataFrame:
    """Maintain good and bad label counts per state as businesses are added, re-rated or relocated."""
    businesses = read_distinct_pruned(spark, data_dir, "businesses")
    build_job = partial(
        reports.label_counts_by_state, businesses=businesses, bad_below=bad_below
    )
    return backfill(
        spark,
        data_dir,
        ["business_updates"],
        _stream_folder(spark, output_dir, "label_counts_by_state"),
        build_job,
    )
