"""Standard report jobs: the eight CSV reports, their underlying views and the full batch."""

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.ratings import BAD_RATING_THRESHOLD
from starledger.plans.reports import enrichment, history, listings
from starledger.plans.reports.batch import report_folder, run_batch
from starledger.plans.reports.history import PREVIEW_ROWS
from starledger.plans.reports.listings import DEFAULT_CITY, DEFAULT_STATE
from starledger.sources.csv_files import write_csv
from starledger.sources.json_lines import unpack_export
from starledger.sources.schemas import REPORT_ENTITIES
from starledger.sources.tables import read_distinct, read_distinct_pruned, read_table
from starledger.workspace import checkpoint_sorted, output_folder


def _read_facts_and_dimensions(
    spark: SparkSession, data_dir: str, facts: str
) -> list[DataFrame]:
    return [
        read_distinct_pruned(spark, data_dir, table)
        for table in (facts, "businesses", "users")
    ]


def _publish_report(report: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Checkpoint a report so it is computed once, write it as CSV and return its rows with the text untrimmed."""
    checkpointed = checkpoint_sorted(report)
    write_csv(
        checkpointed,
        report_folder(output_folder(report.sparkSession, output_dir), name),
    )
    return checkpointed


def report_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Publish all eight reports from the raw JSON Lines export and return their control totals."""
    export_dir = unpack_export(
        read_table(spark, data_dir, "raw_lines"), REPORT_ENTITIES
    )
    return run_batch(spark, export_dir, output_folder(spark, output_dir), state, city)


def report_batch_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
    run_id: str | None = None,
) -> DataFrame:
    """Publish all eight reports from the Parquet tables, resuming the run `run_id` if given."""
    output_dir = output_folder(spark, output_dir)
    return run_batch(
        spark, data_dir, output_dir, state, city, input_format="parquet", run_id=run_id
    )


def state_review_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Publish the stored review count of each business in a state, in descending order."""
    report = listings.state_review_counts(
        read_distinct_pruned(spark, data_dir, "businesses"), state
    )
    return _publish_report(report, output_dir, "business_review_counts")


def city_avg_stars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Publish the mean rating and the number of rated businesses for each city in a state."""
    report = listings.city_avg_stars(
        read_distinct_pruned(spark, data_dir, "businesses"), state
    )
    return _publish_report(report, output_dir, "city_avg_stars")


def city_top_rated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Publish all businesses in a city, sorted by review count and then rating, both descending."""
    report = listings.city_top_rated(
        read_distinct_pruned(spark, data_dir, "businesses"), state, city
    )
    return _publish_report(report, output_dir, "city_top_rated")


def label_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bad_below: float = BAD_RATING_THRESHOLD,
) -> DataFrame:
    """Publish business counts by rating label (good or bad)."""
    report = listings.label_counts(
        read_distinct_pruned(spark, data_dir, "businesses"), bad_below=bad_below
    )
    return _publish_report(report, output_dir, "good_bad_counts")


def label_counts_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bad_below: float = BAD_RATING_THRESHOLD,
) -> DataFrame:
    """Publish business counts by state and rating label (good or bad)."""
    report = listings.label_counts(
        read_distinct_pruned(spark, data_dir, "businesses"),
        "state",
        bad_below=bad_below,
    )
    return _publish_report(report, output_dir, "good_bad_business_rating_by_state")


def daily_review_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean rating, useful votes and review count per day, newest first."""
    report = history.daily_review_stats(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_distinct_pruned(spark, data_dir, "businesses"),
    )
    return _publish_report(report, output_dir, "reviews_stats_business_over_time")


def running_review_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each review with its author's running mean rating and review count for the business."""
    report = history.running_review_stats(
        *_read_facts_and_dimensions(spark, data_dir, "reviews")
    )
    return _publish_report(report, output_dir, "business_rating_reviews_stats")


def running_tip_compliments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each tip with the running sum of compliments on its author's tips for the business."""
    report = history.running_tip_compliments(
        *_read_facts_and_dimensions(spark, data_dir, "tips")
    )
    return _publish_report(report, output_dir, "users_tips_by_business")


def top_repeat_reviews(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the running review report by returning the rows with the highest running review count."""
    return history.top_repeat_reviews(
        *_read_facts_and_dimensions(spark, data_dir, "reviews"), count
    )


def rating_label(
    spark: SparkSession, data_dir: str, bad_below: float = BAD_RATING_THRESHOLD
) -> DataFrame:
    """Label each business as good or bad based on its stored rating."""
    return listings.with_label(read_distinct(spark, data_dir, "businesses"), bad_below)


def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reviews with the business's location, name and rating."""
    return enrichment.reviews_with_business(
        read_distinct_pruned(spark, data_dir, "reviews"),
        read_distinct_pruned(spark, data_dir, "businesses"),
    )


def reviews_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reviews with business attributes and the author's profile."""
    return enrichment.reviews_with_author(
        reviews_with_business(spark, data_dir),
        read_distinct_pruned(spark, data_dir, "users"),
    )


def tips_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich tips with the author's profile statistics."""
    return enrichment.tips_with_author(
        read_distinct_pruned(spark, data_dir, "tips"),
        read_distinct_pruned(spark, data_dir, "users"),
    )


def tips_with_user_and_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich tips with the author's profile statistics and the business's rating."""
    return enrichment.tips_with_business(
        tips_with_user(spark, data_dir),
        read_distinct_pruned(spark, data_dir, "businesses"),
    )
