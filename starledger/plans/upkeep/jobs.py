"""Table maintenance jobs: merges, refreshes and history. Each resumes when rerun on the same output folder."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.upkeep import merging, refresh, star_schema, versions
from starledger.sources.tables import (
    read_distinct,
    read_distinct_pruned,
    read_table,
    replace_table,
)
from starledger.workspace import output_folder


def business_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert business updates into the stored business table."""
    path = f"{output_folder(spark, output_dir)}/current_businesses"
    target = merging.get_or_create_target(
        read_distinct(spark, data_dir, "businesses"), "business_id", path
    )
    merging.upsert_records(target, read_table(spark, data_dir, "business_updates"))
    return target.read().drop("delivered_on")


def review_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, late-arriving and edited reviews into a stored table, in batches by delivery month."""
    path = f"{output_folder(spark, output_dir)}/current_reviews"
    target = merging.get_or_create_target(
        read_distinct(spark, data_dir, "reviews"), "review_id", path
    )
    merging.merge_by_month(target, read_table(spark, data_dir, "review_updates"))
    return target.read().drop("delivered_on")


def daily_stats_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored daily review report, recomputing only the dates affected by updates."""
    reviews = read_table(spark, data_dir, "reviews")
    businesses = read_distinct_pruned(spark, data_dir, "businesses")
    report = refresh.get_or_create_daily_report(
        reviews, businesses, f"{output_folder(spark, output_dir)}/daily_review_stats"
    )
    refresh.refresh_daily_report(
        report, reviews, read_table(spark, data_dir, "review_updates"), businesses
    )
    return report.read()


def business_rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each business's rating, label and open status."""
    history = versions.business_rating_history(
        read_table(spark, data_dir, "business_updates")
    )
    return replace_table(
        history, f"{output_folder(spark, output_dir)}/business_rating_history"
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the source tables as a star schema with one row per business and user, and summarise it."""
    businesses, users, checkins = (
        read_table(spark, data_dir, table)
        for table in ("businesses", "users", "checkins")
    )
    reviews, tips = (
        read_distinct(spark, data_dir, table) for table in ("reviews", "tips")
    )
    folder = f"{output_folder(spark, output_dir)}/star_schema"
    tables = star_schema.publish_star_schema(
        businesses, users, reviews, tips, checkins, folder
    )
    return star_schema.summarise_star_schema(tables)
