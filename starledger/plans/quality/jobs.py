"""Data quality jobs that profile and validate the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from starledger.operators import profile
from starledger.operators.filters import any_match
from starledger.operators.unions import union_with_source_label
from starledger.plans.quality import validation
from starledger.sources.schemas import (
    SOURCE_TABLES,
    TABLE_SCHEMAS,
    get_long_text_columns,
)
from starledger.sources.tables import read_distinct, read_distinct_pruned, read_table
from starledger.workspace import output_folder

# The intended primary key of each table.
RECORD_IDS = {"businesses": "business_id", "users": "user_id", "reviews": "review_id"}
# The parent tables that each table references by foreign key.
PARENT_TABLES = {
    "reviews": ("businesses", "users"),
    "tips": ("businesses", "users"),
    "checkins": ("businesses",),
}
# The columns whose nulls make the standard reports skip or mislabel rows.
REPORT_VALUES = {
    "reviews": ("stars", "review_id"),
    "tips": ("compliment_count",),
    "businesses": ("stars",),
}


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate reviews. Rows that share an id but differ in other columns are kept."""
    return read_distinct(spark, data_dir, "reviews")


def dedup_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tips on all columns, since they have no primary key."""
    return read_distinct(spark, data_dir, "tips")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each source table column, omitting columns with no nulls."""
    counts = {
        table: profile.find_columns_with_nulls(read_table(spark, data_dir, table))
        for table in SOURCE_TABLES
    }
    return union_with_source_label("table_name", counts)


def integer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the 32-bit integer columns of the source tables."""
    profiles = {}
    for table in SOURCE_TABLES:
        df = read_table(spark, data_dir, table)
        if columns := profile.columns_of_type(df):
            profiles[table] = profile.profile_numeric_columns(df, columns)
    return union_with_source_label("table_name", profiles)


def required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the columns required by the reports for nulls and count the distinct rows affected."""
    counts = {
        table: profile.count_nulls(
            read_distinct_pruned(spark, data_dir, table), columns
        )
        for table, columns in REPORT_VALUES.items()
    }
    checks = union_with_source_label("table_name", counts).withColumnRenamed(
        "null_count", "null_rows"
    )
    return checks.withColumn("has_null", col("null_rows") > 0)


def unrated_reviews(
    spark: SparkSession, data_dir: str, column: str = "stars"
) -> DataFrame:
    """Return the distinct reviews with a null in `column` (the rating by default), so they can be repaired."""
    return read_distinct(spark, data_dir, "reviews").filter(isnull(column))


def count_unrated_reviews(
    spark: SparkSession, data_dir: str, column: str = "stars"
) -> DataFrame:
    """Count the distinct reviews with a null in `column`, without shuffling the review text."""
    unrated = read_distinct_pruned(spark, data_dir, "reviews", keep=column).filter(
        isnull(column)
    )
    return unrated.agg(count("*").alias("row_count"))


def has_unrated_reviews(
    spark: SparkSession, data_dir: str, column: str = "stars"
) -> DataFrame:
    """Check whether any review has a null in `column`, without the cost of deduplicating or counting."""
    return any_match(read_table(spark, data_dir, "reviews"), isnull(column))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates in each source table."""
    audits = {
        table: profile.summarise_duplicates(
            read_table(spark, data_dir, table),
            get_long_text_columns(TABLE_SCHEMAS[table]),
        )
        for table in SOURCE_TABLES
    }
    return union_with_source_label("table_name", audits)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that still have multiple rows after deduplication and therefore inflate the reports."""
    conflicts = {
        table: profile.find_key_conflicts(
            read_table(spark, data_dir, table),
            key,
            get_long_text_columns(TABLE_SCHEMAS[table]),
        )
        for table, key in RECORD_IDS.items()
    }
    return union_with_source_label("table_name", conflicts)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews, tips and check-in rows that reference an unknown business or user."""

    def count_table_orphans(table: str) -> DataFrame:
        child_df = read_distinct_pruned(spark, data_dir, table)
        parents = {
            RECORD_IDS[parent]: read_table(spark, data_dir, parent)
            for parent in PARENT_TABLES[table]
        }
        counts = {
            key: profile.count_orphans(child_df, parent_df, key)
            for key, parent_df in parents.items()
        }
        return union_with_source_label("column_name", counts)

    return union_with_source_label(
        "table_name", {table: count_table_orphans(table) for table in PARENT_TABLES}
    )


def validate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the reviews into valid and quarantine tables, and return the rule violations of each rejected row."""
    flagged = validation.flag_reviews(
        read_distinct(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "users"),
    )
    rejected = validation.split_reviews(
        flagged, f"{output_folder(spark, output_dir)}/validated_reviews"
    )
    return rejected.select(
        *validation.REQUIRED_REVIEW_COLUMNS, *validation.REVIEW_RULES
    )


def stored_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's stored review count, rating and label with values recomputed from its reviews."""
    return validation.compute_stored_rating_drift(
        read_distinct_pruned(spark, data_dir, "businesses"),
        read_distinct_pruned(spark, data_dir, "reviews"),
    )
