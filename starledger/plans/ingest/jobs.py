"""Ingestion and export jobs: read raw JSON Lines and write JSON Lines, CSV and partitioned Parquet."""

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.dates import leading_day, written_day
from starledger.functions.json_text import DateParser
from starledger.operators.profile import summarise_load
from starledger.operators.unions import union_with_source_label
from starledger.plans.ingest import drift, exports, triage
from starledger.sources.json_lines import read_entity, read_export_lines, unpack_export
from starledger.sources.schemas import REPORT_ENTITIES, get_long_text_columns
from starledger.sources.tables import read_distinct, read_table
from starledger.workspace import output_folder


def _load_raw_entity(
    spark: SparkSession, data_dir: str, entity: str, read_day: DateParser = leading_day
) -> DataFrame:
    export_dir = unpack_export(read_table(spark, data_dir, "raw_lines"), [entity])
    return read_entity(spark, export_dir, entity, read_day=read_day)


def load_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw business file, keeping nested objects as JSON strings and tolerating malformed lines."""
    return _load_raw_entity(spark, data_dir, "business")


def load_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw user file, preserving full friend lists and tolerating malformed lines."""
    return _load_raw_entity(spark, data_dir, "user")


def load_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review file, truncating timestamps to dates and tolerating malformed lines."""
    return _load_raw_entity(spark, data_dir, "review", written_day)


def scan_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw check-in file. The schema keeps only the date of each line's first check-in."""
    return _load_raw_entity(spark, data_dir, "checkin")


def load_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four input entities of the report batch and return row and null counts for each."""
    export_dir = unpack_export(
        read_table(spark, data_dir, "raw_lines"), REPORT_ENTITIES
    )
    entity_dfs = {
        entity: read_entity(spark, export_dir, entity) for entity in REPORT_ENTITIES
    }
    summaries = {
        entity: summarise_load(df, get_long_text_columns(df.schema))
        for entity, df in entity_dfs.items()
    }
    return union_with_source_label("entity", summaries)


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every raw file and report its fields and data types."""
    export_dir = unpack_export(read_table(spark, data_dir, "raw_lines"))
    return drift.infer_fields(read_export_lines(spark, export_dir))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid raw lines to typed tables and quarantine invalid lines with a rejection reason."""
    return triage.quarantine_lines(
        read_table(spark, data_dir, "raw_lines"), output_folder(spark, output_dir)
    )


def export_users_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated users to a new JSON Lines directory and read them back."""
    users = read_distinct(spark, data_dir, "users")
    return exports.export_json(users, f"{output_folder(spark, output_dir)}/user.json")


def export_reviews_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated reviews, including full text, to a new JSON Lines directory and read them back."""
    reviews = read_distinct(spark, data_dir, "reviews")
    return exports.export_json(
        reviews, f"{output_folder(spark, output_dir)}/review.json"
    )


def export_tips_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a CSV directory with deduplicated tips and read them back."""
    tips = read_distinct(spark, data_dir, "tips")
    return exports.export_csv(tips, f"{output_folder(spark, output_dir)}/tips.csv")


def export_businesses_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a CSV directory with deduplicated businesses and read them back."""
    businesses = read_distinct(spark, data_dir, "businesses")
    return exports.export_csv(
        businesses, f"{output_folder(spark, output_dir)}/businesses.csv"
    )


def publish_reviews_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated reviews to a table partitioned by year and summarise each partition."""
    path = f"{output_folder(spark, output_dir)}/reviews_by_year"
    return exports.summarise_by_year(
        exports.publish_by_year(read_distinct(spark, data_dir, "reviews"), path)
    )
