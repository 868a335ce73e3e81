"""Handing cleaned tables on. Each function returns what a reader of the written files gets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, year

from starledger.sources.csv_files import read_csv, write_csv
from starledger.sources.json_lines import write_json
from starledger.sources.tables import replace_table


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write a new JSON Lines folder that loads again without loss; an existing `path` is an error."""
    write_json(rows, path)
    # The plain reader, unlike the strict one for raw exports, takes back NaN and infinities.
    return rows.sparkSession.read.schema(rows.schema).json(
        path, lineSep="\n", mode="FAILFAST"
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Replace the folder at `path` with the rows in the reports' CSV format."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def publish_by_year(reviews: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with the reviews, in one folder per `review_year`.

    Rows are not shuffled by year first: there are few years, so each task writes few files, and
    a shuffle would hand a whole year to one task.
    """
    return replace_table(
        reviews.withColumn("review_year", year("date")),
        path,
        partition_by="review_year",
    )


def summarise_by_year(published: DataFrame) -> DataFrame:
    """Rows, businesses and date range of each year of a published review table."""
    return published.groupBy("review_year").agg(
        count("*").alias("row_count"),
        count_distinct("business_id").alias("business_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
