"""Read and write Parquet tables, each stored in the data directory as a `<table>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.dedup import drop_duplicate_rows
from starledger.sources.schemas import TABLE_SCHEMAS, get_long_text_columns


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as stored, including duplicates."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_distinct(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table and drop duplicate rows."""
    return drop_duplicate_rows(read_table(spark, data_dir, table))


def read_distinct_pruned(
    spark: SparkSession, data_dir: str, table: str, keep: str | None = None
) -> DataFrame:
    """Read and deduplicate a table, dropping all long text columns except `keep`.

    Rows that differ only in a dropped column are still treated as distinct.
    """
    columns_to_drop = [
        name for name in get_long_text_columns(TABLE_SCHEMAS[table]) if name != keep
    ]
    return drop_duplicate_rows(read_table(spark, data_dir, table), columns_to_drop)


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite `path` with a Parquet table and return the rows read back from it."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
