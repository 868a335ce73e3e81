"""Read and write reports as folders of headerless CSV part files with backslash-escaped quotes.

The format trims leading and trailing whitespace from strings and does not distinguish empty strings
from null. All other values round-trip unchanged.
"""

import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from starledger.sources import folders


def write_csv(rows: DataFrame, path: str, **options: str) -> None:
    """Overwrite the CSV folder at `path`. Sort order is preserved across the numbered part files."""
    rows.write.mode("overwrite").options(**{"lineSep": "\n", **options}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`, including multiline values."""
    return spark.read.schema(schema).options(multiLine=True, lineSep="\n").csv(path)


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """List a CSV folder's part files in row order."""

    def parse_part_numbers(file: str) -> tuple[int, ...]:
        return tuple(
            map(int, re.search(r"/part-(\d+)-[^/]*-c(\d+)\.[^/]*$", file).groups())
        )

    return sorted(folders.glob(spark, f"{path}/part-*"), key=parse_part_numbers)


def read_first_records(
    spark: SparkSession, path: str, schema: StructType, limit: int
) -> list[Row]:
    """Return the first `limit` records of a CSV folder, opening only the files needed."""
    records: list[Row] = []
    for file in list_part_files(spark, path):
        records += read_csv(spark, file, schema).take(limit - len(records))
        if len(records) == limit:
            break
    return records
