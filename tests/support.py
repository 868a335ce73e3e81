"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.sources.schemas import TABLE_SCHEMAS

NAN = math.nan

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 2 January 2023."""
    return date(2023, 1, 2) + timedelta(offset)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    rows = list(rows)
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), "a row names a column that the schema lacks"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(TABLE_SCHEMAS[name], rows))


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema such as `id int, name string` and one tuple per row."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(
            schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
    )


def write_data_dir(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping]], files: int = 1
) -> str:
    """Write each declared table as `files` Parquet files. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(tables.get(name, []))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                _to_arrow_table(schema, rows[part::files]),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in statement:
            # Load through Arrow because Parquet statistics omit NaN and DuckDB would rely on them.
            connection.from_arrow(pq.read_table(path)).create(path.stem)
    return connection.execute(statement)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 1e-9:.6f}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], *, ordered: bool = False
) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates. NaN values compare equal."""
    actual_rows = collect_rows(df)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the column names, column types and rows of `df` match DuckDB's result for the statement."""
    cursor = run_sql(data_dir, statement)
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, cursor.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleStats(NamedTuple):
    """Row count and column types written by one shuffle exchange."""

    rows: int
    types: set[str]


def get_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Execute `df` and return statistics for each shuffle exchange in its final physical plan."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            types = {field.dataType().typeName() for field in node.schema().fields()}
            stats.append(
                ShuffleStats(
                    node.metrics().apply("shuffleRecordsWritten").value(), types
                )
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return stats
