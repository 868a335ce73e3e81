"""Data profiling for any table. The number of input scans is independent of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, IntegerType

from starledger.operators.columns import quoted
from starledger.operators.dedup import with_digests
from starledger.operators.joins import balanced_join, flag_unknown


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Evaluate SQL aggregates templated on `{column}` and `{position}` in one pass, returning a row per column."""
    agg_exprs = [
        f"struct({agg_template.format(column=column, position=position)}) AS {column}"
        for position, column in enumerate(map(quoted, columns), start=1)
    ]
    return (
        df.selectExpr(*agg_exprs)
        .unpivot([], None, "column_name", "figures")
        .select("column_name", "figures.*")
    )


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `row_count` and `null_count` for each column. NaN and empty strings do not count as null."""
    agg_template = "count(*) AS row_count, count(*) - count({column}) AS null_count"
    return _aggregate_per_column(df, columns or df.columns, agg_template)


def find_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return the columns that contain at least one null, with their `null_count`."""
    return count_nulls(df).filter("null_count > 0").drop("row_count")


def columns_of_type(
    df: DataFrame, data_type: type[DataType] = IntegerType
) -> list[str]:
    """Return the names of columns matching a type or base type, such as `NumericType`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position in `columns`, non-null count, minimum, maximum and sum."""
    agg_template = """
        {position} AS position, count({column}) AS filled_count,
        min({column}) AS min_value, max({column}) AS max_value, sum({column}) AS total
    """
    return _aggregate_per_column(df, columns, agg_template)


def _count_row_occurrences(
    df: DataFrame, long_text_columns: Sequence[str]
) -> DataFrame:
    return (
        with_digests(df, long_text_columns)
        .groupBy(*map(quoted, df.columns))
        .agg(expr("count(*) AS _copies"))
    )


def summarise_duplicates(
    df: DataFrame, long_text_columns: Sequence[str] = ()
) -> DataFrame:
    """Count total rows, distinct rows, distinct rows with duplicates, and the maximum occurrences of any row."""
    return _count_row_occurrences(df, long_text_columns).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        "count_if(_copies > 1) AS repeated_rows",
        "coalesce(max(_copies), 0) AS max_copies",
    )


def summarise_load(df: DataFrame, long_text_columns: Sequence[str] = ()) -> DataFrame:
    """Count total rows, all-null rows, null cells and distinct rows."""
    null_count_expr = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    return _count_row_occurrences(df, long_text_columns).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"coalesce(sum(_copies) FILTER (WHERE {null_count_expr} = {len(df.columns)}), 0) AS empty_rows",
        f"coalesce(sum(_copies * ({null_count_expr})), 0) AS null_cells",
        "count(*) AS distinct_rows",
    )


def find_key_conflicts(
    df: DataFrame, key: str, long_text_columns: Sequence[str] = ()
) -> DataFrame:
    """Return non-null keys that have multiple distinct rows, with the version count and conflicting columns."""
    conflict_template = "min({0}) != max({0}) OR count({0}) NOT IN (0, count(*))"
    conflict_exprs = ", ".join(
        f"if({conflict_template.format(quoted(name))}, {name!r}, NULL)"
        for name in df.columns
        if name != key
    )
    # Find duplicate keys from the key column alone, so that only their few rows need a full comparison.
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return (
        balanced_join(
            with_digests(df, long_text_columns), duplicate_keys, [key], "left_semi"
        )
        .distinct()
        .groupBy(col(key).alias("record_id"))
        .agg(
            expr("count(*) AS versions"),
            expr(f"concat_ws(',', {conflict_exprs}) AS differing_columns"),
        )
        .filter("versions > 1")
    )


def count_orphans(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Count total rows, rows with a null `key`, and the rows and distinct keys with no match in `reference_df`."""
    return flag_unknown(
        df.groupBy(key).count(), reference_df, key, "orphan"
    ).selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        f"coalesce(sum(count) FILTER (WHERE {quoted(key)} IS NULL), 0) AS null_rows",
        "coalesce(sum(count) FILTER (WHERE orphan), 0) AS orphan_rows",
        "count_if(orphan) AS orphan_ids",
    )
