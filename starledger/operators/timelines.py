"""Running totals, rolling windows and as-of joins for time series.

A window function processes all rows of a key in one task. To avoid skew, these operators apply windows
to one row per key and day, which is bounded by the date range, and join the result back to the detail rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from starledger.operators.columns import select_columns
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join


def so_far(keys: Sequence[str], date_column: str = "date") -> WindowSpec:
    """Return a cumulative window per key, up to and including the current date. Null dates sort first."""
    date_window = Window.partitionBy(*keys).orderBy(asc_nulls_first(date_column))
    return date_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def day_range_window(
    keys: Sequence[str], start_offset: int, end_offset: int, date_column: str = "date"
) -> WindowSpec:
    """Return a window per key between two inclusive day offsets from the current date; negative is earlier."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(start_offset, end_offset)
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], date_column: str, /, **totals: Column
) -> DataFrame:
    """Add cumulative sums or counts per key, up to and including each row's date.

    Rows with the same key and date get the same totals. Keys are compared with null-safe equality.
    """
    daily_totals = rows.groupBy(*keys, date_column).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    cumulative_window = so_far(keys, date_column)
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in totals}
    )
    return select_columns(
        balanced_join(rows, running_totals, [*keys, date_column], nulls_match=True),
        *rows.columns,
        *totals,
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_column: str = "date"
) -> DataFrame:
    """Add a row with null values for each missing day between a key's first and last date."""
    next_date = lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    value_columns = [
        name for name in daily_df.columns if name not in (*keys, date_column)
    ]
    return (
        daily_df.withColumn("_until", coalesce(date_sub(next_date, 1), date_column))
        .withColumn(
            "_offset", explode(sequence(lit(0), datediff("_until", date_column)))
        )
        .select(
            *keys,
            date_add(date_column, "_offset").alias(date_column),
            *[
                when(col("_offset") == 0, col(name)).alias(name)
                for name in value_columns
            ],
        )
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], date_column: str = "date"
) -> DataFrame:
    """Left join each row to the latest `history` record for its key on or before the row's date.

    `history` must have at most one row per key and date. Null keys and null dates never match.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, date_column)
    ]
    history_records = history.select(
        *keys, date_column, struct(*value_columns).alias("_entry")
    )
    lookup_keys = rows.select(*keys, date_column).distinct()
    matches = (
        filter_not_null(
            history_records.unionByName(lookup_keys, allowMissingColumns=True),
            *keys,
            date_column,
        )
        .withColumn(
            "_latest", last("_entry", ignorenulls=True).over(so_far(keys, date_column))
        )
        .filter(col("_entry").isNull() & col("_latest").isNotNull())
        .select(*keys, date_column, "_latest.*")
    )
    return select_columns(
        balanced_join(rows, matches, [*keys, date_column], "left"),
        *rows.columns,
        *value_columns,
    )
