"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    label_column: str, dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_column` that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames, group by `keys` and sum each remaining column."""
    combined_df = union_by_name(dfs)
    return combined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in combined_df.columns if name not in keys]
    )
