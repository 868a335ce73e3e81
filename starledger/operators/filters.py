"""Row filters that Spark can push down to the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from starledger.operators.columns import quoted


def filter_by_values(df: DataFrame, /, **values: object) -> DataFrame:
    """Keep rows where every named column equals the given value. Nulls never match."""
    for name, value in values.items():
        df = df.filter(col(name) == value)
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike `dropna`, this keeps NaN."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def any_match(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row with `has_match` set if any row meets the condition. Tasks stop at their first match."""
    return df.filter(condition).limit(1).agg((count("*") > 0).alias("has_match"))
