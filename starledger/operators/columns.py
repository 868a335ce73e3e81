"""Helpers for quoting and selecting columns by exact name.

Operators that touch every column of a table use SQL expression strings, because each `Column`
object costs several JVM calls and building the plan for a wide table would take seconds.
"""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, in the given order."""
    return df.selectExpr(*map(quoted, names))
