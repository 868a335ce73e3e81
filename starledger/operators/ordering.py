"""Sorting and ranking operators that avoid data skew when many rows tie."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from starledger.operators.joins import balanced_join

TIE_BUCKETS = 1024


def sort_rows(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a DataFrame globally.

    Range partitioning sends equal keys to one task. The input partition ID is added as a final sort
    key so that a hot key is split into chunks no larger than its input partitions.
    """
    return rows.orderBy(*order_by, spark_partition_id())


def get_top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Each task keeps only its local top `n`."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def get_top_ranked_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    score_columns: Sequence[str],
    max_rank: int,
) -> DataFrame:
    """Return rows whose `rank` in their group is at most `max_rank`, by descending scores with nulls last.

    Ties share a rank and are all returned. Ranks are computed on distinct scores, and each task emits
    at most `max_rank` of them per group, so neither large groups nor large ties cause skew.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(
        *[desc(score) for score in score_columns]
    )
    ranks = (
        rows.groupBy(*group_keys, *score_columns)
        .agg(count("*").alias("_tied"))
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(col("_place") <= max_rank)
        .withColumn("rank", F.sum("_tied").over(rank_window) - col("_tied") + 1)
        .filter(col("rank") <= max_rank)
        .select(*group_keys, *score_columns, col("rank").cast("int"))
    )
    return balanced_join(rows, ranks, [*group_keys, *score_columns], nulls_match=True)


def with_row_numbers(
    rows: DataFrame, group_keys: Sequence[str], count_column: str, unique_key: str
) -> DataFrame:
    """Add a 1-based row `number` within each group, ordered by `count_column` descending.

    Each group is bucketed by count, with ties salted by a hash of `unique_key`. Rows are numbered
    within their bucket, so only a group's bucket sizes are processed in a single task. There are
    few buckets, since counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    bucketed = rows.withColumn("_bucket", pmod(xxhash64(unique_key), lit(TIE_BUCKETS)))
    bucket_keys = [*group_keys, count_column, "_bucket"]
    offset_window = Window.partitionBy(*group_keys).orderBy(
        desc(count_column), "_bucket"
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(count("*").alias("_size"))
        .select(
            *bucket_keys,
            (F.sum("_size").over(offset_window) - col("_size")).alias("_ahead")
        )
    )
    row_number = col("_ahead") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(unique_key)
    )
    return balanced_join(bucketed, offsets, bucket_keys, nulls_match=True).select(
        *rows.columns, row_number.alias("number")
    )
