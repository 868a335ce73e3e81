"""Skew-resistant equi-joins that distribute hot keys across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starledger.operators.columns import select_columns, quoted
from starledger.operators.filters import filter_not_null
from starledger.session import get_shuffle_partitions
from starledger.workspace import materialize

TILE_ROWS = 2_000


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns while allowing adaptive query execution (AQE) to split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on its partitioning. A regular join to a table that was just grouped by the
    join key, or one followed by a grouping that includes the key, does not qualify and processes the
    hot key in one task. Null-safe equality makes Spark partition by derived expressions that no
    adjacent operator shares, so the optimisation always applies. Spark can still broadcast a
    side that runtime statistics show to be small.

    `how` is inner, left, left_semi or left_anti. Put the side that may be skewed on the left. As
    with `DataFrame.join`, the join keys come first in the result.
    """
    if not nulls_match:
        right = filter_not_null(right, *keys)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    key_columns = {*keys, *right_keys.values()}
    return select_columns(
        joined, *keys, *[name for name in joined.columns if name not in key_columns]
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    column_mapping: Mapping[str, str],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Left join dimension columns onto facts, renaming them according to `column_mapping`.

    Facts with a null or unmatched key get nulls. Duplicate dimension keys fan out the matching facts.
    `measures` names sums or counts pre-aggregated per key, which are multiplied by the fan-out factor.
    """
    lookup = select_columns(dimension, key, *column_mapping).toDF(
        key, *column_mapping.values()
    )
    if not measures:
        return balanced_join(facts, lookup, [key], "left")
    lookup_with_counts = filter_not_null(lookup, key).withColumn(
        "_repeats", count("*").over(Window.partitionBy(key))
    )
    scaled_measures = {
        name: expr(f"{quoted(name)} * coalesce(_repeats, 1)") for name in measures
    }
    return (
        balanced_join(facts, lookup_with_counts, [key], "left")
        .withColumns(scaled_measures)
        .drop("_repeats")
    )


def flag_unknown(rows: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a `flag` column that is true where `key` is non-null and missing from `known`. Preserves the row count."""
    known_keys = known.select(key).distinct().withColumn(flag, lit(False))
    flagged = balanced_join(rows, known_keys, [key], "left").withColumn(
        flag, coalesce(flag, isnotnull(key))
    )
    return select_columns(flagged, *rows.columns, flag)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides to distribute their matches across tasks.

    AQE only considers the size of a join's inputs, so it misses keys with few input rows but high
    fan-out. Each such key is split into tiles of about `tile_rows` rows from each side. The list of
    hot keys is materialized first, so Spark broadcasts it only if its actual size is small.
    Both inputs are read twice.
    """
    key_hash = xxhash64(*keys).alias("_group")
    keys_by_side = left.select(key_hash, lit(True).alias("_left")).union(
        right.select(key_hash, lit(False))
    )
    tile_counts = keys_by_side.groupBy("_group").agg(
        ceil(count_if("_left") / tile_rows).alias("_left_tiles"),
        ceil(count_if(~col("_left")) / tile_rows).alias("_right_tiles"),
    )
    hot_keys = materialize(tile_counts.filter("_left_tiles * _right_tiles > 1"))
    salted_keys = [*keys, "_left_tile", "_right_tile"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            balanced_join(rows.select("*", key_hash), hot_keys, ["_group"], "left")
            .select(
                *rows.columns,
                pmod(xxhash64(*rows.columns), coalesce(f"{salt_col}s", lit(1))).alias(
                    salt_col
                ),
                explode(
                    sequence(lit(0), coalesce(f"{replica_col}s", lit(1)) - 1)
                ).alias(replica_col),
            )
            .repartition(get_shuffle_partitions(rows.sparkSession), *salted_keys)
        )

    salted_left = salt_and_replicate(left, "_left_tile", "_right_tile")
    salted_right = salt_and_replicate(right, "_right_tile", "_left_tile")
    return salted_left.join(salted_right, salted_keys).drop("_left_tile", "_right_tile")
