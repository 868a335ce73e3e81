"""Tests for query plans and partition sizes: scans, shuffles and data skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, spark_partition_id, when

from starledger.catalog import JOBS
from starledger.operators import profile
from starledger.operators.joins import balanced_join, flag_unknown, tiled_join
from starledger.operators.ordering import (
    with_row_numbers,
    sort_rows,
    get_top_ranked_per_group,
)
from starledger.operators.timelines import as_of_join, with_running_totals
from starledger.plans.reports import history, listings
from starledger.session import session_settings
from starledger.sources.tables import read_distinct_pruned, read_table
from tests.support import day, get_executed_plan

NUM_ROWS = 120_000
# Simulate cluster-scale behavior on small data: disable auto-broadcast and target about 200 KB per task.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share the same key, date and score."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with session_settings(spark, SCALED_DOWN_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).select(
            "id",
            key.alias("key"),
            lit(day(0)).alias("date"),
            lit(1).alias("score"),
            md5(col("id").cast("string")).alias("detail"),
        )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


def test_plain_join_to_aggregate_keeps_hot_key_in_one_partition(skewed):
    assert (
        get_max_partition_fraction(
            skewed.join(skewed.groupBy("key").count(), "key", "left")
        )
        > 0.33
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: balanced_join(df, df.groupBy("key").count(), ["key"], "left"),
            id="join",
        ),
        pytest.param(lambda df: flag_unknown(df, df, "key", "unknown"), id="flag"),
        pytest.param(
            lambda df: with_running_totals(df, ["key"], "date", total=count("*")),
            id="running",
        ),
        pytest.param(
            lambda df: as_of_join(df, df.groupBy("key", "date").count(), ["key"]),
            id="as_of",
        ),
        pytest.param(
            lambda df: get_top_ranked_per_group(df, ["key"], ["score"], 1), id="top"
        ),
        pytest.param(
            lambda df: with_row_numbers(df, ["key"], "score", "id"), id="number"
        ),
        pytest.param(lambda df: sort_rows(df, "key"), id="sort"),
    ],
)
def test_operator_distributes_hot_key_across_partitions(skewed, operator):
    assert get_max_partition_fraction(operator(skewed)) < 0.1


def test_skew_join_applies_when_followed_by_group_by_on_join_key(skewed):
    joined = balanced_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.max("detail"), F.max("count"))
    )


def test_tiled_join_distributes_single_key_across_partitions(skewed):
    hot_key_df = skewed.filter("key = 0 AND id < 3000").select("key", "id")
    assert (
        get_max_partition_fraction(
            tiled_join(
                hot_key_df, hot_key_df.toDF("key", "other"), ["key"], tile_rows=50
            )
        )
        < 0.1
    )


def test_tiled_join_has_no_limit_on_number_of_hot_keys(spark):
    larger_groups = spark.range(110_000 * 3).selectExpr("id DIV 3 AS key", "id")
    smaller_groups = spark.range(2_000).selectExpr("-1 - id DIV 2 AS key", "id")
    df = larger_groups.union(smaller_groups)
    joined = tiled_join(df, df.toDF("key", "other"), ["key"], tile_rows=1)
    assert (
        joined.select("key", spark_partition_id()).filter("key < 0").distinct().count()
        > 1_500
    )


@pytest.mark.parametrize(
    ("report", "facts"),
    [
        (history.running_review_stats, "reviews"),
        (history.running_tip_compliments, "tips"),
    ],
)
def test_running_report_joins_each_dimension_once(spark, sample_dir, report, facts):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            report(
                *[
                    read_distinct_pruned(spark, sample_dir, name)
                    for name in (facts, "businesses", "users")
                ]
            )
        )
    join_keys = [
        sorted(set(re.findall(r"_right_(\w+)#", line)))
        for line in plan.splitlines()
        if "Join" in line
    ]
    assert sorted(join_keys) == [
        ["business_id"],
        ["business_id", "date", "user_id"],
        ["user_id"],
    ]


def test_location_filter_is_pushed_down_through_deduplication(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            listings.city_top_rated(
                read_distinct_pruned(spark, sample_dir, "businesses")
            )
        )
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(state,CA\), EqualTo\(city,Santa Barbara\)", plan
    )


def test_null_profile_uses_single_scan(spark, sample_dir):
    assert (
        get_executed_plan(
            profile.find_columns_with_nulls(read_table(spark, sample_dir, "users"))
        ).count("FileScan")
        == 1
    )


def test_preview_avoids_global_sort(spark, sample_dir):
    for name in ("top_repeat_reviews", "most_reviewed_businesses"):
        plan = get_executed_plan(JOBS[name](spark, sample_dir))
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_businesses_per_city_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(JOBS["top_businesses_per_city"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["approx_city_reviewers", "approx_dominant_ids", "signup_cohort_activity"]
)
def test_duplicate_insensitive_jobs_prune_text_column(spark, sample_dir, name):
    assert "text#" not in get_executed_plan(JOBS[name](spark, sample_dir))
