"""Tests that each estimate matches the exact value within its sketch's error bound."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import add_months, col, floor, lit

from starledger.plans.estimates import jobs, sketches
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    run_sql,
    table,
)


def test_estimates_distinct_reviewers_per_city(spark, data_dir):
    exact_sql = """
    SELECT (state, city), count(DISTINCT user_id) FROM reviews JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL GROUP BY state, city
    """
    estimates = {
        (state, city): users
        for state, city, users in collect_rows(
            jobs.approx_city_reviewers(spark, data_dir)
        )
    }
    assert estimates == pytest.approx(
        dict(run_sql(data_dir, exact_sql).fetchall()), rel=0.03
    )


def test_active_users_by_month_and_trailing_year(spark, data_dir):
    exact_sql = """
    WITH active AS (
        SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month
        FROM (SELECT user_id, date FROM reviews UNION SELECT user_id, date FROM tips) WHERE user_id IS NOT NULL
    )
    SELECT m.month, count(*) FILTER (a.month = m.month), count(DISTINCT user_id)
    FROM (SELECT DISTINCT month FROM active) m JOIN active a ON date_diff('month', a.month, m.month) BETWEEN 0 AND 11
    GROUP BY m.month
    """
    estimates = {
        month: users
        for month, *users in collect_rows(jobs.approx_active_users(spark, data_dir))
    }
    assert estimates == {
        month: pytest.approx(users, rel=0.03)
        for month, *users in run_sql(data_dir, exact_sql).fetchall()
    }


def test_monthly_sketches_have_bounded_size_and_merge_over_date_ranges(spark):
    # Each of three months has 200,000 users, half of whom were active in the month before.
    month = floor(col("id") / 200_000).cast("int")
    reviews_df = spark.range(600_000).select(
        (col("id") - month * 100_000).cast("string").alias("user_id"),
        add_months(lit(date(2023, 1, 15)), month).alias("date"),
    )
    sketches_df = sketches.build_monthly_user_sketches(
        reviews_df, table(spark, "tips", [])
    )
    assert all(len(row.users) < 17_000 for row in sketches_df.collect())
    last_two_months_df = sketches.estimate_users_between(
        sketches_df, date(2023, 2, 20), date(2023, 3, 1)
    )
    assert last_two_months_df.first().users == pytest.approx(300_000, rel=0.03)
    assert (
        sketches.estimate_users_between(sketches_df, date(2020, 1, 1), date(2020, 2, 1))
        .first()
        .users
        == 0
    )


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = """
    SELECT (if(stars < 3, 'bad', 'good'), measure), list(amount)
    FROM (SELECT stars, useful::BIGINT AS useful, length(text) AS text_length FROM (SELECT DISTINCT * FROM reviews))
    UNPIVOT (amount FOR measure IN (useful, text_length)) WHERE stars BETWEEN 1 AND 5 GROUP BY 1
    """
    groups = {
        group: np.array(values)
        for group, values in run_sql(data_dir, exact_sql).fetchall()
    }
    result = collect_rows(jobs.approx_review_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (*group, percentile) for group in groups for percentile in (50, 90, 99)
    )
    for label, measure, percentile, value_count, estimate in result:
        values = groups[label, measure]
        assert value_count == len(values) and estimate in values
        assert (
            100 * (values < estimate).mean() - 0.5
            <= percentile
            <= 100 * (values <= estimate).mean() + 0.5
        )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact_sql = """
    SELECT column_name, record_id, count(*) AS rows_estimate
    FROM reviews UNPIVOT (record_id FOR column_name IN (business_id, user_id))
    GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM reviews)
    """
    assert_matches_sql(jobs.approx_dominant_ids(spark, data_dir), data_dir, exact_sql)


def test_detects_heavy_hitter_at_threshold_with_long_tail(spark):
    ids = (
        ["hot"] * 3000
        + ["edge"] * 100
        + ["below"] * 99
        + [None] * 801
        + [f"rare{i}" for i in range(6000)]
    )
    random.Random(5).shuffle(ids)
    df = create_dataframe(spark, "key string", [(key,) for key in ids]).repartition(7)
    assert_rows_equal(
        sketches.approx_dominant_ids(df, ["key"], 0.01),
        [("key", "hot", 3000), ("key", "edge", 100)],
    )
