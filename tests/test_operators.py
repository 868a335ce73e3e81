"""Unit tests for the generic DataFrame operators on small hand-built inputs."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull
from pyspark.sql.types import NumericType

from starledger.operators import joins, ordering, profile
from starledger.operators.dedup import drop_duplicate_rows, get_latest_per_key
from starledger.operators.filters import any_match, filter_not_null, filter_by_values
from starledger.operators.timelines import (
    as_of_join,
    fill_missing_days,
    with_running_totals,
)
from starledger.operators.unions import union_and_sum, union_with_source_label
from tests.support import NAN, assert_rows_equal, day, create_dataframe, collect_rows


def test_deduplication_compares_all_columns(spark):
    distinct_rows = [
        (NAN, "a"),
        (NAN, "A"),
        (NAN, "a "),
        (None, ""),
        (None, None),
        (1.0, "é"),
        (1.0, "é"),
    ]
    df = create_dataframe(spark, "stars float, text string", distinct_rows * 3)
    assert_rows_equal(drop_duplicate_rows(df), distinct_rows)
    assert_rows_equal(
        drop_duplicate_rows(df, discard=["text"]),
        [(stars,) for stars, _ in distinct_rows],
    )


def test_deduplication_compares_full_text_of_dropped_column(spark):
    df = create_dataframe(
        spark, "id int, text string", [(1, "x" * 700_000 + suffix) for suffix in "aab"]
    )
    assert_rows_equal(drop_duplicate_rows(df, discard=["text"]), [(1,), (1,)])


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_dataframe(
        spark,
        "value string, key string, month int, serial int",
        [
            ("old", "a", 1, 9),
            ("early", "a", 2, 1),
            (None, "a", 2, 2),
            ("only", None, 1, 1),
        ],
    )
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["month", "serial"]),
        [(None, "a", 2, 2), ("only", None, 1, 1)],
    )


def test_filters_match_exactly_and_keep_nan(spark):
    df = create_dataframe(
        spark,
        "state string, stars float",
        [("CA", NAN), ("CA", None), ("ca", 1), ("CA ", 1), (None, 1)],
    )
    assert_rows_equal(
        filter_not_null(filter_by_values(df, state="CA"), "stars"), [("CA", NAN)]
    )
    assert_rows_equal(filter_by_values(df, state=None), [])
    assert_rows_equal(filter_by_values(df, state="ca", stars=1), [("ca", 1.0)])
    assert_rows_equal(any_match(df, isnull("stars")), [(True,)])
    assert_rows_equal(any_match(df, col("stars") < 0), [(False,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_balanced_join_matches_standard_join(spark, how, nulls_match):
    left = create_dataframe(
        spark,
        "fact int, key string",
        [(1, "a"), (2, "a"), (3, "lost"), (4, None), (5, "")],
    )
    right = create_dataframe(
        spark,
        "key string, detail int",
        [("a", 10), ("a", 11), (None, 12), ("unused", 13)],
    )
    condition = left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key
    right_columns = ["detail"] if how in ("inner", "left") else []
    expected_df = left.join(right, condition, how).select(
        left.key, "fact", *right_columns
    )
    assert_rows_equal(
        joins.balanced_join(left, right, ["key"], how, nulls_match=nulls_match),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("tile_rows", [4, 15])
def test_tiled_join_matches_standard_join_for_tiled_and_untiled_keys(spark, tile_rows):
    rng = random.Random(6)
    left, right = (
        create_dataframe(
            spark,
            f"key int, {value_column} int",
            [
                (rng.choice([0, 0, 0, 1, 2, unmatched_key, None]), n % 40)
                for n in range(60)
            ],
        )
        for value_column, unmatched_key in (("a", 3), ("b", 4))
    )
    assert_rows_equal(
        joins.tiled_join(left, right, ["key"], tile_rows),
        collect_rows(left.join(right, "key")),
    )


def test_unknown_keys_are_flagged_without_duplicating_rows(spark):
    df = create_dataframe(spark, "key string", [("a",), ("A",), (None,)])
    lookup_df = create_dataframe(spark, "key string", [("a",), ("a",), (None,)])
    assert_rows_equal(
        joins.flag_unknown(df, lookup_df, "key", "unknown"),
        [("a", False), ("A", True), (None, False)],
    )


def test_top_rows_returns_numbered_rows_up_to_limit(spark):
    df = create_dataframe(spark, "score int", [(5,), (None,), (9,)])
    assert_rows_equal(
        ordering.get_top_rows(df, [desc("score")], 2), [(1, 9), (2, 5)], ordered=True
    )
    assert_rows_equal(
        ordering.get_top_rows(df, [desc("score")], 9),
        [(1, 9), (2, 5), (3, None)],
        ordered=True,
    )


def test_ties_share_a_rank_and_skip_subsequent_ranks(spark):
    scores = [
        ("a", NAN),
        ("a", 7),
        ("a", 7),
        ("a", 7),
        ("a", 6),
        ("a", None),
        (None, None),
    ]
    ranked = ordering.get_top_ranked_per_group(
        create_dataframe(spark, "town string, score float", scores),
        ["town"],
        ["score"],
        3,
    )
    assert_rows_equal(
        ranked,
        [("a", NAN, 1), ("a", 7.0, 2), ("a", 7.0, 2), ("a", 7.0, 2), (None, None, 1)],
    )


def test_rows_are_numbered_without_gaps_by_descending_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TIE_BUCKETS", 3)
    rng = random.Random(7)
    rows = [
        (rng.choice(["a", None]), rng.choice([1, 1, 1, 2, 50]), row_id)
        for row_id in range(200)
    ]
    numbered = ordering.with_row_numbers(
        create_dataframe(spark, "town string, visits int, id int", rows),
        ["town"],
        "visits",
        "id",
    )
    expected = [
        (town, visits, row_number)
        for town in ("a", None)
        for row_number, visits in enumerate(
            sorted((row[1] for row in rows if row[0] == town), reverse=True), start=1
        )
    ]
    assert_rows_equal(numbered.drop("id"), expected)


def test_running_totals_include_same_day_rows_and_order_null_dates_first(spark):
    df = create_dataframe(
        spark,
        "key string, date date, amount int",
        [
            ("a", None, 4),
            ("a", day(1), 5),
            ("a", day(2), 1),
            ("a", day(2), 3),
            (None, day(1), 7),
            (None, day(3), 1),
        ],
    )
    result = with_running_totals(
        df, ["key"], "date", total=F.sum("amount"), rows=count("*")
    )
    expected = [
        ("a", 4, 4, 1),
        ("a", 5, 9, 2),
        ("a", 1, 13, 4),
        ("a", 3, 13, 4),
        (None, 7, 7, 1),
        (None, 1, 8, 2),
    ]
    assert_rows_equal(result.drop("date"), expected)


def test_missing_days_are_filled_within_date_range_per_key(spark):
    daily_df = create_dataframe(
        spark,
        "key string, date date, amount int",
        [("a", day(0), 1), ("a", day(3), 2), ("b", day(9), 3)],
    )
    gap_rows = [("a", day(1), None), ("a", day(2), None)]
    assert_rows_equal(
        fill_missing_days(daily_df, ["key"]), collect_rows(daily_df) + gap_rows
    )


def test_as_of_join_matches_latest_record_on_or_before_date(spark):
    history_df = create_dataframe(
        spark,
        "key string, date date, price int",
        [
            ("a", day(2), 20),
            ("a", day(5), None),
            ("a", day(7), 70),
            ("a", None, 0),
            (None, day(0), 0),
        ],
    )
    expected = [
        ("a", day(1), None),
        ("a", day(2), 20),
        ("a", day(4), 20),
        ("a", day(4), 20),
        ("a", day(6), None),
        ("a", day(9000), 70),
        ("a", None, None),
        (None, day(3), None),
        ("b", day(3), None),
    ]
    df = create_dataframe(spark, "key string, date date", [row[:2] for row in expected])
    assert_rows_equal(as_of_join(df, history_df, ["key"]), expected)


def test_dataframes_are_unioned_by_name_and_summed_by_key(spark):
    left = create_dataframe(spark, "key string, x int", [("a", 1)])
    right = create_dataframe(spark, "y int, key string, x int", [(5, "a", 2)])
    assert_rows_equal(
        union_with_source_label("origin", {"one": left, "other": right}),
        [("one", "a", 1, None), ("other", "a", 2, 5)],
    )
    assert_rows_equal(union_and_sum([left, right], ["key"]), [("a", 3, 5)])


def test_null_counts_include_only_nulls_and_handle_special_column_names(spark):
    df = create_dataframe(
        spark,
        "a string, b float, c int",
        [("", NAN, None), ("None", 1, None), (None, 2, 3)],
    )
    assert_rows_equal(
        profile.find_columns_with_nulls(df.toDF("a.b", "full", "odd `name`")),
        [("a.b", 1), ("odd `name`", 2)],
    )


def test_columns_are_found_by_type(spark):
    df = create_dataframe(
        spark, "name string, fans int, views long, stars float, votes int", []
    )
    assert profile.columns_of_type(df) == ["fans", "votes"]
    assert profile.columns_of_type(df, NumericType) == [
        "fans",
        "views",
        "stars",
        "votes",
    ]
