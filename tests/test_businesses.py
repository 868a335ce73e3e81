"""Tests for the similarity and competitor analyses against brute force, on data that triggers their optimizations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from starledger.plans.businesses import competitors, jobs, listings, similarity
from starledger.plans.businesses.sql import NEARBY_COMPETITORS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    run_sql,
    table,
    write_data_dir,
)


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4])
@pytest.mark.parametrize("busy_above", [0, 12])
def test_user_skew_handling_preserves_all_pairs(spark, min_shared, busy_above):
    rng = random.Random(10)
    reviewers = defaultdict(set)
    for user, num_businesses in enumerate([40, 35, 30, 20, 20, 13] + [6, 4, 2, 1] * 10):
        for business in rng.sample(range(40), num_businesses):
            reviewers[f"b{business}"].add(f"u{user}")
    expected = [
        (
            left,
            right,
            len(shared),
            len(shared) / len(reviewers[left] | reviewers[right]),
        )
        for left, right in combinations(sorted(reviewers), 2)
        if len(shared := reviewers[left] & reviewers[right]) >= min_shared
    ]
    reviews = [
        dict(business_id=key, user_id=user)
        for key, users in reviewers.items()
        for user in [*users, None] * 2
    ]
    assert_rows_equal(
        similarity.similar_businesses(
            table(spark, "reviews", reviews), min_shared, busy_above
        ),
        expected,
    )


def test_user_reviewing_every_business_is_excluded_from_pair_generation(spark):
    # A self-join on the 'critic' user's businesses would take twenty billion comparisons.
    skewed_df = spark.range(200_000).selectExpr(
        "string(id) AS business_id",
        "explode(array('critic', concat('owner', id))) AS user_id",
    )
    regular_df = create_dataframe(
        spark,
        "business_id string, user_id string",
        [(key, user) for key in "01" for user in "uv"],
    )
    assert_rows_equal(
        similarity.similar_businesses(skewed_df.union(regular_df), min_shared=2),
        [("0", "1", 3, 0.6)],
    )


def test_competitors_in_dense_clusters_at_pole_antimeridian_and_equator(
    spark, tmp_path
):
    rng = random.Random(11)

    def jitter(degrees: float) -> float:
        return degrees + rng.choice([0, 0, rng.uniform(-0.004, 0.004)])

    coords = [(jitter(0), jitter(0)) for _ in range(150)]
    coords += [(jitter(-41), jitter(rng.choice([-180, 180]))) for _ in range(150)]
    coords += [(jitter(89.998), rng.uniform(-180, 180)) for _ in range(150)]
    businesses = [
        dict(
            business_id=f"b{rng.randrange(600)}",
            latitude=latitude,
            longitude=longitude,
            categories=", ".join(rng.choices("ABCD", k=rng.randrange(4))),
        )
        for latitude, longitude in coords
    ]
    data_dir = write_data_dir(tmp_path, {"businesses": businesses})
    assert_matches_sql(
        jobs.nearby_competitors(spark, data_dir), data_dir, NEARBY_COMPETITORS
    )


def test_competitors_in_dense_clusters_with_mixed_categories_and_scattered_locations(
    spark, tmp_path
):
    rng = random.Random(13)
    businesses = [
        dict(
            business_id=f"b{rng.randrange(9_000)}",
            latitude=34 + rng.gauss(0, 0.001),
            longitude=-119 + rng.choice([0, 0.0027]) + rng.gauss(0, 0.0002),
            categories=rng.choice(["A", "A", "B", "A,B", "B,C"]),
        )
        for _ in range(1_500)
    ]
    data_dir = write_data_dir(tmp_path, {"businesses": businesses})
    expected = sorted(run_sql(data_dir, NEARBY_COMPETITORS).fetchall())
    # Double precision is about a nanometre at the Earth's radius, so sub-metre distances need an absolute tolerance.
    actual = sorted(map(tuple, jobs.nearby_competitors(spark, data_dir).collect()))
    assert actual == [
        (key, count, pytest.approx(metres, abs=1e-8)) for key, count, metres in expected
    ]


def test_colocated_businesses_are_counted_without_pairwise_comparison(spark):
    colocated_df = spark.range(300_000).selectExpr(
        "string(id) AS business_id",
        "0F AS latitude",
        "0F AS longitude",
        "'Food' AS categories",
    )
    result = (
        competitors.nearby_competitors(colocated_df)
        .groupBy("competitors", "nearest_metres")
        .count()
    )
    assert_rows_equal(result, [(299_999, 0.0, 300_000)])


@pytest.mark.parametrize(
    ("metres", "expected"), [(0, [1, 1, 0]), (111_194, [1, 1, 0]), (111_195, [2, 2, 2])]
)
def test_search_radius_is_configurable(spark, metres, expected):
    latitudes = {"a": 0, "b": 0, "c": 1}
    rows = [
        dict(business_id=key, latitude=lat, longitude=0, categories="Food")
        for key, lat in latitudes.items()
    ]
    result = competitors.nearby_competitors(table(spark, "businesses", rows), metres)
    assert [
        row.competitors for row in result.orderBy("business_id").collect()
    ] == expected


def test_dense_distinct_locations_skip_most_pairwise_comparisons(spark, monkeypatch):
    original_join = competitors.tiled_join
    joined_dfs = []
    monkeypatch.setattr(
        competitors,
        "tiled_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    coords = np.random.default_rng(1).uniform(0, 0.003, (8_000, 2)).astype(np.float32)
    rows = [(str(i), *coord, "Food") for i, coord in enumerate(coords.tolist())]
    businesses_df = create_dataframe(
        spark,
        "business_id string, latitude float, longitude float, categories string",
        rows,
    )
    result = competitors.nearby_competitors(businesses_df)

    (lat, lon), expected = np.radians(coords.astype(float)).T, []
    for i in range(len(coords)):
        lon_term = np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        metres = np.delete(
            2
            * 6_371_000
            * np.arcsin(np.sqrt(np.sin((lat - lat[i]) / 2) ** 2 + lon_term)),
            i,
        )
        expected.append(((metres <= 250).sum(), metres.min()))
    actual = [
        row[1:]
        for row in sorted(result.collect(), key=lambda row: int(row.business_id))
    ]
    assert np.allclose(actual, expected, rtol=0, atol=1e-6)
    assert sum(pairs_df.count() for pairs_df in joined_dfs) < 0.15 * len(coords) ** 2


def test_listing_json_rejects_trailing_content_but_allows_duplicate_keys(spark):
    # Synthetic listings; the first is deliberately malformed.
    rows = [
        dict(
            business_id="a",
            attributes='{"Pets":"yes"},"WiFi":"no"',
            hours='{"Monday":"8:0-9:0"},"x":1',
        ),
        dict(
            business_id="b",
            attributes='{"WiFi":"free","Menu":{"k":1,"k":2}}',
            hours='{"Friday":"1","Friday":"8:0-9:0"}',
        ),
    ]
    businesses_df = table(spark, "businesses", rows)
    assert_rows_equal(
        listings.attribute_ratings(businesses_df), [("WiFi", "free", 1, None)]
    )
    assert_rows_equal(
        listings.weekly_opening_hours(businesses_df), [("a", None, None), ("b", 1, 60)]
    )
