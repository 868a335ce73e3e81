"""Tests for the ML models using exact solutions, holdout metrics and synthetic data."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import clustering
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, desc, isnull, lit, when

from starledger.catalog import get_module_jobs
from starledger.plans.models import (
    closures,
    forecast,
    jobs,
    manipulation,
    ratings,
    recommendations,
    review_scores,
    topics,
    training,
)
from starledger.plans.models.training import (
    FIRST_SCORED_DAY,
    feature_vector,
    fit_classifier,
)
from starledger.sources.tables import read_distinct, read_distinct_pruned, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    get_executed_plan,
    create_dataframe,
    collect_rows,
    run_sql,
    table,
)

VALID_RATINGS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM reviews)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
"""
REVIEW_HISTORY_SQL = """
SELECT user_id, business_id, max(date) FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date < '2024-01-01' GROUP BY ALL
"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_exact_adjusted_stars(
    reviews: list[tuple], shrinkage: float
) -> dict[str, float]:
    """Compute adjusted ratings from (user, business, stars) rows by ridge regression with a dense solver."""
    feature_index = {
        key: index
        for index, key in enumerate(
            {(side, row[side]) for row in reviews for side in (0, 1)}
        )
    }
    design = np.zeros((len(reviews), len(feature_index)))
    for row_index, (user, business, _) in enumerate(reviews):
        design[row_index, [feature_index[0, user], feature_index[1, business]]] = 1
    stars = np.array([row[2] for row in reviews])
    biases = np.linalg.solve(
        design.T @ design + shrinkage * np.eye(len(feature_index)),
        design.T @ (stars - stars.mean()),
    )
    return {
        entity_id: stars.mean() + biases[index]
        for (side, entity_id), index in feature_index.items()
        if side == 1
    }


@pytest.mark.parametrize("name", get_module_jobs(jobs))
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_rows(get_module_jobs(jobs)[name](spark, empty_dir)) == []


def test_adjusted_ratings_match_exact_solution_within_tolerance(spark, filled_dir):
    result = jobs.adjusted_business_ratings(spark, filled_dir)
    expected_sql = f"SELECT business_id, count(*) AS review_count, avg(stars) AS stars_avg FROM ({VALID_RATINGS_SQL}) GROUP BY 1"
    assert_matches_sql(result.drop("adjusted_stars"), filled_dir, expected_sql)
    reviews = run_sql(
        filled_dir, f"SELECT user_id, business_id, stars FROM ({VALID_RATINGS_SQL})"
    ).fetchall()
    adjusted = dict(collect_rows(result.select("business_id", "adjusted_stars")))
    assert adjusted == pytest.approx(compute_exact_adjusted_stars(reviews, 5), rel=1e-3)


def test_adjusted_ratings_converge_with_skewed_user_business_pair(spark):
    rng = random.Random(1)
    reviews = [("0", "0", 1.0)] * 20_000
    reviews += [
        (str(rng.randrange(40)), str(rng.randrange(15)), rng.choice([3.0, 5.0]))
        for _ in range(300)
    ]
    reviews_df = create_dataframe(
        spark, "user_id string, business_id string, stars float", reviews
    )
    adjusted = ratings.compute_adjusted_business_ratings(
        reviews_df, shrinkage=0.5
    ).select("business_id", "adjusted_stars")
    assert dict(collect_rows(adjusted)) == pytest.approx(
        compute_exact_adjusted_stars(reviews, 0.5), rel=1e-3
    )


def test_rating_prediction_outperforms_mean_baseline(spark, sample_dir):
    result = jobs.rating_prediction(spark, sample_dir).toPandas()
    (mean,) = run_sql(
        sample_dir,
        f"SELECT avg(stars) FROM ({VALID_RATINGS_SQL}) WHERE date < '2024-01-01'",
    ).fetchone()
    assert np.linalg.norm(
        result.stars - result.predicted_stars
    ) <= 0.9 * np.linalg.norm(result.stars - mean)


def test_rating_prediction_scores_all_holdout_ratings_without_label_leakage(
    spark, awkward_dir
):
    reviews = read_distinct_pruned(spark, awkward_dir, "reviews")
    result = ratings.predict_ratings(reviews)
    holdout_sql = f"SELECT user_id, business_id, date, stars FROM ({VALID_RATINGS_SQL}) WHERE date >= '2024-01-01'"
    assert_matches_sql(result.drop("predicted_stars"), awkward_dir, holdout_sql)
    assert all(1 <= row.predicted_stars <= 5 for row in result.collect())

    flipped_stars = when(col("date") >= FIRST_SCORED_DAY, 6 - col("stars")).otherwise(
        col("stars")
    )
    flipped_result = ratings.predict_ratings(reviews.withColumn("stars", flipped_stars))
    assert_rows_equal(flipped_result.drop("stars"), collect_rows(result.drop("stars")))


def test_text_classifier_separates_bad_and_good_reviews(spark, sample_dir):
    result = jobs.review_label_classifier(spark, sample_dir).toPandas()
    is_bad = result.bad_or_good == "bad"
    assert compute_roc_auc(is_bad, result.bad_probability) >= 0.82
    assert result.bad_probability.mean() == pytest.approx(is_bad.mean(), abs=0.04)


def test_text_classifier_scores_all_holdout_reviews_using_only_text(spark, awkward_dir):
    reviews = read_distinct(spark, awkward_dir, "reviews").withColumn(
        "review_id", col("text")
    )
    result = review_scores.predict_review_labels(reviews)
    holdout_sql = """
    SELECT text AS review_id, date, if(stars < 3, 'bad', 'good') AS bad_or_good FROM (SELECT DISTINCT * FROM reviews)
    WHERE text IS NOT NULL AND stars BETWEEN 1 AND 5 AND date >= '2024-01-01'
    """
    assert_matches_sql(result.drop("bad_probability"), awkward_dir, holdout_sql)
    scores = set(collect_rows(result.select("review_id", "bad_probability")))
    assert len(scores) == len(dict(scores))
    assert all(0 <= probability <= 1 for _, probability in scores)


def test_usefulness_model_ranks_useful_reviews_first(spark, sample_dir):
    result = jobs.review_usefulness_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(result.voted_useful, result.useful_probability) >= 0.62


def test_usefulness_model_scores_all_holdout_reviews_without_vote_leakage(
    spark, awkward_dir
):
    reviews = read_distinct(spark, awkward_dir, "reviews")
    users = read_table(spark, awkward_dir, "users")
    result = review_scores.predict_review_usefulness(reviews, users)
    holdout_sql = """
    SELECT review_id, date, useful > 0 AS voted_useful FROM (SELECT DISTINCT * FROM reviews)
    WHERE useful IS NOT NULL AND date >= '2024-01-01'
    """
    assert_matches_sql(result.drop("useful_probability"), awkward_dir, holdout_sql)

    train_mask = (col("date") < FIRST_SCORED_DAY).cast("int")
    masked_reviews = reviews.withColumns(
        {name: col(name) * train_mask for name in ("useful", "funny", "cool")}
    )
    masked_result = review_scores.predict_review_usefulness(masked_reviews, users)
    probabilities = [
        sorted(row.useful_probability for row in predictions.collect())
        for predictions in (result, masked_result)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-6)


@pytest.mark.parametrize("outcome", [True, False])
def test_classifier_trained_on_single_class_always_predicts_that_class(spark, outcome):
    train_df = spark.range(5).select(feature_vector(col("id")))
    predictions = fit_classifier(train_df, lit(outcome), penalty=0.01)(train_df)
    assert {row.probability for row in predictions.collect()} == {float(outcome)}


def test_classifier_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    train_df = spark.range(10).select("id", feature_vector(col("id")))
    predictions = fit_classifier(train_df, col("id") >= 5, penalty=0.01)(train_df)
    assert [row.probability > 0.5 for row in predictions.orderBy("id").collect()] == [
        False
    ] * 5 + [True] * 5


def test_classifier_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_TRAINING_STEPS", 2)
    train_df = spark.range(10).select("id", feature_vector(col("id")))
    with pytest.raises(ArithmeticError, match="converge"):
        fit_classifier(train_df, col("id") >= 5, penalty=0.01)


def test_closure_model_finds_closed_businesses(spark, sample_dir):
    result = jobs.business_closure_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(result.closed, result.closed_probability) >= 0.85


def test_closure_model_scores_businesses_without_label_leakage(spark, awkward_dir):
    businesses, reviews, tips = (
        read_distinct_pruned(spark, awkward_dir, name)
        for name in ("businesses", "reviews", "tips")
    )
    result = closures.predict_business_closures(businesses, reviews, tips)
    expected_sql = """
    SELECT business_id, NOT bool_or(is_open = 1) AS closed FROM businesses
    WHERE business_id IS NOT NULL AND is_open IN (0, 1) GROUP BY business_id
    """
    assert_matches_sql(result.drop("closed_probability"), awkward_dir, expected_sql)

    before = result.where("closed").first()
    is_target = col("business_id") == before.business_id
    reopened = businesses.withColumn(
        "is_open", when(is_target, 1).otherwise(col("is_open"))
    )
    after = (
        closures.predict_business_closures(reopened, reviews, tips)
        .where(is_target)
        .first()
    )
    assert not after.closed
    assert after.closed_probability == pytest.approx(
        before.closed_probability, abs=1e-6
    )


def test_segments_are_compact_and_ordered_by_ascending_activity(spark, sample_dir):
    result = jobs.user_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        result[["review_count", "useful", "funny", "cool", "fans"]].to_numpy()
    )
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.22 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


def test_segments_cover_every_user_once(spark, awkward_dir):
    result = jobs.user_segments(spark, awkward_dir)
    expected_sql = """
    SELECT user_id, greatest(max(COLUMNS(['review_count', 'useful', 'funny', 'cool', 'fans'])), 0)
    FROM users WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_matches_sql(result.drop("segment"), awkward_dir, expected_sql)
    assert {row.segment for row in result.collect()} == set(range(5))


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_pairs = {
        (user, business)
        for user, business, _ in run_sql(sample_dir, REVIEW_HISTORY_SQL).fetchall()
    }
    holdout_pairs = set(
        run_sql(
            sample_dir,
            "SELECT user_id, business_id FROM reviews WHERE date >= '2024-01-01'",
        ).fetchall()
    )
    reviewer_counts = Counter(business for _, business in train_pairs)
    popularity_ranking = sorted(
        reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
    )
    baseline = set()
    for user in {user for user, _ in train_pairs}:
        baseline.update(
            [
                (user, business)
                for business in popularity_ranking
                if (user, business) not in train_pairs
            ][:10]
        )
    result = set(
        collect_rows(
            jobs.business_recommendations(spark, sample_dir).select(
                "user_id", "business_id"
            )
        )
    )
    assert len(result) == len(baseline)
    assert len(result & holdout_pairs) >= 1.3 * len(baseline & holdout_pairs)


@pytest.mark.parametrize("length", [2, 10])
def test_recommendations_match_brute_force_scoring(spark, length):
    rng = random.Random(2)
    cities = {f"b{i}": rng.choice(["Ash", "Elm", "Oak", None]) for i in range(70)}
    business_ids = list(cities)
    review_dates = {("everywhere", business): day(0) for business in business_ids} | {
        ("almost", business): day(9) for business in business_ids[:-3]
    }
    for _ in range(400):
        review_dates[
            f"u{rng.randrange(30)}", business_ids[int(70 * rng.random() ** 2)]
        ] = day(rng.randrange(-900, 300))

    decayed_counts = defaultdict(float)
    for (_, business), review_date in review_dates.items():
        decayed_counts[business] += 0.5 ** ((FIRST_SCORED_DAY - review_date).days / 365)
    popularity = {
        business: math.floor(10 * total) + 1
        for business, total in decayed_counts.items()
    }

    def compute_score(reviewed: list[str], business: str) -> float:
        same_city = [
            other
            for other in business_ids
            if cities[business] and cities[other] == cities[business]
        ]
        city_affinity = (
            len(set(reviewed) & set(same_city))
            / sum(popularity[other] for other in same_city)
            if same_city
            else 0
        )
        return popularity[business] * (city_affinity + 4 / sum(popularity.values()))

    expected = []
    for user in {user for user, _ in review_dates}:
        reviewed = [
            business for business in business_ids if (user, business) in review_dates
        ]
        scores = sorted(
            (
                compute_score(reviewed, business)
                for business in business_ids
                if business not in reviewed
            ),
            reverse=True,
        )
        expected += [
            (user, rank, score) for rank, score in enumerate(scores[:length], start=1)
        ]

    reviews = [
        dict(user_id=user, business_id=business, date=review_date)
        for (user, business), review_date in review_dates.items()
    ]
    ignored_reviews = [
        {},
        dict(user_id="new", business_id="b0", date=FIRST_SCORED_DAY),
        dict(user_id="u1", business_id="b69"),
    ]
    result = recommendations.recommend_businesses(
        table(spark, "reviews", reviews * 2 + ignored_reviews),
        table(
            spark,
            "businesses",
            [
                dict(business_id=business, city=city)
                for business, city in cities.items()
            ],
        ),
        length=length,
    )
    assert_rows_equal(result.drop("business_id"), expected)
    recommended = collect_rows(result.select("user_id", "business_id"))
    assert len(set(recommended)) == len(recommended) and not set(recommended) & set(
        review_dates
    )


def test_candidate_shuffle_scales_partitions_and_skips_partial_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 200, raising=False)
    # Each user has one review and 11 candidate businesses.
    for num_users, num_partitions in [(200, 12), (600, 36)]:
        reviews = [
            dict(user_id=f"u{i}", business_id=f"b{i % 40}", date=day(0))
            for i in range(num_users)
        ]
        result = recommendations.recommend_businesses(
            table(spark, "reviews", reviews), table(spark, "businesses", [])
        )
        first_shuffle = (
            get_executed_plan(result).partition("Union")[0].rpartition("Exchange")[2]
        )
        assert re.match(
            rf" hashpartitioning\(user_id#\d+, business_id#\d+, {num_partitions}\)",
            first_shuffle,
        )
        assert "Aggregate" not in first_shuffle


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    daily_counts_sql = """
    SELECT (state, date), count(*) FROM (SELECT DISTINCT * FROM reviews)
    JOIN (SELECT DISTINCT business_id, state FROM businesses) USING (business_id)
    WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state, date
    """
    counts = Counter(dict(run_sql(sample_dir, daily_counts_sql).fetchall()))
    start = forecast.FIRST_FORECAST_DAY
    result = jobs.review_volume_forecast(spark, sample_dir)
    states = {state for state, review_date in counts if review_date < start}
    dates = [start + timedelta(n) for n in range(28)]
    assert_rows_equal(
        result.drop("forecast_reviews"),
        [
            (state, forecast_date, counts[state, forecast_date])
            for state in states
            for forecast_date in dates
        ],
    )

    errors = [
        (
            predicted - actual,
            counts[state, start + timedelta((forecast_date - start).days % 7 - 7)]
            - actual,
        )
        for state, forecast_date, actual, predicted in collect_rows(result)
    ]
    model_sse, baseline_sse = np.square(errors).sum(axis=0)
    assert model_sse <= 0.8 * baseline_sse


def test_forecast_captures_trend_and_seasonality_without_leakage(spark):
    start = date(2024, 3, 1)

    def compute_volume(offset: int) -> int:
        is_weekend = (start + timedelta(offset)).weekday() >= 5
        return int(
            60
            * math.exp(
                offset / 2000
                + 0.3 * math.sin(2 * math.pi * offset / 365.25)
                + 0.4 * is_weekend
            )
        )

    review_dates = [
        start + timedelta(offset)
        for offset in range(-800, 0)
        for _ in range(compute_volume(offset))
    ] + [start] * 999
    result = forecast.forecast_review_volume(
        table(
            spark,
            "reviews",
            [dict(business_id="b", date=review_date) for review_date in review_dates],
        ),
        table(spark, "businesses", [dict(business_id="b", state="CA")]),
        start,
    )
    predicted = [row.forecast_reviews for row in result.orderBy("date").collect()]
    assert predicted == pytest.approx(
        [compute_volume(offset) for offset in range(28)], rel=0.03
    )


def test_forecast_tracks_recent_level_shift_in_high_volume_state(spark):
    # For the last five weeks, 500 of California's 1,000 daily reviews shift to Ohio. One date is an outlier.
    age_days = (col("id") / 1500).cast("int") + 1
    in_ohio = col("id") % 1500 < when(age_days <= 35, 1000).otherwise(500)
    reviews = spark.range(1500 * 120).select(
        when(in_ohio, "OH").otherwise("CA").alias("business_id"),
        when(col("id") == 0, lit(date(1970, 1, 1)))
        .otherwise(date_sub(lit(day(0)), age_days))
        .alias("date"),
        lit(3.0).alias("stars"),
    )
    businesses = table(
        spark,
        "businesses",
        [dict(business_id=state, state=state) for state in ("OH", "CA")],
    )
    result = forecast.forecast_review_volume(reviews, businesses, day(0), days=1)
    assert dict(
        collect_rows(result.select("state", "forecast_reviews"))
    ) == pytest.approx({"OH": 1000, "CA": 500}, rel=0.05)


def test_forecast_trains_on_full_history_with_fixed_feature_count(spark, monkeypatch):
    original_fit = forecast.GeneralizedLinearRegression.fit
    fit_calls = []
    monkeypatch.setattr(
        forecast.GeneralizedLinearRegression,
        "fit",
        lambda self, df: fit_calls.append(df) or original_fit(self, df),
    )
    businesses = table(spark, "businesses", [dict(business_id="b", state="CA")])
    for history_days in (20, 900):
        review_dates = [day(-history_days)] + [day(-1 - n % 14) for n in range(2_800)]
        reviews = table(
            spark,
            "reviews",
            [dict(business_id="b", date=review_date) for review_date in review_dates],
        )
        result = forecast.forecast_review_volume(reviews, businesses, day(0))
        predicted = [row.forecast_reviews for row in result.collect()]
        train_rows = fit_calls[-1].orderBy("date").collect()
        assert (len(train_rows), train_rows[0].label, len(train_rows[0].features)) == (
            history_days,
            1,
            12,
        )
        assert all(row.weight > 0 for row in train_rows)
        assert predicted == pytest.approx([200] * 28, rel=0.25)


def test_forecast_from_a_single_review_is_finite(spark):
    result = forecast.forecast_review_volume(
        table(
            spark,
            "reviews",
            [
                dict(business_id="b", date=day(0)),
                dict(business_id="new", date=day(1)),
                {},
            ],
        ),
        table(
            spark,
            "businesses",
            [
                dict(business_id="b", state="CA"),
                dict(business_id="new", state="NM"),
                {},
            ],
        ),
        day(1),
    ).collect()
    assert [row.state for row in result] == ["CA"] * 28
    assert all(0 <= row.forecast_reviews <= 2 for row in result)


def test_topic_model_recovers_topics_and_rating_lift_per_business(spark):
    # Synthetic reviews: one business is rated high for food and low for parking, the other the reverse.
    rng = random.Random(3)
    topic_words = {
        topic: [topic + letter for letter in "abcdefghijklmnopqrst"]
        for topic in ("food", "park")
    }
    reviews = [
        dict(
            business_id=business,
            stars=5.0 if topic == business else 1.0,
            text=" ".join(
                [
                    "the",
                    "superb" if topic == business else "dreadful",
                    *rng.sample(topic_words[topic], 5),
                ]
            ),
        )
        for business in topic_words
        for topic in topic_words
        for _ in range(150)
    ]
    businesses = table(spark, "businesses", [dict(business_id="food", name="Diner")])
    result = topics.compute_review_topics(
        table(spark, "reviews", reviews), businesses, themes=2
    ).collect()
    assert {(row.business_id, row.business_name) for row in result} == {
        ("food", "Diner"),
        ("park", None),
    }
    for row in result:
        (topic,) = {word[:4] for word in row.top_words.split(", ")}
        if topic == row.business_id:
            assert row.stars_lift > 1 and row.good_share > 0.8 > 0.2 > row.bad_share
        else:
            assert row.stars_lift < -1 and row.bad_share > 0.8 > 0.2 > row.good_share


def test_topic_model_trains_on_all_reviews_and_full_vocabulary(spark, monkeypatch):
    original_fit, fit_calls = topics.LDA.fit, []
    monkeypatch.setattr(
        topics.LDA,
        "fit",
        lambda self, df: fit_calls.append((self, df)) or original_fit(self, df),
    )
    monkeypatch.setattr(topics, "TRAINING_PASSES", 1)
    # Generate five single-word reviews for each of 21,000 synthetic words.
    reviews = spark.range(105_000).selectExpr(
        "'b' AS business_id",
        "4F AS stars",
        "'the' || translate(string(id DIV 5), '0123456789', 'abcdefghij') AS text",
    )
    result = topics.compute_review_topics(
        reviews, table(spark, "businesses", []), themes=2
    ).collect()
    assert all(row.topic is not None and row.top_words for row in result)
    ((estimator, train_df),) = fit_calls
    assert (estimator.getSubsamplingRate(), train_df.count()) == (1, 105_000)


def test_topic_model_runs_no_per_document_lda_iterations(spark, monkeypatch):
    original_fit, max_iters = clustering.LDA._fit, []
    monkeypatch.setattr(
        clustering.LDA,
        "_fit",
        lambda self, df: max_iters.append(self.getMaxIter()) or original_fit(self, df),
    )
    monkeypatch.setattr(topics, "TRAINING_PASSES", 2)
    # Synthetic reviews: 50 contain a topic word, one has only stop words and one has no tokens.
    texts = [f"the dish{letter}" for letter in "abcdefghij" * 5] + ["the the", "!"]
    reviews = table(
        spark,
        "reviews",
        [dict(business_id="b", stars=4.0, text=text) for text in texts],
    )
    result = topics.compute_review_topics(
        reviews, table(spark, "businesses", []), themes=2
    )
    assert_rows_equal(
        result.groupBy(isnull("topic")).sum("review_weight"),
        [(False, 50.0), (True, 2.0)],
    )
    assert sum(max_iters) == 0


def test_topic_weights_sum_to_rated_review_count(spark, filled_dir):
    weights = (
        jobs.review_topics(spark, filled_dir)
        .groupBy("business_id")
        .agg(F.sum("review_weight").alias("reviews"))
    )
    expected_sql = """
    SELECT business_id, count(*)::DOUBLE AS reviews FROM (SELECT DISTINCT * FROM reviews)
    WHERE business_id IS NOT NULL AND text IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY business_id
    """
    assert_matches_sql(weights, filled_dir, expected_sql)


def test_injected_fraud_ring_gets_highest_suspicion_scores(spark, sample_dir):
    # Synthetic accounts that sign up on the same day and each give one star to two highly rated businesses.
    fake_users = [f"ring{i}" for i in range(8)]
    targets = ["target1", "target2"]
    fake_reviews = [
        dict(user_id=user, business_id=business, stars=1.0, date=day(3))
        for user in fake_users
        for business in targets
    ]
    result = manipulation.score_suspicious_reviewers(
        read_distinct(spark, sample_dir, "reviews").union(
            table(spark, "reviews", fake_reviews)
        ),
        read_table(spark, sample_dir, "users").union(
            table(
                spark,
                "users",
                [dict(user_id=user, member_since=day(0)) for user in fake_users],
            )
        ),
        read_distinct(spark, sample_dir, "businesses").union(
            table(
                spark,
                "businesses",
                [dict(business_id=business, stars=5.0) for business in targets],
            )
        ),
    )
    assert {
        row.user_id
        for row in result.orderBy(desc("suspicion_score")).take(len(fake_users))
    } == set(fake_users)


def test_suspicion_signals_cover_all_users_with_valid_ratings(spark, awkward_dir):
    result = jobs.suspicious_reviewer_scores(spark, awkward_dir)
    expected_sql = f"""
    SELECT user_id, count(*) AS review_count, avg((stars IN (1, 5))::INTEGER) AS extreme_share,
           1 - count(DISTINCT business_id) / count(*) AS repeat_share
    FROM ({VALID_RATINGS_SQL}) GROUP BY user_id
    """
    assert_matches_sql(
        result.select("user_id", "review_count", "extreme_share", "repeat_share"),
        awkward_dir,
        expected_sql,
    )
    assert all(0 <= row.suspicion_score <= 1 for row in result.collect())
