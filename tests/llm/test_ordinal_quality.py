"""Tests for the ordinal classifier against a known model and held-out ratings."""

import os

import numpy as np
import pytest

from starledger.llm.ordinal_quality import (
    fit_ordinal,
    grade_documents,
    train_quality_model,
)
from starledger.llm.tables import (
    CLEAN_GRADE,
    JUNK_GRADE,
    TOXIC_GRADE,
    read_corpus_table,
    read_ratings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_rows


def ratings(spark, rows):
    return create_dataframe(spark, "doc_id long, grade int", rows)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.random((30_000, 4)) < 0.4
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        np.nonzero(features)[1],
        np.cumsum([0, *features.sum(axis=1)]),
        10.0 * ranks,
        0.3,
        15,
    )
    assert (model.grades.tolist(), model.features.tolist()) == (
        [0, 10, 20, 30],
        [0, 1, 2],
    )
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights[:3], *thresholds], abs=0.08
    )


def test_drops_toxic_and_junk_and_keeps_clean_holdout_documents(spark, sample_dir):
    corpus_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    ratings_df = read_ratings(spark, corpus_dir)
    model = train_quality_model(docs_df, ratings_df.where("doc_id % 4 != 0"))
    holdout_df = grade_documents(
        docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), model, CLEAN_GRADE
    )
    means = (
        holdout_df.select("grade", "kept", "expected_grade")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert (
        means.kept[CLEAN_GRADE] > 0.99
        and means.kept[JUNK_GRADE] < 0.05
        and means.kept[TOXIC_GRADE] < 0.02
    )
    assert means.expected_grade.tolist() == pytest.approx([0, 1, 2], abs=0.3)


def test_generalizes_to_unseen_word_forms_but_ignores_single_stem_in_long_text(spark):
    def make_insult(seed: int) -> str:
        # Synthetic insult with a fixed stem and a unique suffix.
        return f"nincompoop{generate_text(seed, 2).replace(' ', '')}"

    rows = [
        (
            n,
            f"{generate_text(n, 60)} {make_insult(n) if n % 2 else generate_text(1_000 + n, 1)}",
        )
        for n in range(300)
    ]
    model = train_quality_model(
        documents(spark, rows), ratings(spark, [(n, 1 - n % 2) for n in range(200)])
    )
    holdout_df = documents(
        spark, [*rows[200:], (300, f"{generate_text(300, 5_000)} {make_insult(300)}")]
    )
    assert collect_by_id(grade_documents(holdout_df, model, 1), "kept") == {
        n: n % 2 == 0 for n in range(200, 301)
    }


def test_edge_case_rows_get_consistent_scores(spark):
    # Synthetic texts in which a single word determines the grade.
    rows = [
        (n, f"{generate_text(n, 30)} {['awful', 'fair', 'superb'][n % 3]}")
        for n in range(300)
    ]
    rating_rows = [(n, n % 3) for n in range(300)] + [
        (0, 0),
        (None, 2),
        (1, None),
        (999, 7),
    ]
    model = train_quality_model(
        documents(spark, rows * 2), ratings(spark, rating_rows), max_labelled=200
    )
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{generate_text(-1, 50_000)} superb"),
        (100, "awful"),
        (100, "awful"),
    ]
    result = grade_documents(
        with_conflicting_columns(documents(spark, edge_cases), "KEPT", "quality_score"),
        model,
        2,
    )
    tail_probs = collect_by_id(result, "tail_probability")
    kept_by_id = collect_by_id(result, "kept")
    assert (
        result.count() == len(edge_cases)
        and tail_probs[0] == tail_probs[1]
        and kept_by_id[None]
        and not kept_by_id[100]
    )
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2
        for row in result.collect()
    )
    assert not any(
        collect_by_id(
            grade_documents(documents(spark, edge_cases), model, 3), "kept"
        ).values()
    )
    assert grade_documents(documents(spark, []), model, 2).collect() == []


@pytest.mark.parametrize(
    ("graded", "expected"),
    [([], (None, None, True)), ([(1, 2)], (2, 1, True)), ([(1, 1)], (1, 0, False))],
)
def test_handles_empty_or_single_grade_ratings(spark, graded, expected):
    docs_df = documents(spark, [(1, "text")])
    result = grade_documents(
        docs_df, train_quality_model(docs_df, ratings(spark, graded)), 2
    )
    assert collect_rows(
        result.select("expected_grade", "tail_probability", "kept")
    ) == [expected]
