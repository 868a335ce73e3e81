"""Test dual-tree search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from starledger.llm.cover_search import (
    CoverTree,
    top_inner_products,
    iter_candidate_pairs,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe


def make_vectors_df(spark, rows):
    return create_dataframe(
        spark, "vec_id long, embedding array<double>", rows
    ).repartition(3)


def generate_clustered_vectors(
    num_vectors: int, dimensions: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(num_vectors)
    centres = rng.normal(0, 100, (30, dimensions))
    return np.floor(
        centres[rng.integers(30, size=num_vectors)]
        + rng.normal(0, cluster_std, (num_vectors, dimensions))
    )


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(2_000, 4, 5))
    assert sorted(tree.order) == list(range(2_000))
    for node in np.flatnonzero(tree.child_count)[:, None]:
        children = tree.children(node)
        assert (
            np.linalg.norm(
                tree.points[tree.rows(node)] - tree.centre[node], axis=1
            ).max()
            <= tree.radius[node]
        )
        assert tree.rows(children).tolist() == tree.rows(node).tolist()
        distances = np.linalg.norm(
            tree.centre[children, None] - tree.centre[children], axis=2
        )
        assert tree.radius[children].max() < min(
            tree.radius[node], distances[distances > 0].min()
        )


def test_most_pairs_of_clustered_data_are_pruned():
    points = generate_clustered_vectors(6_000, 16, 3)
    batches = iter_candidate_pairs(CoverTree(points[::10]), CoverTree(points), 10)
    num_scored_pairs = sum(
        len(queries) * len(candidates) for queries, candidates in batches
    )
    assert num_scored_pairs < 0.15 * 600 * 6_000


@pytest.mark.parametrize(
    ("dimensions", "spread", "block_rows"),
    [(2, 0.4, 5_000), (8, 10, 70), (48, 900, 400)],
)
def test_top_inner_products_match_brute_force(spark, dimensions, spread, block_rows):
    points = generate_clustered_vectors(900, dimensions, spread)
    points[::3] = points[0]
    scores, expected = points @ points.T, []
    for query in range(0, 900, 5):
        top_k = sorted(
            set(range(900)) - {query},
            key=lambda candidate: (-scores[query, candidate], candidate),
        )[:7]
        expected += [
            (query, rank, candidate, scores[query, candidate])
            for rank, candidate in enumerate(top_k, start=1)
        ]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    assert_rows_equal(
        top_inner_products(
            vectors.filter("vec_id % 5 = 0"), vectors, 7, block_rows=block_rows
        ),
        expected,
    )


def test_handles_invalid_vectors_duplicates_column_conflicts_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [-3]), (3, [])]
    invalid_rows = [
        (None, [9, 9]),
        (4, None),
        (5, [None, 1]),
        (6, [math.nan, 1]),
        (7, [-math.inf, 1]),
    ]
    vectors = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + invalid_rows), "score", "rank", "block"
    )
    queries = vectors.filter("vec_id NOT IN (2, 3)")
    assert_rows_equal(
        top_inner_products(queries, vectors), [(1, 1, 3, 0.0), (1, 2, 2, -3.0)]
    )
    assert_rows_equal(
        top_inner_products(queries, vectors, 1, skip_own_id=False), [(1, 1, 1, 5.0)]
    )
    assert top_inner_products(queries, queries).collect() == []
    assert top_inner_products(queries, make_vectors_df(spark, [])).collect() == []
    assert top_inner_products(make_vectors_df(spark, []), vectors).collect() == []
