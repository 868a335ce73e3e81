"""Tests for the chosen-path similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starledger.llm.near_dedup import forest
from starledger.llm.near_dedup.forest import NodeLimit
from starledger.llm.near_dedup.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starledger.llm.near_dedup.sets import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_dedup(
    texts: list[str | None], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    width, shingle_sets = similarity.shingle_words, []
    for words in [(text or "").encode().lower().split() for text in texts]:
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= similarity.min_percent * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def brute_force_components(texts: list[str]) -> dict[int, int]:
    """Map each document to its component's minimum ID, using a shingle overlap matrix and the default similarity."""
    postings = defaultdict(list)
    for doc_id, words in enumerate(map(str.split, texts)):
        for shingle in {
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        }:
            postings[shingle].append(doc_id)
    overlap = np.zeros((len(texts), len(texts)), np.int32)
    for ids, shingle_count in Counter(map(tuple, postings.values())).items():
        overlap[np.ix_(ids, ids)] += shingle_count
    sizes = overlap.diagonal()
    labels = np.arange(len(texts))
    left_ids, right_ids = np.nonzero(
        100 * overlap >= 75 * (sizes[:, None] + sizes - overlap)
    )
    while (labels[left_ids] != labels[right_ids]).any():
        np.minimum.at(labels, left_ids, labels[right_ids])
    return dict(enumerate(labels.tolist()))


def make_near_duplicate_texts() -> list[str | None]:
    """Generate copies at varying edit distances, a long chain of overlapping texts, and texts sharing only a passage."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 600).split()
    variants = [replace_random_words(base, seed, seed % 11) for seed in range(1, 160)]
    chain = [
        " ".join(chain_words[start : start + 100]) for start in range(480, -1, -12)
    ]
    partial_overlaps = [
        f"{generate_text(seed, 10 + seed % 50)} {passage}" for seed in range(100, 250)
    ]
    pairs = [
        replace_random_words(generate_text(seed, 200), seed, num_edits)
        for seed in range(300, 360)
        for num_edits in (0, seed % 9)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        *partial_overlaps,
        *pairs,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A\tb ",
        "a b c",
        "É",
        "é",
    ]


@pytest.mark.parametrize(
    ("similarity", "limit"),
    [
        (SimilarityConfig(), NodeLimit()),
        (SimilarityConfig(), NodeLimit(sets=24)),
        (SimilarityConfig(2, 50), NodeLimit(shingles=9_000)),
    ],
    ids=["within_tasks", "large_nodes", "other_similarity"],
)
def test_groups_match_brute_force(spark, similarity, limit):
    texts = make_near_duplicate_texts()
    result = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), similarity, limit
    )
    assert_rows_equal(result, brute_force_dedup(texts, similarity))


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_pair(seed: int, shared_shingles: int) -> list[str]:
        words = generate_text(seed, 104).split()
        return [" ".join(words), " ".join(words[: shared_shingles + 4])]

    texts = [text for seed in range(600) for text in make_pair(seed, 75 - seed % 2)]
    kept_by_id = collect_by_id(
        find_near_duplicate_groups(documents(spark, enumerate(texts))), "kept"
    )
    assert [doc_id for doc_id in sorted(kept_by_id) if not kept_by_id[doc_id]] == list(
        range(1, len(texts), 4)
    )


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    original_tiles, tile_dfs = forest.tiles, []
    monkeypatch.setattr(
        forest,
        "tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    base = generate_text(7, 300)
    rows = [(seed, replace_random_words(base, seed, 2)) for seed in range(3_000)] + [
        (seed, base) for seed in range(3_000, 6_000)
    ]
    result = find_near_duplicate_groups(
        documents(spark, rows), limit=NodeLimit(sets=100)
    )
    assert_rows_equal(result.groupBy("component_id").count(), [(0, 6_000)])
    assert tile_dfs[0].count() == 0


def test_finds_all_pairs_in_large_loosely_similar_group(spark):
    # Every text is similar to the first but below the threshold, and has one match right at the threshold.
    texts = [generate_text(0, 64)]
    texts += [
        f"{texts[0]} n{seed} {generate_text(seed, num_words)}"
        for seed in range(1, 2_001)
        for num_words in (20, 47)
    ]
    actual = collect_by_id(
        find_near_duplicate_groups(documents(spark, enumerate(texts))), "component_id"
    )
    assert len(set(actual.values())) == 2_001
    assert actual == brute_force_components(texts)


def test_heavily_duplicated_row_is_compared_once(spark):
    text = generate_text(9, 30)
    duplicates_df = spark.range(100_000).selectExpr("1L AS doc_id", f"'{text}' AS text")
    result = find_near_duplicate_groups(
        duplicates_df.union(documents(spark, [(0, f"{text} more")]))
    )
    assert_rows_equal(result.groupBy("component_id").count(), [(0, 100_001)])


def test_handles_edge_case_ids_duplicates_column_conflicts_and_empty_input(spark):
    text = generate_text(8, 60)
    rows = [
        (None, text),
        (-4, text),
        (-4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "node", "component_id"
    )
    groups_df = find_near_duplicate_groups(docs_df).select(
        "doc_id", "component_id", "kept"
    )
    assert_rows_equal(
        groups_df,
        [
            (None, None, True),
            *[(-4, -4, True), (2, -4, False)] * 2,
            (3, 3, True),
            (4, 4, True),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.filter("NOT doc_id <=> 2").collect()
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(recall=0.9).trees
        < SimilarityConfig().trees
        < SimilarityConfig(recall=1 - 1e-9).trees
    )
    assert SimilarityConfig(min_percent=100).trees == 1
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)
