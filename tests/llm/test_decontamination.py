"""Test the automaton against brute-force n-gram matching. All benchmark items are synthetic."""

import re

import pytest

from starledger.llm import decontamination
from starledger.llm.decontamination import find_contamination
from starledger.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_dataframe


def benchmark(spark, rows):
    return create_dataframe(spark, "item_id long, text string", rows)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 300])
def test_hits_match_brute_force_ngram_search(spark, automaton_text_bytes):
    long_text = generate_text(1, 40)
    items = [
        (1, long_text),
        (1, long_text),
        (10, long_text[60:]),
        (2, "La, la!"),
        (3, generate_text(2, 10)),
        (None, "x"),
        (4, None),
        (5, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper(),
        f"a{generate_text(2, 10)}",
        generate_text(2, 5),
        generate_text(2, 10).partition(generate_text(2, 5))[2],
    ]
    texts += [
        f"{generate_text(seed, 9)} {replace_random_words(long_text, seed, seed % 5)} - {generate_text(2, 10)}"
        for seed in range(10, 30)
    ]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, item_words in [
            (item_id, words_of(text)) for item_id, text in items
        ]:
            ngram_size = min(10, len(item_words))
            ngrams = [
                item_words[start : start + ngram_size]
                for start in range(len(item_words) - ngram_size + 1)
            ]
            for start in range(len(words) if item_words else 0):
                if words[start : start + ngram_size] in ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    docs = documents(spark, enumerate(texts))
    result = find_contamination(
        docs, benchmark(spark, items), automaton_text_bytes=automaton_text_bytes
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_sharded_benchmark_matches_unsharded_without_materializing_text(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    items = benchmark(spark, [(n, generate_text(n, 12)) for n in range(8)])
    leaked_text = " ".join(generate_text(n, 12) for n in range(8))
    docs = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (1, generate_text(9, 30)),
            (2, None),
            (3, generate_text(3, 11)),
        ],
    )
    assert_rows_equal(
        find_contamination(docs, items, automaton_text_bytes=250),
        find_contamination(docs, items).collect(),
    )
    assert materialized_dfs and all(
        "document" not in df.columns and df.count() <= 2 for df in materialized_dfs
    )


def test_questions_and_answers_are_located_in_the_original_text(spark):
    items = create_dataframe(
        spark,
        "item_id string, question string, answer string",
        [("q7", "who ate the crêpe", "the old dog")],
    )
    docs = create_dataframe(
        spark,
        "text string",
        [("😀 Été: WHO  ate\nthe crêpe?! Hm… no. The old, dog. the end",)],
    )
    result = find_contamination(
        docs, items, item_columns=["question", "answer"], window_words=3
    )
    (row,) = result.collect()
    assert [row.text[span.start : span.end] for span in row.hit_spans] == [
        "WHO  ate\nthe crêpe",
        "The old, dog",
    ]
    assert row.item_ids == ["q7"]
    assert "Exchange" not in get_executed_plan(result)


def test_handles_duplicates_column_conflicts_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b"), (None, "a b")]), "N_Hit", "item_ids"
    )
    result = find_contamination(docs, benchmark(spark, [(1, "b")]))
    assert_rows_equal(
        result.select("document", "n_hit", "item_ids"), [("mine", 1, [1])] * 2
    )
    assert collect_by_id(
        find_contamination(docs, benchmark(spark, [])), "contaminated"
    ) == {None: False}
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "b")])).collect()
        == []
    )
