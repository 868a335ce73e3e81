"""Tests for template mining on synthetic footers and log lines."""

import random
import re
from collections import Counter, defaultdict
from math import ceil

import pytest

from starledger.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan


def test_variable_fields_become_wildcards_and_prose_in_same_leaf_is_preserved(spark):
    def make_lines(n: int) -> list[str]:
        return [
            f"This page was edited by {generate_text(n, 1)}x on 2024-01-{n}",
            f"This page was {generate_text(100 + n, 5)}",
            "",
            f" Served in\t{n}ms \r",
            f"{n} {n + 1}",
            "Seen in four documents only" if n < 4 else generate_text(200 + n, 4),
        ]

    docs = documents(spark, [(n, "\n".join(make_lines(n))) for n in range(20)])
    templates = (
        find_recurring_lines(docs).select("template", "n_docs", "first_doc").distinct()
    )
    assert_rows_equal(
        templates,
        [("This page was edited by <*> on <*>", 20, 0), ("Served in <*>", 20, 0)],
    )
    result = drop_template_lines(docs)
    assert_rows_equal(
        result,
        [
            (n, "\n".join(make_lines(n)[i] for i in (1, 2, 4, 5)), [0, 3], 6, 2)
            for n in range(20)
        ],
    )
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result))
    assert collect_by_id(drop_template_lines(docs, keep_first=True), "n_dropped") == {
        n: 2 * (n > 0) for n in range(20)
    }


def test_frequent_values_do_not_split_a_template(spark):
    names = [generate_text(seed, 1) for seed in range(8)]
    texts = [
        f"New message sent by {sender} to {recipient}"
        for sender in names
        for recipient in names
    ]
    assert set(
        collect_by_id(
            drop_template_lines(documents(spark, enumerate(texts))), "text"
        ).values()
    ) == {""}


@pytest.mark.parametrize(
    "rules", [TemplateRules(), TemplateRules(depth=1, min_fixed_share=0.8, min_docs=3)]
)
def test_dropped_lines_match_in_memory_reference(spark, rules):
    rng = random.Random(1)
    lines = [
        rng.choices("abcdefgh", [40, 9, 3, 1, 1, 1, 1, 1], k=rng.randrange(9))
        for _ in range(1_200)
    ]
    texts = [lines[start : start + 6] for start in range(0, 1_200, 6)]
    leaves = defaultdict(Counter)
    docs_by_template = defaultdict(set)
    templates = {}
    for tokens in [tokens for text in texts for tokens in text]:
        leaves[len(tokens), *tokens[: rules.depth]].update(enumerate(tokens))
    for doc_id, text in enumerate(texts):
        for line_index, tokens in enumerate(text):
            leaf = leaves[len(tokens), *tokens[: rules.depth]]
            supports = sorted(
                [leaf[field] for field in enumerate(tokens)][rules.depth :],
                reverse=True,
            )
            reference_support = (
                supports[ceil(len(supports) * rules.min_fixed_share) - 1]
                if supports
                else rules.min_docs
            )
            if tokens and reference_support >= rules.min_docs:
                min_support = max(reference_support / 2, rules.min_docs)
                fixed_tokens = [
                    (i, token)
                    for i, token in enumerate(tokens)
                    if i < rules.depth or leaf[i, token] >= min_support
                ]
                templates[doc_id, line_index] = (len(tokens), *fixed_tokens)
                docs_by_template[templates[doc_id, line_index]].add(doc_id)
    dropped = {
        line_key
        for line_key, template in templates.items()
        if len(docs_by_template[template]) >= rules.min_docs
    }
    expected = {
        n: [line_index for line_index in range(6) if (n, line_index) in dropped]
        for n in range(200)
    }
    docs = documents(
        spark, [(n, "\n".join(map(" ".join, text))) for n, text in enumerate(texts)]
    )
    assert collect_by_id(drop_template_lines(docs, rules), "dropped_lines") == expected
    assert 100 < sum(map(len, expected.values())) < 1_000


def test_template_matching_normalizes_whitespace(spark):
    footers = [
        "made up footer",
        " made up footer ",
        "made  up   footer",
        "made\tup \tfooter\r",
        "made up footer  ",
    ]
    docs = documents(
        spark, enumerate([*footers, "made up footer too", "madeup footer"])
    )
    assert collect_by_id(drop_template_lines(docs), "n_dropped") == {
        n: int(n < 5) for n in range(7)
    }


def test_downstream_filter_does_not_recompute_line_removal(spark):
    body = "\n".join(f"own{'x' * (n % 3)}" for n in range(50_000))
    docs = documents(
        spark, [(0, f"footer\n{body}"), *[(n, "footer") for n in range(1, 5)]]
    )
    result = drop_template_lines(with_conflicting_columns(docs, "lines")).where(
        "length(text) > 0 AND text RLIKE 'own'"
    )
    assert get_executed_plan(result).count("array_except") == 1
    assert collect_by_id(result, "text") == {0: body}


def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark):
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "one document\n" * 9)] * 9,
        (None, "footer"),
    ]
    long_line = generate_text(1, 20_000)
    changed = [
        (n, f"own{'x' * n}\nfooter\n{long_line}")
        for n in (100, 100, 101, 102, 103, 104)
    ]
    docs = with_conflicting_columns(
        documents(spark, unchanged + changed), "n_lines", "Dropped_Lines"
    )
    result = drop_template_lines(docs)
    assert_rows_equal(
        result.select("doc_id", "text"),
        unchanged + [(n, f"own{'x' * n}") for n, _ in changed],
    )
    line_counts = collect_by_id(result, "n_lines")
    assert (line_counts[0], line_counts[1], line_counts[100]) == (
        0,
        1,
        3,
    ) and "version" in result.columns
    assert drop_template_lines(documents(spark, [])).collect() == []
