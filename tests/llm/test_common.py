"""Test the shared operator helpers against simple reference implementations."""

import json
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starledger.llm.common.frames import (
    map_groups,
    bloom_filter_by_key,
    sum_over_partitions,
)
from starledger.llm.common.tokens import WordwiseEncoder, parse_vocabulary
from starledger.llm.common.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Words,
)
from starledger.llm.jobs import get_default_tokenizer_path
from starledger.session import session_settings
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85  　\0aB9'_.é寿😀",
    " ",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "w" * 33,
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=8,
)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordwiseEncoder(parse_vocabulary(tokenizer.to_str()))


@pytest.mark.parametrize(
    ("folding", "pattern"),
    [
        (WHITESPACE_TRANSLATION, rb"\S+"),
        (PUNCTUATION_TRANSLATION, rb"[a-z0-9\x80-\xff]+"),
    ],
    ids=len,
)
@thorough_settings
@given(texts=TEXTS)
def test_word_splitting_matches_regex_and_hashes_are_consistent(
    folding, pattern, texts
):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], folding)
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    all_words = [word for matches in expected for word in matches]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert [
        words.folded[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ] == all_words
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


@thorough_settings
@given(texts=TEXTS)
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encoder_matches_tokenizer_on_bmp_characters(tokenizer, encoder):
    texts = [
        f"the{chr(code_point)}{chr(code_point)}s1{chr(code_point)}."
        for code_point in range(0xD800)
    ]
    ids, _ = encoder.encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_encoder_respects_merge_order_that_differs_from_token_id_order(tokenizer):
    config = json.loads(tokenizer.to_str())
    config["model"]["merges"].reverse()
    vocabulary = parse_vocabulary(json.dumps(config))
    text = "an unremarkable sentence"
    assert vocabulary.ranks is None and parse_vocabulary(tokenizer.to_str()).ranks
    expected = Tokenizer.from_str(vocabulary.definition).encode(text).ids
    assert (
        WordwiseEncoder(vocabulary).encode(pa.array([text]))[0].tolist()
        == expected
        != tokenizer.encode(text).ids
    )


def test_rejects_tokenizer_incompatible_with_wordwise_encoding(tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        parse_vocabulary(
            tokenizer.to_str().replace('_prefix_space":false', '_prefix_space":true')
        )


def test_map_groups_keeps_groups_intact_across_batches(spark):
    df = spark.range(1000).selectExpr("floor(sqrt(id)) AS key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        group_sizes = map_groups(
            df,
            ["key"],
            lambda batch, offsets: [
                (batch["key"].take(offsets[:-1]), np.diff(offsets))
            ],
            "key long, n long",
        )
        assert_rows_equal(group_sizes, df.groupBy("key").count().collect())


def test_vectors_are_summed_over_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 70, minlength=100)
                for batch in batches
            ),
            np.zeros(100),
        )

    assert (
        sum_over_partitions(
            spark.range(700, numPartitions=5), compute_histogram, 100
        ).tolist()
        == [10] * 70 + [0] * 30
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in bloom_filter_by_key(
            spark.range(100_000), spark.range(0, 100_000, 20), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 20)) and len(matched_ids) < 5_100
