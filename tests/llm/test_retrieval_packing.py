"""Tests for sequence packing, comparing unpacked sequences with the tokenizer's token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starledger.llm.jobs import get_default_tokenizer_path
from starledger.llm.retrieval_packing import (
    InvertedIndex,
    bm25_weights,
    pack_documents,
    split_into_pieces,
    extract_terms,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def pack(docs_df, **options):
    return pack_documents(docs_df, get_default_tokenizer_path(), 1, **options)


def test_packs_each_token_once_and_only_last_window_per_shard_is_partial(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, seed % 90) for seed in range(300)],
        *["the same text"] * 300,
    ]
    docs_df = documents(spark, enumerate(texts))
    sequences_df = pack(docs_df, window=128, shard_bytes=20_000)
    unpacked = defaultdict(list)
    sequence_lengths = Counter()
    pieces = split_into_pieces(sequences_df).collect()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.offset) == (
            len(unpacked[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        assert (piece.ids_crc32, 4 * piece.length) == (
            zlib.crc32(piece.token_ids),
            len(piece.token_ids),
        )
        unpacked[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
        sequence_lengths[piece.sequence_id] += piece.length
    encode = Tokenizer.from_file(get_default_tokenizer_path()).encode
    assert unpacked == {
        n: [*encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(unpacked[piece.doc_id]) for piece in pieces)
    assert all(
        size == 128 or (size < 128 and sequence_id + 1 not in sequence_lengths)
        for sequence_id, size in sequence_lengths.items()
    )
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in pieces
                if texts[piece.doc_id] == "the same text"
            }
        )
        >= 4
    )
    assert_rows_equal(
        pack(docs_df.repartition(7), window=128, shard_bytes=20_000),
        sequences_df.collect(),
    )


def test_neighbours_are_ranked_by_bm25_score():
    rng = random.Random(1)
    texts = [rng.choices(generate_text(1, 40).split(), k=3 + n) for n in range(50)]

    def score(words: list[str]) -> float:
        return sum(
            2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / 20))
            for tf in map(words.count, set(texts[9]))
        )

    terms = extract_terms(pa.array(map(" ".join, texts)))
    unused_mask = np.arange(50) % 9 > 0
    index = InvertedIndex(
        terms.hashes, bm25_weights(terms, np.ones(2**20), 20), terms.bounds
    )
    actual = list(index.neighbours(9, unused_mask))
    assert actual == sorted(
        (n for n in np.flatnonzero(unused_mask) if score(texts[n])),
        key=lambda n: -score(texts[n]),
    )


def test_best_neighbour_is_scored_on_all_seed_terms(spark):
    # The seed repeats 32 terms. Document 1 shares all 60 of its other terms; the rest share one repeated term each.
    repeated_terms = generate_text(1, 32)
    other_terms = generate_text(2, 60)
    texts = [
        f"{repeated_terms} {repeated_terms} {repeated_terms} {other_terms}",
        other_terms,
        *repeated_terms.split(),
    ]
    (sequence,) = pack(documents(spark, enumerate(texts))).collect()
    assert [piece.doc_id for piece in sequence.pieces[:2]] == [0, 1]


def test_window_is_filled_with_documents_on_seed_topic(spark):
    rng = random.Random(2)
    topics = [generate_text(seed, 40).split() for seed in range(10)]
    rows = [
        (n, " ".join(["the", "of", "and"] * 3 + rng.sample(topics[n % 10], 12)))
        for n in range(1_000)
    ]
    sequences = pack(documents(spark, rows), window=256).collect()
    window_topics = [{piece.doc_id % 10 for piece in row.pieces} for row in sequences]
    assert len(window_topics) > 100
    assert sum(len(topic_ids) > 1 for topic_ids in window_topics) < len(topics)


@pytest.mark.parametrize(
    ("count", "ids"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, ids):
    (row,) = pack(
        documents(spark, [(n, None) for n in range(count)]), window=8, pad_id=9
    ).collect()
    assert (row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (count, ids)


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(n, "a") for n in (None, 2, 2, 1)]), "shard", "ids", "spread"
    )
    assert_rows_equal(
        split_into_pieces(pack(docs_df)).select("doc_id", "offset"),
        [(None, 0), (1, 2), (2, 4), (2, 6)],
    )
    assert pack(documents(spark, [])).collect() == []
