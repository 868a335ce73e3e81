"""Tests for content-defined chunking and passage deduplication."""

from itertools import groupby

import numpy as np
import pyarrow as pa

from starledger.llm import chunk_dedup
from starledger.llm.chunk_dedup import (
    MAX_CHUNK_BYTES,
    MIN_SPAN_BYTES,
    split_into_chunks,
    remove_duplicate_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def chunks_of(text: str | None) -> list[bytes]:
    _, starts, sizes, _ = split_into_chunks(pa.array([text], pa.string()))
    return [text.encode()[start : start + size] for start, size in zip(starts, sizes)]


def test_gear_hash_matches_bytewise_reference():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = (
            (state << 1) + int(chunk_dedup.compute_gear_hashes(np.array([byte]))[0])
        ) & 0xFFFF
        expected.append(state)
    assert chunk_dedup.compute_gear_hashes(data).tolist() == expected


def test_chunks_respect_character_boundaries_and_are_batch_independent():
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 400), "😀" * 999]
    row_indices, _, sizes, _ = split_into_chunks(pa.array(texts))
    for row_index, text in enumerate(texts):
        assert "".join(chunk.decode() for chunk in chunks_of(text)) == (text or "")
        assert sizes[row_indices == row_index].tolist() == list(
            map(len, chunks_of(text))
        )
    assert 0 < sizes.min() and sizes.max() <= MAX_CHUNK_BYTES + 3


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(3, 2000)
    assert (
        len(set(chunks_of(text)) - set(chunks_of(f"{text[:500]}surprise{text[500:]}")))
        <= 3
    )


def test_deduplication_matches_sequential_reference(spark):
    base = generate_text(4, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        f"{base} {base}",
        *[replace_random_words(base, seed, seed) for seed in range(12)],
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        flagged_chunks = []
        for chunk in chunks_of(text):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        retained_bytes = b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < MIN_SPAN_BYTES
        )
        expected.append(
            (
                doc_id,
                text and retained_bytes.decode(),
                len((text or "").encode()) - len(retained_bytes),
            )
        )
    result = remove_duplicate_passages(documents(spark, enumerate(texts)))
    assert_rows_equal(result.select("doc_id", "text", "removed_bytes"), expected)


def test_removes_duplicate_passages_from_later_documents_and_preserves_clean_documents(
    spark,
):
    rows = [
        (
            n,
            f"{generate_text(n, 20 + n % 37)} {generate_text(10_000 + n % 100, 51)} {generate_text(5_000 + n, 30)}",
        )
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_text(n, 80)} all rights reserved by the usual people")
        for n in range(300, 350)
    ]
    result = remove_duplicate_passages(documents(spark, rows)).collect()
    assert {row.doc_id for row in result if row.has_repeats} == set(range(300))
    assert {row.doc_id for row in result if row.removed_bytes} == set(range(100, 300))
    assert all(
        row.text == dict(rows)[row.doc_id] for row in result if not row.removed_bytes
    )


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    text = generate_text(5, 100)
    other_text = generate_text(6, 100)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, other_text)]
    result = remove_duplicate_passages(
        with_conflicting_columns(documents(spark, rows), "Removed_Spans", "has_repeats")
    )
    assert_rows_equal(
        result.select("doc_id", "text"), [*rows[:3], (2, ""), (2, ""), (2, other_text)]
    )
    assert set(collect_by_id(result, "version").values()) == {"mine"}
    assert remove_duplicate_passages(documents(spark, [])).collect() == []
