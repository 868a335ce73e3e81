"""Substring deduplication by content-defined chunking.

Chunk boundaries are placed where a rolling gear hash has a local maximum within a fixed radius.
A boundary depends only on the surrounding bytes, so a passage produces the same chunks regardless
of its position, and an insertion affects only the chunks that it touches.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from starledger.llm.common.arrays import (
    deterministic_random_uint64,
    from_binary,
    mix,
    concat_ranges,
)
from starledger.llm.common.edits import TEXT_KEY, with_text_version, join_edits
from starledger.llm.common.frames import Columns, split_batches, map_batches
from starledger.llm.common.words import SPACE, hash_spans
from starledger.operators.joins import balanced_join

CHUNK_BOUNDARY_RADIUS = 20
MAX_CHUNK_BYTES = 256
MIN_SPAN_BYTES = 100

_GEAR_BITS = 16
_GEAR_TABLE = deterministic_random_uint64(256, seed=1).astype(np.uint16)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + gear[byte]` at each byte, using window doubling."""
    hashes, window = _GEAR_TABLE[data], 1
    while window < _GEAR_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _sliding_window_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of each sliding window of `width` values, indexed by window start."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def split_into_chunks(
    texts: pa.Array, radius: int = CHUNK_BOUNDARY_RADIUS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, byte offset, byte length and digest of every chunk, in order.

    Chunks average about twice the radius. Boundaries prefer word starts and never split a UTF-8 character.
    """
    raw_bytes, offsets = from_binary(texts)
    padding = max(radius, _GEAR_BITS)
    data = np.insert(raw_bytes, np.repeat(offsets, padding), 0)
    text_starts = offsets + padding * np.arange(1, len(offsets) + 1)
    padding_starts = text_starts - padding

    scores = compute_gear_hashes(data) >> 1
    scores[1:] |= (data[:-1] <= SPACE).astype(np.uint16) << (_GEAR_BITS - 1)
    scores *= ~_is_utf8_continuation(data)
    scores[concat_ranges(padding_starts, np.full(len(offsets), padding))] = 0
    window_max = _sliding_window_max(scores, radius)
    inner_scores = scores[radius:-radius]
    peaks = radius + np.flatnonzero(
        (inner_scores > window_max[: len(inner_scores)])
        & (inner_scores >= window_max[radius + 1 :])
    )

    boundaries = np.unique(np.concatenate([peaks, text_starts, padding_starts]))
    chunk_counts = -(-np.diff(boundaries) // MAX_CHUNK_BYTES)
    starts = np.repeat(boundaries[:-1], chunk_counts) + MAX_CHUNK_BYTES * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    while (is_mid_character := _is_utf8_continuation(data[starts])).any():
        starts -= is_mid_character
    ends = np.append(starts[1:], len(data))
    row_indices = np.searchsorted(padding_starts, starts, "right") - 1
    in_text = starts >= text_starts[row_indices]
    row_indices = row_indices[in_text]
    starts = starts[in_text]
    ends = ends[in_text]
    return (
        row_indices,
        starts - text_starts[row_indices],
        ends - starts,
        hash_spans(data, starts, ends),
    )


def chunk_documents(docs: DataFrame, radius: int = CHUNK_BOUNDARY_RADIUS) -> DataFrame:
    """Return one row per chunk of each text. `again` flags chunks that occur earlier in the same text."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            row_indices, starts, sizes, digests = split_into_chunks(
                batch["text"], radius
            )
            is_duplicate = pd.Index(
                digests ^ mix(row_indices.view(np.uint64))
            ).duplicated()
            yield batch["doc_id"].take(row_indices), batch["version"].take(
                row_indices
            ), starts, sizes, digests.view(np.int64), is_duplicate

    output_schema = (
        "doc_id long, version int, start int, size int, digest long, again boolean"
    )
    return map_batches(with_text_version(docs), chunk_batches, output_schema)


def _merge_adjacent_chunks(starts_col: str, ends_col: str, min_bytes: int) -> Column:
    """Merge adjacent chunks into spans by their start and end offsets, keeping spans of at least `min_bytes`."""
    span_starts = sort_array(array_except(starts_col, ends_col))
    span_ends = sort_array(array_except(ends_col, starts_col))
    spans = zip_with(
        span_starts,
        span_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)


def _total_span_bytes(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _find_duplicate_spans(chunks_df: DataFrame, min_span_bytes: int) -> DataFrame:
    """Return each text's spans seen earlier in the corpus, and its duplicated byte count including first occurrences."""
    first_occurrences_df = (
        chunks_df.groupBy("digest")
        .agg(F.min("doc_id").alias("first_holder"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    start = col("start")
    end = expr("start + size")
    is_duplicate = expr("again OR doc_id != first_holder")
    boundaries = {
        "starts": start,
        "ends": end,
        "later_starts": when(is_duplicate, start),
        "later_ends": when(is_duplicate, end),
    }
    return (
        balanced_join(chunks_df, first_occurrences_df, ["digest"])
        .groupBy(*TEXT_KEY)
        .agg(
            *[
                collect_set(boundary).alias(name)
                for name, boundary in boundaries.items()
            ]
        )
        .select(
            *TEXT_KEY,
            _merge_adjacent_chunks("later_starts", "later_ends", min_span_bytes).alias(
                "removed_spans"
            ),
            _total_span_bytes(
                _merge_adjacent_chunks("starts", "ends", min_span_bytes)
            ).alias("repeated_bytes"),
        )
    )


def remove_duplicate_passages(
    docs: DataFrame,
    *,
    radius: int = CHUNK_BOUNDARY_RADIUS,
    min_span_bytes: int = MIN_SPAN_BYTES,
) -> DataFrame:
    """Remove passages from `text` that occur under a smaller `doc_id` or earlier in the same text.

    Adjacent duplicate chunks form a span, which is removed only if it has at least `min_span_bytes`, so
    common phrases are kept. Up to a chunk or two may also remain at either end of a passage. Every row is
    returned with the updated `text`, `removed_spans` (end-exclusive UTF-8 offsets into the original text),
    `removed_bytes`, `repeated_bytes` and `has_repeats`. The last two also count a passage's first
    occurrence. Existing columns with these names are overwritten.

    Rows with null or empty text or a null ID are unchanged. Duplicate rows are treated as one document:
    they are not deduplicated against each other and get the same result. An exact copy of a text of at
    least `min_span_bytes` becomes empty. Texts of any length are processed in full. Empty input produces
    empty output.
    """
    remaining_text_sql = """array_join(transform(
        arrays_zip(array_prepend(removed_spans.end, 0), array_append(removed_spans.start, length(text))),
        kept -> string(substring(text, kept.`0` + 1, kept.`1` - kept.`0`))), '')"""
    joined_df = join_edits(
        docs, _find_duplicate_spans(chunk_documents(docs, radius), min_span_bytes)
    ).withColumns(
        {
            "text": expr("binary(text)"),
            "removed_spans": expr("coalesce(removed_spans, array())"),
        }
    )
    return joined_df.withColumns(
        {
            "text": expr(
                f"if(size(removed_spans) = 0, string(text), {remaining_text_sql})"
            ),
            "repeated_bytes": expr("coalesce(repeated_bytes, 0)"),
            "removed_bytes": _total_span_bytes("removed_spans"),
            "has_repeats": expr("coalesce(repeated_bytes, 0) > 0"),
        }
    )
