"""Pack related documents into training sequences using BM25 retrieval (Zhao et al., 2024).

The corpus is partitioned into size-bounded shards, colocating documents with the same MinHash. Each
shard gets a BM25 inverted index weighted by corpus-wide statistics. The first document in a context
window is the seed, and its highest-scoring unused neighbours fill the window. A document that overflows
is split and seeds the next window, so only the last window of a shard is padded.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, inline, substring, transform

from starledger.llm.common.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    row_value_counts,
    row_sums,
    find_run_offsets,
    to_binary,
)
from starledger.llm.common.frames import (
    Columns,
    compute_in_single_task,
    split_batches,
    map_batches,
    map_groups,
    sum_over_partitions,
    iter_text_slices,
)
from starledger.llm.common.tokens import Vocabulary, WordwiseEncoder, parse_vocabulary
from starledger.llm.common.words import PUNCTUATION_TRANSLATION, Words

WINDOW_TOKENS = 2048
SHARD_BYTES = 1 << 21

# Standard BM25 parameters: term-frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_TERM_BITS = 31
# Count document frequencies in a fixed number of hash buckets so the table does not grow with the vocabulary.
_NUM_TERM_BUCKETS = 1 << 20
_NUM_TOPICS = 1 << 16
_ROW_BYTES = 256
_ENCODED_BYTES = 1 << 25

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class Terms(NamedTuple):
    """Per-document term hashes and counts, MinHash buckets (`topics`) and estimated sizes in bytes (`loads`)."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    topics: np.ndarray
    loads: np.ndarray


def extract_terms(texts: pa.Array) -> Terms:
    """Extract the hashed term frequencies, MinHash bucket and estimated size of each text."""
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    hashes, counts, bounds = row_value_counts(words.slots(_TERM_BITS), words.bounds)
    min_hashes = np.where(np.diff(bounds) > 0, np.append(hashes, 0)[bounds[:-1]], 0)
    return Terms(
        hashes,
        counts,
        bounds,
        min_hashes % _NUM_TOPICS,
        np.diff(words.text_starts) + _ROW_BYTES,
    )


def _compute_corpus_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return one array of document frequencies per term bucket, bytes per topic, and document and word totals."""
    counts = np.zeros(_NUM_TERM_BUCKETS + _NUM_TOPICS + 2, np.int64)
    for batch in split_batches(batches):
        terms = extract_terms(batch["text"])
        np.add.at(counts, terms.hashes & (_NUM_TERM_BUCKETS - 1), 1)
        np.add.at(counts, _NUM_TERM_BUCKETS + terms.topics, terms.loads)
        counts[-2:] += len(batch), terms.counts.sum()
    return counts


def _compute_corpus_statistics(docs: DataFrame) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the IDF per term bucket, the average document length in words, and the estimated bytes per topic."""
    counts = sum_over_partitions(
        docs.select("text"), _compute_corpus_counts, _NUM_TERM_BUCKETS + _NUM_TOPICS + 2
    ).astype(np.int64)
    doc_freqs, topic_bytes, (n_docs, n_words) = np.split(
        counts, [_NUM_TERM_BUCKETS, _NUM_TERM_BUCKETS + _NUM_TOPICS]
    )
    idf = np.log1p((n_docs + 0.5 - np.minimum(doc_freqs, n_docs)) / (doc_freqs + 0.5))
    return idf.astype(np.float32), max(n_words, 1) / max(n_docs, 1), topic_bytes


def bm25_weights(terms: Terms, idf: np.ndarray, avg_doc_length: float) -> np.ndarray:
    """Compute the BM25 weight of each term in each document."""
    length_norm = K1 * (
        1 - B + B * row_sums(terms.counts, terms.bounds) / avg_doc_length
    )
    saturated_tf = (
        terms.counts
        * (K1 + 1)
        / (terms.counts + np.repeat(length_norm, np.diff(terms.bounds)))
    )
    return idf[terms.hashes & (_NUM_TERM_BUCKETS - 1)] * saturated_tf


class InvertedIndex:
    """The posting lists of one shard, built from each document's terms and their weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray):
        self._bounds = bounds
        by_term = np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms)))
        list_offsets = find_run_offsets(by_term >> 32)
        by_term = by_term & 0xFFFFFFFF
        self._posted_rows = offsets_to_row_indices(bounds)[by_term]
        self._posted_weights = weights[by_term].astype(float)
        self._list_starts = list_offsets[:-1]
        self._list_sizes = np.diff(list_offsets)
        self._lists = np.empty(len(terms), int)
        self._lists[by_term] = offsets_to_row_indices(list_offsets)

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Query the index with the seed document's terms and yield unused matches by descending BM25 score."""
        query_lists = self._lists[self._bounds[seed] : self._bounds[seed + 1]]
        postings = concat_ranges(
            self._list_starts[query_lists], self._list_sizes[query_lists]
        )
        scores = (
            np.bincount(
                self._posted_rows[postings], self._posted_weights[postings], len(unused)
            )
            * unused
        )
        while scores[best_row := int(scores.argmax())] > 0:
            scores[best_row] = 0
            yield best_row


def compute_packing_order(
    index: InvertedIndex, doc_lengths: list[int], window: int
) -> np.ndarray:
    """Return a shard's row indices in packing order, falling back to the next unused row when nothing matches."""
    unused = np.ones(len(doc_lengths), bool)
    order = []
    packed_tokens = 0
    fallback_rows = (row for row in range(len(doc_lengths)) if unused[row])
    while len(order) < len(doc_lengths):
        has_seed = packed_tokens % window > 0
        window_end = packed_tokens - packed_tokens % window + window
        for row in chain(
            index.neighbours(order[-1], unused) if has_seed else (), fallback_rows
        ):
            unused[row] = False
            order.append(row)
            packed_tokens += doc_lengths[row]
            if packed_tokens >= window_end or not has_seed:
                break
    return np.array(order)


def _build_sequences(
    shard_id: int, docs: pa.RecordBatch, token_dtype: str, window: int, pad_id: int
) -> Columns:
    """Split the documents' concatenated token ids into sequences of at most `window` tokens."""
    token_ids, doc_bounds = from_binary(docs["ids"], token_dtype)
    window_bounds = np.append(np.arange(0, len(token_ids), window), len(token_ids))
    piece_bounds = np.union1d(doc_bounds, window_bounds)
    rows = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    starts = piece_bounds[:-1] - doc_bounds[rows]
    offsets = piece_bounds[:-1] % window
    pieces = pa.StructArray.from_arrays(
        [
            docs["doc_id"].take(rows),
            starts,
            np.diff(piece_bounds),
            np.diff(doc_bounds)[rows],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    lengths = np.diff(window_bounds)
    padding = 0 if int(lengths[-1]).bit_count() == 1 else window - lengths[-1]
    padded = np.concatenate([token_ids, np.full(padding, pad_id, "<u4")], dtype="<u4")
    return (
        shard_id << 32 | np.arange(len(lengths)),
        lengths,
        to_binary(padded, np.append(window_bounds[:-1], len(padded))),
        pa.ListArray.from_arrays(np.searchsorted(piece_bounds, window_bounds), pieces),
    )


def _encode_into_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    token_dtype: str,
    shard_bytes: int,
) -> DataFrame:
    """Compute each document's `shard`, token `ids`, `terms` and BM25 `weights`.

    Topics occupy consecutive byte ranges and each document is hashed to an offset within its topic's
    range, so a large topic spans multiple shards.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tuple(vocabulary), *_compute_corpus_statistics(docs))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab_fields, idf, avg_doc_length, topic_bytes = broadcast_state.value
        encoder = WordwiseEncoder(Vocabulary(*vocab_fields))
        topic_starts = sizes_to_offsets(topic_bytes)
        for batch in split_batches(batches, _ENCODED_BYTES):
            token_ids, bounds = encoder.encode(batch["text"])
            ids_with_eos = to_binary(
                np.insert(token_ids.astype(token_dtype), bounds[1:], eos_id),
                bounds + np.arange(len(bounds)),
            )
            for row_slice in iter_text_slices(batch["text"]):
                doc_ids, texts, doc_hashes = batch[row_slice].columns
                terms = extract_terms(texts)
                byte_offsets = topic_starts[
                    terms.topics
                ] + doc_hashes.to_numpy() % np.maximum(topic_bytes[terms.topics], 1)
                term_hashes = to_binary(terms.hashes.astype(np.int32), terms.bounds)
                weights = to_binary(
                    bm25_weights(terms, idf, avg_doc_length).astype(np.float16),
                    terms.bounds,
                )
                yield byte_offsets // shard_bytes, doc_ids, doc_hashes, ids_with_eos[
                    row_slice
                ], term_hashes, weights

    texts = docs.selectExpr(
        "CAST(doc_id AS long)", "text", "xxhash64(doc_id, text) AS spread"
    )
    return map_batches(
        texts,
        encode_batches,
        "shard long, doc_id long, spread long, ids binary, terms binary, weights binary",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    *,
    window: int = WINDOW_TOKENS,
    pad_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode each `text` with a byte-level BPE tokenizer, append `eos_id`, and pack the tokens into sequences.

    Returns one row per sequence with `sequence_id`, `n_tokens` (before padding), `token_ids` (little-endian
    uint32) and `pieces`. A piece is a span of `length` tokens from document `doc_id` (`doc_tokens` long),
    located at `start` in the document and `offset` in the sequence. Each token belongs to exactly one piece.
    A short sequence is padded to `window` unless its length is a power of two. Larger shards give more
    similar neighbours but use more memory. `tokenizer_file` only needs to exist on the driver.

    Null text is treated as empty and encodes to just `eos_id`. Long texts span multiple sequences.
    Every row is packed, including duplicates and rows with a null id. Ties are broken by the smaller id, so
    the result does not depend on partitioning. Other columns are ignored. Empty input produces empty output.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary = Vocabulary(
        *compute_in_single_task(
            docs.sparkSession.range(1), lambda _: parse_vocabulary(tokenizer_definition)
        )
    )
    token_dtype = (
        "<u2" if max(eos_id + 1, len(vocabulary.token_bytes)) <= 1 << 16 else "<u4"
    )

    def pack_shards(
        batch: pa.RecordBatch, shard_bounds: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in zip(shard_bounds, shard_bounds[1:]):
            shard = batch[start:end]
            index = InvertedIndex(
                from_binary(shard["terms"], np.int32)[0],
                *from_binary(shard["weights"], np.float16),
            )
            doc_lengths = np.diff(from_binary(shard["ids"], token_dtype)[1]).tolist()
            ordered_docs = shard.select(["doc_id", "ids"]).take(
                compute_packing_order(index, doc_lengths, window)
            )
            yield _build_sequences(
                shard["shard"][0].as_py(), ordered_docs, token_dtype, window, pad_id
            )

    encoded = _encode_into_shards(docs, vocabulary, eos_id, token_dtype, shard_bytes)
    return map_groups(
        encoded, ["shard", "doc_id", "spread"], pack_shards, _SEQUENCE_SCHEMA
    )


def split_into_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `token_ids` and their CRC-32 checksum."""

    def with_token_ids(piece: Column) -> Column:
        token_ids = substring(
            "token_ids",
            (4 * piece["offset"] + 1).cast("int"),
            (4 * piece["length"]).cast("int"),
        )
        return piece.withField("token_ids", token_ids)

    pieces = sequences.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
