"""Shingle sets, MinHash sketches, and similarity comparisons that run within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from starledger.llm.common.arrays import (
    sizes_to_offsets,
    deterministic_random_uint64,
    mix,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from starledger.llm.common.words import WHITESPACE_TRANSLATION, Words

SKETCH_SIZE = 128
MAX_LEAF_SETS = 48

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_PERMUTATIONS = (
    deterministic_random_uint64(SKETCH_SIZE, seed=2).astype(np.uint32) | 1
)
_BLOCK_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width, Jaccard similarity threshold, and target recall for pairs exactly at the threshold."""

    shingle_words: int = 5
    min_percent: int = 75
    recall: float = 0.9999

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                f"{self} needs a word, a percentage from 1 to 100 and a recall between 0 and 1"
            )

    @property
    def branches(self) -> int:
        """The number of MinHash values sampled per node, chosen so a matching pair shares at least 1.5 on average."""
        return math.ceil(150 / self.min_percent)

    @property
    def trees(self) -> int:
        """The number of independent trees needed to keep missed matches within half the false-negative budget."""
        extinction_prob = 0.0
        for _ in range(200):
            extinction_prob = (
                1 - self.min_percent / 100 * (1 - extinction_prob)
            ) ** self.branches
        return (
            math.ceil(math.log((1 - self.recall) / 2, extinction_prob))
            if extinction_prob
            else 1
        )

    @property
    def min_agreement(self) -> int:
        """The number of equal sketch values a candidate pair needs. Uses the other half of the false-negative budget."""
        threshold = self.min_percent / 100
        stddev = math.sqrt(SKETCH_SIZE * threshold * (1 - threshold))
        return (
            math.floor(
                SKETCH_SIZE * threshold
                + stddev * NormalDist().inv_cdf((1 - self.recall) / 2)
            )
            - 1
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with offsets. A text under `width` words is one shingle."""
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    word_counts = np.diff(words.bounds)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = mix(
        rolling_hashes[
            concat_ranges(
                words.bounds[:-1] + (width - 1) * np.arange(len(word_counts)), sizes
            )
        ]
    )
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, permutations: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash under each permutation, given as an odd multiplier. Empty sets get zeros."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    minhashes = np.zeros((len(is_nonempty), len(permutations)), permutations.dtype)
    minhashes[is_nonempty] = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in permutations
        ]
    )
    return minhashes


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's sketch: `SKETCH_SIZE` MinHash values reduced to one byte each."""
    minhashes = compute_minhashes(
        (shingles >> 32).astype(np.uint32), offsets, _SKETCH_PERMUTATIONS
    )
    return mix(minhashes.astype(np.uint64)).astype(np.uint8)


def _union_groups(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair in place (union-find). A row's label is the smallest row index in its group."""
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels


def _split_into_leaves(
    sketches: np.ndarray, num_branches: int, node_id: int
) -> Iterator[np.ndarray]:
    """Split a node's rows by sampled MinHash values until each leaf is small or splitting no longer reduces comparisons."""
    stack, rng = [np.arange(len(sketches))], None
    while stack:
        rows = stack.pop()
        if len(rows) > MAX_LEAF_SETS:
            rng = rng or np.random.default_rng(abs(node_id))
            children = []
            for hash_index in rng.integers(SKETCH_SIZE, size=num_branches):
                sorted_rows = rows[
                    np.argsort(sketches[rows, hash_index], kind="stable")
                ]
                run_offsets = find_run_offsets(sketches[sorted_rows, hash_index])
                children += [
                    sorted_rows[run_offsets[run] : run_offsets[run + 1]]
                    for run in np.flatnonzero(np.diff(run_offsets) > 1)
                ]
            if sum(len(child) ** 2 for child in children) < len(rows) ** 2:
                stack += children
                continue
        yield rows


def label_candidate_groups(
    sketches: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
    node_id: int,
    is_tile: bool,
) -> np.ndarray:
    """Label a node's rows by candidate group, merging pairs that share a leaf and pass the size and sketch filters.

    A tile is treated as a single leaf: it replaces all trees, so no other tree would recover a pair separated by a split.
    """
    labels = np.arange(len(sketches))
    min_agreement = similarity.min_agreement
    leaves = (
        [np.arange(len(sketches))]
        if is_tile
        else _split_into_leaves(sketches, similarity.branches, node_id)
    )
    for rows in leaves:
        block_size = max(1, _BLOCK_CELLS // (len(rows) * SKETCH_SIZE))
        for start in range(0, len(rows), block_size):
            block = rows[start : start + block_size]
            remaining = rows[start:]
            agreement = (
                (sketches[block, None] == sketches[remaining])
                .view(np.uint8)
                .sum(axis=2, dtype=np.uint8)
            )
            block_indices, remaining_indices = np.nonzero(agreement >= min_agreement)
            left = block[block_indices]
            right = remaining[remaining_indices]
            min_sizes = np.minimum(sizes[left], sizes[right])
            max_sizes = np.maximum(sizes[left], sizes[right])
            passes_size_filter = 100 * min_sizes >= similarity.min_percent * max_sizes
            _union_groups(labels, left[passes_size_filter], right[passes_size_filter])
    return labels


def label_connected_groups(
    shingles: np.ndarray, offsets: np.ndarray, min_percent: int
) -> np.ndarray:
    """Label sets by connected component, linking pairs whose exact Jaccard similarity is at least `min_percent`."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    is_shared = np.diff(run_offsets) > 1
    starts = run_offsets[:-1][is_shared]
    doc_freqs = np.diff(run_offsets)[is_shared]
    row_indices = offsets_to_row_indices(offsets)[order]

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    block_size = max(1, _BLOCK_CELLS // len(sizes))
    for block_start in range(0, len(starts), block_size):
        counts = doc_freqs[block_start : block_start + block_size]
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[
            row_indices[
                concat_ranges(starts[block_start : block_start + block_size], counts)
            ],
            offsets_to_row_indices(sizes_to_offsets(counts)),
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)

    labels = np.arange(len(sizes))
    block_size = max(1, block_size // 16)
    for block_start in range(0, len(sizes), block_size):
        overlap = intersection_sizes[block_start : block_start + block_size].astype(
            np.int64
        )
        left, right = np.nonzero(
            100 * overlap
            >= min_percent
            * (sizes[block_start : block_start + block_size, None] + sizes - overlap)
        )
        _union_groups(labels, block_start + left, right)
    return labels
