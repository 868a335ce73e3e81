"""Exact top-k inner-product search using dual-tree traversal of cover trees (Curtin and Ram, 2014).

Queries and vectors are hash-partitioned into blocks. For each pair of query and vector blocks, a task
builds two trees and traverses them together. The top matches from all pairs are then merged per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starledger.llm.common.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from starledger.llm.common.frames import Columns, map_groups

BLOCK_ROWS = 8192
LEAF_SIZE = 16

_SCALE_BASE = 1.3
_LEAF_BATCH_SIZE = 32
_ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """A hierarchy of epsilon-nets at decreasing scales, stored as arrays indexed by node.

    A node covers the points `order[start : start + size]`, all within `radius` of the first point, its centre.
    Child centres are separated by more than the next smaller scale, and the first child shares its parent's centre.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.points = points
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        child_counts = []
        while len(radii) < len(spans):
            start, size = spans[len(radii)]
            members = self.order[start : start + size]
            centred_points = points[members] - points[members[0]]
            radii.append(np.linalg.norm(centred_points, axis=1).max())
            clusters = (
                self._net(centred_points, radii[-1])
                if size > leaf_size and 0 < radii[-1] < math.inf
                else []
            )
            if clusters:
                members[:] = members[np.concatenate(clusters)]
                sizes = [len(cluster) for cluster in clusters]
                spans += zip(start + sizes_to_offsets(sizes), sizes)
            child_counts.append(len(clusters))
        self.start, self.size = np.array(spans).T
        self.radius = np.array(radii)
        self.child_count = np.array(child_counts)
        self.first_child = 1 + sizes_to_offsets(self.child_count)[:-1]
        self.centre = points[self.order[self.start]]
        self.norm = np.linalg.norm(self.centre, axis=1)

    @staticmethod
    def _net(points: np.ndarray, radius: float) -> list[np.ndarray]:
        """Greedily cluster the points into balls, using the largest scale safely below `radius`."""
        scale = _SCALE_BASE ** (math.ceil(math.log(radius, _SCALE_BASE) - 0.01) - 1)
        squared_norms = (points * points).sum(axis=1)
        unassigned = np.ones(len(points), bool)
        clusters = []
        while unassigned[centre := unassigned.argmax()]:
            in_cluster = unassigned & (
                squared_norms - 2 * (points @ points[centre])
                <= scale * scale - squared_norms[centre]
            )
            in_cluster[centre] = True
            clusters.append(np.flatnonzero(in_cluster))
            unassigned &= ~in_cluster
        return clusters

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of the points covered by the given nodes, grouped by node."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


def _score_upper_bound(
    query_tree: CoverTree,
    query_nodes: np.ndarray,
    data_tree: CoverTree,
    data_nodes: np.ndarray,
) -> np.ndarray:
    """Upper-bound the score of each (query node, data node) pair, using Cauchy-Schwarz on the covering radii."""
    max_norm_products = np.outer(
        query_tree.norm[query_nodes] + query_tree.radius[query_nodes],
        data_tree.norm[data_nodes] + data_tree.radius[data_nodes],
    )
    slack = max_norm_products * (1 + _ROUNDING_TOLERANCE) - np.outer(
        query_tree.norm[query_nodes], data_tree.norm[data_nodes]
    )
    return query_tree.centre[query_nodes] @ data_tree.centre[data_nodes].T + slack


def iter_candidate_pairs(
    query_tree: CoverTree, data_tree: CoverTree, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query rows with the data rows that could be in their top `k`, including ties."""
    kth_scores = np.full(len(query_tree.points), -np.inf)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        query_nodes, data_nodes = stack.pop()
        query_rows = query_tree.rows(query_nodes)
        at_leaves = not query_tree.child_count[query_nodes].any()
        while True:
            top_nodes = data_nodes[
                np.argsort(
                    -(
                        query_tree.centre[query_nodes] @ data_tree.centre[data_nodes].T
                    ).max(axis=0)
                )[:k]
            ]
            if len(probe_rows := data_tree.rows(top_nodes)[: 4 * k]) >= k:
                probe_kth_scores = np.partition(
                    query_tree.points[query_rows] @ data_tree.points[probe_rows].T, -k
                )[:, -k]
                kth_scores[query_rows] = np.maximum(
                    kth_scores[query_rows], probe_kth_scores
                )
            min_kth_scores = np.minimum.reduceat(
                kth_scores[query_rows],
                sizes_to_offsets(query_tree.size[query_nodes])[:-1],
            )
            data_nodes = data_nodes[
                ~(
                    _score_upper_bound(query_tree, query_nodes, data_tree, data_nodes)
                    < min_kth_scores[:, None]
                ).all(axis=0)
            ]
            should_expand = (data_tree.child_count[data_nodes] > 0) & (
                at_leaves
                | (data_tree.radius[data_nodes] >= query_tree.radius[query_nodes].max())
            )
            if not should_expand.any():
                break
            data_nodes = np.concatenate(
                [
                    data_nodes[~should_expand],
                    data_tree.children(data_nodes[should_expand]),
                ]
            )
        if at_leaves:
            yield query_rows, data_tree.rows(data_nodes)
        else:
            children = query_tree.children(query_nodes)
            leaves = children[query_tree.child_count[children] == 0]
            stack += [
                (leaves[start : start + _LEAF_BATCH_SIZE], data_nodes)
                for start in range(0, len(leaves), _LEAF_BATCH_SIZE)
            ]
            stack += [
                (np.array([child]), data_nodes)
                for child in children
                if query_tree.child_count[child]
            ]


def _search_block(
    block: pa.RecordBatch, k: int, skip_own_id: bool
) -> Iterator[Columns]:
    """Yield the top `k` matches for each query within a block."""
    is_query = block["is_query"].to_numpy(zero_copy_only=False)
    ids = block["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return
    lengths = block["embedding"].value_lengths().to_numpy()
    points = np.zeros((len(ids), lengths.max()))
    points[np.arange(lengths.max()) < lengths[:, None]] = (
        block["embedding"].flatten().to_numpy()
    )
    query_tree = CoverTree(points[is_query])
    data_tree = CoverTree(points[~is_query])
    query_ids = ids[is_query]
    data_ids = ids[~is_query]
    max_self_matches = skip_own_id * int(
        np.unique(data_ids, return_counts=True)[1].max()
    )
    for query_rows, candidate_rows in iter_candidate_pairs(
        query_tree, data_tree, k + max_self_matches
    ):
        scores = query_tree.points[query_rows] @ data_tree.points[candidate_rows].T
        if skip_own_id:
            scores[query_ids[query_rows, None] == data_ids[candidate_rows]] = -np.inf
        kth_idx = -min(k, len(candidate_rows))
        query_idx, match_idx = np.nonzero(
            (scores >= np.partition(scores, kth_idx)[:, [kth_idx]]) & (scores > -np.inf)
        )
        match_ids = data_ids[candidate_rows[match_idx]]
        match_scores = scores[query_idx, match_idx]
        query_offsets = find_run_offsets(query_idx)
        top_k_idx = np.lexsort((match_ids, -match_scores, query_idx))[
            concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
        ]
        yield query_ids[query_rows[query_idx[top_k_idx]]], match_ids[
            top_k_idx
        ], match_scores[top_k_idx]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('infinity'))"
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS long)", "CAST(embedding AS array<double>)"
    )
    return typed_vectors.filter(f"vec_id IS NOT NULL AND {all_finite}")


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties are broken by ascending id, and
    if there are fewer than `k` candidates, all are returned. Scores are doubles, so they are exact for integers
    below 2**53. Pruning is effective on clustered or low-dimensional data and negligible on noise;
    neither pruning nor `block_rows` affects the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows are removed. Distinct vectors with the same id
    are separate candidates, but share one ranking as queries. Empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    num_query_blocks, num_data_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, vectors)
    )

    def partition_and_replicate(
        df: DataFrame, num_blocks: int, num_other_blocks: int
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
        other_block_id = explode(
            sequence(lit(0), lit(num_other_blocks - 1).cast("long"))
        )
        return df.distinct().select(
            "*", block_id.alias("own"), other_block_id.alias("other")
        )

    query_blocks = partition_and_replicate(
        queries, num_query_blocks, num_data_blocks
    ).selectExpr(
        f"own * {num_data_blocks} + other AS block",
        "true AS is_query",
        "vec_id",
        "embedding",
    )
    data_blocks = partition_and_replicate(
        vectors, num_data_blocks, num_query_blocks
    ).selectExpr(f"other * {num_data_blocks} + own", "false", "vec_id", "embedding")

    def search_batch(
        batch: pa.RecordBatch, block_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in zip(block_offsets, block_offsets[1:]):
            yield from _search_block(batch[start:end], k, skip_own_id)

    matches = map_groups(
        query_blocks.union(data_blocks),
        ["block"],
        search_batch,
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
