"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a MinHash sketch per text and deduplicate identical shingle sets, keeping the smallest ID.
2. Split the sets by sampled MinHash values in independent trees, in Spark while nodes are large and
   then within a task. Compare all pairs of sketches in each leaf and in each tile of a dense node.
3. Group candidate matches into cells. A cell found by several trees is verified once, on full sets,
   and yields one edge per member instead of one per pair.
4. Compute the connected components of the resulting graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from starledger.llm.common.arrays import (
    deterministic_random_uint64,
    from_binary,
    mix,
    iter_row_slices,
    row_sums,
    to_binary,
)
from starledger.llm.common.frames import (
    SLICE_BYTES,
    Columns,
    split_batches,
    map_batches,
    map_groups,
    bloom_filter_by_key,
)
from starledger.llm.near_dedup import forest
from starledger.llm.near_dedup.forest import NodeLimit
from starledger.llm.near_dedup.sets import (
    SKETCH_SIZE,
    SimilarityConfig,
    label_candidate_groups,
    label_connected_groups,
    compute_minhashes,
    build_shingle_sets,
    compute_sketches,
)
from starledger.operators.graphs import symmetrise_edges, connected_components
from starledger.operators.joins import balanced_join
from starledger.workspace import materialize


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest, sketch and child node for each root branch."""
    root_permutations = (
        deterministic_random_uint64(similarity.trees * similarity.branches, seed=3) | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            row_indices = np.arange(len(offsets))
            digests = np.column_stack(
                [row_sums(shingles, offsets), row_sums(mix(shingles), offsets)]
            )
            node_ids = mix(
                compute_minhashes(shingles, offsets, root_permutations)
                + root_permutations
            ).view(np.int64)
            yield (
                batch["doc_id"],
                np.diff(offsets),
                to_binary(digests, row_indices * 2),
                to_binary(
                    compute_sketches(shingles, offsets), row_indices * SKETCH_SIZE
                ),
                pa.ListArray.from_arrays(
                    row_indices * len(root_permutations), node_ids.reshape(-1)
                ),
            )

    schema = "doc_id long, n_shingles long, digest binary, sketch binary, first_nodes array<long>"
    return map_batches(docs, sketch_batches, schema)


def _find_candidate_cells(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find candidate groups within each node. A `cell` ID is a hash of its members, so it is the same in every tree."""

    def find_candidates(
        batch: pa.RecordBatch, node_offsets: np.ndarray
    ) -> Iterator[Columns]:
        node_ids, doc_ids, sizes = (
            batch[column].to_numpy() for column in ("node", "doc_id", "n_shingles")
        )
        sketches = from_binary(batch["sketch"])[0].reshape(-1, SKETCH_SIZE)
        tile_flags = batch["is_tile"].take(node_offsets[:-1]).to_pylist()
        labels = np.concatenate(
            [
                start
                + label_candidate_groups(
                    sketches[start:end],
                    sizes[start:end],
                    similarity,
                    int(node_ids[start]),
                    is_tile,
                )
                for start, end, is_tile in zip(
                    node_offsets, node_offsets[1:], tile_flags
                )
            ]
        )
        cell_ids = np.zeros(len(doc_ids), np.uint64)
        np.add.at(
            cell_ids,
            labels,
            mix(doc_ids.view(np.uint64) + deterministic_random_uint64(1, seed=4)),
        )
        has_candidates = np.bincount(labels)[labels] > 1
        yield cell_ids[labels[has_candidates]].view(np.int64), doc_ids[has_candidates]

    return map_groups(
        members, ["node"], find_candidates, "cell long, doc_id long"
    ).withColumn("follows", lit(True))


def _verify_candidates(
    cells: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each cell on full shingle sets and link each member to its `leader`, the first member of its component."""

    def verify_cells(
        batch: pa.RecordBatch, cell_offsets: np.ndarray
    ) -> Iterator[Columns]:
        doc_ids = batch["doc_id"].to_numpy()
        leader_indices = []
        for cell_slice in iter_row_slices(
            from_binary(batch["text"])[1][cell_offsets], SLICE_BYTES
        ):
            row_start = cell_offsets[cell_slice.start]
            row_end = cell_offsets[cell_slice.stop]
            shingles, offsets = build_shingle_sets(
                batch["text"][row_start:row_end], similarity.shingle_words
            )
            for start, end in zip(
                cell_offsets[cell_slice], cell_offsets[cell_slice.start + 1 :]
            ):
                set_offsets = offsets[start - row_start : end - row_start + 1]
                leader_indices.append(
                    start
                    + label_connected_groups(
                        shingles[set_offsets[0] : set_offsets[-1]],
                        set_offsets - set_offsets[0],
                        similarity.min_percent,
                    )
                )
        leader_ids = doc_ids[np.concatenate(leader_indices)]
        yield doc_ids[doc_ids != leader_ids], leader_ids[doc_ids != leader_ids]

    cells = materialize(cells.distinct())
    with_texts = balanced_join(
        cells, bloom_filter_by_key(docs, cells, "doc_id").distinct(), ["doc_id"]
    )
    return materialize(
        map_groups(
            with_texts,
            ["cell", "follows", "doc_id"],
            verify_cells,
            "doc_id long, leader long",
        )
    )


def _build_similarity_edges(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig, limit: NodeLimit
) -> DataFrame:
    """Return (`doc_id`, `leader`) edges between distinct sets with the same connectivity as all matching pairs."""
    members, dense = forest.build_forest(sets, similarity, limit)
    members = members.withColumn("is_tile", lit(False))
    if dense.isEmpty():
        return _verify_candidates(
            _find_candidate_cells(members, similarity), docs, similarity
        )
    pivot_links = _verify_candidates(
        forest.split_dense_nodes(dense, limit), docs, similarity
    )
    members = members.union(
        forest.tiles(dense, pivot_links, limit).withColumn("is_tile", lit(True))
    )
    return pivot_links.union(
        _verify_candidates(_find_candidate_cells(members, similarity), docs, similarity)
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the `smallest` ID in its connected component.

    Nearly every component is already a star graph around one leader, so the iterative algorithm only
    runs on the edges between different leaders of the same document.
    """
    star_edges = edges.select(
        explode(array("doc_id", "leader")).alias("member"), "leader"
    )
    min_leaders = materialize(
        star_edges.groupBy("member").agg(F.min("leader").alias("node"))
    )
    leader_edges = (
        balanced_join(star_edges, min_leaders, ["member"])
        .filter("leader != node")
        .select("leader", "node")
        .distinct()
    )
    leader_components = connected_components(
        symmetrise_edges(materialize(leader_edges), "leader", "node", lit(1))
    )
    groups = balanced_join(min_leaders, leader_components, ["node"], "left").selectExpr(
        "member", "coalesce(group, node) AS group"
    )
    min_ids = groups.groupBy("group").agg(F.min("member").alias("smallest"))
    return balanced_join(groups, min_ids, ["group"]).selectExpr(
        "member AS node", "smallest"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limit: NodeLimit = NodeLimit(),
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of near-duplicates.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Two documents match if their shingle sets
    have a Jaccard similarity of at least `similarity.min_percent`. There are no false positives, and a
    pair exactly at the threshold is found with probability `similarity.recall`. `limit` only controls
    how the work is partitioned.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest ID in the
    group) and `kept` (whether `doc_id` equals `component_id`). Other input columns are ignored.

    A text shorter than the shingle width forms a single shingle. A text that is null or has no words has
    no shingles and matches nothing. A row with a null ID matches nothing, has a null `component_id` and
    is kept. Duplicate rows get the same result. Different texts with the same ID are evaluated
    independently, but groups with that ID as their leader are merged. Texts are never truncated.
    Empty input returns an empty DataFrame.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketched = materialize(_sketch_documents(docs, similarity))
    is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    grouped_sets = sketched.filter(is_eligible).groupBy(
        "digest", "n_shingles", "sketch", "first_nodes"
    )
    distinct_sets = materialize(grouped_sets.agg(F.min("doc_id").alias("doc_id")))

    components = _find_connected_components(
        _build_similarity_edges(distinct_sets, docs, similarity, limit)
    )
    components_by_digest = balanced_join(
        distinct_sets.selectExpr("doc_id AS node", "digest"),
        components,
        ["node"],
        "left",
    )
    doc_digests = sketched.select(
        "doc_id", "n_shingles", when(is_eligible, col("digest")).alias("digest")
    )
    return (
        balanced_join(doc_digests, components_by_digest, ["digest"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, node, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns."""
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    return balanced_join(keyed_docs, duplicate_ids, ["doc_id"], "left_anti").select(
        "document.*"
    )
