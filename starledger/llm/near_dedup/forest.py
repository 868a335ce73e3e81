"""The upper levels of the chosen-path trees, expanded in Spark until every node fits in a single task.

A member is a row of `node`, `doc_id`, `n_shingles` and `sketch`. Its load is the fraction of a task's
capacity that it uses, so a node fits if its members' loads sum to at most 1.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from starledger.llm.near_dedup.sets import SKETCH_SIZE, SimilarityConfig
from starledger.operators.joins import balanced_join
from starledger.operators.unions import union_by_name
from starledger.workspace import materialize

MEMBER = ("node", "doc_id", "n_shingles", "sketch")

_CONSENSUS_TOKENS = 24


@dataclass(frozen=True)
class NodeLimit:
    """The maximum numbers of sets and shingles in a node that is processed by a single task."""

    sets: int = 1024
    shingles: int = 1 << 20

    def load(self) -> Column:
        """Return the fraction of a task's capacity that a member uses."""
        return greatest(lit(1 / self.sets), col("n_shingles") / self.shingles)


def _compute_node_loads(members: DataFrame, limit: NodeLimit) -> DataFrame:
    """Return the total `load` of each node with more than one member."""
    loads = members.groupBy("node").agg(
        F.sum(limit.load()).alias("load"), count("*").alias("sets")
    )
    return loads.filter("sets > 1").drop("sets")


def _build_first_level(sets: DataFrame, limit: NodeLimit) -> DataFrame:
    """Assign sets to the roots' child nodes. Most nodes are singletons, which are dropped before sketches are shuffled."""
    assignments = sets.select(
        explode("first_nodes").alias("node"), "doc_id", "n_shingles"
    )
    non_singletons = balanced_join(
        assignments.drop("n_shingles"),
        _compute_node_loads(assignments, limit),
        ["node"],
    )
    return balanced_join(
        non_singletons, sets.select("doc_id", "n_shingles", "sketch"), ["doc_id"]
    )


def _assign_child_nodes(
    members: DataFrame, similarity: SimilarityConfig, limit: NodeLimit
) -> DataFrame:
    """Assign each member to one child node per MinHash value that its node samples."""
    minhash_sql = (
        f"substring(sketch, 1 + int(pmod(xxhash64(node, branch), {SKETCH_SIZE})), 1)"
    )
    branched = members.select(
        *MEMBER, explode(sequence(lit(1), lit(similarity.branches))).alias("branch")
    )
    assignments = branched.withColumn(
        "node", expr(f"xxhash64(node, branch, {minhash_sql})")
    ).drop("branch")
    return balanced_join(assignments, _compute_node_loads(assignments, limit), ["node"])


def _select_pivots(
    members: DataFrame, similarity: SimilarityConfig, limit: NodeLimit
) -> DataFrame:
    """Select a `pivot` set to represent each oversized node's largest cluster, and flag `dense` nodes.

    A node is dense if the sets dissimilar to the pivot fit in one task, or if even those are similar
    enough to it that branching would duplicate their pairs faster than it separates them.
    """
    pivots = (
        members.groupBy("node", substring("sketch", 1, _CONSENSUS_TOKENS))
        .agg(
            count("*").alias("votes"), F.min(struct("doc_id", "sketch")).alias("first")
        )
        .groupBy("node")
        .agg(F.min(struct(-col("votes"), "first"))["first"].alias("first"))
        .selectExpr("node", "first.doc_id AS pivot", "first.sketch AS pivot_sketch")
    )
    minhash_match_sql = (
        "substring(sketch, token, 1) = substring(pivot_sketch, token, 1)"
    )
    pivot_similarity = expr(
        f"size(filter(sequence(1, {SKETCH_SIZE}), token -> {minhash_match_sql})) / {SKETCH_SIZE}"
    )
    is_outlier = col("likeness") < similarity.min_percent / 100
    outliers_fit_in_task = F.sum(when(is_outlier, limit.load()).otherwise(0)) <= 1
    is_inseparable = avg(when(is_outlier, col("likeness"))) * similarity.branches >= 1
    scored = balanced_join(members, pivots, ["node"]).withColumn(
        "likeness", pivot_similarity
    )
    return scored.groupBy("node", "pivot").agg(
        (outliers_fit_in_task | is_inseparable).alias("dense")
    )


def build_forest(
    sets: DataFrame, similarity: SimilarityConfig, limit: NodeLimit
) -> tuple[DataFrame, DataFrame]:
    """Build the trees and return the members of nodes that fit in a task and the members of dense nodes.

    Every tree rediscovers a large cluster, so dense nodes with the same pivot are merged, using its ID as their `node`.
    """
    level = materialize(_build_first_level(sets, limit))
    small_parts = [level.filter("load <= 1")]
    dense_parts = [level.select(*MEMBER).limit(0)]
    while not (oversized := level.filter("load > 1")).isEmpty():
        nodes = materialize(_select_pivots(oversized, similarity, limit))
        dense_parts.append(
            balanced_join(oversized, nodes.filter("dense"), ["node"]).selectExpr(
                "pivot AS node", *MEMBER[1:]
            )
        )
        sparse_nodes = nodes.filter("NOT dense").select("node")
        if sparse_nodes.isEmpty():
            break
        level = materialize(
            _assign_child_nodes(
                balanced_join(oversized, sparse_nodes, ["node"]), similarity, limit
            )
        )
        small_parts.append(level.filter("load <= 1"))
    return union_by_name(small_parts).select(*MEMBER), materialize(
        union_by_name(dense_parts).distinct()
    )


def split_dense_nodes(dense: DataFrame, limit: NodeLimit) -> DataFrame:
    """Hash-partition dense nodes into task-sized cells, each with the node's pivot as its leader."""
    return (
        balanced_join(dense, _compute_node_loads(dense, limit), ["node"])
        .withColumn("cell", expr("xxhash64(node, pmod(xxhash64(doc_id), ceil(load)))"))
        .withColumn("doc_id", explode(array("doc_id", "node")))
        .selectExpr("cell", "doc_id", "doc_id != node AS follows")
    )


def tiles(dense: DataFrame, pivot_links: DataFrame, limit: NodeLimit) -> DataFrame:
    """Return the members of small nodes (tiles) that together cover every unresolved pair in each dense node.

    Core sets, those already known to be connected to the pivot, need not be compared with each other.
    A node with only core sets therefore produces no tiles, regardless of its size.
    """
    core_members = pivot_links.selectExpr(
        "leader AS node", "doc_id", "true AS core"
    ).distinct()
    flagged = balanced_join(dense, core_members, ["node", "doc_id"], "left")
    members = flagged.withColumn("core", expr("core <=> true OR doc_id = node"))
    block_counts = members.groupBy("node").agg(
        ceil(F.sum(when(~col("core"), limit.load()))).alias("outer_blocks"),
        ceil(F.sum(when(col("core"), limit.load()))).alias("core_blocks"),
    )
    return (
        balanced_join(members, block_counts.filter("outer_blocks > 0"), ["node"])
        .selectExpr(
            *MEMBER,
            "if(core, outer_blocks, 0) + pmod(xxhash64(doc_id), if(core, core_blocks, outer_blocks)) AS block",
            "explode(sequence(0, outer_blocks + if(core, 0, core_blocks) - 1)) AS partner",
        )
        .withColumn(
            "node",
            expr("xxhash64(node, least(block, partner), greatest(block, partner))"),
        )
        .select(*MEMBER)
    )
