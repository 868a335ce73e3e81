"""Connected components and community detection for undirected graphs.

A graph is an edge list of `source`, `target` and `weight` that stores every edge in both directions,
with long integer node ids. Both algorithms repeatedly contract neighbours into single nodes, so the
graph shrinks geometrically and the first levels dominate the cost. Every level is materialized, and
the neighbours of a high-degree node are only aggregated, never collected into a list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from starledger.operators.joins import balanced_join
from starledger.workspace import materialize, materialize_with_metrics

# Stop merging once a level's gain is no more than this fraction of the current modularity.
MIN_RELATIVE_GAIN = 0.02


def symmetrise_edges(
    edges: DataFrame, src_col: str, dst_col: str, weight: Column
) -> DataFrame:
    """Expand an edge list that stores each edge once to include both directions."""
    directions = [
        struct(col(a).alias("source"), col(b).alias("target"))
        for a, b in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(inline(array(*directions)), weight.alias("weight"))


def _join_node_columns(
    rows: DataFrame, key: str, by_node: DataFrame, how: str = "inner", **columns: str
) -> DataFrame:
    """Join node attributes from `by_node` on the node id in `key`. `columns` maps output names to attribute names."""
    node_attrs = by_node.selectExpr(
        f"node AS {key}", *[f"{name} AS {alias}" for alias, name in columns.items()]
    )
    return balanced_join(rows, node_attrs, [key], how)


def _jump_pointers(parents: DataFrame) -> DataFrame:
    """Point each node to its grandparent. Two-node cycles resolve to the smaller node id."""
    grandparents = _join_node_columns(parents, "group", parents, onward="group")
    return grandparents.selectExpr(
        "node", "if(onward = node, least(node, group), onward) AS group"
    )


def _contract_graph(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Contract each group into a single node, summing edge weights. Edges within a group become a self-loop."""
    relabelled = _join_node_columns(
        _join_node_columns(edges, "source", groups, one="group"),
        "target",
        groups,
        other="group",
    )
    return relabelled.groupBy(
        col("one").alias("source"), col("other").alias("target")
    ).agg(F.sum("weight").alias("weight"))


def _resolve_final_groups(levels: list[DataFrame]) -> DataFrame:
    """Map each original node to its final group, working from the coarsest level to the finest."""
    assignments = levels[-1]
    for level in reversed(levels[:-1]):
        joined = _join_node_columns(level, "group", assignments, "left", upper="group")
        assignments = joined.select("node", coalesce("upper", "group").alias("group"))
    return assignments


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with a `group` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges with the neighbour
    that comes first in a random order. The number of levels is logarithmic even for long chains.
    """
    levels: list[DataFrame] = []
    while True:
        source_hash, target_hash = (
            xxhash64(lit(len(levels)), endpoint) for endpoint in ("source", "target")
        )
        parent = when(
            F.min(target_hash) < source_hash, min_by("target", target_hash)
        ).otherwise(col("source"))
        parents = (
            edges.groupBy("source")
            .agg(parent.alias("group"))
            .withColumnRenamed("source", "node")
        )
        levels.append(materialize(_jump_pointers(_jump_pointers(parents))))
        inter_group_edges = _contract_graph(edges, levels[-1]).filter(
            "source != target"
        )
        edges, metrics = materialize_with_metrics(inter_group_edges, links="count(*)")
        if not metrics.links:
            return _resolve_final_groups(levels)


def _compute_node_strengths(edges: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the node strengths (weighted degrees), their total, and the modularity of singleton communities."""
    self_loop_weight = when(col("source") == col("target"), col("weight")).otherwise(
        0.0
    )
    strengths = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength"), F.sum(self_loop_weight).alias("inside")
    )
    nodes, metrics = materialize_with_metrics(
        strengths,
        total="sum(strength)",
        modularity="sum(inside) / sum(strength) - sum(pow(strength, 2)) / pow(sum(strength), 2)",
    )
    return nodes, metrics.total, metrics.modularity


def _select_best_merges(
    edges: DataFrame, nodes: DataFrame, total_strength: float
) -> DataFrame:
    """Select the neighbour with the highest positive modularity gain for each node, defaulting to the node itself.

    A node never merges into one with lower strength. Otherwise two established communities could be
    merged through a small node between them.
    """
    with_strengths = _join_node_columns(
        _join_node_columns(edges, "source", nodes, own="strength"),
        "target",
        nodes,
        other="strength",
    )
    gain = col("weight") - col("own") * col("other") / total_strength
    merge_score = when(
        (gain > 0) & (col("source") != col("target")), struct(gain, xxhash64("target"))
    )
    merge_target = max_by(when(col("other") >= col("own"), col("target")), merge_score)
    parents = with_strengths.groupBy("source").agg(
        coalesce(merge_target, "source").alias("group")
    )
    return parents.withColumnRenamed("source", "node")


def _refine_communities(
    edges: DataFrame, assignments: DataFrame, total_strength: float
) -> DataFrame:
    """Assign each node to its own or a neighbouring community by modularity gain, correcting poor early merges."""
    volumes = assignments.groupBy("group").agg(F.sum("strength").alias("volume"))
    group_edges = _join_node_columns(
        edges, "target", assignments, group="group"
    ).select(col("source").alias("node"), "group", "weight")
    candidates = (
        group_edges.unionByName(
            assignments.select("node", "group", lit(0.0).alias("weight"))
        )
        .groupBy("node", "group")
        .agg(F.sum("weight").alias("weight"))
        .transform(balanced_join, volumes, ["group"])
        .transform(
            _join_node_columns, "node", assignments, home="group", strength="strength"
        )
    )
    is_current_group = col("group") == col("home")
    volume_without_node = col("volume") - when(
        is_current_group, col("strength")
    ).otherwise(0.0)
    move_score = struct(
        col("weight") - col("strength") * volume_without_node / total_strength,
        is_current_group,
        "group",
    )
    return candidates.groupBy("node").agg(max_by("group", move_score).alias("group"))


def detect_communities(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with a community `group` by greedy modularity optimisation.

    Uses multilevel coarsening followed by refinement (Noack and Rotta, 2009), updating all nodes in
    parallel. A level that reduces modularity is discarded. Communities never span connected components.
    """
    original_nodes, total_strength, modularity = _compute_node_strengths(edges)
    levels = [original_nodes.select("node", col("node").alias("group"))]
    coarse_edges = edges
    nodes = original_nodes
    gain = 1.0
    while total_strength and gain > MIN_RELATIVE_GAIN * abs(modularity):
        groups = materialize(
            _jump_pointers(
                _jump_pointers(
                    materialize(
                        _select_best_merges(coarse_edges, nodes, total_strength)
                    )
                )
            )
        )
        coarse_edges = materialize(_contract_graph(coarse_edges, groups))
        nodes, _, new_modularity = _compute_node_strengths(coarse_edges)
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0:
            levels.append(groups)
    assignments = materialize(
        _join_node_columns(
            _resolve_final_groups(levels), "node", original_nodes, strength="strength"
        )
    )
    return _refine_communities(edges, assignments, total_strength)
