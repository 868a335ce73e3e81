"""Graph algorithms over friendships. Each transform returns one row per known user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from starledger.operators import graphs
from starledger.operators.joins import balanced_join
from starledger.operators.linear import solve_linear_system
from starledger.plans.social.friendships import (
    build_friend_edges,
    get_distinct_user_ids,
    with_endpoint_attribute,
)
from starledger.workspace import materialize

DAMPING = 0.85
BASE_INFLUENCE = 0.15
INFLUENCE_TOLERANCE = 0.01


def _build_indexed_graph(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a numeric `node` id per user and the edges between nodes, a third the size of edges between user ids."""
    user_nodes = materialize(
        get_distinct_user_ids(users).withColumn("node", monotonically_increasing_id())
    )
    edges = with_endpoint_attribute(build_friend_edges(users), user_nodes, "node")
    return user_nodes, materialize(
        graphs.symmetrise_edges(edges, "node_a", "node_b", lit(1.0))
    )


def _label_groups(user_nodes: DataFrame, groups: DataFrame, prefix: str) -> DataFrame:
    """Label each user with their group's minimum user id and size. Isolated users form singleton groups."""
    joined = balanced_join(user_nodes, groups, ["node"], "left")
    members = materialize(
        joined.select("user_id", coalesce("group", "node").alias("group"))
    )
    labels = members.groupBy("group").agg(
        F.min("user_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return balanced_join(members, labels, ["group"]).drop("group")


def find_friend_components(users: DataFrame) -> DataFrame:
    """Label each user with their connected component in the friendship graph."""
    user_nodes, edges = _build_indexed_graph(users)
    return _label_groups(user_nodes, graphs.connected_components(edges), "component")


def detect_friend_communities(users: DataFrame) -> DataFrame:
    """Assign users to communities: groups with many more internal edges than expected by chance."""
    user_nodes, edges = _build_indexed_graph(users)
    return _label_groups(user_nodes, graphs.detect_communities(edges), "community")


def compute_friend_pagerank(
    users: DataFrame, tolerance: float = INFLUENCE_TOLERANCE
) -> DataFrame:
    """Compute PageRank over friendships, scaled so that users with friends average 1; isolated users score 0.15.

    Expressed as rank divided by degree, the PageRank system is symmetric. The conjugate gradient method
    solves it in about a third of the steps of power iteration, to a guaranteed relative `tolerance`.
    """
    user_nodes, edges = _build_indexed_graph(users)
    degree = col("degree")
    node_degrees = materialize(
        edges.groupBy(col("source").alias("node")).agg(count("*").alias("degree"))
    )
    equations = node_degrees.withColumns(
        {
            "diagonal": degree.cast("double"),
            "margin": degree * (1 - DAMPING),
            "rhs": lit(BASE_INFLUENCE),
        }
    )
    rank_per_edge = solve_linear_system(
        equations, edges.withColumn("weight", lit(-DAMPING)), tolerance
    )
    return balanced_join(
        user_nodes,
        balanced_join(node_degrees, rank_per_edge, ["node"]),
        ["node"],
        "left",
    ).select(
        "user_id",
        coalesce(degree, lit(0)).alias("friend_count"),
        coalesce(degree * col("value"), lit(BASE_INFLUENCE)).alias("influence"),
    )
