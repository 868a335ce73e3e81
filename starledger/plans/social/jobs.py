"""Friendship graph jobs: edges, components, communities, PageRank, friend-preceded reviews and suggestions."""

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.social import friendships, network, suggestions
from starledger.sources.tables import read_table, replace_table
from starledger.workspace import output_folder


def friend_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the users' friend lists as a deduplicated edge table."""
    edges = friendships.build_friend_edges(read_table(spark, data_dir, "users"))
    return replace_table(edges, f"{output_folder(spark, output_dir)}/friendships")


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by connected component of the friendship graph."""
    return network.find_friend_components(read_table(spark, data_dir, "users"))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the friendship graph."""
    return network.detect_friend_communities(read_table(spark, data_dir, "users"))


def friend_influence_rank(
    spark: SparkSession, data_dir: str, tolerance: float = network.INFLUENCE_TOLERANCE
) -> DataFrame:
    """Score each user's influence in the friendship graph using PageRank."""
    return network.compute_friend_pagerank(
        read_table(spark, data_dir, "users"), tolerance
    )


def friend_preceded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who first reviewed each business after a friend had."""
    edges = friendships.build_friend_edges(read_table(spark, data_dir, "users"))
    return friendships.count_friend_preceded_reviews(
        read_table(spark, data_dir, "reviews"), edges
    )


def friend_suggestions(
    spark: SparkSession, data_dir: str, length: int = suggestions.SUGGESTIONS
) -> DataFrame:
    """Suggest friends for each user, ranked by number of common friends."""
    return suggestions.suggest_friends(
        friendships.build_friend_edges(read_table(spark, data_dir, "users")), length
    )
