"""Build a deduplicated edge table from friend lists and compute friendship metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from starledger.functions.text import list_entries
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.unions import union_by_name
from starledger.sources.schemas import USER_BUSINESS_KEY
from starledger.workspace import materialize

# Source sentinel for an empty friend list. Never treated as a user id, even if a user has that id.
NO_FRIENDS = "None"


def get_distinct_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids."""
    return filter_not_null(users, "user_id").select("user_id").distinct()


def build_friend_edges(users: DataFrame) -> DataFrame:
    """Return one edge per pair of known users where either lists the other, flagged `mutual` if both do."""
    friend_ids = array_remove(list_entries("friends"), NO_FRIENDS)
    exploded = users.select(
        col("user_id").alias("owner"), explode(friend_ids).alias("user_id")
    )
    is_forward_edge = col("owner") < col("user_id")
    return (
        balanced_join(
            exploded.filter("owner != user_id"),
            get_distinct_user_ids(users),
            ["user_id"],
            "left_semi",
        )
        .groupBy(
            least("owner", "user_id").alias("user_a"),
            greatest("owner", "user_id").alias("user_b"),
        )
        .agg((bool_or(is_forward_edge) & bool_or(~is_forward_edge)).alias("mutual"))
    )


def count_friends(edges: DataFrame) -> DataFrame:
    """Return the `friend_count` of each user with at least one friend."""
    endpoints = edges.select(explode(array("user_a", "user_b")).alias("user_id"))
    return endpoints.groupBy("user_id").agg(count("*").alias("friend_count"))


def with_endpoint_attribute(
    edges: DataFrame, user_attrs: DataFrame, column: str
) -> DataFrame:
    """Join a user column as `<column>_a` and `<column>_b`, dropping edges with an unmatched endpoint."""
    for side in "ab":
        lookup = user_attrs.select(
            col("user_id").alias(f"user_{side}"), col(column).alias(f"{column}_{side}")
        )
        edges = balanced_join(edges, lookup, [f"user_{side}"])
    return edges


def count_friend_preceded_reviews(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each business's reviewers, and those whose first review of it came after a friend's.

    Each edge is expanded to the less active user's businesses, then joined to the other user's reviews
    by user and business. This avoids a friends-by-reviews row explosion for users with many of both.
    """
    first_reviews = materialize(
        filter_not_null(reviews, *USER_BUSINESS_KEY, "date")
        .groupBy(*USER_BUSINESS_KEY)
        .agg(F.min("date").alias("day"))
    )
    business_counts = first_reviews.groupBy("user_id").agg(count("*").alias("visits"))
    a_is_less_active = col("visits_a") <= col("visits_b")
    oriented_edges = with_endpoint_attribute(edges, business_counts, "visits").select(
        when(a_is_less_active, col("user_a")).otherwise(col("user_b")).alias("user_id"),
        when(a_is_less_active, col("user_b"))
        .otherwise(col("user_a"))
        .alias("friend_id"),
    )
    friend_first_reviews = first_reviews.withColumnsRenamed(
        {"user_id": "friend_id", "day": "friend_day"}
    )
    later_reviewer = when(col("day") > col("friend_day"), col("user_id")).otherwise(
        col("friend_id")
    )
    preceded_reviewers = (
        balanced_join(oriented_edges, first_reviews, ["user_id"])
        .transform(balanced_join, friend_first_reviews, ["friend_id", "business_id"])
        .filter("day != friend_day")
        .select("business_id", later_reviewer.alias("follower"))
        .distinct()
    )
    return (
        union_by_name([first_reviews, preceded_reviewers])
        .groupBy("business_id")
        .agg(
            count("day").alias("reviewers"),
            count("follower").alias("preceded_reviewers"),
        )
    )
