"""Find pairs of businesses with shared reviewers.

A self-join on user is quadratic in the number of businesses per user, so a few heavy users would
dominate the cost. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this skew without
losing any pairs: if two businesses share k users, the least active of those is not among the k - 1
most active of either. The k - 1 heaviest users of each business are therefore excluded from the
self-join and looked up afterwards to verify the candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    inline_outer,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
)

from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join, tiled_join
from starledger.workspace import materialize

MIN_SHARED_USERS = 3
# Up to this many businesses per user, the self-join is cheaper than a lookup. Does not affect results.
HEAVY_USER_THRESHOLD = 500


def _filter_heavy_user_visits(
    visits: DataFrame, heavy_user_threshold: int
) -> DataFrame:
    heavy_users = (
        visits.groupBy("user_id")
        .agg(count("*").alias("activity"))
        .filter(col("activity") > heavy_user_threshold)
    )
    return balanced_join(visits, heavy_users, ["user_id"])


def _build_business_profiles(
    visits: DataFrame, heavy_user_visits: DataFrame, min_shared: int
) -> DataFrame:
    """Build a profile for each business with at least `min_shared` reviewers.

    Each profile has a compact surrogate key (`number`), the reviewer count (`audience`) and the heavy
    users to exclude from the self-join (`held`).
    """
    activity_window = Window.partitionBy("business_id").orderBy(
        desc("activity"), "user_id"
    )
    excluded_users = (
        heavy_user_visits.withColumn("place", row_number().over(activity_window))
        .filter(col("place") < min_shared)
        .groupBy("business_id")
        .agg(collect_list("user_id").alias("held"))
    )
    reviewer_counts = (
        visits.groupBy("business_id")
        .agg(count("*").alias("audience"))
        .filter(col("audience") >= min_shared)
    )
    return balanced_join(
        reviewer_counts, excluded_users, ["business_id"], "left"
    ).withColumns(
        {"held": coalesce("held", array()), "number": monotonically_increasing_id()}
    )


def _add_column_suffix(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
    )


def _find_candidate_pairs(
    visits: DataFrame, profiles: DataFrame, min_shared: int
) -> DataFrame:
    """Return candidate pairs with both profiles and the count of shared users neither excludes (`paired`)."""
    prefix_visits = materialize(
        balanced_join(visits, profiles, ["business_id"])
        .filter(~array_contains("held", col("user_id")))
        .select("user_id", "number", size("held").alias("held_count"))
    )
    pairs = (
        tiled_join(
            _add_column_suffix(prefix_visits, "a", "user_id"),
            _add_column_suffix(prefix_visits, "b", "user_id"),
            ["user_id"],
        )
        .filter("number_a < number_b")
        .groupBy(
            "number_a",
            "number_b",
            least("held_count_a", "held_count_b").alias("most_unseen"),
        )
        .agg(count("*").alias("paired"))
        .filter(col("paired") + col("most_unseen") >= min_shared)
    )
    pairs_with_profile_a = balanced_join(
        pairs, _add_column_suffix(profiles, "a"), ["number_a"]
    )
    return balanced_join(
        pairs_with_profile_a, _add_column_suffix(profiles, "b"), ["number_b"]
    )


def _visits_to_verify(side: str, other_side: str) -> Column:
    """Build (user, business) lookup keys to check whether users excluded only by `side` reviewed `other_side`."""
    return transform(
        array_except(f"held_{side}", f"held_{other_side}"),
        lambda user_id: struct(
            user_id.alias("user_id"),
            col(f"business_id_{other_side}").alias("business_id"),
        ),
    )


def similar_businesses(
    reviews: DataFrame,
    min_shared: int = MIN_SHARED_USERS,
    heavy_user_threshold: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return all business pairs with at least `min_shared` shared reviewers, and their Jaccard similarity."""
    visits = materialize(
        filter_not_null(reviews, "user_id", "business_id")
        .select("user_id", "business_id")
        .distinct()
    )
    heavy_user_visits = materialize(
        _filter_heavy_user_visits(visits, heavy_user_threshold)
    )
    profiles = materialize(
        _build_business_profiles(visits, heavy_user_visits, min_shared)
    )
    lookups = _find_candidate_pairs(visits, profiles, min_shared).select(
        least("business_id_a", "business_id_b").alias("business_a"),
        greatest("business_id_a", "business_id_b").alias("business_b"),
        (col("audience_a") + col("audience_b")).alias("both_audiences"),
        (col("paired") + size(array_intersect("held_a", "held_b"))).alias("certain"),
        inline_outer(concat(_visits_to_verify("a", "b"), _visits_to_verify("b", "a"))),
    )
    shared_count = col("shared_reviewers")
    return (
        balanced_join(lookups, heavy_user_visits, ["user_id", "business_id"], "left")
        .groupBy("business_a", "business_b", "both_audiences", "certain")
        .agg((col("certain") + count("activity")).alias("shared_reviewers"))
        .filter(shared_count >= min_shared)
        .select(
            "business_a",
            "business_b",
            shared_count,
            (shared_count / (col("both_audiences") - shared_count)).alias("overlap"),
        )
    )
