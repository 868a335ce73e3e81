"""Friend suggestions, ranked by number of common friends.

Expanding two-hop paths through a hub (a high-degree user) is quadratic in its degree. Each non-hub user's
highest-degree friend is therefore held out of the expansion if that friend is a hub. Candidates reachable
only through that hub have one common friend and rank by id, so only its lowest-id friends can qualify.
A later join adds the hub's contribution to the other candidates' counts, so results are exact.

Two-hop paths far outnumber edges. They are shuffled only once, with numeric indices in place of user ids,
and candidates that cannot reach the top N are pruned before the next shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join, tiled_join
from starledger.operators.unions import union_by_name
from starledger.plans.social.friendships import count_friends, with_endpoint_attribute
from starledger.session import get_shuffle_partitions
from starledger.workspace import materialize

SUGGESTIONS = 10
# Users with more friends than this are hubs. Affects performance only.
HUB_FRIENDS = 200
# Users with more hub-related paths than this are salted across several slices. Affects performance only.
SLICE_PATHS = 10_000


def _index_users(edges: DataFrame) -> DataFrame:
    """Materialize the result of `count_friends` with an index, `number`, that preserves user id order."""
    sorted_counts = count_friends(edges).orderBy("user_id")
    return materialize(
        sorted_counts.withColumn("number", monotonically_increasing_id())
    )


def _build_directed_edges(edges: DataFrame, user_index: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the indices and friend counts of `person` and `friend`."""
    endpoints = user_index.select(
        "user_id", struct("number", "friend_count").alias("end")
    )
    return with_endpoint_attribute(edges, endpoints, "end").selectExpr(
        """stack(2, end_a.number, end_b.number, end_a.friend_count, end_b.friend_count,
                    end_b.number, end_a.number, end_b.friend_count, end_a.friend_count)
        AS (person, friend, own_count, friend_count)"""
    )


def _plan_hub_skew_handling(
    directed_edges: DataFrame, hub_above: int, slice_paths: int
) -> DataFrame:
    """Return the held-out `hub`, if any, and the number of salt buckets (`slices`) for hubs and their friends.

    All other users have at most `hub_above` squared paths, which stay in a single slice.
    """
    is_non_hub = col("own_count") <= hub_above
    path_count = F.sum("friend_count") - when(
        is_non_hub, F.max("friend_count")
    ).otherwise(0)
    return (
        directed_edges.filter(greatest("own_count", "friend_count") > hub_above)
        .groupBy("person", "own_count")
        .agg(
            when(is_non_hub, max_by("friend", struct("friend_count", "friend"))).alias(
                "hub"
            ),
            (floor(path_count / slice_paths) + 1).alias("slices"),
        )
    )


def _get_hub_candidates(
    directed_edges: DataFrame, held: DataFrame, length: int, hub_above: int
) -> DataFrame:
    """Return enough lowest-id friends of each user's held-out hub to leave `length` without existing friends."""
    ranked_hub_friends = (
        directed_edges.filter(col("own_count") > hub_above)
        .selectExpr("person AS hub", "friend AS candidate")
        .withColumn(
            "place", row_number().over(Window.partitionBy("hub").orderBy("candidate"))
        )
        .filter(col("place") <= hub_above + length)
    )
    ranks = held.selectExpr(
        "person",
        "hub",
        "slices",
        f"explode(sequence(1, int(own_count) + {length:d})) AS place",
    )
    return balanced_join(ranks, ranked_hub_friends, ["hub", "place"])


def _contenders(reached: DataFrame, length: int) -> DataFrame:
    """Return non-friends that can reach the top `length`, with common friends bar the held-out hub as `via_others`.

    Keeps each slice's top candidates and, as a held-out hub adds at most one friend, any within one of the cutoff.
    """
    partition_keys = ["person", "slice"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("via_others"), "candidate"
    )
    cutoff_count = nth_value("via_others", max(length, 1)).over(rank_window)
    can_reach_cutoff = isnotnull("hub") & (col("via_others") + 1 >= cutoff_count)
    # Each task both aggregates and ranks its rows, so use partitions of half the usual size.
    num_partitions = 2 * get_shuffle_partitions(reached.sparkSession)
    return (
        reached.withColumn(
            "slice", pmod(xxhash64("candidate"), coalesce("slices", lit(1)))
        )
        .repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys, "hub", "candidate")
        .agg(
            count_if(col("steps") == 2).alias("via_others"),
            F.min("steps").alias("distance"),
        )
        .filter("NOT distance <=> 1")
        .withColumn(
            "contends", (row_number().over(rank_window) <= length) | can_reach_cutoff
        )
        .filter("contends")
        .select("person", "hub", "candidate", "via_others")
    )


def suggest_friends(
    edges: DataFrame,
    length: int = SUGGESTIONS,
    hub_above: int = HUB_FRIENDS,
    slice_paths: int = SLICE_PATHS,
) -> DataFrame:
    """Return each user's top `length` non-friends by `common_friends`, breaking ties by lowest id."""
    edges = materialize(edges)
    user_index = _index_users(edges)
    directed_edges = materialize(_build_directed_edges(edges, user_index))
    skew_plan = materialize(
        _plan_hub_skew_handling(directed_edges, hub_above, slice_paths)
    )
    first_hop = balanced_join(
        directed_edges.select("person", "friend"),
        skew_plan.drop("own_count"),
        ["person"],
        "left",
    )
    direct_friends = first_hop.withColumnRenamed("friend", "candidate").withColumn(
        "steps", lit(1)
    )
    second_hop = directed_edges.selectExpr("person AS friend", "friend AS candidate")
    paths = tiled_join(
        first_hop.filter("NOT friend <=> hub"), second_hop, ["friend"]
    ).withColumn("steps", lit(2))
    hub_candidates = _get_hub_candidates(
        directed_edges, filter_not_null(skew_plan, "hub"), length, hub_above
    )
    hub_edges = directed_edges.filter(col("own_count") > hub_above).selectExpr(
        "person AS hub", "friend AS candidate", "1 AS via_hub"
    )
    candidate_ids = user_index.selectExpr(
        "number AS candidate", "user_id AS suggested_user_id"
    )
    rank_window = Window.partitionBy("person").orderBy(
        desc("common_friends"), "suggested_user_id"
    )
    return (
        _contenders(
            union_by_name([direct_friends, paths, hub_candidates]).filter(
                "candidate != person"
            ),
            length,
        )
        .transform(balanced_join, hub_edges, ["hub", "candidate"], "left")
        .withColumn("common_friends", expr("via_others + coalesce(via_hub, 0)"))
        .transform(balanced_join, candidate_ids, ["candidate"])
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= length)
        # Each user now has at most `length` rows, so a plain join can reuse the window's partitioning.
        .join(user_index.selectExpr("number AS person", "user_id"), "person")
        .select("user_id", "position", "suggested_user_id", "common_friends")
    )
