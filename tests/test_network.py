"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from starledger.operators import linear
from starledger.plans.social import jobs, network, suggestions
from starledger.plans.social.friendships import (
    count_friend_preceded_reviews,
    build_friend_edges,
)
from starledger.plans.social.sql import (
    FRIEND_COMPONENTS,
    FRIEND_EDGES,
    FRIEND_SUGGESTIONS,
)
from starledger.plans.social.suggestions import suggest_friends
from starledger.session import session_settings
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    get_shuffle_stats,
    table,
    write_data_dir,
)


def create_users_from_edges(spark, edges):
    """Create a users DataFrame in which src lists dst as a friend for each (src, dst) edge."""
    rows = [
        row
        for src, dst in edges
        for row in (dict(user_id=src, friends=dst), dict(user_id=dst))
    ]
    return table(spark, "users", rows)


def load_friend_edges(data_dir):
    return [(src, dst) for src, dst, _ in run_sql(data_dir, FRIEND_EDGES).fetchall()]


def compute_exact_pagerank(users, edges):
    index = {user: i for i, user in enumerate(users)}
    adjacency = np.zeros((len(users), len(users)))
    for src, dst in edges:
        adjacency[index[src], index[dst]] = adjacency[index[dst], index[src]] = 1
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    return dict(
        zip(
            users,
            np.linalg.solve(
                np.eye(len(users)) - 0.85 * transition, np.full(len(users), 0.15)
            ),
        )
    )


def modularity(edges, community_by_user):
    degree_sums = Counter(community_by_user[user] for edge in edges for user in edge)
    internal_edge_count = sum(
        community_by_user[src] == community_by_user[dst] for src, dst in edges
    )
    return internal_edge_count / len(edges) - sum(
        (degree_sum / (2 * len(edges))) ** 2 for degree_sum in degree_sums.values()
    )


def test_friend_preceded_reviews_avoid_join_explosion_on_hub(spark):
    # The hub reviews every business on day 1; each friend reviews one, on day 0, 1 or 2.
    base_df = spark.range(90_000).selectExpr(
        "string(id) AS key", "int(id % 3) AS number"
    )
    reviews = base_df.selectExpr(
        "key AS user_id", "key AS business_id", "date_from_unix_date(number) AS date"
    ).union(base_df.selectExpr("'hub'", "key", "date_from_unix_date(1)"))
    result = count_friend_preceded_reviews(
        reviews, base_df.selectExpr("key AS user_a", "'hub' AS user_b")
    )
    assert_rows_equal(
        result.groupBy("reviewers", "preceded_reviewers").count(),
        [(2, 1, 60_000), (2, 0, 30_000)],
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [f"u{i:03}" for i in range(600)]
    result = network.find_friend_components(
        create_users_from_edges(
            spark, [*pairwise(chain), ("x", "y"), ("alone", "alone")]
        )
    )
    assert_rows_equal(
        result,
        [(user, "u000", 600) for user in chain]
        + [("x", "x", 2), ("y", "x", 2), ("alone", "alone", 1)],
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir):
    users = [row[0] for row in run_sql(data_dir, FRIEND_COMPONENTS).fetchall()]
    edges = load_friend_edges(data_dir)
    result = jobs.friend_influence_rank(spark, data_dir)
    degrees = Counter(user for edge in edges for user in edge)
    assert_rows_equal(
        result.drop("influence"), [(user, degrees[user]) for user in users]
    )
    assert dict(collect_rows(result.drop("friend_count"))) == pytest.approx(
        compute_exact_pagerank(users, edges), rel=0.01
    )


def test_pagerank_matches_exact_solution_with_sharded_hub_edges(spark, monkeypatch):
    monkeypatch.setattr(linear, "LINKS_PER_SHARD", 7)
    friends = [f"u{i}" for i in range(200)]
    edges = [("hub", friend) for friend in friends] + list(pairwise(friends[:20]))
    result = network.compute_friend_pagerank(
        create_users_from_edges(spark, edges), tolerance=1e-6
    ).drop("friend_count")
    assert dict(collect_rows(result)) == pytest.approx(
        compute_exact_pagerank(["hub", *friends], edges), rel=1e-6
    )


def test_solver_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 1)
    nodes = spark.range(5).selectExpr(
        "id AS node", "2 AS degree", "3D AS diagonal", "1D AS margin", "1D * id AS rhs"
    )
    edges = nodes.selectExpr(
        "node AS source",
        "explode(array((node + 1) % 5, (node + 4) % 5)) AS target",
        "1D weight",
    )
    with pytest.raises(ArithmeticError, match="No convergence"):
        linear.solve_linear_system(nodes, edges, tolerance=1e-9)


def test_communities_have_correct_ids_and_sizes_and_stay_within_components(
    spark, data_dir
):
    component_by_user = {
        user: component_id
        for user, component_id, _ in run_sql(data_dir, FRIEND_COMPONENTS).fetchall()
    }
    result = collect_rows(jobs.friend_communities(spark, data_dir))
    assert sorted(user for user, _, _ in result) == sorted(component_by_user)
    members = defaultdict(list)
    for user, community_id, size in result:
        members[community_id, size].append(user)
    for (community_id, size), users in members.items():
        assert (community_id, size) == (min(users), len(users))
        assert len({component_by_user[user] for user in users}) == 1
    if len(edges := load_friend_edges(data_dir)) >= 1000:
        assert (
            modularity(edges, {user: community_id for user, community_id, _ in result})
            >= 0.65
        )


def test_communities_recover_a_ring_of_cliques(spark):
    cliques = [[f"{letter}{i}" for i in range(7)] for letter in "abcdefgh"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [
        (clique[0], next_clique[1])
        for clique, next_clique in pairwise([*cliques, cliques[0]])
    ]
    expected = [(user, clique[0], 7) for clique in cliques for user in clique]
    assert_rows_equal(
        network.detect_friend_communities(create_users_from_edges(spark, edges)),
        expected,
    )


def test_communities_approach_ground_truth_modularity_on_noisy_graph(spark):
    rng = random.Random(4)
    ground_truth = {f"{group}-{i}": group for group in range(20) for i in range(40)}
    edges = [
        (src, dst)
        for src, dst in combinations(ground_truth, 2)
        if rng.random() < (0.3 if ground_truth[src] == ground_truth[dst] else 0.004)
    ]
    detected = dict(
        collect_rows(
            network.detect_friend_communities(
                create_users_from_edges(spark, edges)
            ).drop("community_size")
        )
    )
    assert modularity(edges, detected) >= 0.9 * modularity(edges, ground_truth)


def test_none_sentinel_is_ignored_as_friend_but_valid_as_user_id(spark):
    assert_rows_equal(
        build_friend_edges(
            create_users_from_edges(
                spark, [("a", "None"), ("b", "None"), ("None", "b")]
            )
        ),
        [("None", "b", False)],
    )


@pytest.mark.parametrize("hub_above", [0, 6, 30])
def test_suggestions_match_brute_force_across_hub_thresholds(spark, hub_above):
    rng, friends = random.Random(12), defaultdict(set)
    edges = [
        (str(hub), str(dst))
        for hub in range(3)
        for dst in rng.sample(range(90), 60 - 20 * hub)
    ]
    edges += [(str(rng.randrange(90)), str(rng.randrange(20))) for _ in range(70)]
    for src, dst in edges:
        friends[src] |= {dst} - {src}
        friends[dst] |= {src} - {dst}
    expected = []
    for user, user_friends in friends.items():
        ranked = sorted(
            (-len(user_friends & candidate_friends), candidate)
            for candidate, candidate_friends in friends.items()
            if candidate not in {user, *user_friends}
        )
        expected += [
            (user, rank, candidate, -neg_common_count)
            for rank, (neg_common_count, candidate) in enumerate(ranked[:3], 1)
            if neg_common_count
        ]
    assert_rows_equal(
        suggest_friends(
            build_friend_edges(create_users_from_edges(spark, edges)), 3, hub_above
        ),
        expected,
    )


def test_suggestions_avoid_join_explosion_on_hub(spark):
    # A self-join of the hub's friends would produce 1.6 billion rows.
    edges = spark.range(40_000).selectExpr("'hub' AS user_a", "'u' || id AS user_b")
    suggestion_counts = (
        suggest_friends(edges, length=1)
        .groupBy("suggested_user_id", "common_friends")
        .count()
    )
    assert_rows_equal(suggestion_counts, [("u0", 1, 39_999), ("u1", 1, 1)])


def test_two_hop_paths_are_shuffled_once_without_string_ids(spark):
    rng = random.Random(3)
    edges = build_friend_edges(
        create_users_from_edges(
            spark, [(f"u{n % 500}", f"u{rng.randrange(500)}") for n in range(4_000)]
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffle_stats(suggest_friends(edges, hub_above=25))
    (path_shuffle,) = [shuffle for shuffle in shuffles if shuffle.rows > 40_000]
    assert "string" not in path_shuffle.types


def test_hub_candidates_are_counted_across_multiple_partitions(spark, monkeypatch):
    original_fn = suggestions._contenders
    candidate_dfs = []
    monkeypatch.setattr(
        suggestions,
        "_contenders",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    edges = spark.range(2_000).selectExpr(
        "stack(2, 'hub', 'u' || id, 'u' || id, 'v' || id) AS (user_a, user_b)"
    )
    result = suggest_friends(edges, length=2, slice_paths=100)
    assert_rows_equal(
        result.filter("user_id = 'hub'"), [("hub", 1, "v0", 1), ("hub", 2, "v1", 1)]
    )
    partition_counts = Counter(
        user
        for user, _ in set(
            collect_rows(candidate_dfs[0].selectExpr("person", "spark_partition_id()"))
        )
    )
    assert max(partition_counts.values()) > 8


@pytest.mark.parametrize(("hub_above", "slice_paths"), [(3, 2), (200, 10_000)])
def test_suggestions_preserve_code_point_order_with_edge_case_and_duplicate_ids(
    spark, tmp_path, hub_above, slice_paths
):
    # Synthetic IDs. The last two sort in the opposite order in UTF-16.
    ids = ["", " a", "None", "B", "a", "b", "10", "9", "é", "\uff5e", "\U0001f600"]
    rng = random.Random(5)
    friend_lists = [
        (user, ", ".join(rng.choices([*ids, "stranger"], k=2)))
        for user in [*ids, *ids[:4], None]
    ]
    users = [
        dict(user_id=user, friends=friends)
        for user, friends in [*friend_lists, *friend_lists, ("a", None), ("alone", "")]
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = suggest_friends(
            build_friend_edges(table(spark, "users", users)), 10, hub_above, slice_paths
        )
        assert_matches_sql(
            result, write_data_dir(tmp_path, {"users": users}), FRIEND_SUGGESTIONS
        )
