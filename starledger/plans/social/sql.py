"""Straightforward DuckDB reference queries for the friendship jobs that have exact results."""

FRIEND_EDGES = """
WITH listed AS (
    SELECT DISTINCT user_id, trim(unnest(string_split(friends, ',')), ' ') AS friend FROM users
)
SELECT least(user_id, friend) AS user_a, greatest(user_id, friend) AS user_b, count(*) = 2 AS mutual
FROM listed WHERE friend NOT IN (user_id, '', 'None') AND friend IN (SELECT user_id FROM users)
GROUP BY user_a, user_b
"""

_FRIENDS = f"SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS friend FROM ({FRIEND_EDGES})"

FRIEND_COMPONENTS = f"""
WITH RECURSIVE friends AS MATERIALIZED ({_FRIENDS}),
labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM users WHERE user_id IS NOT NULL
    UNION ALL
    SELECT friend, min(changed.component_id)
    FROM labels changed JOIN friends USING (user_id) JOIN recurring.labels so_far ON so_far.user_id = friend
    WHERE changed.component_id < so_far.component_id GROUP BY friend
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

FRIEND_PRECEDED_REVIEWS = f"""
WITH arrivals AS (
    SELECT user_id, business_id, min(date) AS day FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT own.business_id, count(DISTINCT own.user_id) AS reviewers,
       count(DISTINCT own.user_id) FILTER (theirs.day < own.day) AS preceded_reviewers
FROM arrivals own LEFT JOIN ({_FRIENDS}) USING (user_id)
LEFT JOIN arrivals theirs ON theirs.user_id = friend AND theirs.business_id = own.business_id
GROUP BY own.business_id
"""

FRIEND_SUGGESTIONS = f"""
WITH friends AS MATERIALIZED ({_FRIENDS}), candidates AS (
    SELECT own.user_id, theirs.friend, count(*) AS common_friends
    FROM friends own JOIN friends theirs ON own.friend = theirs.user_id AND own.user_id <> theirs.friend
    GROUP BY own.user_id, theirs.friend
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, friend))::INTEGER AS "position",
       friend AS suggested_user_id, common_friends
FROM candidates ANTI JOIN friends USING (user_id, friend) QUALIFY "position" <= 10
"""
