"""DuckDB reference queries that define the expected results of the extracts."""

BUSINESS_DIRECTORY = """
SELECT business_id, name, address, city, state, postal_code FROM (SELECT DISTINCT * FROM businesses)
"""

STATE_BUSINESSES = "SELECT DISTINCT * FROM businesses WHERE state = 'CA'"

CITY_BUSINESSES = (
    "SELECT DISTINCT * FROM businesses WHERE state = 'CA' AND city = 'Santa Barbara'"
)

UNRATED_BUSINESSES = "SELECT DISTINCT * FROM businesses WHERE stars IS NULL"

BUSINESS_LEAGUE_TABLE = """
SELECT business_id, name, stars, review_count FROM (SELECT DISTINCT * FROM businesses)
ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST, business_id NULLS FIRST, name NULLS FIRST
"""

MOST_REVIEWED_BUSINESSES = f"{BUSINESS_LEAGUE_TABLE} LIMIT 10"

AUTHOR_PROFILES = """
SELECT user_id, name AS user_name, review_count AS user_review_count, member_since,
       average_stars AS user_average_stars
FROM (SELECT DISTINCT * FROM users)
"""

USER_COUNTERS = """
SELECT * EXCLUDE (user_id, name, member_since, friends, elite, average_stars) FROM (SELECT DISTINCT * FROM users)
"""

TIP_ACTIVITY = "SELECT * EXCLUDE (text) FROM (SELECT DISTINCT * FROM tips)"

RATED_REVIEWS = """
SELECT * EXCLUDE (text) FROM (SELECT DISTINCT * FROM reviews) WHERE stars IS NOT NULL AND review_id IS NOT NULL
"""
