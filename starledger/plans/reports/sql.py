"""DuckDB reference queries for the standard reports."""

from starledger.plans.ingest.sql import (
    LOAD_BUSINESS_JSON,
    LOAD_REVIEW_JSON_BY_LEADING_DAY,
    LOAD_TIP_JSON,
    LOAD_USER_JSON,
)

STATE_REVIEW_COUNTS = """
SELECT business_id, min(name) AS business_name, sum(review_count)::BIGINT AS review_counts
FROM (SELECT DISTINCT * FROM businesses) WHERE state = 'CA' GROUP BY business_id
"""

CITY_AVG_STARS = """
SELECT city, avg(stars) AS avg_city_stars, count(stars) AS business_count
FROM (SELECT DISTINCT * FROM businesses) WHERE state = 'CA' GROUP BY city
"""

CITY_TOP_RATED = """
SELECT business_id, name, stars, review_count
FROM (SELECT DISTINCT * FROM businesses) WHERE state = 'CA' AND city = 'Santa Barbara'
"""

RATING_LABEL = """
SELECT *, CASE WHEN stars < 3 THEN 'bad' ELSE 'good' END AS bad_or_good
FROM (SELECT DISTINCT * FROM businesses)
"""

LABEL_COUNTS = f"SELECT bad_or_good, count(business_id) AS businesses_number FROM ({RATING_LABEL}) GROUP BY ALL"

LABEL_COUNTS_BY_STATE = f"""
SELECT state, bad_or_good, count(business_id) AS businesses_number FROM ({RATING_LABEL}) GROUP BY ALL
"""

REVIEWS_WITH_BUSINESS = """
SELECT business_id, review_id, user_id, r.stars, date, useful, funny, cool,
       city, state, name, b.stars AS business_stars
FROM (SELECT DISTINCT * FROM reviews) r LEFT JOIN (SELECT DISTINCT * FROM businesses) b USING (business_id)
"""

REVIEWS_WITH_USER = f"""
SELECT user_id, r.* EXCLUDE (user_id), u.name AS user_name, u.review_count AS user_review_count,
       member_since, average_stars AS user_average_stars
FROM ({REVIEWS_WITH_BUSINESS}) r LEFT JOIN (SELECT DISTINCT * FROM users) u USING (user_id)
"""

TIPS_WITH_USER = """
SELECT user_id, date, compliment_count, business_id, review_count, member_since, average_stars
FROM (SELECT DISTINCT * FROM tips) LEFT JOIN (SELECT DISTINCT * FROM users) USING (user_id)
"""

TIPS_WITH_USER_AND_BUSINESS = f"""
SELECT business_id, t.* EXCLUDE (business_id), b.stars AS business_stars
FROM ({TIPS_WITH_USER}) t LEFT JOIN (SELECT DISTINCT * FROM businesses) b USING (business_id)
"""

DAILY_REVIEW_STATS = f"""
SELECT date, avg(stars) AS stars_avg, sum(useful)::BIGINT AS usefulness_sum, count(review_id) AS review_id_count
FROM ({REVIEWS_WITH_BUSINESS}) GROUP BY date
"""

RUNNING_REVIEW_STATS = f"""
SELECT *, avg(stars) OVER so_far AS avg_user_business_stars, count(*) OVER so_far AS num_user_business_reviews
FROM ({REVIEWS_WITH_USER}) WHERE stars IS NOT NULL AND review_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id, business_id ORDER BY date NULLS FIRST)
"""

TOP_REPEAT_REVIEWS = f"""
SELECT (row_number() OVER (
           ORDER BY num_user_business_reviews DESC, user_id NULLS FIRST, business_id NULLS FIRST, review_id
       ))::INTEGER AS position,
       user_id, business_id, review_id, date, num_user_business_reviews
FROM ({RUNNING_REVIEW_STATS}) QUALIFY position <= 10
"""

RUNNING_TIP_COMPLIMENTS = f"""
SELECT *, (sum(compliment_count) OVER so_far)::BIGINT AS user_business_total_compliments
FROM ({TIPS_WITH_USER_AND_BUSINESS}) WHERE compliment_count IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id, business_id ORDER BY date NULLS FIRST)
"""

REPORT_BATCH_FROM_TABLES = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, coalesce(sum({metric}), 0)::BIGINT AS total FROM ({query})"
    for report, query, metric in [
        ("business_review_counts", STATE_REVIEW_COUNTS, "review_counts"),
        ("city_avg_stars", CITY_AVG_STARS, "business_count"),
        ("city_top_rated", CITY_TOP_RATED, "review_count"),
        ("reviews_stats_business_over_time", DAILY_REVIEW_STATS, "review_id_count"),
        (
            "business_rating_reviews_stats",
            RUNNING_REVIEW_STATS,
            "num_user_business_reviews",
        ),
        ("good_bad_counts", LABEL_COUNTS, "businesses_number"),
        (
            "good_bad_business_rating_by_state",
            LABEL_COUNTS_BY_STATE,
            "businesses_number",
        ),
        (
            "users_tips_by_business",
            RUNNING_TIP_COMPLIMENTS,
            "user_business_total_compliments",
        ),
    ]
)

REPORT_BATCH = f"""
WITH businesses AS MATERIALIZED ({LOAD_BUSINESS_JSON}), users AS MATERIALIZED ({LOAD_USER_JSON}),
     reviews AS MATERIALIZED ({LOAD_REVIEW_JSON_BY_LEADING_DAY}), tips AS MATERIALIZED ({LOAD_TIP_JSON})
{REPORT_BATCH_FROM_TABLES}
"""
