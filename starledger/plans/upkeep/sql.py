"""DuckDB reference queries for the table maintenance jobs, written as full rebuilds."""


def _latest_records_sql(updates_table: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (update_id, delivered_on), update_id FROM {updates_table} WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivered_on DESC, update_id DESC) = 1
    """


def _upsert_sql(target_table: str, updates_table: str, key: str) -> str:
    return f"""
    SELECT DISTINCT *, NULL::BIGINT AS update_id FROM {target_table} ANTI JOIN {updates_table} USING ({key})
    UNION ALL {_latest_records_sql(updates_table, key)}
    """


BUSINESS_UPSERT = _upsert_sql("businesses", "business_updates", "business_id")

REVIEW_MERGE = _upsert_sql("reviews", "review_updates", "review_id")

DAILY_STATS_REFRESH = f"""
WITH touched AS (
    SELECT date FROM ({_latest_records_sql("review_updates", "review_id")})
    UNION SELECT date FROM reviews SEMI JOIN review_updates USING (review_id)
)
SELECT date, avg(r.stars) AS stars_avg, sum(useful)::BIGINT AS usefulness_sum, count(review_id) AS review_id_count,
       EXISTS (SELECT 1 FROM touched WHERE touched.date IS NOT DISTINCT FROM r.date) AS refreshed
FROM ({REVIEW_MERGE}) r LEFT JOIN (SELECT DISTINCT * FROM businesses) USING (business_id) GROUP BY date
"""

BUSINESS_RATING_HISTORY = """
WITH days AS (
    SELECT * FROM business_updates WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id, delivered_on ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM days WINDOW by_day AS (PARTITION BY business_id ORDER BY delivered_on)
    QUALIFY row_number() OVER by_day = 1 OR stars IS DISTINCT FROM lag(stars) OVER by_day
         OR is_open IS DISTINCT FROM lag(is_open) OVER by_day
)
SELECT business_id, (row_number() OVER by_start)::INTEGER AS version, delivered_on AS valid_from,
       lead(delivered_on) OVER by_start AS valid_to, stars, is_open,
       CASE WHEN stars < 3 THEN 'bad' ELSE 'good' END AS bad_or_good
FROM starts WINDOW by_start AS (PARTITION BY business_id ORDER BY delivered_on)
"""

BUILD_STAR_SCHEMA = r"""
WITH visits AS (
    SELECT DISTINCT business_id, TRY_CAST(entry AS TIMESTAMP) AS time
    FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS entry FROM checkins)
    WHERE regexp_full_match(entry, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND year(time) > 0
), facts AS (
    SELECT 'review' AS fact, business_id, user_id, date FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT 'tip', business_id, user_id, date FROM (SELECT DISTINCT * FROM tips)
    UNION ALL SELECT 'checkin', business_id, NULL, time::DATE FROM visits
), places AS (
    SELECT business_id AS known_business, state FROM businesses
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST, state NULLS LAST) = 1
)
SELECT fact, state, year(date)::INTEGER AS activity_year, count(*) AS row_count,
       count(DISTINCT known_business) AS business_count, count(DISTINCT known_user) AS user_count,
       count(*) FILTER (known_business IS NULL) AS unknown_business_rows,
       count(*) FILTER (known_user IS NULL AND fact <> 'checkin') AS unknown_user_rows
FROM facts LEFT JOIN places ON business_id = known_business
LEFT JOIN (SELECT DISTINCT user_id AS known_user FROM users) ON user_id = known_user
GROUP BY fact, state, activity_year
"""
