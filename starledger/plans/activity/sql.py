"""DuckDB reference queries for the activity analyses, written as simply as possible."""

# Deduplicated reviews with out-of-range ratings set to null.
_REVIEWS = """
SELECT * REPLACE (CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS stars) FROM (SELECT DISTINCT * FROM reviews)
"""

_DAILY_RATINGS = f"""
SELECT user_id, business_id, date, avg(stars) AS rating FROM ({_REVIEWS})
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL AND stars IS NOT NULL GROUP BY ALL
"""

BUSINESS_MONTHLY_RATINGS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM ({_REVIEWS}) WHERE business_id IS NOT NULL AND date IS NOT NULL
)
SELECT business_id, month_start, count(*) AS review_count, sum(useful)::BIGINT AS usefulness_sum,
       avg(stars) AS stars_avg, max(to_date) AS stars_avg_to_date
FROM (SELECT *, avg(stars) OVER (PARTITION BY business_id ORDER BY month_start) AS to_date FROM dated)
GROUP BY business_id, month_start
"""

ROLLING_REVIEW_TREND = f"""
WITH placed AS (
    SELECT state, date, stars
    FROM ({_REVIEWS}) JOIN (SELECT DISTINCT business_id, state FROM businesses) USING (business_id)
    WHERE state IS NOT NULL AND date IS NOT NULL
), calendar AS (
    SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM placed GROUP BY state
)
SELECT c.state, c.date, count(*) FILTER (p.date = c.date) AS review_count, count(p.date) AS reviews_28d,
       avg(stars) AS stars_avg_28d
FROM calendar c LEFT JOIN placed p ON p.state = c.state AND p.date BETWEEN c.date - 27 AND c.date
GROUP BY c.state, c.date
"""

REVIEW_BURSTS = f"""
SELECT DISTINCT business_id, date, count(*) OVER today AS review_count, count(*) OVER earlier AS prior_count,
       avg(stars) OVER today AS stars_avg, avg(stars) OVER earlier AS prior_stars_avg
FROM ({_REVIEWS}) WHERE business_id IS NOT NULL AND date IS NOT NULL
WINDOW today AS (PARTITION BY business_id, date),
       earlier AS (PARTITION BY business_id ORDER BY date
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY review_count >= 5 AND review_count > prior_count
"""

USER_BUSINESS_TOTALS = f"""
WITH r AS (
    SELECT user_id, business_id, count(*) AS total, avg(stars) AS stars_avg, min(date) AS oldest, max(date) AS newest
    FROM ({_REVIEWS}) GROUP BY ALL
), t AS (
    SELECT user_id, business_id, count(*) AS total, sum(compliment_count)::BIGINT AS compliments,
           min(date) AS oldest, max(date) AS newest
    FROM (SELECT DISTINCT * FROM tips) GROUP BY ALL
)
SELECT user_id, business_id, coalesce(r.total, 0) AS review_count, stars_avg, coalesce(t.total, 0) AS tip_count,
       coalesce(compliments, 0) AS compliments, least(r.oldest, t.oldest) AS first_date,
       greatest(r.newest, t.newest) AS last_date
FROM r FULL JOIN t USING (user_id, business_id) WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

RATING_REVISIONS = f"""
SELECT now.user_id, now.business_id, now.date, earlier.date AS previous_date, now.rating,
       earlier.rating AS previous_rating,
       CASE sign(now.rating - earlier.rating) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END AS direction
FROM ({_DAILY_RATINGS}) now ASOF JOIN ({_DAILY_RATINGS}) earlier
    ON now.user_id = earlier.user_id AND now.business_id = earlier.business_id AND now.date > earlier.date
"""

TIP_PRIOR_REVIEW = f"""
SELECT t.user_id, t.business_id, t.date, compliment_count, r.date AS review_date, r.rating AS review_stars
FROM (SELECT DISTINCT * FROM tips) t ASOF LEFT JOIN ({_DAILY_RATINGS}) r
    ON t.user_id = r.user_id AND t.business_id = r.business_id AND t.date >= r.date
"""

SIGNUP_COHORT_ACTIVITY = """
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM (SELECT user_id, year(min(member_since))::INTEGER AS cohort_year FROM users GROUP BY user_id)
    WHERE user_id IS NOT NULL
), active AS (
    SELECT user_id, year(date)::INTEGER AS activity_year FROM reviews
    UNION SELECT user_id, year(date)::INTEGER FROM tips
)
SELECT cohort_year, activity_year, cohort_size, count(*) AS active_users, count(*) / cohort_size AS active_share
FROM cohorts JOIN active USING (user_id) WHERE activity_year >= cohort_year
GROUP BY cohort_year, activity_year, cohort_size
"""

ELITE_REVIEW_COMPARISON = f"""
SELECT year(date)::INTEGER AS review_year,
       CASE (SELECT bool_or(regexp_matches(coalesce(elite, ''), '(^|,) *' || strftime(date, '%Y') || ' *(,|$)'))
             FROM users u WHERE u.user_id = r.user_id)
            WHEN true THEN 'elite' WHEN false THEN 'regular' ELSE 'unknown' END AS author_status,
       count(*) AS review_count, avg(stars) AS stars_avg, avg(useful) AS useful_avg
FROM ({_REVIEWS}) r WHERE date IS NOT NULL GROUP BY review_year, author_status
"""

REVIEW_WORDS_BY_LABEL = rf"""
SELECT word, count(*) FILTER (stars < 3) AS bad_reviews, count(*) FILTER (stars >= 3) AS good_reviews,
       bad_reviews / count(*) AS bad_share
FROM (SELECT stars, unnest(list_distinct(regexp_extract_all(lower(text), '\pL+'))) AS word FROM ({_REVIEWS}))
WHERE stars IS NOT NULL GROUP BY word HAVING count(*) >= 10
"""

LOCAL_VISITOR_RATINGS = """
WITH placed AS (
    SELECT business_id, min(state) AS place FROM businesses WHERE state <> ''
    GROUP BY business_id HAVING count(DISTINCT state) = 1
), homes AS (
    SELECT user_id, place AS home
    FROM (SELECT user_id, business_id FROM reviews UNION SELECT user_id, business_id FROM tips)
    JOIN placed USING (business_id) GROUP BY user_id, place
    QUALIFY count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY user_id)
)
SELECT business_id, place AS state, count(*) FILTER (home = place) AS local_reviews,
       count(*) FILTER (home <> place) AS visitor_reviews, count(*) FILTER (home IS NULL) AS unknown_reviews,
       avg(stars) FILTER (home = place) AS local_stars_avg, avg(stars) FILTER (home <> place) AS visitor_stars_avg
FROM (SELECT DISTINCT * FROM reviews) JOIN placed USING (business_id) LEFT JOIN homes USING (user_id)
WHERE stars BETWEEN 1 AND 5 GROUP BY business_id, place
"""
