"""DuckDB batch queries defining each streaming job's expected output once all input is processed."""

from starledger.plans.ingest.sql import LINE_ERRORS
from starledger.plans.reports.sql import DAILY_REVIEW_STATS, REVIEWS_WITH_BUSINESS
from starledger.plans.upkeep.sql import BUSINESS_UPSERT

STREAM_JSON_INGEST = f"""
SELECT entity, count(doc) AS stored_rows, count(doc) FILTER (missing_field IS NOT NULL) AS rows_missing_id,
       count(*) FILTER (doc IS NULL AND NOT blank) AS broken_lines, count(*) FILTER (blank) AS blank_lines
FROM ({LINE_ERRORS}) GROUP BY entity
"""

STREAM_REVIEWS_WITH_BUSINESS = REVIEWS_WITH_BUSINESS

STREAM_REVIEW_TIP_PAIRS = """
SELECT user_id, business_id, review_id, stars, r.date AS review_date, t.date AS tip_date, compliment_count
FROM (SELECT DISTINCT * FROM reviews) r JOIN (SELECT DISTINCT * FROM tips) t USING (user_id, business_id)
WHERE t.date - r.date BETWEEN 0 AND 7
"""

STREAM_LATE_REVIEW_ROUTING = """
SELECT delivered_on, count(*) FILTER (delivered_on - date <= 7) AS on_time_records,
       count(*) FILTER (delivered_on - date > 7) AS late_records, count(*) FILTER (date IS NULL) AS undated_records,
       max(delivered_on - date)::INTEGER AS max_delay_days
FROM (SELECT DISTINCT * FROM review_updates) GROUP BY delivered_on
"""

STREAM_DAILY_REVIEW_STATS = DAILY_REVIEW_STATS

STREAM_RUNNING_REVIEW_STATS = """
SELECT DISTINCT user_id, business_id, date, avg(stars) OVER so_far AS avg_user_business_stars,
       count(*) OVER so_far AS num_user_business_reviews
FROM (SELECT DISTINCT * FROM reviews) WHERE stars IS NOT NULL AND review_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id, business_id ORDER BY date NULLS FIRST)
"""

STREAM_TIP_COMPLIMENTS = """
SELECT user_id, business_id, count(*) AS tip_count,
       sum(compliment_count)::BIGINT AS user_business_total_compliments, max(date) AS last_date
FROM (SELECT DISTINCT * FROM tips) WHERE compliment_count IS NOT NULL GROUP BY user_id, business_id
"""

STREAM_BUSY_BUSINESSES = """
SELECT date_trunc('week', date)::DATE - back AS period_start, business_id, count(*) AS review_count,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS stars_avg
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM (SELECT DISTINCT * FROM reviews))
WHERE business_id IS NOT NULL AND date IS NOT NULL GROUP BY period_start, business_id HAVING count(*) >= 5
"""

STREAM_LABEL_COUNTS_BY_STATE = f"""
SELECT state, CASE WHEN stars < 3 THEN 'bad' ELSE 'good' END AS bad_or_good, count(*) AS businesses_number
FROM ({BUSINESS_UPSERT}) WHERE business_id IS NOT NULL GROUP BY ALL
"""
