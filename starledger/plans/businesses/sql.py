"""Straightforward DuckDB reference queries that define the expected results of the business analyses."""

_VALID_STARS = "CASE WHEN stars BETWEEN 1 AND 5 THEN stars END"
_CATEGORIES = "list_distinct([trim(c, ' ') FOR c IN string_split(categories, ',') IF trim(c, ' ') <> ''])"

_CHECKIN_TIMES = """
SELECT DISTINCT business_id, try_strptime(trim(entry, ' '), '%Y-%m-%d %H:%M:%S') AS time
FROM (SELECT business_id, unnest(string_split(date, ',')) AS entry FROM checkins)
WHERE business_id IS NOT NULL AND strftime(time, '%Y-%m-%d %H:%M:%S') = trim(entry, ' ')
"""

LOCATION_RATING_ROLLUP = """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, city,
       count(*) AS row_count, count(stars) AS business_count, avg(stars) AS avg_stars,
       count(*) FILTER (stars < 3) AS bad_count, count(*) FILTER (stars >= 3 OR stars IS NULL) AS good_count
FROM (SELECT DISTINCT * FROM businesses) GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""

TOP_BUSINESSES_PER_CITY = """
SELECT state, city,
       (rank() OVER (PARTITION BY state, city ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST))::INTEGER
           AS city_rank,
       business_id, name, stars, review_count
FROM (SELECT DISTINCT * FROM businesses) WHERE state IS NOT NULL AND city IS NOT NULL QUALIFY city_rank <= 10
"""

CATEGORY_RATINGS = f"""
SELECT state, category, count(*) AS row_count, avg({_VALID_STARS}) AS avg_stars,
       count(*) FILTER (stars < 3) AS bad_count, sum(review_count)::BIGINT AS review_total
FROM (SELECT *, unnest({_CATEGORIES}) AS category FROM (SELECT DISTINCT * FROM businesses))
GROUP BY state, category
"""

ATTRIBUTE_RATINGS = f"""
WITH entries AS (
    SELECT stars, entry.key AS attribute, entry.value ->> '$' AS attribute_value, entry.type AS kind
    FROM (SELECT *, row_number() OVER () AS listing FROM (SELECT DISTINCT * FROM businesses)),
         json_each(CASE WHEN json_valid(attributes) AND ltrim(attributes) LIKE '{{%' THEN attributes END) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY listing, entry.key)
)
SELECT attribute, attribute_value, count(*) AS row_count, avg({_VALID_STARS}) AS avg_stars
FROM entries WHERE kind = 'VARCHAR' GROUP BY ALL
"""

WEEKLY_OPENING_HOURS = r"""
WITH weeks AS (
    SELECT business_id, CASE WHEN json_valid(hours) AND ltrim(hours) LIKE '{%' THEN hours END AS week
    FROM (SELECT DISTINCT * FROM businesses) WHERE business_id IS NOT NULL
), spans AS (
    SELECT business_id,
           [string_split_regex(span, '[:-]')::INTEGER[]
            FOR span IN json_extract_string(
                week, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
            IF regexp_full_match(span, '\d\d?:\d\d?-\d\d?:\d\d?')] AS clocks
    FROM weeks
), lengths AS (
    SELECT business_id,
           [c[3] * 60 + c[4] - c[1] * 60 - c[2]
            FOR c IN clocks IF c[1] < 24 AND c[2] < 60 AND c[3] < 24 AND c[4] < 60] AS gaps
    FROM spans
)
SELECT business_id, len(gaps)::INTEGER AS open_days,
       (CASE WHEN len(gaps) = 0 THEN 0 ELSE list_sum([if(gap > 0, gap, gap + 1440) FOR gap IN gaps]) END)::INTEGER
           AS weekly_minutes
FROM lengths
"""

CHAIN_RATINGS = f"""
SELECT lower(trim(name, ' ')) AS chain_name, count(DISTINCT business_id) AS locations,
       count(DISTINCT state) AS states, avg({_VALID_STARS}) AS avg_stars,
       min({_VALID_STARS}) AS min_stars, max({_VALID_STARS}) AS max_stars
FROM (SELECT DISTINCT * FROM businesses) WHERE business_id IS NOT NULL AND chain_name <> ''
GROUP BY chain_name HAVING locations > 1
"""

BUSINESS_ENGAGEMENT = f"""
WITH r AS (
    SELECT business_id, count(*) AS total, count(DISTINCT user_id) AS authors, max(date) AS latest
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY business_id
), t AS (
    SELECT business_id, count(*) AS total, sum(compliment_count)::BIGINT AS compliments, max(date) AS latest
    FROM (SELECT DISTINCT * FROM tips) GROUP BY business_id
), c AS (
    SELECT business_id, count(*) AS total, max(time)::DATE AS latest FROM ({_CHECKIN_TIMES}) GROUP BY business_id
)
SELECT business_id, coalesce(r.total, 0) AS review_count, coalesce(authors, 0) AS reviewers,
       coalesce(t.total, 0) AS tip_count, coalesce(compliments, 0) AS compliments,
       coalesce(c.total, 0) AS checkin_count, greatest(r.latest, t.latest, c.latest) AS last_activity
FROM (SELECT DISTINCT business_id FROM businesses WHERE business_id IS NOT NULL)
LEFT JOIN r USING (business_id) LEFT JOIN t USING (business_id) LEFT JOIN c USING (business_id)
"""

CHECKIN_WEEKLY_PROFILE = f"""
SELECT business_id, isodow(time)::INTEGER AS day_of_week, hour(time)::INTEGER AS hour_of_day,
       count(*) AS checkin_count, count(*) / sum(count(*)) OVER (PARTITION BY business_id) AS share
FROM ({_CHECKIN_TIMES}) GROUP BY business_id, day_of_week, hour_of_day
"""

NEARBY_COMPETITORS = f"""
WITH located AS (
    SELECT business_id, latitude::DOUBLE AS north, longitude::DOUBLE AS east, {_CATEGORIES} AS kinds
    FROM businesses
    WHERE business_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), rivals AS (
    SELECT a.business_id, b.business_id AS rival,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.north - a.north) / 2), 2)
               + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(b.east - a.east) / 2), 2)
           ))) AS metres
    FROM located a JOIN located b ON b.north BETWEEN a.north - 0.003 AND a.north + 0.003
    WHERE a.business_id <> b.business_id AND list_has_any(a.kinds, b.kinds) AND metres <= 250
)
SELECT business_id, count(DISTINCT rival) AS competitors, min(metres) AS nearest_metres
FROM located LEFT JOIN rivals USING (business_id) GROUP BY business_id
"""

SIMILAR_BUSINESSES = """
WITH visits AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS audience
    FROM reviews WHERE business_id IS NOT NULL AND user_id IS NOT NULL GROUP BY business_id, user_id
)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS shared_reviewers,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id, a.audience, b.audience HAVING count(*) >= 3
"""
