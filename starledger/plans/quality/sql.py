"""DuckDB reference queries for the data quality jobs."""

from starledger.sources.schemas import INT, SOURCE_TABLES, TABLE_SCHEMAS

DEDUP_REVIEWS = "SELECT DISTINCT * FROM reviews"
DEDUP_TIPS = "SELECT DISTINCT * FROM tips"
UNRATED_REVIEWS = "SELECT DISTINCT * FROM reviews WHERE stars IS NULL"
COUNT_UNRATED_REVIEWS = f"SELECT count(*) AS row_count FROM ({UNRATED_REVIEWS})"
HAS_UNRATED_REVIEWS = f"SELECT EXISTS ({UNRATED_REVIEWS}) AS has_match"

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS null_count
    FROM {table} WHERE "{column}" IS NULL HAVING count(*) > 0
    """ for table in SOURCE_TABLES for column in TABLE_SCHEMAS[table].names)

INTEGER_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, count({column}) AS filled_count,
           min({column}) AS min_value, max({column}) AS max_value, sum({column})::BIGINT AS total
    FROM {table}
    """
    for table in SOURCE_TABLES
    for position, column in enumerate(
        (f.name for f in TABLE_SCHEMAS[table] if f.dataType == INT), start=1
    )
)

REQUIRED_VALUE_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_rows, count(*) > count({column}) AS has_null
    FROM (SELECT DISTINCT * FROM {table})
    """
    for table, column in [
        ("reviews", "stars"),
        ("reviews", "review_id"),
        ("tips", "compliment_count"),
        ("businesses", "stars"),
    ]
)

DUPLICATE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_rows,
           count(*) FILTER (copies > 1) AS repeated_rows, coalesce(max(copies), 0) AS max_copies
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    """ for table in SOURCE_TABLES)


def _conflicting_keys_sql(table: str, key: str) -> str:
    conflict_exprs = ", ".join(
        f"""CASE WHEN count(DISTINCT ["{column}"]) > 1 THEN '{column}' END"""
        for column in TABLE_SCHEMAS[table].names
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS record_id, count(*) AS versions,
           concat_ws(',', {conflict_exprs}) AS differing_columns
    FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """


CONFLICTING_KEYS = " UNION ALL ".join(
    [
        _conflicting_keys_sql("businesses", "business_id"),
        _conflicting_keys_sql("users", "user_id"),
        _conflicting_keys_sql("reviews", "review_id"),
    ]
)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({key} IS NULL) AS null_rows,
           count({key}) FILTER (NOT known) AS orphan_rows, count(DISTINCT {key}) FILTER (NOT known) AS orphan_ids
    FROM (
        SELECT {key}, EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = child.{key}) AS known
        FROM (SELECT DISTINCT * FROM {table}) child
    )
    """
    for table, key, parent in [
        ("reviews", "business_id", "businesses"),
        ("tips", "business_id", "businesses"),
        ("checkins", "business_id", "businesses"),
        ("reviews", "user_id", "users"),
        ("tips", "user_id", "users"),
    ]
)

VALIDATE_REVIEWS = """
SELECT * FROM (
    SELECT review_id, user_id, business_id, stars, date,
           review_id IS NULL OR user_id IS NULL OR business_id IS NULL OR stars IS NULL OR date IS NULL
               AS missing_value,
           coalesce(isnan(stars) OR stars < 1 OR stars > 5, false) AS bad_stars,
           coalesce(useful < 0 OR funny < 0 OR cool < 0, false) AS negative_votes,
           business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
               AS unknown_business,
           user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) AS unknown_user
    FROM (SELECT DISTINCT * FROM reviews) r
)
WHERE missing_value OR bad_stars OR negative_votes OR unknown_business OR unknown_user
"""

STORED_RATING_DRIFT = """
WITH counted AS (
    SELECT business_id, count(*) AS reviews, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS counted_stars
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY business_id
)
SELECT business_id, review_count AS stored_count, coalesce(reviews, 0) AS counted_reviews,
       review_count - coalesce(reviews, 0) AS count_gap, stars AS stored_stars, counted_stars,
       (stars < 3) <> (counted_stars < 3) AS label_differs
FROM (SELECT DISTINCT * FROM businesses) LEFT JOIN counted USING (business_id)
WHERE business_id IS NOT NULL
"""
