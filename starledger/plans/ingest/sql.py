"""DuckDB reference queries for the ingestion and export jobs."""

from pyspark.sql.types import StructField

from starledger.sources.schemas import (
    DAY,
    ENTITY_SCHEMAS,
    FLOAT,
    INT,
    REPORT_ENTITIES,
    TABLE_SCHEMAS,
    TEXT,
)

# All raw lines. `doc` is null unless the line is a single valid JSON object.
RAW_DOCUMENTS = r"""
SELECT *, regexp_full_match(payload, '\s*') AS blank,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
FROM raw_lines
"""

_TIME_SUFFIX_PATTERN = r"([ T]([01]\d|2[0-3]):[0-5]\d(:([0-5]\d|60)([.,]\d+)?)?( ?(Z|UTC|[+-]\d\d(:?\d\d)?))?)?$"


def _cast_field_sql(field: StructField, date_suffix: str = "") -> str:
    type_sql = f"json_type(doc, '$.{field.name}')"
    value_sql = f"json_extract_string(doc, '$.{field.name}')"
    return {
        TEXT: value_sql,
        INT: f"CASE WHEN {type_sql} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value_sql} AS INTEGER) END",
        FLOAT: f"CASE WHEN {type_sql} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({value_sql} AS FLOAT) END",
        DAY: rf"TRY_CAST(regexp_extract({value_sql}, '^(\d{{4}}-\d\d-\d\d){date_suffix}', 1) AS DATE)",
    }[field.dataType]


def _load_entity_sql(entity: str, date_suffix: str = "") -> str:
    columns = ", ".join(
        f'{_cast_field_sql(field, date_suffix)} AS "{field.name}"'
        for field in ENTITY_SCHEMAS[entity]
    )
    return f"SELECT {columns} FROM ({RAW_DOCUMENTS}) WHERE entity = '{entity}' AND NOT blank"


def _load_summary_sql(entity: str) -> str:
    columns = ENTITY_SCHEMAS[entity].names
    null_count = " + ".join(f'("{name}" IS NULL)::INTEGER' for name in columns)
    return f"""
    SELECT '{entity}' AS entity, count(*) AS row_count,
           count(*) FILTER ({null_count} = {len(columns)}) AS empty_rows,
           coalesce(sum({null_count}), 0)::BIGINT AS null_cells,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_load_entity_sql(entity)}))) AS distinct_rows
    FROM ({_load_entity_sql(entity)})
    """


def _line_errors_sql(entity: str) -> str:
    schema = ENTITY_SCHEMAS[entity]
    type_mismatch_cases = " ".join(
        f"WHEN json_type(doc, '$.{field.name}') <> 'NULL' AND {_cast_field_sql(field)} IS NULL THEN '{field.name}'"
        for field in schema
    )
    missing_id_cases = " ".join(
        f"WHEN {_cast_field_sql(field)} IS NULL THEN '{field.name}'"
        for field in schema
        if field.name.endswith("_id")
    )
    return f"""
    SELECT *, CASE {type_mismatch_cases} END AS mistyped_field, CASE {missing_id_cases} END AS missing_field
    FROM ({RAW_DOCUMENTS}) WHERE entity = '{entity}'
    """


def _csv_round_trip_sql(table: str) -> str:
    trimmed_columns = ", ".join(
        rf"nullif(regexp_replace({field.name}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS {field.name}"
        for field in TABLE_SCHEMAS[table]
        if field.dataType == TEXT
    )
    return f"SELECT * REPLACE ({trimmed_columns}) FROM (SELECT DISTINCT * FROM {table})"


LOAD_BUSINESS_JSON = _load_entity_sql("business")
LOAD_USER_JSON = _load_entity_sql("user")
LOAD_REVIEW_JSON = _load_entity_sql("review", _TIME_SUFFIX_PATTERN)
LOAD_REVIEW_JSON_BY_LEADING_DAY = _load_entity_sql("review")
LOAD_TIP_JSON = _load_entity_sql("tip")
SCAN_CHECKIN = _load_entity_sql("checkin")

LOAD_ENTITIES = " UNION ALL ".join(map(_load_summary_sql, REPORT_ENTITIES))

SCAN_JSON_INFERRED = f"""
WITH entries AS (
    SELECT entity, entry.key AS field, nullif(entry.type, 'NULL') AS kind
    FROM ({RAW_DOCUMENTS}), json_each(doc) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY line_id, entry.key)
)
SELECT entity, field,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       count(kind) AS filled_count
FROM entries GROUP BY entity, field
"""

# Lines of entities with a declared schema, annotated with the first type mismatch and first missing ID.
LINE_ERRORS = " UNION ALL ".join(map(_line_errors_sql, ENTITY_SCHEMAS))

QUARANTINE_BAD_LINES = f"""
SELECT line_id, entity,
       CASE WHEN doc IS NULL THEN 'broken'
            WHEN mistyped_field IS NOT NULL THEN 'mistyped'
            ELSE 'missing_id' END AS reason,
       CASE WHEN doc IS NOT NULL THEN coalesce(mistyped_field, missing_field) END AS field,
       payload
FROM ({LINE_ERRORS})
WHERE NOT blank AND coalesce(mistyped_field, missing_field) IS NOT NULL
"""

EXPORT_USERS_JSON = "SELECT DISTINCT * FROM users"
EXPORT_REVIEWS_JSON = "SELECT DISTINCT * FROM reviews"
EXPORT_TIPS_CSV = _csv_round_trip_sql("tips")
EXPORT_BUSINESSES_CSV = _csv_round_trip_sql("businesses")

PUBLISH_REVIEWS_BY_YEAR = """
SELECT year(date)::INTEGER AS review_year, count(*) AS row_count,
       count(DISTINCT business_id) AS business_count, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_year
"""
