"""Schema definitions. All columns are nullable and no key constraints are enforced."""

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DAY = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Column names, order and types match the site's export.
BUSINESS_SCHEMA = _build_schema(
    business_id=TEXT,
    name=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    latitude=FLOAT,
    longitude=FLOAT,
    stars=FLOAT,
    review_count=INT,
    is_open=INT,
    attributes=TEXT,
    categories=TEXT,
    hours=TEXT,
)
USER_SCHEMA = _build_schema(
    user_id=TEXT,
    name=TEXT,
    review_count=INT,
    member_since=DAY,
    friends=TEXT,
    useful=INT,
    funny=INT,
    cool=INT,
    fans=INT,
    elite=TEXT,
    average_stars=FLOAT,
    compliment_hot=INT,
    compliment_more=INT,
    compliment_profile=INT,
    compliment_cute=INT,
    compliment_list=INT,
    compliment_note=INT,
    compliment_plain=INT,
    compliment_cool=INT,
    compliment_funny=INT,
    compliment_writer=INT,
    compliment_photos=INT,
)
REVIEW_SCHEMA = _build_schema(
    review_id=TEXT,
    user_id=TEXT,
    business_id=TEXT,
    stars=FLOAT,
    date=DAY,
    text=TEXT,
    useful=INT,
    funny=INT,
    cool=INT,
)
TIP_SCHEMA = _build_schema(
    text=TEXT, date=DAY, compliment_count=INT, business_id=TEXT, user_id=TEXT
)
CHECKIN_SCHEMA = _build_schema(business_id=TEXT, date=DAY)

_UPDATE_METADATA_SCHEMA = _build_schema(update_id=LONG, delivered_on=DAY)

# Schemas of the JSON Lines export files, by entity name.
ENTITY_SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "user": USER_SCHEMA,
    "review": REVIEW_SCHEMA,
    "tip": TIP_SCHEMA,
    "checkin": CHECKIN_SCHEMA,
}
REPORT_ENTITIES = ("business", "user", "review", "tip")

# Schemas of the Parquet tables, by table name. Each check-in row stores its full timestamp list as a string.
TABLE_SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "users": USER_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "tips": TIP_SCHEMA,
    "checkins": _build_schema(business_id=TEXT, date=TEXT),
    "raw_lines": _build_schema(line_id=LONG, entity=TEXT, payload=TEXT),
    "business_updates": StructType(
        _UPDATE_METADATA_SCHEMA.fields + BUSINESS_SCHEMA.fields
    ),
    "review_updates": StructType(_UPDATE_METADATA_SCHEMA.fields + REVIEW_SCHEMA.fields),
}

SOURCE_TABLES = ("businesses", "users", "reviews", "tips", "checkins")

# Composite key identifying the author and business of a review or tip.
USER_BUSINESS_KEY = ("user_id", "business_id")
# Ordering columns for updates with the same id; greater values are more recent.
UPDATE_ORDER_COLUMNS = ("delivered_on", "update_id")


def get_long_text_columns(schema: StructType) -> list[str]:
    """Return the string columns that dominate table size: free text and serialized objects or lists."""
    long_text_names = ("text", "attributes", "hours", "friends", "date")
    return [
        field.name
        for field in schema
        if field.name in long_text_names and field.dataType == TEXT
    ]
