"""Strict date and time parsers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, regexp_extract, split, when

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MINUTES_PER_DAY = 24 * 60

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9](:([0-5][0-9]|60)([.,][0-9]+)?)?( ?(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?))?"
_HOUR_MINUTE_PATTERN = r"([01]?[0-9]|2[0-3]):[0-5]?[0-9]"


def leading_day(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd prefix as a date, or return null if there is none."""
    return regexp_extract(text, rf"\A{_DATE_PATTERN}", 0).try_cast("date")


def written_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, discarding an optional trailing time in any zone. Return null if invalid."""
    return regexp_extract(
        text, rf"\A({_DATE_PATTERN})([ T]{_ISO_TIME_PATTERN})?\z", 1
    ).try_cast("date")


def local_time(text: Column) -> Column:
    """Parse an exact yyyy-MM-dd HH:mm:ss string as a timestamp without time zone, or return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def span_minutes(span: Column) -> Column:
    """Return the duration in minutes of an opening-hours span such as 8:0-17:30, or null if invalid.

    A span that ends at or before its start wraps to the next day, so 0:0-0:0 is 24 hours.
    """
    time_parts = split(span, "[:-]").try_cast("array<int>")
    elapsed = (time_parts[2] - time_parts[0]) * 60 + time_parts[3] - time_parts[1]
    return when(
        span.rlike(rf"\A{_HOUR_MINUTE_PATTERN}-{_HOUR_MINUTE_PATTERN}\z"),
        pmod(elapsed - 1, lit(MINUTES_PER_DAY)) + 1,
    )
