"""List parsing and tokenization for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
)


def list_entries(text: Column | str) -> Column:
    """Split a comma-separated list, trimming spaces and dropping empty entries."""
    return array_remove(transform(split(text, ","), lambda entry: trim(entry)), "")


def words(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(r"\A\p{IsWhite_Space}*+\z")
