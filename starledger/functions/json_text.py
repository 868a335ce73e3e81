"""Parse JSON string columns, with or without a schema.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in a three-element array between two sentinels containing its hash. The input cannot forge a
sentinel, so the array parses as [sentinel, value, sentinel] only if the input is exactly one value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starledger.functions.dates import leading_day

DateParser = Callable[[Column], Column]

_SENTINEL_FIELD = StructField("__seal__", StringType())
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def _parse_with_sentinel(text: Column, sentinel: Column, item_type: DataType) -> Column:
    prefix = f'{{"{_SENTINEL_FIELD.name}":"'
    suffix = '"}'
    envelope = concat(
        lit('{"items":[' + prefix),
        sentinel,
        lit(suffix + ","),
        text,
        lit("," + prefix),
        sentinel,
        lit(suffix + "]}"),
    )
    return from_json(
        envelope,
        StructType().add("items", ArrayType(item_type)).add("doubtful", "string"),
        _PARSER_OPTIONS,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, using a one-element array to stop Spark re-evaluating `value` at every reference."""
    return transform(array(value), func)[0]


def _parse_single_object(
    text: Column,
    sentinel: Column,
    item_type: DataType,
    postprocess: Callable[[Column], Column],
) -> Column:
    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_single_value = (
            (size(items) == 3)
            & (get(items, 0)[_SENTINEL_FIELD.name] == sentinel)
            & (get(items, 2)[_SENTINEL_FIELD.name] == sentinel)
        )
        # Spark flags both type mismatches and syntax errors as corrupt; reparse without data fields to tell them apart.
        syntax_check = _parse_with_sentinel(
            text, sentinel, StructType([_SENTINEL_FIELD])
        )
        is_well_formed = parsed["doubtful"].isNull() | _evaluate_once(
            syntax_check, lambda result: result["doubtful"].isNull()
        )
        return when(is_single_value, when(is_well_formed, postprocess(items[1])))

    return _evaluate_once(_parse_with_sentinel(text, sentinel, item_type), unwrap)


def _compute_sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one complete JSON object into a struct, or return null for any other input.

    Missing fields and type mismatches become null. For duplicate keys, the last value of a compatible
    type is used. Date fields are left as strings for `parse_date_fields`, since Spark's own parser would
    accept a bare year or a day count as a date.
    """
    fields = [
        StructField(field.name, StringType()) if field.dataType == DateType() else field
        for field in schema
    ]
    return _parse_single_object(
        text,
        _compute_sentinel(text),
        StructType([*fields, _SENTINEL_FIELD]),
        lambda record: record.dropFields(_SENTINEL_FIELD.name),
    )


def parse_object_as_text(text: Column, field_names: Sequence[str]) -> Column:
    """Call `parse_object` with every field typed as a string, which accepts any JSON value."""
    return parse_object(
        text, StructType([StructField(name, StringType()) for name in field_names])
    )


def parse_date_fields(
    schema: StructType, date_parser: DateParser = leading_day
) -> dict[str, Column]:
    """Return expressions, keyed by column name, that parse the date fields of a flattened `parse_object` result."""
    return {
        field.name: date_parser(col(field.name))
        for field in schema
        if field.dataType == DateType()
    }


def _decode_entry(entry: Column) -> Column:
    key, value = entry["key"], entry["value"]
    value_type = (
        when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )
    string_value = when(value.startswith("s"), substr(value, lit(2)))
    return struct(
        substr(key, lit(2)).alias("key"),
        value_type.alias("kind"),
        string_value.alias("string"),
    )


def _deduplicate_entries(entries: Column) -> Column:
    all_entries = map_entries(entries)
    keys = map_keys(entries)
    last_per_key = F.filter(
        all_entries,
        lambda entry, index: index + array_position(reverse(keys), entry["key"])
        == size(keys),
    )
    return transform(
        when(size(array_distinct(keys)) < size(keys), last_per_key).otherwise(
            all_entries
        ),
        _decode_entry,
    )


def object_entries(text: Column) -> Column:
    """Return the top-level entries of exactly one complete JSON object, or null for any other input.

    Each entry has a `key`, a `kind` (string, bigint, double, boolean, struct or array; null for JSON null)
    and a `string` field that is set only for string values. For duplicate keys, the last value is used.
    """
    # "4" and 4 are indistinguishable once parsed as strings, so prefix every string literal with a type tag first.
    tagged_text = regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1')
    return _parse_single_object(
        tagged_text,
        _compute_sentinel(text),
        MapType(StringType(), StringType()),
        _deduplicate_entries,
    )
