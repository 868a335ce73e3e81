"""Route raw lines to typed tables or quarantine, so invalid data never silently becomes null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import StringType, StructType

from starledger.functions.json_text import (
    parse_date_fields,
    parse_object,
    parse_object_as_text,
)
from starledger.functions.text import is_blank
from starledger.operators.columns import quoted
from starledger.operators.unions import union_by_name
from starledger.session import run_concurrently
from starledger.sources.schemas import ENTITY_SCHEMAS
from starledger.sources.tables import replace_table
from starledger.workspace import cached

QUARANTINE_COLUMNS = ("line_id", "entity", "reason", "field", "payload")


def get_id_columns(schema: StructType) -> list[str]:
    """Return the names of the primary and foreign key columns."""
    return [name for name in schema.names if name.endswith("_id")]


def _first_failing_column(columns: list[str], predicate: str) -> Column:
    """Return the name of the first column matching a SQL predicate, or null. `{0}` is the column placeholder."""
    cases = " ".join(
        f"WHEN {predicate.format(quoted(name))} THEN {name!r}" for name in columns
    )
    return expr(f"CASE {cases} END")


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-blank lines and add the typed columns, a rejection `reason` and the failing `field`.

    The reason is the first match among `broken` (not a single complete JSON object), `mistyped` (a
    value does not match its field's type) and `missing_id`. It is null for valid lines.
    """
    parsed = (
        lines.filter(~is_blank(col("payload")))
        .withColumn("_record", parse_object(col("payload"), schema))
        .select("*", "_record.*")
        .withColumns(parse_date_fields(schema))
    )
    # A null is a type mismatch only if the raw value was non-null, so reparse just the few lines with nulls.
    non_string_cols = [field.name for field in schema if field.dataType != StringType()]
    has_null = _first_failing_column(non_string_cols, "{0} IS NULL").isNotNull()
    reparsed = parsed.withColumn(
        "_given", when(has_null, parse_object_as_text(col("payload"), non_string_cols))
    )

    is_malformed = col("_record").isNull()
    mistyped = _first_failing_column(
        non_string_cols, "{0} IS NULL AND _given.{0} IS NOT NULL"
    )
    missing = _first_failing_column(get_id_columns(schema), "{0} IS NULL")
    reason = (
        when(is_malformed, "broken")
        .when(mistyped.isNotNull(), "mistyped")
        .when(missing.isNotNull(), "missing_id")
    )
    field = when(~is_malformed, coalesce(mistyped, missing))
    return reparsed.withColumns({"reason": reason, "field": field}).drop(
        "_record", "_given"
    )


def quarantine_lines(raw_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to `tables/<entity>` and invalid lines to `quarantine/<entity>`; return the latter.

    Blank lines and entities without a declared schema are skipped. Every other line is validated
    once and written to exactly one of the two outputs.
    """

    def process_entity(entity: str) -> DataFrame:
        schema = ENTITY_SCHEMAS[entity]
        is_invalid = col("reason").isNotNull()
        validated = validate_lines(raw_lines.filter(col("entity") == entity), schema)
        with cached(
            validated.withColumn("payload", when(is_invalid, col("payload")))
        ) as lines:
            replace_table(
                lines.filter(~is_invalid).select(*schema.names),
                f"{output_dir}/tables/{entity}",
            )
            invalid_lines = lines.filter(is_invalid).select(*QUARANTINE_COLUMNS)
            return replace_table(invalid_lines, f"{output_dir}/quarantine/{entity}")

    return union_by_name(
        run_concurrently(raw_lines.sparkSession, process_entity, ENTITY_SCHEMAS)
    )
