"""Readers and writers for JSON Lines files (one object per line)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from starledger.functions.dates import leading_day
from starledger.functions.json_text import DateParser, parse_date_fields, parse_object
from starledger.functions.text import is_blank
from starledger.sources import folders
from starledger.sources.schemas import ENTITY_SCHEMAS
from starledger.workspace import new_folder


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    read_day: DateParser = leading_day,
) -> DataFrame:
    """Read JSON Lines with the given schema, or infer the schema if it is missing or empty.

    With a schema, malformed input never fails the job. Blank lines are skipped, a line that is not a single
    complete object produces an all-null row, and a type mismatch nulls only the affected field.
    String fields accept any value as its JSON text, and date fields are parsed with `read_day`.
    """
    if not schema:
        return spark.read.json(path)
    lines = spark.read.text(path, lineSep="\n").filter(~is_blank(col("value")))
    records = lines.select(parse_object(col("value"), schema).alias("record"))
    return records.select("record.*").withColumns(parse_date_fields(schema, read_day))


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory. Fail without modifying `path` if it already exists."""
    df.write.mode("errorifexists").json(path, dateFormat="yyyy-MM-dd", lineSep="\n")


def read_entity(
    spark: SparkSession,
    export_dir: str,
    entity: str,
    field_names: Mapping[str, str] | None = None,
    read_day: DateParser = leading_day,
) -> DataFrame:
    """Read one entity from an export using its declared schema.

    Reads every file or directory in `export_dir` whose name, excluding the extension, ends with the
    entity name, e.g. `review/`, `entity=review/`, `review.jsonl` or `site_dump_review.json.gz`.
    `field_names` maps declared column names to source field names where they differ.
    """
    paths = folders.glob(spark, f"{export_dir}/{{,*[-_=.]}}{entity}{{,.json*}}")
    if not paths:
        raise FileNotFoundError(f"No {entity} files in {export_dir}")
    schema = ENTITY_SCHEMAS[entity]
    name_mapping = field_names or {}
    source_fields = [
        StructField(name_mapping.get(field.name, field.name), field.dataType)
        for field in schema
    ]
    return read_json(spark, paths, StructType(source_fields), read_day).toDF(
        *schema.names
    )


def unpack_export(raw_lines: DataFrame, entities: Sequence[str] | None = None) -> str:
    """Write an archived table of raw lines back to export files and return the export directory.

    Output is partitioned as `entity=<name>`. Explicitly requested entities get a directory even if empty.
    """
    spark = raw_lines.sparkSession
    export_dir = new_folder(spark, "export")
    if entities is not None:
        raw_lines = raw_lines.filter(col("entity").isin(*entities))
    raw_lines.select("entity", "payload").write.partitionBy("entity").text(
        export_dir, lineSep="\n"
    )
    for entity in entities or ():
        folders.make_folder(spark, f"{export_dir}/entity={entity}")
    return export_dir


def read_export_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read raw lines from an export's `entity=<name>` partitions as `entity` and `payload` columns."""
    lines = spark.read.schema("payload string, entity string").text(
        export_dir, lineSep="\n"
    )
    # With no input files, Spark discovers no partitions and would treat `entity` as a data column.
    return lines if lines.inputFiles() else lines.limit(0)
