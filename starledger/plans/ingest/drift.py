"""Infer the fields present in raw exports to detect drift from the declared schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, size, sort_array, when

from starledger.functions.json_text import object_entries


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the data type and count the non-null values of each top-level field, per entity.

    Fields are represented as rows rather than columns, so a single pass covers all entities and scales
    to millions of unexpected field names. A mix of bigint and double widens to double. Fields with any
    other mix of types, or with only null values, are reported as string.
    """
    entries = lines.select("entity", inline(object_entries(col("payload"))))
    field_stats = (
        entries.groupBy("entity", col("key").alias("field"), "kind")
        .count()
        .groupBy("entity", "field")
        .agg(
            sort_array(collect_set("kind")).alias("kinds"),
            F.sum(when(col("kind").isNull(), 0).otherwise(col("count"))).alias(
                "filled_count"
            ),
        )
    )
    observed_types = col("kinds")
    data_type = (
        when(size(observed_types) == 1, observed_types[0])
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_stats.select(
        "entity", "field", data_type.alias("data_type"), "filled_count"
    )
