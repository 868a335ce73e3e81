"""Batch and streaming deduplication, and selection of the latest record per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, sha2, struct, to_json, unhex
from pyspark.sql.types import DoubleType, FloatType

from starledger.operators.columns import select_columns


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column for equality comparisons. Nulls are preserved."""
    return unhex(sha2(text, 256))


def with_digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text columns with their digests."""
    return df.withColumns({name: digest(name) for name in columns})


def drop_duplicate_rows(df: DataFrame, discard: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    The text columns in `discard` are compared but dropped from the result, so only their digests
    are shuffled. Partial aggregation removes duplicates within each partition before the shuffle.
    """
    return with_digests(df, discard).distinct().drop(*discard)


def deduplicate_stream_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, emitting one row when each value is first seen.

    Spark's streaming deduplication shuffles every row, so a hot key would overload a single task.
    To limit the skew, duplicates are dropped within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def row_digest(df: DataFrame) -> Column:
    """Return a digest of all columns. Rows share a digest if and only if they are duplicates."""
    fields = [
        # Adding zero normalises -0.0 to 0.0; the two compare equal but serialise differently.
        (
            (col(field.name) + 0.0).alias(field.name)
            if isinstance(field.dataType, FloatType | DoubleType)
            else col(field.name)
        )
        for field in df.schema
    ]
    return digest(to_json(struct(*fields)))


def deduplicate_stream_rows(
    stream: DataFrame, discard: Sequence[str] = ()
) -> DataFrame:
    """Streaming version of `drop_duplicate_rows`: emit each row's first occurrence, however late it arrives.

    The state store holds one digest per distinct row rather than the full row.
    """
    keyed = stream.withColumn("_row_digest", row_digest(stream)).drop(*discard)
    return deduplicate_stream_by_key(keyed, "_row_digest").drop("_row_digest")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, using partial aggregation."""
    values = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_latest"))
    return select_columns(latest.select(*keys, "_latest.*"), *df.columns)
