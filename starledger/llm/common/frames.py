"""Run vectorised code over a DataFrame in batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    inline,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.llm.common.arrays import from_binary, iter_row_slices, find_run_offsets
from starledger.operators.columns import quoted
from starledger.session import get_shuffle_partitions

# One array or list per result column.
Columns = Sequence[np.ndarray | pa.Array | list]

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BITMAP_WORD_BITS = 32
_BITMAP_WORDS = 1 << 19


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    return iter_row_slices(from_binary(texts)[1], max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_text_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column arrays in the order declared by `output_schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        output_schema,
    )


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups and their offsets, avoiding a separate call per small group.

    The first of `sort_cols` is the integer group key; the rest sort rows within a group. The caller must limit group size.
    """

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = find_run_offsets(batch[sort_cols[0]].to_numpy())[-2]
            if last_group_start or (
                buffer and buffer[-1][sort_cols[0]][0] != batch[sort_cols[0]][0]
            ):
                yield pa.concat_batches([*buffer, batch[:last_group_start]])
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield pa.concat_batches(buffer)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches):
            yield from func(batch, find_run_offsets(batch[sort_cols[0]].to_numpy()))

    # Assign groups round-robin rather than by hash, so consecutive group IDs are spread evenly across tasks.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        num_partitions, pmod(sort_cols[0], lit(num_partitions)).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols),
        process_partition,
        output_schema,
    )


def columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return the quoted names of all columns whose lowercased name is not in `excluded_cols`."""
    return [quoted(name) for name in df.columns if name.lower() not in excluded_cols]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so Spark does not inline its expression into every downstream filter that uses it."""
    return explode(array(value))


def with_computed_columns(
    df: DataFrame, text: Column, func: Callable[[pa.Array], Columns], output_schema: str
) -> DataFrame:
    """Add the columns `func` computes for each slice of texts, overwriting same-named columns. Does not shuffle."""
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so it runs only once, even if a downstream filter uses its result.
    return df.select(
        *columns_except(df, *spark_schema.names),
        inline(array(arrow_udf(compute_columns, spark_schema)(text))),
    )


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    vector_size: int,
) -> np.ndarray:
    """Sum the vectors of length `vector_size` that `func` computes for each partition.

    The vectors are summed on the executors, so only the total is collected to the driver.
    """
    lanes = [f"lane_{lane}" for lane in range(_BITMAP_WORD_BITS)]
    num_rows = -(-vector_size // _BITMAP_WORD_BITS)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matrix = np.pad(
            func(batches), (0, num_rows * _BITMAP_WORD_BITS - vector_size)
        ).reshape(num_rows, _BITMAP_WORD_BITS)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield nonzero_rows, *np.ascontiguousarray(matrix[nonzero_rows].T, np.float64)

    partial_sums_df = map_batches(
        df,
        compute_partial_sums,
        ", ".join(["place long", *[f"{lane} double" for lane in lanes]]),
    )
    sums = (
        partial_sums_df.groupBy("place")
        .agg(*[F.sum(lane).alias(lane) for lane in lanes])
        .toArrow()
    )
    total = np.zeros((num_rows, _BITMAP_WORD_BITS))
    total[sums["place"].to_numpy()] = np.column_stack(
        [sums[lane].to_numpy() for lane in lanes]
    )
    return total.reshape(-1)[:vector_size]


def compute_in_single_task(df: DataFrame, func: Callable[[pa.Table], tuple]) -> tuple:
    """Apply `func` to a table of bounded size in a single executor task, collecting only the result."""
    arrow_schema = to_arrow_schema(df.schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        all_batches = list(batches)
        yield [
            [
                pickle.dumps(
                    tuple(
                        func(
                            pa.Table.from_batches(all_batches)
                            if all_batches
                            else arrow_schema.empty_table()
                        )
                    )
                )
            ]
        ]

    # Spark launches no task for a DataFrame it knows is empty, so that case falls back to the driver.
    results = map_batches(df.coalesce(1), process_partition, "result binary").collect()
    return (
        pickle.loads(results[0].result)
        if results
        else tuple(func(arrow_schema.empty_table()))
    )


def bloom_filter_by_key(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep all rows whose `key_col` value occurs in `keys_df`, plus some false positives, without shuffling `df`.

    The broadcast bitmap has 2**25 bits regardless of the number of keys. The false positive rate
    rises as it fills, so this must be followed by an exact filter or join.
    """
    key_hash = xxhash64(key_col)
    word_index = shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap_df),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )
