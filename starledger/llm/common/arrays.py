"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus row `offsets`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def deterministic_random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom unsigned 64-bit values that are reproducible across machines and NumPy versions."""
    return mix(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * np.uint64(0x9E3779B97F4A7C15)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def row_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the row offsets. Values must be below 2**32."""
    keys = np.sort(offsets_to_row_indices(offsets) << 32 | values.astype(np.int64))
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    return (
        distinct_keys & 0xFFFFFFFF,
        np.diff(run_offsets),
        np.searchsorted(distinct_keys, np.arange(len(offsets)) << 32),
    )


def concat_row_values(
    arrays: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ragged arrays row by row. Each input and the result is a (values, offsets) pair."""
    row_order = np.argsort(
        np.concatenate([offsets_to_row_indices(offsets) for _, offsets in arrays]),
        kind="stable",
    )
    return np.concatenate([values for values, _ in arrays])[row_order], sum(
        offsets for _, offsets in arrays
    )


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive slices of whole rows with at most `max_values` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_values, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's values as one binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and row offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
