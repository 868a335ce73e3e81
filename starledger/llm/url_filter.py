"""URL allowlists and blocklists, stored as sorted, memory-mapped arrays of hashes.

Spark sorts the rules into shard files in the shared directory. Each executor fetches them once and its
workers share the mapped pages, so millions of rules use no heap memory and URLs are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    translate,
)

from starledger.llm.common.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    row_sums,
)
from starledger.llm.common.frames import Columns, with_computed_columns, map_groups
from starledger.sources.folders import glob
from starledger.workspace import materialize_with_metrics, new_folder

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 1 << 26
MAX_INDEX_BYTES = 1 << 34

# Must match the seed of Spark's `xxhash64`, which generates the stored keys.
_SEED = 42
_BYTES_PER_ENTRY = 17
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class RuleIndex:
    """Rule index metadata: shard files, shard count, and the distinct byte lengths of rule hosts and paths."""

    files: tuple[str, ...]
    shards: int
    host_lengths: tuple[int, ...]
    path_lengths: tuple[int, ...]


class RuleShard:
    """A memory-mapped shard file. Layout: shard id, rule count, sorted keys, rule offsets, block flags, rule bytes."""

    def __init__(self, path: str):
        buffer = np.memmap(path, np.uint8, "r")
        self.shard, count = buffer[:16].view("<i8")
        _, keys, bounds, self.blocks, self.rules = np.split(
            buffer, np.cumsum([16, 8 * count, 8 * count + 8, count])
        )
        self.keys = keys.view("<i8")
        self.bounds = bounds.view("<i8")

    @staticmethod
    def encode(
        shard_id: int, keys: np.ndarray, rules: pa.Array, block_flags: np.ndarray
    ) -> bytes:
        """Serialise rules to the shard file format. The rules must already be sorted by key."""
        data, bounds = from_binary(rules)
        int_fields = np.concatenate([[shard_id, len(keys)], keys, bounds]).astype("<i8")
        return b"".join([int_fields.tobytes(), block_flags.tobytes(), data.tobytes()])

    def find(
        self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the matching rule index for each span of `data`, or -1. Byte comparison resolves hash collisions."""
        matches = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        positions = np.searchsorted(self.keys, keys)
        while len(pending):
            same_key = (positions < len(self.keys)) & (
                self.keys.take(positions, mode="clip") == keys[pending]
            )
            pending = pending[same_key]
            positions = positions[same_key]
            same_size = (
                self.bounds[positions + 1] - self.bounds[positions] == sizes[pending]
            )
            spans = pending[same_size]
            entries = positions[same_size]
            rule_bytes = self.rules[concat_ranges(self.bounds[entries], sizes[spans])]
            mismatches = rule_bytes != data[concat_ranges(starts[spans], sizes[spans])]
            is_match = (
                row_sums(mismatches.astype(int), sizes_to_offsets(sizes[spans])) == 0
            )
            matches[spans[is_match]] = entries[is_match]
            positions = positions + 1
        return matches


def _lower_case(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def build_rule_index(
    rules: DataFrame,
    *,
    shard_bytes: int = SHARD_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> RuleIndex:
    """Index rules with `host`, `path` and `verdict` (`allow` or `block`) under a new path in the shared directory.

    A null path is treated as empty and matches every path. Rules that cannot match any URL or have an
    invalid verdict are ignored. If duplicate rules conflict, `block` takes precedence. Raises `ValueError`
    if the index would use more than `max_index_bytes` of disk on each executor.
    """
    entries = (
        rules.select(
            _lower_case(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .filter(
            col("verdict").isin(ALLOW, BLOCK)
            & expr("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
        )
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )
    entries, metrics = materialize_with_metrics(
        entries,
        size=f"coalesce(sum(octet_length(host || path) + {_BYTES_PER_ENTRY}), 0)",
        host_lengths="sort_array(collect_set(octet_length(host)))",
        path_lengths="sort_array(collect_set(octet_length(path)))",
    )
    if metrics.size > max_index_bytes:
        raise ValueError(
            f"The rules need {metrics.size} bytes on every executor; the limit is {max_index_bytes}"
        )
    n_shards = max(1, math.ceil(metrics.size / shard_bytes))
    keyed = entries.selectExpr(
        "host || path AS rule", "blocks", "xxhash64(host || path) AS key"
    )

    def encode_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in zip(bounds, bounds[1:]):
            rule_texts, block_flags, keys, shard_ids = batch[start:end].columns
            yield [
                [
                    RuleShard.encode(
                        shard_ids[0].as_py(),
                        keys.to_numpy(),
                        rule_texts,
                        np.array(block_flags),
                    )
                ]
            ]

    files = map_groups(
        keyed.withColumn("shard", pmod("key", lit(n_shards))),
        ["shard", "key"],
        encode_shards,
        "file binary",
    )
    index_dir = new_folder(rules.sparkSession, "url-rules")
    # The text writer preserves raw bytes and works on any file system that Spark supports.
    files.selectExpr("string(file)").write.option("maxRecordsPerFile", 1).text(
        index_dir, compression="none"
    )
    paths = glob(rules.sparkSession, f"{index_dir}/part-*", min_bytes=1)
    return RuleIndex(
        tuple(paths), n_shards, tuple(metrics.host_lengths), tuple(metrics.path_lengths)
    )


def _generate_rule_candidates(
    addresses: pa.Array, index: RuleIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the address bytes and the row, start and size of each candidate span (host suffix plus path prefix)."""
    data, bounds = from_binary(addresses)
    slashes = pc.find_substring(addresses, "/").to_numpy()
    host_ends = np.where(slashes < 0, bounds[1:], bounds[:-1] + slashes)
    dots = np.flatnonzero(data == ord("."))
    rows = np.concatenate(
        [np.arange(len(addresses)), np.searchsorted(bounds, dots, "right") - 1]
    )
    starts = np.concatenate([bounds[:-1], dots + 1])
    has_indexed_length = np.isin(host_ends[rows] - starts, index.host_lengths)
    rows = rows[has_indexed_length]
    starts = starts[has_indexed_length]
    path_lengths = np.array(index.path_lengths, int)
    n_prefixes = np.searchsorted(path_lengths, (bounds[1:] - host_ends)[rows], "right")
    rows = np.repeat(rows, n_prefixes)
    starts = np.repeat(starts, n_prefixes)
    return (
        data,
        rows,
        starts,
        host_ends[rows]
        - starts
        + path_lengths[concat_ranges(np.zeros_like(n_prefixes), n_prefixes)],
    )


def _match_rules(addresses: pa.Array, index: RuleIndex, default: str) -> Columns:
    data, rows, starts, sizes = _generate_rule_candidates(addresses, index)
    address_bytes = data.tobytes()
    spans = [
        address_bytes[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    keys = np.fromiter(
        (xxhash.xxh64_intdigest(span, _SEED) for span in spans), np.uint64
    ).view(np.int64)
    is_match = np.zeros(len(keys), bool)
    block_flags = np.zeros(len(keys), bool)
    for path in index.files:
        rule_shard = RuleShard(SparkFiles.get(path.rpartition("/")[2]))
        candidates = np.flatnonzero(keys % index.shards == rule_shard.shard)
        entries = rule_shard.find(
            keys[candidates], data, starts[candidates], sizes[candidates]
        )
        is_match[candidates], block_flags[candidates] = (
            entries >= 0,
            rule_shard.blocks[entries],
        )
    matches = np.flatnonzero(is_match)
    matches = matches[np.lexsort((starts[matches], -sizes[matches]))]
    matched_rows, best_indices = np.unique(rows[matches], return_index=True)
    rules = np.full(len(addresses), None)
    verdicts = np.full(len(addresses), default, object)
    rules[matched_rows] = np.array(
        [spans[span_index].decode() for span_index in matches[best_indices]], object
    )
    verdicts[matched_rows] = np.where(block_flags[matches[best_indices]], BLOCK, ALLOW)
    return rules, verdicts


def classify_urls(
    pages: DataFrame, index: RuleIndex, *, default: str = ALLOW
) -> DataFrame:
    """Add the `host`, `path`, matched `rule` and `verdict` for each `url`, replacing columns with those names.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and includes any
    port or username. The path ends at `?` or `#`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest match is used, with ties broken by the longer host. If no
    rule matches, `rule` is null and the verdict is `default`.

    The verdict depends only on the URL, so duplicate rows get the same result regardless of other columns.
    A URL that is null or lacks `://` has an empty host and path and matches no rule. Empty input produces
    empty output.
    """
    for path in index.files:
        pages.sparkSession.sparkContext.addFile(path)
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_case(host), "path": path})
    return with_computed_columns(
        parsed,
        concat("host", "path"),
        partial(_match_rules, index=index, default=default),
        "rule string, verdict string",
    )
