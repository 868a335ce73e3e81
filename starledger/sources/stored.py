"""Crash-safe Parquet tables that are appended to or updated in numbered commits (steps).

A step becomes visible only once its commit marker is written. Writes are idempotent per step, so
merges and micro-batches can be replayed safely. Each table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from starledger.operators.columns import select_columns
from starledger.operators.dedup import get_latest_per_key
from starledger.operators.joins import balanced_join
from starledger.session import get_shuffle_partitions
from starledger.sources import folders

COMPACT_AFTER_CHANGES = 20
_MARKER = "_COMMITTED"
_BUCKET = "key_bucket"


def _read_step_partitions(
    spark: SparkSession, path: str, parts: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given `step=<number>` partitions or subpartitions under `path`, including the `step` column."""
    schema = StructType([*schema, StructField("step", LongType())])
    if not parts:
        return (
            spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")
        )
    df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*[f"{path}/{part}" for part in parts])
    )
    return select_columns(df, *schema.names)


class AppendTable:
    """An append-only table containing the rows of all committed steps."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, step: int) -> None:
        """Write and commit the rows for one step."""
        select_columns(rows, *self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/step={step}"
        )
        folders.write_marker(self.spark, f"{self.path}/step={step}/{_MARKER}")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        committed = [
            marker.split("/")[-2]
            for marker in folders.glob(self.spark, f"{self.path}/step=*/{_MARKER}")
        ]
        return _read_step_partitions(
            self.spark, self.path, committed, self.schema
        ).drop("step")


class _Bucket(NamedTuple):
    """Manifest entry for a bucket: at most one snapshot step and the change steps that follow it."""

    snapshots: list[int]
    changes: list[int]


class KeyedTable:
    """A keyed merge-on-read table whose update cost scales with the change rather than the table size.

    A change replaces or deletes all earlier rows for its key, using null-safe key equality. Rows are
    hash-partitioned into `buckets` on `bucket_by`, a subset of the keys (all of them by default). The
    bucket count defaults to the session's shuffle partition count and is fixed by the first write. Each
    bucket holds a snapshot and subsequent changes, compacted after `COMPACT_AFTER_CHANGES` change steps.
    Files are clustered by `file_by` on a best-effort basis, enabling data skipping on those columns.

    Steps are consecutive, and each writes a manifest of active partitions, so the table's history never
    needs to be listed. Earlier steps are never deleted, so in-flight readers can still access their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        file_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._first_buckets = buckets or get_shuffle_partitions(spark)
        self._file_by = list(file_by)
        self._schemas = {
            "snapshots": schema,
            "changes": StructType([*schema, StructField("_live", BooleanType())]),
        }

    @classmethod
    def like(
        cls,
        rows: DataFrame,
        path: str,
        keys: Sequence[str],
        **layout_options: Sequence[str] | int,
    ) -> Self:
        """Return a table at `path` with the same schema as `rows`."""
        return cls(rows.sparkSession, path, rows.schema, keys, **layout_options)

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        **derived: Column,
    ) -> DataFrame:
        """Read the current rows, or the table version preceding step `before`.

        `among` is a key filter containing the `bucket_by` columns and optionally other keys. Only matching
        rows are returned, and only their buckets are scanned. It may also contain `derived` columns, which
        are computed from the stored rows and must be constant for each key.
        """
        manifest = self._layout(self._last_step() if before is None else before - 1)
        if among is None or not any(map(any, manifest)):
            return self._read_buckets(manifest, range(len(manifest)))
        matched_buckets = among.select(self._bucket(manifest)).distinct().collect()
        return self._read_buckets(
            manifest, [bucket_id for (bucket_id,) in matched_buckets], among, **derived
        )

    def upserted(self, step: int) -> DataFrame:
        """Read the rows written by the `upsert` committed at `step`."""
        changes = _read_step_partitions(
            self.spark, f"{self.path}/changes", [f"step={step}"], self.schema
        )
        return changes.drop("step")

    def initialise(self, rows: DataFrame) -> None:
        """Write the initial rows as step 0, unless the table already has a commit."""
        if not self._is_finished(0) and not self._is_finished(1):
            self.overwrite(rows, 0)

    def upsert(self, rows: DataFrame, step: int | None = None) -> None:
        """Upsert `rows`, replacing all existing rows for their keys. The input must have one row per key."""
        self._record(rows.withColumn("_live", lit(True)), step)

    def replace(
        self, keys: DataFrame, rows: DataFrame, step: int | None = None
    ) -> None:
        """Upsert the `rows` that match `keys` and delete keys with no match. `keys` must be distinct."""
        live_rows = rows.withColumn("_live", lit(True))
        self._record(
            balanced_join(keys, live_rows, self.keys, "left", nulls_match=True), step
        )

    def overwrite(self, rows: DataFrame, step: int) -> None:
        """Overwrite the table with a full snapshot. Best suited to tables that stay small."""
        if not self._is_replay(rows, step):
            manifest = self._layout(step - 1)
            written_ids = self._write("snapshots", rows, step, manifest)
            self._finish(
                step,
                [
                    _Bucket([step] if i in written_ids else [], [])
                    for i in range(len(manifest))
                ],
            )

    def _record(self, changes: DataFrame, step: int | None) -> None:
        step = self._last_step() + 1 if step is None else step
        if self._is_replay(changes, step):
            return
        manifest = self._layout(step - 1)
        for bucket_id in self._write("changes", changes, step, manifest):
            manifest[bucket_id].changes.append(step)
        if to_compact := [
            i
            for i, bucket in enumerate(manifest)
            if len(bucket.changes) >= COMPACT_AFTER_CHANGES
        ]:
            written_ids = self._write(
                "snapshots", self._read_buckets(manifest, to_compact), step, manifest
            )
            for bucket_id in to_compact:
                manifest[bucket_id] = _Bucket(
                    [step] if bucket_id in written_ids else [], []
                )
        self._finish(step, manifest)

    def _is_replay(self, rows: DataFrame, step: int) -> bool:
        """Return whether `step` is already committed. If so, still evaluate `rows`, as streaming state requires it."""
        if is_committed := self._is_finished(step):
            rows.write.format("noop").mode("overwrite").save()
        return is_committed

    def _bucket(self, manifest: list[_Bucket]) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(len(manifest)))

    def _write(
        self, kind: str, rows: DataFrame, step: int, manifest: list[_Bucket]
    ) -> set[int]:
        """Write `rows` partitioned by bucket and return the ids of the buckets that received rows."""
        step_dir = f"{self.path}/{kind}/step={step}"
        bucketed = select_columns(rows, *self._schemas[kind].names).withColumn(
            _BUCKET, self._bucket(manifest)
        )
        writer = bucketed.hint("rebalance", _BUCKET, *self._file_by).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            step_dir, partitionBy=_BUCKET
        )
        return {
            int(part.rpartition("=")[2])
            for part in folders.glob(self.spark, f"{step_dir}/{_BUCKET}=*")
        }

    def _read_buckets(
        self,
        manifest: list[_Bucket],
        bucket_ids: Iterable[int],
        among: DataFrame | None = None,
        **derived: Column,
    ) -> DataFrame:
        buckets = {bucket_id: manifest[bucket_id] for bucket_id in bucket_ids}

        def read_partitions(kind: str) -> DataFrame:
            parts = [
                f"step={step}/{_BUCKET}={i}"
                for i in buckets
                for step in getattr(buckets[i], kind)
            ]
            df = _read_step_partitions(
                self.spark, f"{self.path}/{kind}", parts, self._schemas[kind]
            )
            if among is None:
                return df
            matched = balanced_join(
                df.withColumns(derived),
                among,
                among.columns,
                "left_semi",
                nulls_match=True,
            )
            return select_columns(matched, *df.columns)

        max_change_steps = max(
            (len(bucket.changes) for bucket in buckets.values()), default=0
        )
        if not max_change_steps:
            return read_partitions("snapshots").drop("step")
        changes = read_partitions("changes")
        latest_changes = (
            get_latest_per_key(changes, self.keys, ["step"])
            if max_change_steps > 1
            else changes
        )
        upserts = latest_changes.filter("_live").drop("_live", "step")
        if not any(bucket.snapshots for bucket in buckets.values()):
            return upserts
        snapshot = read_partitions("snapshots").drop("step")
        unchanged = balanced_join(
            snapshot,
            changes.select(*self.keys),
            self.keys,
            "left_anti",
            nulls_match=True,
        )
        return upserts.unionByName(unchanged)

    def _version_file(self, step: int, name: str) -> str:
        return f"{self.path}/versions/step={step}/{name}"

    def _is_finished(self, step: int) -> bool:
        return folders.exists(self.spark, self._version_file(step, _MARKER))

    def _last_step(self) -> int:
        """Find the latest committed step by binary search, or return 0 if there is none."""
        upper = 1
        while self._is_finished(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2 + 1,
                key=lambda step: not self._is_finished(step),
            )
            - 1
        )

    def _layout(self, step: int) -> list[_Bucket]:
        if step <= 0 and not self._is_finished(step):
            return [_Bucket([], []) for _ in range(self._first_buckets)]
        manifest = json.loads(
            folders.read_text(self.spark, self._version_file(step, "buckets.json"))
        )
        return [_Bucket(*bucket) for bucket in manifest]

    def _finish(self, step: int, manifest: list[_Bucket]) -> None:
        folders.write_text(
            self.spark, self._version_file(step, "buckets.json"), json.dumps(manifest)
        )
        folders.write_marker(self.spark, self._version_file(step, _MARKER))
