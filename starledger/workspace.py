"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

What is saved here outlives any executor, so a job that loses one reads the saved step again
instead of recomputing everything before it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from starledger.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="starledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = f"file:{_process_temp_folder().name}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return `output_path` if provided, otherwise a unique path in the shared directory."""
    return output_path.rstrip("/") if output_path else new_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to Parquet and reading it back.

    Unlike a checkpoint, Parquet supports column pruning and has a known size, so Spark chooses
    downstream join strategies from actual sizes instead of estimates whose errors compound with each iteration.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and compute global SQL aggregates over the result."""
    materialized_df = materialize(rows)
    (metrics,) = materialized_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in aggregates.items()]
    ).collect()
    return materialized_df, metrics


def checkpoint_sorted(rows: DataFrame) -> DataFrame:
    """Checkpoint sorted `rows`, preserving the sort order for downstream reads."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist to executor disks only, for data that may not fit in memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
