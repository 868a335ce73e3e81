"""File-based streaming sources, and backfilling of streaming jobs from stored tables."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader

from starledger.sources import folders
from starledger.sources.schemas import TABLE_SCHEMAS
from starledger.sources.tables import read_table
from starledger.streaming.runner import StreamJob

# Cap the micro-batch size when processing a backlog, to limit the work lost on failure.
MAX_BATCH_BYTES = 16 * 2**30
NUM_INPUT_BATCHES = 3


def _build_stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark skips files over a week older than the newest one it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories, using the table's declared schema."""
    return (
        _build_stream_reader(spark, max_batch_bytes)
        .schema(TABLE_SCHEMAS[table])
        .parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from the `entity=<name>` directories under `input_dir` as `entity` and `payload` columns."""
    entity = regexp_extract("_metadata.file_path", r"/entity=([^/]+)/", 1)
    lines = _build_stream_reader(spark, max_batch_bytes).text(input_dir, lineSep="\n")
    return lines.select(entity.alias("entity"), col("value").alias("payload"))


def _split_into_batches(
    spark: SparkSession, data_dir: str, table: str, path: str, instalments: int
) -> None:
    if folders.exists(spark, f"{path}/_READY"):
        return
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    df = read_table(spark, data_dir, table).withColumn(
        "instalment", pmod(position_hash, lit(instalments))
    )
    if table == "raw_lines":
        df.drop("line_id").write.mode("overwrite").partitionBy(
            "instalment", "entity"
        ).text(path, lineSep="\n")
    else:
        df.write.mode("overwrite").partitionBy("instalment").parquet(path)
    folders.write_marker(spark, f"{path}/_READY")


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    folder: str,
    build_job: Callable[..., StreamJob],
    instalments: int = NUM_INPUT_BATCHES,
) -> DataFrame:
    """Backfill a job from entire stored tables via `<folder>/inbox/<table>` and return its result.

    `build_job` takes one stream per table, plus `folder`. The input is split into `instalments` batches
    and the job is started and stopped for each, so a long backfill can be interrupted and resumed.
    The job can then continue with live files written to the same input directories.
    """
    input_dirs = {table: f"{folder}/inbox/{table}" for table in tables}
    for table, input_dir in input_dirs.items():
        _split_into_batches(
            spark, data_dir, table, f"{folder}/waiting/{table}", instalments
        )
        folders.make_folder(spark, input_dir)
    streams = [
        (
            read_line_stream(spark, input_dir)
            if table == "raw_lines"
            else read_table_stream(spark, input_dir, table)
        )
        for table, input_dir in input_dirs.items()
    ]
    job = build_job(*streams, folder=folder)
    pending = {
        input_dir: folders.glob(spark, f"{folder}/waiting/{table}/instalment=*")
        for table, input_dir in input_dirs.items()
    }
    # Run at least once, even with no pending batches, to complete any previously interrupted work.
    for i in range(max(1, *map(len, pending.values()))):
        for input_dir, batch_paths in pending.items():
            if i < len(batch_paths):
                folders.move(
                    spark,
                    batch_paths[i],
                    f"{input_dir}/{posixpath.basename(batch_paths[i])}",
                )
        job.catch_up()
    return job.result()
