"""Batch job that deduplicates the four inputs once and publishes all eight reports as CSV folders."""

import hashlib
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count

from starledger.functions.totals import sum_or_zero
from starledger.operators.dedup import drop_duplicate_rows
from starledger.operators.unions import union_with_source_label
from starledger.plans.reports import history, listings
from starledger.plans.reports.history import PREVIEW_ROWS
from starledger.plans.reports.listings import DEFAULT_CITY, DEFAULT_STATE
from starledger.session import run_concurrently
from starledger.sources import folders
from starledger.sources.csv_files import read_first_records, read_csv, write_csv
from starledger.sources.json_lines import read_entity
from starledger.sources.schemas import REPORT_ENTITIES, get_long_text_columns
from starledger.sources.tables import read_table, replace_table
from starledger.workspace import new_folder, shared_folder

PreviewCallback = Callable[[str, list[Row]], None]

# Maps each report name (its folder name without `.csv`) to its input tables.
REPORT_INPUTS = {
    "business_review_counts": ["businesses"],
    "city_avg_stars": ["businesses"],
    "city_top_rated": ["businesses"],
    "reviews_stats_business_over_time": ["reviews", "businesses"],
    "business_rating_reviews_stats": ["reviews", "businesses", "users"],
    "good_bad_counts": ["businesses"],
    "good_bad_business_rating_by_state": ["businesses"],
    "users_tips_by_business": ["tips", "businesses", "users"],
}


class BatchInputs(NamedTuple):
    """The four input tables of the reports."""

    businesses: DataFrame
    users: DataFrame
    reviews: DataFrame
    tips: DataFrame


def read_inputs(
    spark: SparkSession,
    input_dir: str,
    input_format: str,
    field_names: Mapping[str, str] | None = None,
) -> BatchInputs:
    """Read the inputs from a JSON Lines export (`json`) or from a folder of tables (`parquet`)."""
    if input_format == "json":
        return BatchInputs(
            *[
                read_entity(spark, input_dir, name, field_names)
                for name in REPORT_ENTITIES
            ]
        )
    if input_format == "parquet":
        return BatchInputs(
            *[read_table(spark, input_dir, name) for name in BatchInputs._fields]
        )
    raise ValueError(f"Unknown input format {input_format!r}; use 'json' or 'parquet'")


def clean_inputs(inputs: BatchInputs) -> BatchInputs:
    """Deduplicate each input and drop the long text columns, which no report uses."""
    return BatchInputs(
        *[drop_duplicate_rows(df, get_long_text_columns(df.schema)) for df in inputs]
    )


def checkpoint_inputs(
    spark: SparkSession, inputs: BatchInputs, needed: Collection[str], folder: str
) -> BatchInputs:
    """Replace the `needed` inputs with checkpoints in `folder`, reusing any that are already complete."""

    def checkpoint_table(name: str) -> DataFrame:
        df = getattr(inputs, name)
        path = f"{folder}/{name}"
        if folders.exists(spark, f"{path}/_FINISHED"):
            return spark.read.schema(df.schema).parquet(path)
        checkpointed = replace_table(df, path)
        folders.write_marker(spark, f"{path}/_FINISHED")
        return checkpointed

    return inputs._replace(
        **dict(zip(needed, run_concurrently(spark, checkpoint_table, needed)))
    )


def plan_report(name: str, inputs: BatchInputs, state: str, city: str) -> DataFrame:
    """Build the named report from the cleaned inputs."""
    transforms = {
        "business_review_counts": partial(listings.state_review_counts, state=state),
        "city_avg_stars": partial(listings.city_avg_stars, state=state),
        "city_top_rated": partial(listings.city_top_rated, state=state, city=city),
        "reviews_stats_business_over_time": history.daily_review_stats,
        "business_rating_reviews_stats": history.running_review_stats,
        "good_bad_counts": listings.label_counts,
        "good_bad_business_rating_by_state": lambda businesses: listings.label_counts(
            businesses, "state"
        ),
        "users_tips_by_business": history.running_tip_compliments,
    }
    return transforms[name](*[getattr(inputs, table) for table in REPORT_INPUTS[name]])


def report_folder(output_dir: str, report: str) -> str:
    """Return the path of a report's CSV folder."""
    return f"{output_dir}/{report}.csv"


def print_preview(report: str, records: list[Row]) -> None:
    """Print a report's name, column headers and preview records."""
    lines = [records[0].asDict().keys(), *records] if records else [["no rows"]]
    table = "".join(" | ".join(map(str, line)) + "\n" for line in lines)
    print(f"== {report} ==\n{table}")


def summarise_folder(spark: SparkSession, folder: str, report: DataFrame) -> DataFrame:
    """Read back a written report and return its control totals: the row count and the sum of the last column."""
    total = sum_or_zero(report.columns[-1])
    return read_csv(spark, folder, report.schema).agg(
        count("*").alias("row_count"), total.alias("total")
    )


def _fingerprint(*settings: object) -> str:
    return hashlib.sha256(repr(settings).encode()).hexdigest()


def run_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    state: str = DEFAULT_STATE,
    city: str = DEFAULT_CITY,
    *,
    input_format: str = "json",
    field_names: Mapping[str, str] | None = None,
    run_id: str | None = None,
    only: Collection[str] | None = None,
    parallel_reports: int = 8,
    preview: PreviewCallback | None = print_preview,
) -> DataFrame:
    """Publish all eight reports, or those in `only`, overwriting earlier output, and return their control totals.

    An interrupted batch is always safe to rerun. With a `run_id`, which identifies one delivery of
    the inputs, the rerun skips reports that this run has already completed for the same inputs, state
    and city, and reuses the checkpointed inputs. Any other target folder, whether incomplete or from
    another run, is fully overwritten.
    """
    cleaned = clean_inputs(read_inputs(spark, input_dir, input_format, field_names))
    run_hash = _fingerprint(
        run_id, input_dir, input_format, sorted((field_names or {}).items()), output_dir
    )
    marker = f"_FINISHED_{_fingerprint(run_hash, state, city)}"
    targets = {name: report_folder(output_dir, name) for name in only or REPORT_INPUTS}
    pending = [
        name
        for name in targets
        if run_id is None or not folders.exists(spark, f"{targets[name]}/{marker}")
    ]
    inputs_dir = (
        new_folder(spark, "inputs")
        if run_id is None
        else f"{shared_folder(spark)}/inputs-{run_hash}"
    )
    inputs = checkpoint_inputs(
        spark,
        cleaned,
        {table for name in pending for table in REPORT_INPUTS[name]},
        inputs_dir,
    )

    def publish(name: str) -> DataFrame:
        report = plan_report(name, inputs, state, city)
        folder = targets[name]
        if name in pending:
            write_csv(report, folder)
            if run_id is not None:
                folders.write_marker(spark, f"{folder}/{marker}")
        if preview:
            preview(
                name, read_first_records(spark, folder, report.schema, PREVIEW_ROWS)
            )
        return summarise_folder(spark, folder, report)

    return union_with_source_label(
        "report",
        dict(zip(targets, run_concurrently(spark, publish, targets, parallel_reports))),
    )
