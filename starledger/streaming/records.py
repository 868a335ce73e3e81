"""Append-only streaming jobs that ingest, enrich, join or route incoming records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from starledger.functions.json_text import parse_date_fields, parse_object
from starledger.functions.text import is_blank
from starledger.operators.dedup import (
    deduplicate_stream_rows,
    deduplicate_stream_by_key,
    row_digest,
)
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import TILE_ROWS, tiled_join
from starledger.operators.unions import (
    union_and_sum,
    union_by_name,
    union_with_source_label,
)
from starledger.plans.ingest.triage import get_id_columns
from starledger.plans.reports import enrichment
from starledger.session import run_concurrently
from starledger.sources.schemas import ENTITY_SCHEMAS, USER_BUSINESS_KEY
from starledger.sources.stored import AppendTable, KeyedTable
from starledger.streaming.runner import StreamJob
from starledger.workspace import cached, cached_on_disk, materialize

TIP_WITHIN_DAYS = 7
LATE_AFTER_DAYS = 7


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its entity's column and set its `kind`, keeping `payload` only if parsing fails."""
    record_columns = {
        entity: when(col("entity") == entity, parse_object(col("payload"), schema))
        for entity, schema in ENTITY_SCHEMAS.items()
    }
    is_parsed = greatest(*map(isnotnull, record_columns))
    kind = (
        when(is_parsed, "stored")
        .when(is_blank(col("payload")), "blank")
        .otherwise("broken")
    )
    return (
        lines.filter(col("entity").isin(*record_columns))
        .withColumns(record_columns)
        .withColumns({"kind": kind, "payload": when(~is_parsed, col("payload"))})
    )


def _count_lines(parsed_lines: DataFrame) -> DataFrame:
    missing_id_conditions = [
        isnotnull(entity) & isnull(col(entity)[name])
        for entity, schema in ENTITY_SCHEMAS.items()
        for name in get_id_columns(schema)
    ]
    return parsed_lines.groupBy("entity").agg(
        count_if(col("kind") == "stored").alias("stored_rows"),
        count_if(greatest(*missing_id_conditions)).alias("rows_missing_id"),
        count_if(col("kind") == "broken").alias("broken_lines"),
        count_if(col("kind") == "blank").alias("blank_lines"),
    )


def json_ingest(lines: DataFrame, folder: str) -> StreamJob:
    """Append records to `tables/<entity>` and malformed lines to `quarantine`, reporting line counts by outcome."""
    spark = lines.sparkSession
    parsed_lines = _parse_lines(lines)
    quarantine = AppendTable(spark, f"{folder}/quarantine", lines.schema)
    counts_table = AppendTable(
        spark, f"{folder}/line_counts", _count_lines(parsed_lines).schema
    )

    def write_batch(batch: DataFrame, step: int) -> None:
        outputs = {quarantine: batch.filter("kind = 'broken'")}
        for entity, schema in ENTITY_SCHEMAS.items():
            records = (
                filter_not_null(batch, entity)
                .select(f"{entity}.*")
                .withColumns(parse_date_fields(schema))
            )
            outputs[AppendTable(spark, f"{folder}/tables/{entity}", schema)] = records
        with cached(batch):
            # Count first to populate the cache, so the concurrent writes do not each re-parse the batch.
            counts_table.write(_count_lines(batch), step)
            run_concurrently(
                spark, lambda table: table.write(outputs[table], step), outputs
            )

    return StreamJob(
        parsed_lines,
        folder,
        write_batch,
        lambda: union_and_sum([counts_table.read()], ["entity"]),
    )


def reviews_with_business(
    reviews: DataFrame, businesses: DataFrame, folder: str
) -> StreamJob:
    """Append deduplicated reviews enriched with business details. `businesses` must already be deduplicated."""
    deduped_reviews = deduplicate_stream_rows(reviews, ["text"])
    schema = enrichment.reviews_with_business(deduped_reviews, businesses).schema
    table = AppendTable(reviews.sparkSession, f"{folder}/reviews", schema)

    def write_batch(batch: DataFrame, step: int) -> None:
        table.write(enrichment.reviews_with_business(batch, businesses), step)

    return StreamJob(deduped_reviews, folder, write_batch, table.read)


def _date_bucket(within_days: int, offset_days: int = 0) -> Column:
    """Return the bucket index of `date` plus `offset_days`, using buckets of `within_days + 1` days."""
    return floor((unix_date("date") + offset_days) / (within_days + 1))


def _explode_join_buckets(within_days: int) -> Column:
    """Explode a review or tip into each date bucket (`stretch`) that could hold a match, including its own."""
    forward_buckets = sequence("stretch", _date_bucket(within_days, within_days))
    backward_buckets = sequence(_date_bucket(within_days, -within_days), "stretch")
    return explode(
        when(col("feed") == "review", forward_buckets).otherwise(backward_buckets)
    ).alias("stretch")


def _find_new_pairs(rows: DataFrame, within_days: int, tile_rows: int) -> DataFrame:
    """Return the review-tip pairs where at least one side is flagged `is_new`."""
    # A short hash is a sufficient salt to distribute rows that differ only in their text across tiles.
    salt = F.hash("digest")
    reviews = rows.filter("feed = 'review'").select(
        *USER_BUSINESS_KEY,
        "stretch",
        col("is_new").alias("review_is_new"),
        salt.alias("review_spread"),
        "review_id",
        "stars",
        col("date").alias("review_date"),
    )
    # Replicate the tips side of the join, since its rows are narrower and usually fewer.
    tips = rows.filter("feed = 'tip'").select(
        *USER_BUSINESS_KEY,
        _explode_join_buckets(within_days),
        expr("explode(if(is_new, array(true, false), array(true))) AS review_is_new"),
        salt.alias("tip_spread"),
        col("date").alias("tip_date"),
        "compliment_count",
    )
    candidate_pairs = tiled_join(
        reviews, tips, [*USER_BUSINESS_KEY, "stretch", "review_is_new"], tile_rows
    )
    return candidate_pairs.filter(
        datediff("tip_date", "review_date").between(0, within_days)
    )


def review_tip_pairs(
    reviews: DataFrame,
    tips: DataFrame,
    folder: str,
    within_days: int = TIP_WITHIN_DAYS,
    tile_rows: int = TILE_ROWS,
) -> StreamJob:
    """Append each review joined to the tips its author left for the business up to `within_days` days later.

    A native stream-stream join would send all rows for a user, business and week to a single task.
    Instead, deduplicated rows are stored in a state table bucketed by date range. Each micro-batch reads
    only the date buckets around its own dates, and skewed keys are handled with a tiled join.
    """

    def prepare_join_input(stream: DataFrame, *extra_columns: str) -> DataFrame:
        date_bucket = _date_bucket(within_days).alias("stretch")
        digest = row_digest(stream).alias("digest")
        return filter_not_null(stream, *USER_BUSINESS_KEY, "date").select(
            *USER_BUSINESS_KEY, "date", date_bucket, digest, *extra_columns
        )

    streams = {
        "review": prepare_join_input(reviews, "review_id", "stars"),
        "tip": prepare_join_input(tips, "compliment_count"),
    }
    events = union_with_source_label("feed", streams)
    state_table = KeyedTable.like(
        events,
        f"{folder}/seen",
        ["stretch", "feed", "digest"],
        bucket_by=["stretch"],
        file_by=["feed"],
    )
    output_template = events.selectExpr(
        *USER_BUSINESS_KEY,
        "review_id",
        "stars",
        "date AS review_date",
        "date AS tip_date",
        "compliment_count",
    )
    pairs_table = AppendTable(
        reviews.sparkSession, f"{folder}/pairs", output_template.schema
    )

    def write_batch(batch: DataFrame, step: int) -> None:
        # Look up prior rows by a hash of the join key. A collision only fetches an extra row that will not match.
        key_hash = xxhash64(*USER_BUSINESS_KEY)
        # Spark cannot prune a micro-batch's columns, so without caching each use would re-read and re-hash the text.
        with cached_on_disk(batch):
            lookup_keys = batch.select(
                key_hash.alias("pair_code"), _explode_join_buckets(within_days)
            ).distinct()
            prior_state = state_table.read(
                before=step, among=lookup_keys, pair_code=key_hash
            )
            existing = materialize(prior_state).withColumn("is_new", lit(False))
            combined = union_by_name([batch.withColumn("is_new", lit(True)), existing])
            state_table.upsert(
                combined.groupBy(*batch.columns)
                .agg(bool_and("is_new").alias("is_new"))
                .filter("is_new"),
                step,
            )
        join_input = union_by_name(
            [state_table.upserted(step).withColumn("is_new", lit(True)), existing]
        )
        pairs_table.write(_find_new_pairs(join_input, within_days, tile_rows), step)

    return StreamJob(events, folder, write_batch, pairs_table.read)


def late_review_routing(
    updates: DataFrame, folder: str, late_after_days: int = LATE_AFTER_DAYS
) -> StreamJob:
    """Route each update to `on_time`, or to `backfill` if it is late or has no date.

    The result contains record counts and the maximum delay per delivery date.
    """
    spark = updates.sparkSession
    sinks = {
        name: AppendTable(spark, f"{folder}/{name}", updates.schema)
        for name in ("on_time", "backfill")
    }
    delay_days = datediff("delivered_on", "date")
    is_on_time = coalesce(delay_days <= late_after_days, lit(False))

    def write_batch(batch: DataFrame, step: int) -> None:
        with cached(batch):
            sinks["on_time"].write(batch.filter(is_on_time), step)
            sinks["backfill"].write(batch.filter(~is_on_time), step)

    def compute_delivery_stats() -> DataFrame:
        routed_records = union_with_source_label(
            "route", {name: table.read() for name, table in sinks.items()}
        )
        return routed_records.groupBy("delivered_on").agg(
            count_if(col("route") == "on_time").alias("on_time_records"),
            count_if((col("route") == "backfill") & isnotnull("date")).alias(
                "late_records"
            ),
            count_if(isnull("date")).alias("undated_records"),
            F.max(delay_days).alias("max_delay_days"),
        )

    return StreamJob(
        deduplicate_stream_by_key(updates, "update_id"),
        folder,
        write_batch,
        compute_delivery_stats,
    )
