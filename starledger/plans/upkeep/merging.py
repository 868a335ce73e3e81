"""Merge updates into stored tables.

Each stored row tracks the delivery date and id of its last update, and only newer updates are applied.
Merges are therefore idempotent and safe to replay or run out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, last_day, lit, struct, trunc

from starledger.operators.dedup import get_latest_per_key
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.sources.schemas import UPDATE_ORDER_COLUMNS
from starledger.sources.stored import KeyedTable


def get_or_create_target(initial_rows: DataFrame, key: str, path: str) -> KeyedTable:
    """Return the merge target at `path`, initialising it from `initial_rows` if it does not exist."""
    rows = initial_rows.withColumns(
        {"update_id": lit(None).cast("long"), "delivered_on": lit(None).cast("date")}
    )
    target = KeyedTable.like(rows, path, [key])
    target.initialise(rows)
    return target


def get_latest_records(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each non-null key."""
    return get_latest_per_key(
        filter_not_null(updates, key), [key], UPDATE_ORDER_COLUMNS
    )


def filter_newer_records(
    existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Return the latest update for each key, unless `existing` already has the same or a newer version."""
    version = struct(*UPDATE_ORDER_COLUMNS)
    applied_versions = filter_not_null(existing, "update_id").select(
        key, version.alias("applied")
    )
    joined = balanced_join(
        get_latest_records(updates, key), applied_versions, [key], "left"
    )
    return joined.filter(isnull("applied") | (version > col("applied"))).select(
        *existing.columns
    )


def upsert_records(target: KeyedTable, updates: DataFrame) -> None:
    """Atomically upsert whole rows into `target`, ignoring stale updates."""
    (key,) = target.keys
    target.upsert(
        filter_newer_records(
            target.read(among=updates.select(key).distinct()), updates, key
        )
    )


def merge_by_month(target: KeyedTable, updates: DataFrame) -> None:
    """Merge updates in batches by delivery month, so that an interruption loses at most one batch."""
    month = trunc("delivered_on", "month")
    for (month_start,) in sorted(updates.select(month).distinct().collect()):
        upsert_records(
            target,
            updates.filter(
                col("delivered_on").between(month_start, last_day(lit(month_start)))
            ),
        )
