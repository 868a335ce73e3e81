"""Incrementally refresh a stored daily review report by recomputing only the affected dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starledger.operators.dedup import drop_duplicate_rows
from starledger.operators.joins import balanced_join
from starledger.plans.reports.history import (
    DAILY_REPORT_COLUMNS,
    compute_daily_review_totals,
    with_daily_mean,
)
from starledger.plans.upkeep.merging import get_latest_records
from starledger.sources.stored import KeyedTable
from starledger.workspace import materialize


def _build_daily_report_rows(
    distinct_reviews: DataFrame, businesses: DataFrame, refreshed: bool
) -> DataFrame:
    daily_stats = with_daily_mean(
        compute_daily_review_totals(distinct_reviews, businesses)
    )
    return daily_stats.select(*DAILY_REPORT_COLUMNS, lit(refreshed).alias("refreshed"))


def get_or_create_daily_report(
    reviews: DataFrame, businesses: DataFrame, path: str
) -> KeyedTable:
    """Return the report at `path`, building it from stored reviews and distinct businesses if it does not exist."""
    rows = _build_daily_report_rows(
        drop_duplicate_rows(reviews, ["text"]), businesses, refreshed=False
    )
    report = KeyedTable.like(rows, path, ["date"])
    report.initialise(rows)
    return report


def refresh_daily_report(
    report: KeyedTable, reviews: DataFrame, updates: DataFrame, businesses: DataFrame
) -> None:
    """Recompute the dates that gain or lose a review. `updates` must hold all changes since the `reviews` snapshot.

    Recomputing instead of applying deltas keeps the refresh idempotent and clears a NaN average once
    the review that caused it is replaced. Dates with no remaining reviews are deleted.
    """
    latest_updates = materialize(get_latest_records(updates.drop("text"), "review_id"))
    updated_ids = latest_updates.select("review_id")
    superseded = balanced_join(reviews, updated_ids, ["review_id"], "left_semi")
    affected_dates = materialize(
        superseded.select("date").union(latest_updates.select("date")).distinct()
    )

    affected_reviews = balanced_join(
        reviews, affected_dates, ["date"], "left_semi", nulls_match=True
    )
    unchanged = balanced_join(
        drop_duplicate_rows(affected_reviews, ["text"]),
        updated_ids,
        ["review_id"],
        "left_anti",
    )
    current_reviews = unchanged.unionByName(latest_updates.select(*unchanged.columns))
    report.replace(
        affected_dates,
        _build_daily_report_rows(current_reviews, businesses, refreshed=True),
    )
