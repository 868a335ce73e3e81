"""Model the source tables as a star schema whose dimension joins neither drop nor duplicate fact rows.

Each surrogate key is the natural key with a prefix, so keys are stable across builds and cannot
collide with the unknown member's key.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    to_date,
    when,
    year,
)

from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.unions import union_by_name, union_with_source_label
from starledger.plans.businesses.traffic import parse_distinct_checkins
from starledger.session import run_concurrently
from starledger.sources.tables import replace_table

UNKNOWN_KEY = "unknown"
FACTS = ("review", "tip", "checkin")

_MOST_REVIEWED_FIRST = "review_count IS NULL, -bigint(review_count)"


def _build_dimension(df: DataFrame, name: str, order_by: str) -> DataFrame:
    """Keep the first row per id by `order_by`, breaking ties by column values, and add the unknown member."""
    first_row = F.min(expr(f"struct({order_by}, struct(*) AS member)"))["member"].alias(
        "member"
    )
    members = filter_not_null(df, f"{name}_id").groupBy(f"{name}_id").agg(first_row)
    unknown_member = df.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN_KEY).alias(f"{name}_key")
    )
    return union_by_name(
        [
            members.selectExpr(f"'id:' || {name}_id AS {name}_key", "member.*"),
            unknown_member,
        ]
    )


def _with_dimension_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    for name, dimension in dimensions.items():
        if f"{name}_id" in facts.columns:
            facts = balanced_join(
                facts,
                dimension.select(f"{name}_id", f"{name}_key"),
                [f"{name}_id"],
                "left",
            )
            facts = facts.withColumn(
                f"{name}_key", coalesce(f"{name}_key", lit(UNKNOWN_KEY))
            )
    return facts


def publish_star_schema(
    businesses: DataFrame,
    users: DataFrame,
    reviews: DataFrame,
    tips: DataFrame,
    checkins: DataFrame,
    folder: str,
) -> dict[str, DataFrame]:
    """Overwrite and return `dim_<name>` and `fact_<name>` in `folder`. Expects deduplicated reviews and tips."""

    def write_tables(
        prefix: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        written_tables = run_concurrently(
            users.sparkSession,
            lambda name: replace_table(tables[name], f"{folder}/{prefix}_{name}"),
            tables,
        )
        return dict(zip(tables, written_tables))

    dim_business = _build_dimension(
        businesses, "business", f"{_MOST_REVIEWED_FIRST}, state IS NULL, state"
    )
    dims = write_tables(
        "dim",
        {
            "business": dim_business,
            "user": _build_dimension(users, "user", _MOST_REVIEWED_FIRST),
        },
    )
    facts = dict(
        zip(
            FACTS,
            (
                reviews,
                tips,
                parse_distinct_checkins(checkins).withColumn("date", to_date("time")),
            ),
        )
    )
    return dims | write_tables(
        "fact", {name: _with_dimension_keys(df, dims) for name, df in facts.items()}
    )


def summarise_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct known members and unknown-member references by fact type, state and year."""
    facts = union_with_source_label("fact", {name: tables[name] for name in FACTS})
    facts_with_year = facts.select(
        "fact", "business_key", "user_key", year("date").alias("activity_year")
    )
    is_unknown = {
        name: col(f"{name}_key") == lit(UNKNOWN_KEY) for name in ("business", "user")
    }
    known_keys = {
        name: when(~is_unknown[name], col(f"{name}_key")) for name in is_unknown
    }
    return (
        balanced_join(
            facts_with_year,
            tables["business"].select("business_key", "state"),
            ["business_key"],
        )
        .groupBy("fact", "state", "activity_year")
        .agg(
            count("*").alias("row_count"),
            *[
                count_distinct(known_keys[name]).alias(f"{name}_count")
                for name in known_keys
            ],
            *[
                count_if(is_unknown[name]).alias(f"unknown_{name}_rows")
                for name in is_unknown
            ],
        )
    )
