"""Business history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from starledger.functions.ratings import bad_or_good
from starledger.operators.dedup import get_latest_per_key
from starledger.operators.filters import filter_not_null


def business_rating_history(updates: DataFrame) -> DataFrame:
    """Return one row for each period in which a business's rating and open status were unchanged.

    `valid_to` is exclusive and null for the current period. Only the latest update per business and day
    is used, which also limits each window partition to one row per day.
    """
    records = updates.select(
        "business_id", "delivered_on", "update_id", "stars", "is_open"
    )
    business_window = Window.partitionBy("business_id").orderBy("delivered_on")
    tracked_values = struct("stars", "is_open")
    return (
        get_latest_per_key(
            filter_not_null(records, "business_id"),
            ["business_id", "delivered_on"],
            ["update_id"],
        )
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(business_window)),
        )
        .filter(~col("unchanged"))
        .select(
            "business_id",
            row_number().over(business_window).alias("version"),
            col("delivered_on").alias("valid_from"),
            lead("delivered_on").over(business_window).alias("valid_to"),
            "stars",
            "is_open",
            bad_or_good(),
        )
    )
