"""Business engagement metrics from reviews, tips and check-ins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    hour,
    lit,
    to_date,
    weekday,
)

from starledger.functions.dates import local_time
from starledger.functions.text import list_entries
from starledger.functions.totals import sum_or_zero
from starledger.operators.filters import filter_not_null
from starledger.operators.unions import union_by_name


def parse_distinct_checkins(checkins: DataFrame) -> DataFrame:
    """Explode check-in lists into distinct rows of `business_id` and valid local `time`, keeping null IDs."""
    entries = checkins.select(
        "business_id", explode(list_entries("date")).alias("entry")
    )
    parsed = entries.select("business_id", local_time(col("entry")).alias("time"))
    return filter_not_null(parsed, "time").distinct()


def get_business_checkins(checkins: DataFrame) -> DataFrame:
    """Return the parsed, deduplicated check-ins with a non-null `business_id`."""
    return parse_distinct_checkins(filter_not_null(checkins, "business_id"))


def compute_checkin_weekly_profile(checkins: DataFrame) -> DataFrame:
    """Count each business's check-ins by day of week (1 is Monday) and hour, with their share of its total."""
    hourly_counts = (
        get_business_checkins(checkins)
        .groupBy(
            "business_id",
            (weekday("time") + 1).alias("day_of_week"),
            hour("time").alias("hour_of_day"),
        )
        .agg(count("*").alias("checkin_count"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    business_total = F.sum("checkin_count").over(Window.partitionBy("business_id"))
    return hourly_counts.withColumn("share", col("checkin_count") / business_total)


def compute_business_engagement(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Summarise activity for each ID in `businesses`. Expects deduplicated reviews and tips.

    The four inputs are unioned and aggregated instead of joined. This avoids join fan-out, and partial
    aggregation reduces a high-volume business to one row per task before the final shuffle.
    """
    reviewer_stats = reviews.groupBy("business_id", "user_id").agg(
        count("*").alias("reviews"), F.max("date").alias("date")
    )
    events = union_by_name(
        [
            filter_not_null(businesses, "business_id").select(
                "business_id", lit(True).alias("listed")
            ),
            reviewer_stats,
            tips.select(
                "business_id", "date", "compliment_count", lit(True).alias("tip")
            ),
            get_business_checkins(checkins).withColumn("date", to_date("time")),
        ]
    )
    summaries = events.groupBy("business_id").agg(
        bool_or("listed").alias("listed"),
        sum_or_zero("reviews").alias("review_count"),
        count("user_id").alias("reviewers"),
        count("tip").alias("tip_count"),
        sum_or_zero("compliment_count").alias("compliments"),
        count("time").alias("checkin_count"),
        F.max("date").alias("last_activity"),
    )
    return summaries.filter("listed").drop("listed")
