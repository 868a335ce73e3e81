"""Analyses of business listings. Each transform expects deduplicated business rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    lower,
    transform,
    trim,
    try_divide,
    when,
)

from starledger.functions.dates import WEEKDAYS, span_minutes
from starledger.functions.json_text import object_entries, parse_object_as_text
from starledger.functions.ratings import is_bad_rating, valid_stars
from starledger.functions.text import list_entries
from starledger.operators.filters import filter_not_null
from starledger.operators.ordering import get_top_ranked_per_group
from starledger.plans.reports.listings import POPULARITY_COLUMNS

TOP_N_PER_CITY = 10


def location_rating_rollup(businesses: DataFrame) -> DataFrame:
    """Aggregate ratings and label counts at city, state and overall level.

    A null city or state forms its own group; `level` distinguishes it from a total. Totals are rolled
    up from the city aggregates, so each business is aggregated once rather than once per level.
    """
    city_stats = businesses.groupBy("state", "city").agg(
        count("*").alias("rows"),
        count("stars").alias("rated"),
        F.sum("stars").alias("stars"),
        count_if(is_bad_rating()).alias("bad"),
    )
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    rollup = city_stats.rollup("state", "city").agg(
        level.alias("level"),
        F.sum("rows").alias("row_count"),
        F.sum("rated").alias("business_count"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"),
        F.sum("bad").alias("bad_count"),
        (F.sum("rows") - F.sum("bad")).alias("good_count"),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def top_businesses_per_city(
    businesses: DataFrame, top_n: int = TOP_N_PER_CITY
) -> DataFrame:
    """Return each city's top businesses by review count, then rating. Ties share a rank and are all kept."""
    top_businesses = get_top_ranked_per_group(
        filter_not_null(businesses, "state", "city"),
        ["state", "city"],
        POPULARITY_COLUMNS,
        top_n,
    )
    return top_businesses.select(
        "state",
        "city",
        col("rank").alias("city_rank"),
        "business_id",
        "name",
        "stars",
        "review_count",
    )


def category_ratings(businesses: DataFrame) -> DataFrame:
    """Compute the business count, average rating, bad-rating count and review total by state and category."""
    return (
        businesses.withColumn(
            "category", explode(array_distinct(list_entries("categories")))
        )
        .groupBy("state", "category")
        .agg(
            count("*").alias("row_count"),
            avg(valid_stars()).alias("avg_stars"),
            count_if(is_bad_rating()).alias("bad_count"),
            F.sum("review_count").alias("review_total"),
        )
    )


def attribute_ratings(businesses: DataFrame) -> DataFrame:
    """Compute the business count and average rating by attribute and value, for string values only."""
    return (
        businesses.select("stars", inline(object_entries(col("attributes"))))
        .filter("kind = 'string'")
        .groupBy(col("key").alias("attribute"), col("string").alias("attribute_value"))
        .agg(count("*").alias("row_count"), avg(valid_stars()).alias("avg_stars"))
    )


def weekly_opening_hours(businesses: DataFrame) -> DataFrame:
    """Compute weekly open days and minutes for each row with a business ID; null if `hours` cannot be parsed."""
    hours_by_day = col("week")
    time_ranges = when(
        hours_by_day.isNotNull(), array(*[hours_by_day[day] for day in WEEKDAYS])
    )
    return (
        filter_not_null(businesses, "business_id")
        .select(
            "business_id", parse_object_as_text(col("hours"), WEEKDAYS).alias("week")
        )
        .select(
            "business_id",
            array_compact(transform(time_ranges, span_minutes)).alias("minutes"),
        )
        .select(
            "business_id",
            array_size("minutes").alias("open_days"),
            aggregate("minutes", lit(0), lambda total, minutes: total + minutes).alias(
                "weekly_minutes"
            ),
        )
    )


def chain_ratings(businesses: DataFrame) -> DataFrame:
    """Compute rating statistics per chain: multiple business IDs with the same trimmed, lowercased name."""
    return (
        filter_not_null(businesses, "business_id")
        .withColumn("chain_name", lower(trim("name")))
        .filter(col("chain_name") != "")
        .groupBy("chain_name")
        .agg(
            count_distinct("business_id").alias("locations"),
            count_distinct("state").alias("states"),
            avg(valid_stars()).alias("avg_stars"),
            F.min(valid_stars()).alias("min_stars"),
            F.max(valid_stars()).alias("max_stars"),
        )
        .filter("locations > 1")
    )
