"""The five reports on business listings. Each expects deduplicated business rows.

Locations are filtered and grouped by exact string match. Distinct rows that share an id are counted separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from starledger.functions.ratings import BAD_RATING_THRESHOLD, bad_or_good
from starledger.operators.filters import filter_by_values
from starledger.operators.ordering import sort_rows

DEFAULT_STATE = "CA"
DEFAULT_CITY = "Santa Barbara"

# Sort keys for ranking businesses, in order of precedence.
POPULARITY_COLUMNS = ("review_count", "stars")


def state_review_counts(businesses: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Return the stored review count of each business in a state, in descending order.

    If an id has conflicting names, the minimum is used to keep the result deterministic.
    """
    totals = (
        filter_by_values(businesses, state=state)
        .groupBy("business_id")
        .agg(
            F.min("name").alias("business_name"),
            F.sum("review_count").alias("review_counts"),
        )
    )
    return totals.orderBy(desc("review_counts"), "business_id")


def city_avg_stars(businesses: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Return the mean stored rating and rated business count per city in a state, sorted by count descending."""
    city_stats = (
        filter_by_values(businesses, state=state)
        .groupBy("city")
        .agg(
            avg("stars").alias("avg_city_stars"), count("stars").alias("business_count")
        )
    )
    return city_stats.orderBy(desc("business_count"), "city")


def city_top_rated(
    businesses: DataFrame, state: str = DEFAULT_STATE, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return all businesses in a city, sorted by review count and then rating, both descending."""
    return sort_by_popularity(filter_by_values(businesses, state=state, city=city))


def sort_by_popularity(businesses: DataFrame) -> DataFrame:
    """Sort businesses by review count and then rating, both descending with nulls last."""
    projected = businesses.select("business_id", "name", "stars", "review_count")
    return sort_rows(projected, *map(desc, POPULARITY_COLUMNS), "business_id", "name")


def with_label(
    businesses: DataFrame, bad_below: float = BAD_RATING_THRESHOLD
) -> DataFrame:
    """Append the `bad_or_good` label. Unrated businesses default to good, as there is no evidence they are bad."""
    return businesses.withColumn("bad_or_good", bad_or_good("stars", bad_below))


def label_counts(
    businesses: DataFrame, *places: str, bad_below: float = BAD_RATING_THRESHOLD
) -> DataFrame:
    """Count good and bad businesses with a non-null id, optionally grouped by the location columns in `places`."""
    counts = businesses.groupBy(*places, bad_or_good("stars", bad_below)).agg(
        count("business_id").alias("businesses_number")
    )
    return counts.orderBy(*places, "bad_or_good") if places else counts
