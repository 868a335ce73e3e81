"""Recommend businesses that a user is likely to review next.

Users tend to review popular businesses in cities they have visited before. A business's score is
its share of recent popularity in its city times the user's interaction count in that city, plus
its share of global popularity times a small constant weight.

Scores follow the popularity order within each city and globally. A user's best unseen businesses
therefore rank no lower than the list length plus the user's interaction count in that ranking,
so the exact top N can be found without a cross join of users and businesses.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log2,
    row_number,
    sequence,
    when,
    xxhash64,
)

from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join, tiled_join
from starledger.operators.ordering import with_row_numbers
from starledger.operators.unions import union_by_name
from starledger.plans.models.training import FIRST_SCORED_DAY, split_by_date
from starledger.session import get_shuffle_partitions
from starledger.sources.schemas import USER_BUSINESS_KEY
from starledger.workspace import materialize, materialize_with_metrics

LIST_LENGTH = 10
# Weight of the global ranking, expressed as a number of user interactions.
ROAMING_VISITS = 4.0
POPULARITY_HALF_LIFE_DAYS = 365
# Popularity is quantised to integer points; an interaction is worth this many before time decay.
POINTS_PER_VISIT = 10
# Target number of candidate and interaction rows per task, regardless of total volume.
ROWS_PER_TASK = 400_000
_WHOLE_SITE = 0


def _build_interactions(history: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per user and business with the latest `date` and a `town` key (null if unknown)."""
    # Force city keys to be odd so they cannot collide with the global ranking's key.
    city_keys = (
        filter_not_null(businesses, "city")
        .groupBy("business_id")
        .agg(F.min(xxhash64("state", "city").bitwiseOR(1)).alias("town"))
    )
    interactions = (
        filter_not_null(history, *USER_BUSINESS_KEY)
        .groupBy(*USER_BUSINESS_KEY)
        .agg(F.max("date").alias("date"))
    )
    return balanced_join(interactions, city_keys, ["business_id"], "left")


def _explode_ranking_scopes() -> Column:
    return explode(array_compact(array("town", lit(_WHOLE_SITE)))).alias("chart")


def _page_for_rank(number: Column, length: int) -> Column:
    """Return the page index for a rank. Pages double in size, so even the most active user needs only a few."""
    return floor(log2(1 + number / (2 * length)))


def _build_popularity_rankings(
    interactions: DataFrame, as_of_date: date, length: int
) -> DataFrame:
    """Return each business's rank (`number`), `page` and popularity share in its city and globally."""
    decay = F.pow(0.5, datediff(lit(as_of_date), "date") / POPULARITY_HALF_LIFE_DAYS)
    popularity, metrics = materialize_with_metrics(
        interactions.groupBy("business_id", "town").agg(
            (floor(F.sum(decay) * POINTS_PER_VISIT) + 1).alias("points")
        ),
        points="sum(points)",
    )
    city_totals = popularity.groupBy("town").agg(F.sum("points").alias("town_points"))
    entries = balanced_join(popularity, city_totals, ["town"], "left").select(
        "business_id",
        "points",
        (col("points") / col("town_points")).alias("town_share"),
        (col("points") / metrics.points).alias("site_share"),
        _explode_ranking_scopes(),
    )
    return with_row_numbers(entries, ["chart"], "points", "business_id").withColumn(
        "page", _page_for_rank(col("number"), length)
    )


def _build_candidate_requests(interactions: DataFrame, length: int) -> DataFrame:
    """Return the interaction `count` per user and ranking, and a `depth` covering `length` unseen businesses."""
    counts = (
        interactions.select("user_id", _explode_ranking_scopes())
        .groupBy("user_id", "chart")
        .count()
    )
    return counts.withColumn("depth", col("count") + length)


def _score_candidates(
    requests: DataFrame, rankings: DataFrame, length: int
) -> DataFrame:
    """Score the top businesses in each of a user's rankings, down to the requested depth.

    Candidates from the global ranking omit the city component of the score. Whenever that component
    could affect the final list, the city ranking yields the same business with its full score.
    """
    pages = requests.withColumn(
        "page", explode(sequence(lit(0), _page_for_rank(col("depth"), length)))
    )
    city_score = when(col("chart") == _WHOLE_SITE, 0).otherwise(
        col("count") * col("town_share")
    )
    # Every user requests the first global page, so a tiled join is needed to spread this hot key across tasks.
    candidates = tiled_join(pages, rankings, ["chart", "page"]).filter(
        col("number") <= col("depth")
    )
    return candidates.select(
        *USER_BUSINESS_KEY,
        (city_score + ROAMING_VISITS * col("site_share")).alias("score"),
    )


def recommend_businesses(
    reviews: DataFrame,
    businesses: DataFrame,
    first_scored_day: date = FIRST_SCORED_DAY,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top `length` unseen businesses for each user with a review before `first_scored_day`."""
    history, _ = split_by_date(reviews, first_scored_day)
    interactions = materialize(_build_interactions(history, businesses))
    rankings = materialize(
        _build_popularity_rankings(interactions, first_scored_day, length)
    )
    requests, metrics = materialize_with_metrics(
        _build_candidate_requests(interactions, length),
        rows="coalesce(sum(depth + count), 0)",
    )
    # Spark sizes tasks by the requests, which fan out to far more candidates, so repartition before aggregating.
    num_partitions = max(
        get_shuffle_partitions(reviews.sparkSession),
        math.ceil(metrics.rows / ROWS_PER_TASK),
    )
    # Union candidates with interactions so one shuffle deduplicates candidates and drops reviewed businesses.
    unseen = (
        union_by_name(
            [
                _score_candidates(requests, rankings, length),
                interactions.select(*USER_BUSINESS_KEY, "date"),
            ]
        )
        .repartition(num_partitions, *USER_BUSINESS_KEY)
        .groupBy(*USER_BUSINESS_KEY)
        .agg(F.max("score").alias("score"), F.max("date").alias("visited"))
        .filter(isnull("visited"))
    )
    position = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "business_id")
    )
    ranked = unseen.select(
        "user_id", position.alias("position"), "business_id", "score"
    )
    return ranked.filter(col("position") <= length)
