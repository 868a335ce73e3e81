"""Model ratings as a global mean plus user and business offsets (bias terms)."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from starledger.functions.ratings import MAX_STARS, MIN_STARS, is_valid_rating
from starledger.operators.filters import filter_not_null
from starledger.operators.graphs import symmetrise_edges
from starledger.operators.joins import enrich
from starledger.operators.linear import solve_linear_system
from starledger.operators.unions import union_by_name
from starledger.plans.models.training import FIRST_SCORED_DAY, split_by_date
from starledger.sources.schemas import USER_BUSINESS_KEY
from starledger.workspace import materialize, materialize_with_metrics

# Shrinks each offset towards zero, equivalent to adding this many reviews with zero offset.
SHRINKAGE = 5.0
PUBLISHED_TOLERANCE = 0.001
PREDICTION_TOLERANCE = 0.05


class RatingModel(NamedTuple):
    """Fitted model. `offsets` holds the ID, `review_count`, `stars_sum` and `offset` of each user and business."""

    mean: float
    offsets: DataFrame


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null user and business IDs and a rating in the valid range."""
    return filter_not_null(reviews, *USER_BUSINESS_KEY).filter(is_valid_rating())


def fit_offsets(ratings: DataFrame, shrinkage: float, tolerance: float) -> RatingModel:
    """Fit a ridge regression of stars on user and business to a guaranteed relative tolerance.

    With one parameter per ID, the model is too large to hold in memory, so the normal equations
    are solved over a bipartite graph linking users to the businesses they rated.
    """
    if shrinkage <= 0:
        raise ValueError(
            "shrinkage must be positive, or the offsets are not determined"
        )
    pairs, metrics = materialize_with_metrics(
        ratings.groupBy(*USER_BUSINESS_KEY).agg(
            count("*").alias("review_count"), F.sum("stars").alias("stars_sum")
        ),
        mean="sum(stars_sum) / sum(review_count)",
    )
    mean = metrics.mean or (MIN_STARS + MAX_STARS) / 2
    aggs = [
        count("*").alias("degree"),
        *[F.sum(name).alias(name) for name in ("review_count", "stars_sum")],
    ]
    nodes = materialize(
        union_by_name(
            pairs.groupBy(key).agg(*aggs) for key in USER_BUSINESS_KEY
        ).withColumn("node", monotonically_increasing_id())
    )
    edges = enrich(
        enrich(pairs, nodes, "user_id", {"node": "user"}),
        nodes,
        "business_id",
        {"node": "business"},
    )
    review_count = col("review_count").cast("double")
    equations = nodes.withColumns(
        {
            "diagonal": review_count + shrinkage,
            "margin": lit(shrinkage),
            "rhs": col("stars_sum") - mean * review_count,
        }
    )
    solution = solve_linear_system(
        equations,
        symmetrise_edges(edges, "user", "business", review_count),
        tolerance,
        level=mean,
    )
    return RatingModel(mean, enrich(nodes, solution, "node", {"value": "offset"}))


def compute_adjusted_business_ratings(
    reviews: DataFrame, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Return each business's raw mean rating and its rating adjusted for user bias and low review counts."""
    model = fit_offsets(filter_valid_ratings(reviews), shrinkage, PUBLISHED_TOLERANCE)
    return filter_not_null(model.offsets, "business_id").select(
        "business_id",
        "review_count",
        (col("stars_sum") / col("review_count")).alias("stars_avg"),
        (col("offset") + model.mean).alias("adjusted_stars"),
    )


def predict_ratings(
    reviews: DataFrame, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on ratings before `first_scored_day` and predict the rest. Unseen IDs get a zero offset."""
    train_df, test_df = split_by_date(filter_valid_ratings(reviews), first_scored_day)
    model = fit_offsets(train_df, SHRINKAGE, PREDICTION_TOLERANCE)
    prediction = lit(model.mean)
    for key in USER_BUSINESS_KEY:
        test_df = enrich(test_df, model.offsets, key, {"offset": f"{key}_offset"})
        prediction += coalesce(f"{key}_offset", lit(0.0))
    clamped_prediction = least(greatest(prediction, lit(MIN_STARS)), lit(MAX_STARS))
    return test_df.select(
        *USER_BUSINESS_KEY, "date", "stars", clamped_prediction.alias("predicted_stars")
    )
