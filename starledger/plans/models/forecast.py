"""Forecast daily review volume per state.

States have similar calendar patterns, so trend, seasonality and day-of-week effects are fitted once
on the less noisy global series. Only the recent level is estimated per state.
"""

import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sin,
    tanh,
    try_divide,
    when,
)

from starledger.operators.joins import balanced_join
from starledger.operators.timelines import so_far
from starledger.plans.activity.trends import state_daily_totals
from starledger.plans.models.training import (
    MAX_TRAINING_STEPS,
    feature_vector,
    split_by_date,
)
from starledger.workspace import materialize

FIRST_FORECAST_DAY = date(2024, 12, 4)
FORECAST_DAYS = 28
DAYS_PER_YEAR = 365.25
CALENDAR_HALF_LIFE_DAYS = 730
# Half-life of a state's level in reviews, clamped to the day limits below. High-volume states adapt
# quickly to changes, while low-volume states need a longer smoothing window.
LEVEL_HALF_LIFE_REVIEWS = 1_500
MIN_LEVEL_HALF_LIFE_DAYS = 7
MAX_LEVEL_HALF_LIFE_DAYS = 45
# Regularisation strength, expressed as days with no trend or seasonality. A long history outweighs it.
PRIOR_DAYS = 1.0
# Day-of-week effects are known to exist, so their indicators are scaled up to reduce their regularisation.
WEEKDAY_SCALE = 3.0
# The trend feature saturates at about this many years, so an outlier date cannot cause an overflow.
GROWTH_HORIZON_YEARS = 20
# Replaces zero counts, which would prevent a log-link fit on empty days from converging.
_REVIEW_COUNT_EPSILON = 1e-6


def _build_calendar_features() -> Column:
    years = col("offset") / DAYS_PER_YEAR
    return feature_vector(
        *[when(F.weekday("date") == weekday, WEEKDAY_SCALE) for weekday in range(7)],
        GROWTH_HORIZON_YEARS * tanh(years / GROWTH_HORIZON_YEARS),
        *[
            trig_fn(2 * math.pi * harmonic * years)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ],
    )


def _recency_weight(half_life_days: Column | int) -> Column:
    return F.pow(2.0, col("offset") / half_life_days)


def _effective_days_agg() -> Column:
    """Return an aggregate estimating history length as twice the mean review age, to limit outlier impact."""
    return 2 * F.sum(col("age") * col("review_count")) / F.sum("review_count")


def _forecast_global_baseline(
    spark: SparkSession, history: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Fit a daily Poisson regression and return the `expected` global count per historical and forecast day.

    Each day is weighted by recency and by the cumulative share of reviews, so the empty years
    after an early outlier date have negligible weight.
    """
    history_days, effective_days = history.agg(
        F.max("age"), _effective_days_agg()
    ).first()
    calendar = (
        spark.range(-(history_days or 1), days, numPartitions=1)
        .select(col("id").cast("int").alias("offset"))
        .withColumn("date", date_add(lit(first_day), "offset"))
        .select("*", _build_calendar_features())
    )
    totals = history.groupBy("date").agg(
        F.sum("review_count").cast("double").alias("label")
    )
    train_df = balanced_join(
        calendar.filter("offset < 0"), totals, ["date"], "left"
    ).fillna({"label": _REVIEW_COUNT_EPSILON})
    cumulative_count = F.sum("label").over(Window.orderBy("offset")) + 1
    cumulative_share = cumulative_count / (
        F.sum("label").over(Window.partitionBy()) + 1
    )
    reg_param = PRIOR_DAYS / (effective_days or 1)
    estimator = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=reg_param,
        tol=1e-3,
        maxIter=MAX_TRAINING_STEPS,
    )
    model = estimator.fit(
        materialize(
            train_df.withColumn(
                "weight", cumulative_share * _recency_weight(CALENDAR_HALF_LIFE_DAYS)
            )
        )
    )
    if model.summary.numIterations >= MAX_TRAINING_STEPS:
        raise ArithmeticError(
            f"The calendar model did not converge in {MAX_TRAINING_STEPS} steps"
        )
    return model.transform(calendar).select(
        "offset", "date", col("prediction").alias("expected")
    )


def _build_state_date_spine(history: DataFrame, days: int) -> DataFrame:
    """Return each state's day offsets from its first review to the forecast end, with its level's `half_life`."""
    daily_reviews = F.sum("review_count") / _effective_days_agg()
    states = history.groupBy("state").agg(
        F.max("age").alias("age"), daily_reviews.alias("daily_reviews")
    )
    half_life = greatest(
        LEVEL_HALF_LIFE_REVIEWS / col("daily_reviews"), lit(MIN_LEVEL_HALF_LIFE_DAYS)
    )
    return states.select(
        "state",
        least(half_life, lit(MAX_LEVEL_HALF_LIFE_DAYS)).alias("half_life"),
        explode(sequence(-col("age"), lit(days - 1))).alias("offset"),
    )


def forecast_review_volume(
    reviews: DataFrame,
    businesses: DataFrame,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return daily forecast and actual distinct review counts from `first_day` for each state with history."""
    counts = materialize(
        state_daily_totals(reviews, businesses).select("state", "date", "review_count")
    )
    history, _ = split_by_date(
        counts.withColumn("age", datediff(lit(first_day), "date")), first_day
    )
    baseline = _forecast_global_baseline(reviews.sparkSession, history, first_day, days)
    series = (
        _build_state_date_spine(history, days)
        .transform(balanced_join, baseline, ["offset"])
        .transform(balanced_join, counts, ["state", "date"], "left")
        .fillna({"review_count": 0})
    )
    train_df, forecast_df = split_by_date(series, first_day)
    train_df = train_df.withColumn(
        "weight",
        F.sum("review_count").over(so_far(["state"]))
        * _recency_weight(col("half_life")),
    )
    weight = col("weight")
    level = try_divide(
        F.sum(weight * col("review_count")), F.sum(weight * col("expected"))
    )
    return balanced_join(
        forecast_df, train_df.groupBy("state").agg(level.alias("level")), ["state"]
    ).select(
        "state",
        "date",
        col("review_count").alias("actual_reviews"),
        coalesce(col("level") * col("expected"), lit(0.0)).alias("forecast_reviews"),
    )
