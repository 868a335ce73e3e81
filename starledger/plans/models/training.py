"""Shared training utilities: date-based train/score splits and binary logistic regression."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, lit, log1p

from starledger.workspace import new_folder

FIRST_SCORED_DAY = date(2024, 1, 1)
TRAINING_TOLERANCE = 1e-4
# Reaching this iteration limit raises an error instead of returning an unconverged model.
MAX_TRAINING_STEPS = 1_000
SEED = 7

Scorer = Callable[[DataFrame], DataFrame]


def split_by_date(
    rows: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (before `first_scored_day`) and a scoring set, dropping null dates."""
    return rows.filter(col("date") < first_scored_day), rows.filter(
        col("date") >= first_scored_day
    )


def log_count(count: Column | str) -> Column:
    """Return log(1 + count), treating null and negative counts as 0."""
    return log1p(greatest(count, lit(0)))


def feature_vector(*features: Column) -> Column:
    """Assemble numeric or boolean columns into a `features` vector, replacing nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*values)).alias("features")


def fit_classifier(
    train_df: DataFrame, label: Column, penalty: float, sparsity: float = 0.0
) -> Scorer:
    """Fit a binary classifier on `features` and return a scorer that appends the positive-class `probability`.

    `sparsity` is the L1 ratio of the elastic net penalty. With an empty training set, every row
    scores 0.5. Training runs until the loss converges.
    """
    if train_df.isEmpty():
        return lambda rows: rows.withColumn("probability", lit(0.5))
    estimator = LogisticRegression(
        family="binomial",
        regParam=penalty,
        elasticNetParam=sparsity,
        maxIter=MAX_TRAINING_STEPS,
        tol=TRAINING_TOLERANCE,
    )
    fitted_model = estimator.fit(
        train_df.select("features", label.cast("double").alias("label"))
    )
    if fitted_model.summary.totalIterations >= MAX_TRAINING_STEPS:
        raise ArithmeticError(
            f"The classifier did not converge in {MAX_TRAINING_STEPS} steps"
        )
    # Save and reload the model: a freshly fitted one serializes its training session into every scoring task.
    path = new_folder(train_df.sparkSession, "model")
    fitted_model.save(path)
    model = LogisticRegressionModel.load(path)

    def score(rows: DataFrame) -> DataFrame:
        return model.transform(rows).select(
            *rows.columns, vector_to_array("probability")[1].alias("probability")
        )

    return score
