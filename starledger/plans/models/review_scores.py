"""Classifiers that train on and score deduplicated reviews using a time-based split."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnull, length, lit, regexp_count

from starledger.functions.ratings import (
    MAX_STARS,
    MIN_STARS,
    bad_or_good,
    is_valid_rating,
    valid_stars,
)
from starledger.functions.text import list_entries, words
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.plans.models.training import (
    FIRST_SCORED_DAY,
    feature_vector,
    fit_classifier,
    log_count,
    split_by_date,
)
from starledger.workspace import materialize

# Words are hashed into this many features, so the model's size does not grow with the vocabulary.
NUM_WORD_FEATURES = 2**16


def predict_review_labels(
    reviews: DataFrame, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return each held-out review's true label and its probability of `bad`, predicted from text alone."""
    tokenised = (
        filter_not_null(reviews, "text", "date")
        .filter(is_valid_rating())
        .withColumn("words", words("text"))
    )
    hashed = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    ).transform(tokenised)
    examples = hashed.select("review_id", "date", bad_or_good(), "features")
    train_df, test_df = split_by_date(materialize(examples), first_scored_day)
    predict = fit_classifier(
        train_df, col("bad_or_good") == "bad", penalty=0.02, sparsity=0.3
    )
    return predict(test_df).select(
        "review_id", "date", "bad_or_good", col("probability").alias("bad_probability")
    )


def _aggregate_author_profiles(users: DataFrame) -> DataFrame:
    """Return one profile per user ID, taking the maximum of each metric across duplicate rows."""
    return users.groupBy("user_id").agg(
        F.max("review_count").alias("author_reviews"),
        F.max("useful").alias("author_votes"),
        F.max("fans").alias("author_fans"),
        F.max(array_size(list_entries("elite"))).alias("author_elite_years"),
    )


def predict_review_usefulness(
    reviews: DataFrame, users: DataFrame, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return whether each held-out review was voted useful, and the probability predicted without its votes."""
    # Extract text features before the join to avoid shuffling the full text.
    review_features = filter_not_null(reviews, "date", "useful").select(
        "review_id",
        "user_id",
        "date",
        (col("useful") > 0).alias("voted_useful"),
        valid_stars().alias("stars"),
        length("text").alias("characters"),
        regexp_count("text", lit("[.!?]+")).alias("sentences"),
        regexp_count("text", lit("[0-9]+")).alias("figures"),
    )
    features = feature_vector(
        col("stars"),
        col("stars").isin(MIN_STARS, MAX_STARS),
        isnull("stars"),
        isnull("author_reviews"),
        *map(log_count, ("characters", "sentences", "figures")),
        *map(
            log_count,
            ("author_reviews", "author_votes", "author_fans", "author_elite_years"),
        ),
    )
    enriched = balanced_join(
        review_features, _aggregate_author_profiles(users), ["user_id"], "left"
    )
    examples = enriched.select("review_id", "date", "voted_useful", features)
    train_df, test_df = split_by_date(materialize(examples), first_scored_day)
    predict = fit_classifier(train_df, col("voted_useful"), penalty=0.003)
    return predict(test_df).select(
        "review_id",
        "date",
        "voted_useful",
        col("probability").alias("useful_probability"),
    )
