"""Topic modelling of review text, with per-topic rating metrics for each business."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starledger.functions.ratings import is_bad_rating, is_valid_rating
from starledger.functions.text import words
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join
from starledger.operators.lda import LDA, TopicModel
from starledger.plans.models.training import SEED
from starledger.workspace import materialize, materialize_with_metrics

THEMES = 8
WORDS_PER_THEME = 8
# Each training pass scans the full corpus, regardless of its size.
TRAINING_PASSES = 20
# Terms are hashed into this many features, so the model size is independent of the vocabulary size.
WORD_FEATURES = 2**16
# Keep the prior small, or unused hash buckets would outweigh the terms of a small corpus.
FEATURE_PRIOR = 0.001
MIN_WORD_LETTERS = 3
MIN_WORD_REVIEWS = 5
# Words that appear in more than this fraction of reviews are treated as stop words.
MAX_WORD_SHARE = 0.2
# Words whose mean rating is more than this many stars from the corpus mean indicate sentiment, not a topic.
MAX_WORD_LEANING = 0.15
# LDA gives every topic a nonzero weight. Weights up to this fraction of a review's largest are treated as noise.
TRACE_SHARE = 0.25


def _build_vocabulary(
    documents: DataFrame, reviews: int, mean_stars: float
) -> DataFrame:
    """Return each topical `word` and its document frequency (`reviews`), using language-independent filters."""
    # Allow for sampling error, so that rare words are not mistaken for sentiment words.
    rating_bias = F.abs(col("stars") - mean_stars) - 1 / sqrt("reviews")
    return (
        documents.select("stars", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("reviews"), avg("stars").alias("stars"))
        .filter(col("reviews").between(MIN_WORD_REVIEWS, MAX_WORD_SHARE * reviews))
        .filter(
            (length("word") >= MIN_WORD_LETTERS) & (rating_bias <= MAX_WORD_LEANING)
        )
        .drop("stars")
    )


def _hash_term_frequencies(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each review with the hashed term frequencies of its vocabulary words as `features`."""
    review_columns = ["review", "business_id", "stars"]
    word_hashes = vocabulary.select("word", xxhash64("word").alias("code"))
    tokens = documents.select(
        *review_columns, posexplode_outer("words").alias("place", "word")
    )
    # Drop out-of-vocabulary tokens before grouping, but keep each review's first row so that no review is lost.
    encoded = balanced_join(tokens, word_hashes, ["word"], "left").filter(
        "code IS NOT NULL OR coalesce(place, 0) = 0"
    )
    grouped = encoded.groupBy(*review_columns).agg(collect_list("code").alias("codes"))
    return (
        HashingTF(inputCol="codes", outputCol="features", numFeatures=WORD_FEATURES)
        .transform(grouped)
        .drop("codes")
    )


def _describe_topics(model: TopicModel, vocabulary: DataFrame) -> DataFrame:
    """Return each `topic` with its `top_words`: the most frequent vocabulary word for each of its top features."""
    # `hash` is the function that `HashingTF` applies to a long integer.
    word_features = vocabulary.withColumn(
        "feature", pmod(F.hash(xxhash64("word")), lit(WORD_FEATURES))
    )
    by_topic = posexplode(lit(model.leading_features(WORDS_PER_THEME))).alias(
        "topic", "features"
    )
    top_features = (
        vocabulary.sparkSession.range(1)
        .select(by_topic)
        .selectExpr("topic", "posexplode(features) AS (place, feature)")
    )
    return (
        balanced_join(word_features, top_features, ["feature"])
        .groupBy("topic", "place")
        .agg(max_by("word", struct("reviews", "word")).alias("word"))
        .groupBy("topic")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], ", "
            ).alias("top_words")
        )
    )


def _infer_topics(
    documents: DataFrame, vocabulary: DataFrame, themes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit LDA and return the reviews with their topic distribution (`mix`), and the top words of each topic.

    The distribution is all zeros for a review with no vocabulary words.
    """
    if vocabulary.isEmpty():
        return documents.withColumn("mix", lit([0.0])), vocabulary.selectExpr(
            "0 AS topic", "word AS top_words"
        )
    term_frequencies = materialize(_hash_term_frequencies(documents, vocabulary))
    # A near-zero learning offset makes the first pass fully replace the random initialisation.
    optimizer_params = {
        "maxIter": TRAINING_PASSES,
        "subsamplingRate": 1.0,
        "learningOffset": 1e-9,
    }
    model = LDA(
        k=themes, seed=SEED, topicConcentration=FEATURE_PRIOR, **optimizer_params
    ).fit(term_frequencies)
    return model.with_mix(term_frequencies), _describe_topics(model, vocabulary)


def _compute_topic_weights(doc_topics: DataFrame) -> DataFrame:
    """Return one row per review and significant `topic`, with weights normalised to sum to 1 per review."""
    pruned_mix = transform(
        "mix", lambda x: when(x > TRACE_SHARE * array_max("mix"), x).otherwise(0.0)
    )
    total = aggregate("mix", lit(0.0), lambda acc, x: acc + x)
    return (
        doc_topics.withColumn("mix", pruned_mix)
        .withColumn("total", total)
        .select(
            "*",
            posexplode_outer(when(col("total") > 0, col("mix"))).alias("topic", "part"),
        )
        .withColumn("weight", coalesce(try_divide("part", "total"), lit(1.0)))
        .filter("weight > 0")
    )


def compute_review_topics(
    reviews: DataFrame, businesses: DataFrame, themes: int = THEMES
) -> DataFrame:
    """Run latent Dirichlet allocation on deduplicated reviews and return one row per business and topic.

    `review_weight` is the topic's fractional review count. `good_share` and `bad_share` are the
    topic's share of the business's good and bad reviews respectively. `stars_lift` is the topic's
    weighted mean rating minus the business's mean rating. Reviews with no vocabulary words are
    counted under a null `topic`.
    """
    rated = filter_not_null(reviews, "business_id", "text").filter(is_valid_rating())
    indexed = rated.withColumn("review", monotonically_increasing_id())
    tokenized = indexed.select(
        "review", "business_id", "stars", words("text").alias("words")
    )
    documents, metrics = materialize_with_metrics(
        tokenized, reviews="count(*)", stars="avg(stars)"
    )
    doc_topics, topic_words = _infer_topics(
        documents,
        materialize(_build_vocabulary(documents, metrics.reviews, metrics.stars)),
        themes,
    )
    weight = col("weight")
    totals = (
        _compute_topic_weights(doc_topics)
        .groupBy("business_id", "topic")
        .agg(
            F.sum(weight).alias("review_weight"),
            F.sum(weight * is_bad_rating().cast("int")).alias("bad"),
            F.sum(weight * (~is_bad_rating()).cast("int")).alias("good"),
            F.sum(weight * col("stars")).alias("stars"),
        )
    )

    def sum_per_business(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("business_id"))

    stars_avg = try_divide("stars", "review_weight")
    business_names = businesses.groupBy("business_id").agg(
        F.min("name").alias("business_name")
    )
    totals_with_words = balanced_join(totals, topic_words, ["topic"], "left")
    return balanced_join(
        totals_with_words, business_names, ["business_id"], "left"
    ).select(
        "business_id",
        "business_name",
        "topic",
        "top_words",
        "review_weight",
        try_divide("good", sum_per_business("good")).alias("good_share"),
        try_divide("bad", sum_per_business("bad")).alias("bad_share"),
        stars_avg.alias("stars_avg"),
        (
            stars_avg
            - try_divide(sum_per_business("stars"), sum_per_business("review_weight"))
        ).alias("stars_lift"),
    )
