"""Word frequencies in good and bad reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count_if, explode

from starledger.functions.ratings import is_bad_rating, is_valid_rating
from starledger.functions.text import words

MIN_WORD_REVIEWS = 10


def review_words_by_label(
    reviews: DataFrame, min_reviews: int = MIN_WORD_REVIEWS
) -> DataFrame:
    """Count the bad and good reviews containing each word that appears in at least `min_reviews` reviews.

    Expects deduplicated reviews and counts only those with a valid rating.
    """
    total_reviews = col("bad_reviews") + col("good_reviews")
    return (
        reviews.filter(is_valid_rating())
        .select(
            is_bad_rating().alias("bad"),
            explode(array_distinct(words("text"))).alias("word"),
        )
        .groupBy("word")
        .agg(
            count_if("bad").alias("bad_reviews"),
            count_if(~col("bad")).alias("good_reviews"),
        )
        .filter(total_reviews >= min_reviews)
        .withColumn("bad_share", col("bad_reviews") / total_reviews)
    )
