"""Star rating validation and good/bad labelling."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

MIN_STARS = 1.0
MAX_STARS = 5.0
BAD_RATING_THRESHOLD = 3.0


def is_valid_rating(stars_col: str = "stars") -> Column:
    """Check that a rating is between 1 and 5 inclusive. Return false for NaN and null for null."""
    return col(stars_col).between(MIN_STARS, MAX_STARS)


def valid_stars(stars_col: str = "stars") -> Column:
    """Replace invalid ratings with null so that aggregates skip them."""
    return when(is_valid_rating(stars_col), col(stars_col))


def is_bad_rating(
    stars_col: str = "stars", bad_below: float = BAD_RATING_THRESHOLD
) -> Column:
    """Check whether a rating is below the threshold. Return false for null and NaN."""
    return coalesce(col(stars_col) < bad_below, lit(False))


def bad_or_good(
    stars_col: str = "stars", bad_below: float = BAD_RATING_THRESHOLD
) -> Column:
    """Label ratings below the threshold as bad and all others, including null and NaN, as good."""
    return (
        when(is_bad_rating(stars_col, bad_below), "bad")
        .otherwise("good")
        .alias("bad_or_good")
    )
