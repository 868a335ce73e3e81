"""Enrich reviews and tips with business and author attributes.

Every review and tip is preserved: an unmatched or null join key gives null attributes. A key with
multiple dimension rows fans out to one output row per match; use `conflicting_keys` to find such keys.
Columns listed in `totals` hold sums or counts per user and business, and are scaled by that fan-out.
"""

from pyspark.sql import DataFrame

from starledger.operators.joins import enrich

# The dimension columns that each view selects, mapped to their output names.
REVIEW_BUSINESS_DETAILS = {
    "city": "city",
    "state": "state",
    "name": "name",
    "stars": "business_stars",
}
REVIEW_AUTHOR_DETAILS = {
    "name": "user_name",
    "review_count": "user_review_count",
    "member_since": "member_since",
    "average_stars": "user_average_stars",
}
TIP_AUTHOR_DETAILS = {
    name: name for name in ("review_count", "member_since", "average_stars")
}
TIP_BUSINESS_DETAILS = {"stars": "business_stars"}


def reviews_with_business(
    reviews: DataFrame, businesses: DataFrame, *totals: str
) -> DataFrame:
    """Enrich reviews with the business's location, name and stored rating, dropping the review text."""
    return enrich(
        reviews.drop("text"), businesses, "business_id", REVIEW_BUSINESS_DETAILS, totals
    )


def reviews_with_author(
    reviews: DataFrame, users: DataFrame, *totals: str
) -> DataFrame:
    """Enrich reviews with the author's name and profile statistics."""
    return enrich(reviews, users, "user_id", REVIEW_AUTHOR_DETAILS, totals)


def tips_with_author(tips: DataFrame, users: DataFrame, *totals: str) -> DataFrame:
    """Enrich tips with the author's profile statistics, dropping the tip text."""
    return enrich(tips.drop("text"), users, "user_id", TIP_AUTHOR_DETAILS, totals)


def tips_with_business(
    tips: DataFrame, businesses: DataFrame, *totals: str
) -> DataFrame:
    """Enrich tips with the business's stored rating."""
    return enrich(tips, businesses, "business_id", TIP_BUSINESS_DETAILS, totals)


def review_view(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame, *totals: str
) -> DataFrame:
    """Enrich reviews with both business and author attributes."""
    return reviews_with_author(
        reviews_with_business(reviews, businesses, *totals), users, *totals
    )


def tip_view(
    tips: DataFrame, businesses: DataFrame, users: DataFrame, *totals: str
) -> DataFrame:
    """Enrich tips with both author and business attributes."""
    return tips_with_business(
        tips_with_author(tips, users, *totals), businesses, *totals
    )
