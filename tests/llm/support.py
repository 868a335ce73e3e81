"""Synthetic text and helpers for the corpus tests."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0",
    "ÉTÉ été Σ 寿司😀" * 40,
    "z" * 70_000,
    "la " * 500,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a sequence of random words specific to `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly selected words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng.getrandbits(40), 1) + "q"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_dataframe(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `extra_columns`, columns that collide with the operators' internal names, and one that needs escaping."""
    default_columns = [
        "version",
        "document",
        "digest",
        "start",
        "count",
        "col",
        "_word",
        "a.`b",
    ]
    return df.select(
        "*", *[lit("mine").alias(name) for name in [*default_columns, *extra_columns]]
    )


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    """Collect `column` into a dict keyed by the `key` column."""
    return {row[key]: row[column] for row in df.collect()}
