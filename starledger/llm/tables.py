"""Readers for the corpus tables, each stored in the data directory as a `<table>.parquet` file or directory.

| Table | Columns that the jobs read |
| --- | --- |
| `documents` | `doc_id`, `text`, `n_chars` |
| `labels` | `doc_id`, `quality` and `toxic`, each 0 or 1 |
| `benchmark` | `item_id`, `text` |
| `conversations` | `conv_id`, `turn`, `role`, `text` |
| `embeddings` | `vec_id`, `embedding` |
| `pages` | `page_id`, `url` |
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

TOXIC_GRADE, JUNK_GRADE, CLEAN_GRADE = 0, 1, 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as a single `grade`: toxic, junk or clean, or null if a required label is missing."""
    toxic, quality = col("toxic"), col("quality")
    grade = (
        when(toxic == 1, TOXIC_GRADE)
        .when((toxic == 0) & (quality == 0), JUNK_GRADE)
        .when((toxic == 0) & (quality == 1), CLEAN_GRADE)
    )
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
