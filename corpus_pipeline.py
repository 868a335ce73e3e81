"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is materialized
as Parquet in shared storage, so losing an executor never forces an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starledger.llm.decontamination import find_contamination
from starledger.llm.jobs import END_OF_DOCUMENT_ID, get_default_tokenizer_path
from starledger.llm.line_templates import drop_template_lines
from starledger.llm.near_dedup.join import drop_near_duplicates
from starledger.llm.ordinal_quality import grade_documents, train_quality_model
from starledger.llm.retrieval_packing import pack_documents, split_into_pieces
from starledger.llm.tables import CLEAN_GRADE, read_corpus_table, read_ratings
from starledger.session import build_session
from starledger.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels in `sf_dir` and keep documents more likely clean than junk or toxic.

    Null text is scored as empty. If there are no usable labels, all documents are kept.
    """
    model = train_quality_model(docs, read_ratings(spark, sf_dir))
    return (
        grade_documents(docs, model, CLEAN_GRADE)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but their first document, and update `n_chars` for modified texts.

    A document is dropped only if the removal leaves it blank. Texts that were already null or blank are kept.
    """
    is_unchanged = col("n_dropped") == 0
    return (
        drop_template_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Documents with no words or no ID are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Documents with no words are kept."""
    flagged_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, treating null text as empty, and return each piece with its position and `token_ids`."""
    return split_into_pieces(
        pack_documents(docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_template_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    In every stage, duplicate rows are kept or dropped together, nulls in other columns pass through,
    input columns outside `DOCUMENT_COLUMNS` are dropped, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder that holds the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new Parquet table for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
