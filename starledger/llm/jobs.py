"""Corpus jobs that each run one operator over a full table in the data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.chat_rotation import render_chat_perspectives
from starledger.llm.chunk_dedup import remove_duplicate_passages
from starledger.llm.cover_search import top_inner_products
from starledger.llm.decontamination import find_contamination
from starledger.llm.line_templates import drop_template_lines
from starledger.llm.masked_scoring import score_documents, train_masked_model
from starledger.llm.near_dedup.join import find_near_duplicate_groups
from starledger.llm.ordinal_quality import grade_documents, train_quality_model
from starledger.llm.retrieval_packing import pack_documents, split_into_pieces
from starledger.llm.tables import CLEAN_GRADE, read_corpus_table, read_ratings
from starledger.llm.url_filter import ALLOW, BLOCK, build_rule_index, classify_urls

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def get_default_tokenizer_path() -> str:
    """Return the path to the tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document with its removed spans."""
    return remove_duplicate_passages(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs)).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return render_chat_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches for every 100th embedding id by fixed-point inner product (10 fractional bits)."""
    fixed_point_sql = (
        "if(abs(value) < double('infinity'), floor(1024 * double(value)), NULL)"
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, value -> {fixed_point_sql}) AS embedding"
    )
    matches = top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
    return matches.selectExpr(
        "query_id", "rank", "vec_id", "try_cast(score AS long) AS score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark passages, with a hash of the matching item ids."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected quality grade and whether it is more likely clean than not."""
    docs = _read_documents(spark, data_dir)
    return grade_documents(
        docs, train_quality_model(docs, read_ratings(spark, data_dir)), CLEAN_GRADE
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_template_lines(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page. Unmatched pages are allowed."""
    rule_index = build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    classified_pages = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rule_index
    )
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position and token id checksum."""
    sequences = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_file or get_default_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    return split_into_pieces(sequences).drop("token_ids")
