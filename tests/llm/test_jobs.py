"""End-to-end tests for the corpus jobs and pipeline."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from starledger.llm import jobs, sql
from starledger.llm.tables import read_corpus_table
from starledger.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_dataframe


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicates,
        jobs.nearest_vectors,
        jobs.benchmark_overlap,
        jobs.url_verdicts,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), sample_dir, getattr(sql, job.__name__.upper())
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.deduplicated_passages,
        jobs.pseudo_likelihoods,
        jobs.quality_grades,
        jobs.deduplicated_lines,
    ],
)
def test_job_returns_every_document_once(spark, sample_dir, job):
    ids = read_corpus_table(spark, sample_dir, "documents").select("doc_id")
    assert_rows_equal(job(spark, sample_dir).select("doc_id"), ids.collect())


def write_corpus(
    spark, corpus_dir: Path, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    docs_df = documents(spark, docs).withColumns(metadata_columns)
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "kept", "contaminated", "n_dropped"
        ),
        "labels": create_dataframe(
            spark, "doc_id long, quality int, toxic int", labels
        ),
        "benchmark": create_dataframe(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # Synthetic corpus: toxic text, low-quality text, a footer, a near-duplicate, a footer-only document,
    # a leaked benchmark item, and a passage shared by six documents with different headings.
    texts = {
        n: generate_text(n, 80) + "\nPowered by Nothing" * (n < 9) for n in range(100)
    }
    texts |= {n: f"{generate_text(n, 80)} nincompoop" for n in range(100, 160)}
    texts |= {n: f"{generate_text(n, 1)}$$ " * 80 for n in range(160, 220)}
    texts |= {
        300: "Powered by Nothing",
        301: f"{texts[50]} again",
        302: f"{generate_text(302, 60)} {generate_text(999, 20)}",
    }
    texts |= {
        n: f"{generate_text(n, 4)}\n{generate_text(400, 76)}" for n in range(400, 406)
    }
    labels = [(n, int(n < 160), int(100 <= n < 160)) for n in range(220) if n % 4] + [
        (300, 1, 0)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, list(texts.items()), labels, [(1, generate_text(999, 12))]
    )

    docs, removed_ids = read_corpus_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        removed_ids[name] = sorted(
            row.doc_id for row in input_docs.join(docs, "doc_id", "left_anti").collect()
        )
    assert list(removed_ids.values()) == [list(range(100, 220)), [300], [301], [302]]
    expected = {0: texts[0], 400: texts[400]} | {
        n: generate_text(n, 80) for n in range(1, 100)
    }
    expected |= {n: generate_text(n, 4) for n in range(401, 406)}
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected.items()],
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).filter("start = 0").select("doc_id"),
        [(n,) for n in expected],
    )


def test_preserves_unique_lines_when_longer_shared_passage_is_removed(spark, tmp_path):
    # Synthetic documents: six have unique text followed by a longer shared passage; the last has only the passage.
    passage = generate_text(50, 90)
    unique_texts = {n: generate_text(n, 60) for n in range(6)}
    texts = {n: f"{text}\n{passage}" for n, text in unique_texts.items()} | {
        6: f" \n{passage}"
    }
    corpus_dir = write_corpus(spark, tmp_path, list(texts.items()), [], [])
    stripped = corpus_pipeline.strip_template_lines(
        spark, read_corpus_table(spark, corpus_dir, "documents"), corpus_dir
    )
    expected = unique_texts | {0: texts[0]}
    assert_rows_equal(
        stripped.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected.items()],
    )


@pytest.mark.parametrize(
    "docs",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (20, "twice"), (20, "twice")]],
    ids=len,
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, docs):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [(0, None, None)][: len(docs)],
        [(None, None)][: len(docs)],
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).filter("start = 0").select("doc_id"),
        [(n,) for n, _ in docs],
    )
