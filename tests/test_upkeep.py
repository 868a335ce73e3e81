"""Tests for table maintenance: idempotency, replays, failure recovery and compaction."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starledger.plans.quality.jobs import validate_reviews
from starledger.plans.quality.validation import REVIEW_RULES
from starledger.plans.upkeep import jobs, merging, refresh, sql
from starledger.sources import folders, stored
from starledger.sources.stored import KeyedTable
from starledger.sources.tables import read_distinct, read_table
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    day,
    create_dataframe,
    table,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, "key string, value int", rows)


def test_change_replaces_or_deletes_all_rows_for_key(pairs, tmp_path):
    target = KeyedTable.like(pairs(), str(tmp_path), ["key"])
    assert_rows_equal(target.read(), [])
    target.initialise(
        pairs(("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1), (None, 1))
    )
    target.initialise(pairs(("ignored", 0)))
    target.upsert(pairs(("a", 3), (None, None), ("d", 1)))
    target.replace(pairs(("c", 0), ("d", 0), ("e", 0)).select("key"), pairs(("d", 2)))

    assert_rows_equal(
        target.read(), [("a", 3), ("b", 1), ("b", 2), ("d", 2), (None, None)]
    )
    assert_rows_equal(
        target.read(before=2),
        [("a", 3), ("b", 1), ("b", 2), ("c", 1), ("d", 1), (None, None)],
    )
    assert_rows_equal(
        target.read(among=pairs(("c", 0), ("d", 0), (None, 0)).select("key")),
        [("d", 2), (None, None)],
    )


def test_step_without_commit_marker_is_ignored_and_overwritten(pairs, tmp_path):
    target = KeyedTable.like(pairs(), str(tmp_path), ["key"])
    target.initialise(pairs(("a", 1)))
    pairs(("a", 99), ("half", 99)).withColumn("_live", lit(True)).write.parquet(
        str(tmp_path / "changes/step=1")
    )
    assert_rows_equal(target.read(), [("a", 1)])
    target.upsert(pairs(("b", 2)))
    assert_rows_equal(target.read(), [("a", 1), ("b", 2)])


def test_changes_are_compacted_into_snapshot_and_remain_replayable(
    pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER_CHANGES", 3)
    target = KeyedTable.like(pairs(), str(tmp_path), ["key"], buckets=1)
    for step in (1, 2, 3, 3):
        target.upsert(pairs(("latest", step), (f"own{step}", step)), step)
    assert all("/snapshots/step=3/" in file for file in target.read().inputFiles())
    assert_rows_equal(
        target.read(), [("latest", 3), ("own1", 1), ("own2", 2), ("own3", 3)]
    )
    assert_rows_equal(target.read(before=3), [("latest", 2), ("own1", 1), ("own2", 2)])


def test_single_key_access_prunes_other_buckets_regardless_of_history_length(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER_CHANGES", 4)
    original_glob, glob_results = folders.glob, []
    monkeypatch.setattr(
        folders,
        "glob",
        lambda *args: glob_results.append(original_glob(*args)) or glob_results[-1],
    )
    initial_rows = [(f"key{i}", 0) for i in range(400)]
    KeyedTable.like(pairs(), str(tmp_path), ["key"], buckets=20).initialise(
        pairs(*initial_rows)
    )
    target = KeyedTable.like(pairs(), str(tmp_path), ["key"], buckets=3)
    for step in range(1, 10):
        target.upsert(pairs(("busy", step)))

    lookup_result = target.read(among=pairs(("busy", 0)).select("key"))
    assert_rows_equal(lookup_result, [("busy", 9)])
    assert_rows_equal(target.read(), [*initial_rows, ("busy", 9)])
    (bucket,) = {folder.name for folder in tmp_path.glob("changes/*/key_bucket=*")}
    scanned_dirs = {
        "/".join(file.split("/")[-4:-1]) for file in lookup_result.inputFiles()
    }
    assert scanned_dirs == {f"snapshots/step=8/{bucket}", f"changes/step=9/{bucket}"}
    assert [
        folder.name for folder in tmp_path.glob("snapshots/step=[1-9]/key_bucket=*")
    ] == [bucket] * 2
    assert list(map(len, glob_results)) == [20] + [1] * 11


@pytest.mark.parametrize(
    "job",
    [jobs.business_upsert, jobs.daily_stats_refresh, jobs.business_rating_history],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        getattr(sql, job.__name__.upper()),
    )


def test_merge_resumes_after_failure_in_third_month(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write_marker = folders.write_marker

    def fail_in_third_month(session, path):
        if "/step=3/" in path:
            raise OSError("power cut")
        original_write_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "write_marker", fail_in_third_month)
        jobs.review_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        jobs.review_merge(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        sql.REVIEW_MERGE,
    )


def test_out_of_order_merge_does_not_overwrite_newer_records(
    spark, awkward_dir, tmp_path
):
    updates = read_table(spark, awkward_dir, "review_updates")
    target = merging.get_or_create_target(
        read_distinct(spark, awkward_dir, "reviews"), "review_id", str(tmp_path)
    )
    is_before_cutoff = col("delivered_on") < date(2025, 2, 1)
    for condition in (~is_before_cutoff, is_before_cutoff, is_before_cutoff):
        merging.upsert_records(target, updates.filter(condition))
    assert_matches_sql(
        target.read().drop("delivered_on"), awkward_dir, sql.REVIEW_MERGE
    )


def test_incremental_refresh_writes_only_affected_dates(spark, tmp_path):
    initial_rows = [
        ("still", 0, 4.0),
        ("moved", 1, 2.0),
        ("mended", 2, NAN),
        ("beside", 2, 5.0),
    ]
    changes = [("moved", 3, 2.0), ("mended", 2, 1.0)]
    reviews = table(
        spark,
        "reviews",
        [
            dict(review_id=key, date=day(n), stars=stars)
            for key, n, stars in initial_rows
        ],
    )
    updates = table(
        spark,
        "review_updates",
        [
            dict(
                update_id=n,
                delivered_on=day(9),
                review_id=key,
                date=day(n),
                stars=stars,
            )
            for key, n, stars in changes
        ],
    )
    businesses = table(spark, "businesses", [])
    report = refresh.get_or_create_daily_report(reviews, businesses, str(tmp_path))
    refresh.refresh_daily_report(report, reviews, updates, businesses)

    expected = [
        (day(0), 4.0, None, 1, False),
        (day(2), 3.0, None, 2, True),
        (day(3), 2.0, None, 1, True),
    ]
    assert_rows_equal(report.read(), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "changes")).select("date"),
        [(day(1),), (day(2),), (day(3),)],
    )


def test_every_distinct_review_is_either_valid_or_quarantined(
    spark, awkward_dir, tmp_path
):
    validate_reviews(spark, awkward_dir, str(tmp_path))
    valid, quarantined = (
        spark.read.parquet(f"{tmp_path}/validated_reviews/verdict={verdict}")
        for verdict in ("valid", "quarantined")
    )
    assert_rows_equal(valid.select(*REVIEW_RULES).distinct(), [(False,) * 5])
    assert_matches_sql(
        valid.union(quarantined).drop(*REVIEW_RULES),
        awkward_dir,
        "SELECT DISTINCT * FROM reviews",
    )


def test_rebuilt_star_schema_preserves_referential_integrity(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        jobs.build_star_schema(spark, awkward_dir, str(tmp_path))
    tables = {
        folder.name: spark.read.parquet(str(folder))
        for folder in (tmp_path / "star_schema").iterdir()
    }
    for fact, dims in {
        "review": ["business", "user"],
        "tip": ["business", "user"],
        "checkin": ["business"],
    }.items():
        for dim in dims:
            fact_df = tables[f"fact_{fact}"]
            assert (
                fact_df.join(tables[f"dim_{dim}"], f"{dim}_key").count()
                == fact_df.count()
                > 0
            )
    dim_business = (
        tables["dim_business"].filter("business_id IS NOT NULL").drop("business_key")
    )
    assert (
        dim_business.exceptAll(read_distinct(spark, awkward_dir, "businesses")).count()
        == 0
    )
