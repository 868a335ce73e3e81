"""Tests for streaming jobs: late data, duplicates across micro-batches and mid-batch failures."""

import time
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starledger.catalog import get_module_jobs
from starledger.operators.dedup import deduplicate_stream_rows
from starledger.session import session_settings
from starledger.sources.schemas import ENTITY_SCHEMAS
from starledger.streaming import jobs, records, reports, sql
from starledger.streaming.feeds import backfill, read_table_stream
from starledger.streaming.runner import STATE_SETTINGS, StreamJob
from tests.support import assert_matches_sql, assert_rows_equal, day, table


class FileStreamSource:
    """An input directory that tests write files to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, name, **limits):
        self.spark = spark
        self.name = name
        self.folder = folder / name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), name, **limits)

    def deliver(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.parquet(
            str(self.folder / str(next(self.numbers)))
        )


def visit(number, **values):
    return dict(
        user_id="u",
        business_id="b",
        date=None if number is None else day(number),
        **values,
    )


@pytest.mark.parametrize("name", get_module_jobs(jobs))
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = get_module_jobs(jobs)[name]
    original_store_batch = StreamJob._store_batch

    def store_then_fail(self, batch, batch_id):
        original_store_batch(self, batch, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamJob, "_store_batch", store_then_fail)
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), awkward_dir, getattr(sql, name.upper())
    )


def test_resumed_backfill_processes_all_previously_staged_chunks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail(self):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StreamJob, "catch_up", fail)
        backfill(
            spark,
            awkward_dir,
            ["tips"],
            str(tmp_path),
            reports.tip_compliments,
            instalments=3,
        )
    result = backfill(
        spark,
        awkward_dir,
        ["tips"],
        str(tmp_path),
        reports.tip_compliments,
        instalments=1,
    )
    assert_matches_sql(result, awkward_dir, sql.STREAM_TIP_COMPLIMENTS)


def test_late_review_updates_running_stats_only_from_its_date_onward(spark, tmp_path):
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    job = reports.running_review_stats(reviews.stream, str(tmp_path / "job"))
    reviews.deliver(
        visit(0, review_id="first", stars=5), visit(900, review_id="last", stars=3)
    )
    job.catch_up()
    assert_rows_equal(
        job.result(), [("u", "b", day(0), 5.0, 1), ("u", "b", day(900), 4.0, 2)]
    )

    reviews.deliver(
        visit(5, review_id="late", stars=1), visit(0, review_id="first", stars=5)
    )
    job.catch_up()
    assert_rows_equal(
        job.result(),
        [
            ("u", "b", day(0), 5.0, 1),
            ("u", "b", day(5), 3.0, 2),
            ("u", "b", day(900), 3.0, 3),
        ],
    )
    rewritten = spark.read.parquet(str(tmp_path / "job/days/changes/step=2"))
    assert_rows_equal(rewritten.select("date"), [(day(5),), (day(900),)])


def test_streaming_deduplication_matches_batch_semantics(spark, tmp_path):
    reviews = FileStreamSource(spark, tmp_path, "reviews", max_batch_bytes=1)
    for row in [
        dict(stars=0.0),
        dict(stars=-0.0),
        dict(text=""),
        {},
        dict(review_id="x"),
        dict(user_id="x"),
        {},
    ]:
        reviews.deliver(row)
    job = records.reviews_with_business(
        reviews.stream, table(spark, "businesses", []), str(tmp_path / "job")
    )
    job.catch_up()
    assert len(list(tmp_path.glob("job/reviews/step=*"))) == 7
    assert job.result().count() == 5


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    tips = FileStreamSource(spark, tmp_path, "tips")
    tips.deliver(*[visit(0, text="again")] * 100_000, visit(0, text="once"))
    writer = deduplicate_stream_rows(tips.stream).writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("text"),
        [("again",), ("once",)],
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_review_tip_join_is_independent_of_arrival_order(spark, tmp_path):
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = records.review_tip_pairs(
        reviews.stream, tips.stream, str(tmp_path / "job"), within_days=2
    )
    tips.deliver(*map(visit, range(0, 9, 2)))
    job.catch_up()
    reviews.deliver(*map(visit, range(9)))
    job.catch_up()
    tips.deliver(*map(visit, range(9)))
    job.catch_up()
    expected = [
        (day(review), day(tip))
        for review in range(9)
        for tip in range(9)
        if 0 <= tip - review <= 2
    ]
    assert_rows_equal(job.result().select("review_date", "tip_date"), expected)


def test_review_tip_join_distributes_hot_key_and_is_idempotent_on_replay(
    spark, tmp_path
):
    def make_skewed_rows(ids):
        return [
            {**visit(0, text=str(n)), "user_id": "u" if n % 3 == 0 else f"u{n}"}
            for n in ids
        ]

    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = records.review_tip_pairs(
        reviews.stream, tips.stream, str(tmp_path / "job"), tile_rows=10
    )
    for ids in (range(300), range(150, 600)):
        reviews.deliver(
            *[{**row, "review_id": row["text"]} for row in make_skewed_rows(ids)]
        )
        tips.deliver(
            *[
                {**row, "compliment_count": int(row["text"])}
                for row in make_skewed_rows(ids)
            ]
        )
        if ids.start:
            with pytest.raises(StreamingQueryException, match="division by zero"):
                replace(
                    job, store=lambda batch, step: job.store(batch, step) or 1 / 0
                ).catch_up()
        job.catch_up()

    expected = [
        (str(a), b)
        for a in range(600)
        for b in range(600)
        if a == b or a % 3 == b % 3 == 0
    ]
    assert_rows_equal(job.result().select("review_id", "compliment_count"), expected)
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("job/pairs/step=2/part-*")
    ]
    assert max(rows_per_task) < 0.25 * sum(rows_per_task)


def test_review_tip_join_shuffles_reviews_once_without_extra_materialization(
    spark, tmp_path, monkeypatch
):
    tiled_join = records.tiled_join
    materialize = records.materialize
    left_inputs = []
    materialized = []
    monkeypatch.setattr(
        records,
        "tiled_join",
        lambda *args: left_inputs.append(args[0]) or tiled_join(*args),
    )
    monkeypatch.setattr(
        records,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = records.review_tip_pairs(reviews.stream, tips.stream, str(tmp_path / "job"))
    reviews.deliver(*map(visit, range(100)))
    tips.deliver(visit(50))
    job.catch_up()
    assert_rows_equal(
        job.result().select("review_date"), [(day(number),) for number in range(43, 51)]
    )
    assert [df.count() for df in left_inputs] == [100]
    assert sum(df.count() for df in materialized if "digest" in df.columns) == 0


def test_review_tip_join_reads_batch_once_and_unpersists_it(spark, tmp_path):
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = records.review_tip_pairs(reviews.stream, tips.stream, str(tmp_path / "job"))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for source in (reviews, tips):
        source.deliver(*map(visit, range(20)))
        query = job._start(availableNow=True)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 20
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_stored_tips_can_be_read_without_scanning_most_reviews(spark, tmp_path):
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    for source in (reviews, tips):
        source.deliver(*map(visit, range(400)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records.review_tip_pairs(
            reviews.stream, tips.stream, str(tmp_path / "job")
        ).catch_up()
    feeds_per_file = [
        pq.read_table(file)["feed"].to_pylist()
        for file in tmp_path.glob("job/seen/changes/*/*/part-*")
    ]
    assert sum(map(len, feeds_per_file)) == 800
    assert (
        sum(feeds.count("review") for feeds in feeds_per_file if "tip" in feeds) < 200
    )


def test_review_tip_join_drops_null_keys_and_duplicates_but_keeps_distinct_rows_per_id(
    spark, tmp_path
):
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = records.review_tip_pairs(reviews.stream, tips.stream, str(tmp_path / "job"))
    null_key_rows = [
        {},
        visit(None),
        {**visit(0), "user_id": None},
        {**visit(0), "business_id": None},
    ]
    for texts in ([None, None], [], [None, ""]):
        reviews.deliver(
            *null_key_rows, *[visit(0, review_id="r", text=text) for text in texts]
        )
        tips.deliver(*null_key_rows, *[visit(7, text=text) for text in texts])
        job.catch_up()
    assert_rows_equal(job.result(), [("u", "b", "r", None, day(0), day(7), None)] * 4)


def test_review_tip_join_recovers_from_failure_between_state_and_output_writes(
    spark, tmp_path, monkeypatch
):
    reviews = FileStreamSource(spark, tmp_path, "reviews")
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = records.review_tip_pairs(reviews.stream, tips.stream, str(tmp_path / "job"))
    reviews.deliver(visit(0))
    tips.deliver(visit(7), visit(8))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(records.AppendTable, "write", lambda *_: 1 / 0)
        job.catch_up()
    job.catch_up()
    assert_rows_equal(
        job.result().select("review_date", "tip_date"), [(day(0), day(7))]
    )


def test_out_of_order_update_does_not_overwrite_newer_location(spark, tmp_path):
    updates = FileStreamSource(spark, tmp_path, "business_updates")
    businesses = table(
        spark,
        "businesses",
        [dict(business_id="b", state="CA", stars=stars) for stars in (1, 5)],
    )
    job = reports.label_counts_by_state(
        updates.stream, businesses, str(tmp_path / "job")
    )
    assert_rows_equal(job.result(), [("CA", "bad", 1), ("CA", "good", 1)])
    for update_id, delivery_day, state in [(1, 5, "NM"), (2, 4, "TX")]:
        updates.deliver(
            dict(
                update_id=update_id,
                delivered_on=day(delivery_day),
                business_id="b",
                state=state,
            )
        )
        job.catch_up()
        assert_rows_equal(job.result(), [("NM", "good", 1)])


def test_ingest_metrics_match_stored_row_counts(spark, awkward_dir, tmp_path):
    metrics = jobs.stream_json_ingest(spark, awkward_dir, str(tmp_path)).collect()
    folder = tmp_path / "streams/json_ingest"
    quarantine_counts = (
        spark.read.parquet(str(folder / "quarantine")).groupBy("entity").count()
    )
    assert_rows_equal(
        quarantine_counts, [(row.entity, row.broken_lines) for row in metrics]
    )
    for row in metrics:
        stored = spark.read.parquet(str(folder / "tables" / row.entity)).drop("step")
        assert (stored.schema, stored.count()) == (
            ENTITY_SCHEMAS[row.entity],
            row.stored_rows,
        )


def test_running_job_processes_new_files_and_restores_session_conf(spark, tmp_path):
    tips = FileStreamSource(spark, tmp_path, "tips")
    job = reports.tip_compliments(tips.stream, str(tmp_path / "job"))
    query = job.start("100 milliseconds")
    try:
        for number in (3, None):
            tips.deliver(visit(number, compliment_count=2))
            # Wait for any input directory listing that started before the write to finish.
            time.sleep(0.5)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [("u", "b", 2, 4, day(3))])
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
