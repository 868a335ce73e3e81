"""Tests for file readers and writers. All malformed input lines are synthetic."""

import gzip
import json
import math
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from starledger.plans.ingest import exports, jobs
from starledger.plans.ingest.sql import LINE_ERRORS
from starledger.session import session_settings
from starledger.sources.csv_files import read_first_records, list_part_files, write_csv
from starledger.sources.json_lines import read_entity, read_json
from starledger.sources.schemas import ENTITY_SCHEMAS
from tests.support import (
    NAN,
    assert_rows_equal,
    day,
    create_dataframe,
    collect_rows,
    run_sql,
    table,
    write_data_dir,
)


def test_read_json_with_schema_tolerates_malformed_lines_and_values(spark, tmp_path):
    lines = [
        '{"extra":1,"when":"2018-07-07 23:59:11","stars":4,"votes":-2,"note":" caf\\u00e9\\n"}',
        '  {"votes":"7","stars":"five","when":"unknown","note":{"z":1,"a":[true]}}\r',
        '{"votes":1.5,"stars":"NaN","when":18000,"note":93101}',
        '{"votes":2147483648,"stars":1e0,"Note":"wrong case"}',
        "",
        " \t ",
        '{"votes":3,"note":"cut o',
        '{"votes":3}{"votes":4}',
        '[{"votes":3},{"votes":4}]',
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    schema = StructType.fromDDL("note string, votes int, stars float, when date")
    expected = [
        (" café\n", -2, 4.0, date(2018, 7, 7)),
        ('{"z":1,"a":[true]}', None, None, None),
        ("93101", None, None, None),
        (None, None, 1.0, None),
    ]
    assert_rows_equal(
        read_json(spark, str(tmp_path), schema), expected + [(None,) * 4] * 3
    )


@pytest.mark.parametrize("schema", [None, StructType()])
def test_read_json_infers_schema_when_missing_or_empty(spark, tmp_path, schema):
    (tmp_path / "lines.json").write_text(
        '{"votes":1,"date":"2020-01-02"}\n{"stars":4.5}\n'
    )
    df = read_json(spark, str(tmp_path), schema)
    assert df.dtypes == [("date", "string"), ("stars", "double"), ("votes", "bigint")]
    assert_rows_equal(df, [("2020-01-02", None, 1), (None, 4.5, None)])


def test_read_entity_matches_files_by_name_suffix(spark, tmp_path):
    matching_files = [
        "tip/part-0",
        "entity=tip/part-0",
        "tip.jsonl",
        "site_dump_tip.json.gz",
    ]
    for name in [*matching_files, "tooltip.json", "tip_archive.json", "user.json"]:
        line = json.dumps({"text": name}).encode()
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(line) if name.endswith(".gz") else line
        )
    assert_rows_equal(
        read_entity(spark, str(tmp_path), "tip").select("text"),
        [(name,) for name in matching_files],
    )
    with pytest.raises(FileNotFoundError, match="No review files"):
        read_entity(spark, str(tmp_path), "review")


def test_read_entity_applies_field_name_mapping(spark, tmp_path):
    (tmp_path / "user.json").write_text(
        '{"user_id":"u","joined":"2023-01-02 03:04:05","member_since":"1999-01-01"}'
    )
    users = read_entity(
        spark, str(tmp_path), "user", {"member_since": "joined", "text": "body"}
    )
    assert users.schema == ENTITY_SCHEMAS["user"]
    assert_rows_equal(users.select("user_id", "member_since"), [("u", day(0))])


def test_csv_round_trip_preserves_values_except_surrounding_whitespace(spark, tmp_path):
    rng = random.Random(9)
    alphabet = [*"a,\"'\\\n\r \t#é😀\0﻿ ", "\r\n"]
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in "ab")
        for _ in range(5000)
    ]
    rows.append((None, None))
    whitespace = "".join(map(chr, range(33)))
    expected = [
        tuple((value or "").strip(whitespace) or None for value in row) for row in rows
    ]
    assert_rows_equal(
        exports.export_csv(
            create_dataframe(spark, "a string, b string", rows), str(tmp_path)
        ),
        expected,
    )


def test_write_csv_omits_header_and_overwrites_existing_output(spark, tmp_path):
    write_csv(
        create_dataframe(spark, "text string", [("old",)] * 9).repartition(3),
        str(tmp_path),
    )
    write_csv(
        create_dataframe(
            spark, "text string, date date, votes int", [('say "hi", Al', day(0), None)]
        ),
        str(tmp_path),
    )
    assert (
        "".join(file.read_text() for file in tmp_path.glob("part-*"))
        == '"say \\"hi\\", Al",2023-01-02,\n'
    )


def test_read_first_records_spans_multiple_part_files(spark, tmp_path):
    df = spark.range(12, numPartitions=5)
    write_csv(df, str(tmp_path))
    assert [
        row.id for row in read_first_records(spark, str(tmp_path), df.schema, 7)
    ] == list(range(7))
    assert len(read_first_records(spark, str(tmp_path), df.schema, 99)) == 12


def test_list_part_files_sorts_numerically(spark, tmp_path):
    names = [
        "part-99999-job-c999.csv",
        "part-99999-job-c1000.csv",
        "part-100000-job-c000.csv.gz",
    ]
    for name in names:
        (tmp_path / name).touch()
    assert [
        file.split("/")[-1] for file in list_part_files(spark, str(tmp_path))
    ] == names


def test_export_json_is_lossless_and_fails_if_output_exists(spark, tmp_path):
    rows = [
        ("", NAN, day(0)),
        (" é\r\n\0😀 " * 9000, -math.inf, None),
        (None, None, None),
        ("None", 3.91, day(1)),
    ]
    original = create_dataframe(spark, "text string, stars float, date date", rows)
    stored = exports.export_json(original, str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_json(original.limit(1), str(tmp_path / "out"))
    assert_rows_equal(stored, collect_rows(original))


def test_publish_by_year_removes_stale_partitions(spark, tmp_path):
    exports.publish_by_year(
        table(spark, "reviews", [dict(date=date(1999, 1, 1))]), str(tmp_path)
    )
    reviews = table(
        spark, "reviews", [dict(date=day(0), text=" kept\n"), dict(review_id="undated")]
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        published = exports.publish_by_year(reviews, str(tmp_path))
    assert_rows_equal(published.drop("review_year"), collect_rows(reviews))
    partitions = {folder.name for folder in tmp_path.glob("review_year=*")}
    assert partitions == {"review_year=2023", "review_year=__HIVE_DEFAULT_PARTITION__"}


def test_non_quarantined_lines_are_loaded_into_typed_tables(
    spark, awkward_dir, tmp_path
):
    quarantined = [
        row.entity
        for row in jobs.quarantine_bad_lines(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    ]
    line_counts_sql = (
        f"SELECT entity, count(*) FROM ({LINE_ERRORS}) WHERE NOT blank GROUP BY entity"
    )
    line_counts = dict(run_sql(awkward_dir, line_counts_sql).fetchall())
    for entity, schema in ENTITY_SCHEMAS.items():
        stored = spark.read.parquet(str(tmp_path / "tables" / entity))
        assert stored.schema == schema
        assert stored.count() + quarantined.count(entity) == line_counts[entity]


def test_ingest_jobs_handle_trailing_content_duplicate_keys_and_malformed_dates(
    spark, tmp_path
):
    ids = '"review_id":"r","user_id":"u","business_id":"b"'
    payloads = [
        f'{{{ids}}},"stars":5',
        f'{{{ids}}},"record":{{"review_id":"OTHER"}}',
        f'{{{ids},"useful":"7","x":1,"x":2}}',
        f'{{{ids},"date":"2019-07-145"}}',
        f'{{{ids},"date":"2019-07-14 or so"}}',
    ]
    lines = [
        dict(line_id=line_id, entity="review", payload=payload)
        for line_id, payload in enumerate(payloads)
    ]
    data_dir = write_data_dir(tmp_path, {"raw_lines": lines})
    assert_rows_equal(
        jobs.load_review_json(spark, data_dir),
        [(None,) * 9] * 2 + [("r", "u", "b", *[None] * 6)] * 3,
    )
    quarantined = jobs.quarantine_bad_lines(spark, data_dir).select(
        "line_id", "reason", "field"
    )
    assert_rows_equal(
        quarantined,
        [(0, "broken", None), (1, "broken", None), (2, "mistyped", "useful")],
    )
    fields = [(name, "string", 3) for name in ("review_id", "user_id", "business_id")]
    fields += [("useful", "string", 1), ("x", "bigint", 1), ("date", "string", 2)]
    assert_rows_equal(jobs.scan_json_inferred(spark, data_dir).drop("entity"), fields)
