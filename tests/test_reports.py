"""The standard reports: their finer points, their files and the batch."""

import json
import math
from pathlib import Path

import pytest

from starledger.plans.extracts.jobs import business_league_table
from starledger.plans.extracts.sql import BUSINESS_LEAGUE_TABLE
from starledger.plans.reports import batch, enrichment, history, jobs, listings, sql
from starledger.session import session_settings
from starledger.sources.csv_files import read_first_records
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    day,
    create_dataframe,
    run_sql,
    table,
    write_data_dir,
)

# For each job: its folder, the columns that it is sorted by, and whether they descend.
REPORT_SPECS = {
    jobs.state_review_counts: ("business_review_counts", ["review_counts"], True),
    jobs.city_avg_stars: ("city_avg_stars", ["business_count"], True),
    jobs.city_top_rated: ("city_top_rated", ["review_count", "stars"], True),
    jobs.daily_review_stats: ("reviews_stats_business_over_time", ["date"], True),
    jobs.running_review_stats: (
        "business_rating_reviews_stats",
        ["num_user_business_reviews"],
        True,
    ),
    jobs.label_counts: ("good_bad_counts", [], False),
    jobs.label_counts_by_state: ("good_bad_business_rating_by_state", ["state"], False),
    jobs.running_tip_compliments: (
        "users_tips_by_business",
        ["user_business_total_compliments"],
        True,
    ),
}
REPORT_DIRS = [folder for folder, _, _ in REPORT_SPECS.values()]


def list_part_files(output: Path) -> dict[str, set[str]]:
    return {
        folder.stem: {file.name for file in folder.glob("part-*")}
        for folder in output.iterdir()
    }


def test_differing_rows_of_one_business_add_up_under_the_least_name(spark):
    rows = [
        ("b", "Zed", "NM", 2),
        ("b", "Ann", "NM", 3),
        ("b", "Abe", "CA", 50),
        ("c", None, "NM", None),
    ]
    businesses = create_dataframe(
        spark, "business_id string, name string, state string, review_count long", rows
    )
    assert_rows_equal(
        listings.state_review_counts(businesses, "NM"),
        [("b", "Ann", 5), ("c", None, None)],
        ordered=True,
    )


def test_a_city_counts_only_its_rated_businesses(spark):
    rows = [
        ("NM", "Taos", 4),
        ("NM", "Taos", None),
        ("NM", "Jal", None),
        ("CA", "Taos", 1),
    ]
    businesses = create_dataframe(
        spark, "state string, city string, stars double", rows
    )
    assert_rows_equal(
        listings.city_avg_stars(businesses, "NM"),
        [("Taos", 4.0, 1), ("Jal", None, 0)],
        ordered=True,
    )


def test_review_count_outranks_stars_in_the_city_report(spark):
    expected = [(NAN, 90), (3.0, 90), (2.0, 90), (None, 90), (5.0, 10), (5.0, None)]
    rows = [
        dict(state="NM", city="Taos", stars=stars, review_count=count)
        for stars, count in reversed(expected)
    ]
    report = listings.city_top_rated(
        table(spark, "businesses", [*rows, dict(state="CA", city="Taos")]), "NM", "Taos"
    )
    assert_rows_equal(report.select("stars", "review_count"), expected, ordered=True)


def test_the_label_threshold_is_a_parameter_and_null_ids_are_not_counted(spark):
    businesses = create_dataframe(
        spark, "business_id string, stars double", [("a", 3.5), ("a", 1), (None, 4)]
    )
    assert_rows_equal(
        listings.label_counts(businesses, bad_below=4), [("bad", 2), ("good", 0)]
    )


def test_conflicting_business_rows_repeat_a_review_and_unknown_ones_keep_it(spark):
    stars = {"one": 1.0, "two": 4.0, "lost": 3.0, None: 3.0}
    rows = [
        dict(review_id="r", business_id=key, stars=stars[key], useful=1)
        for key in stars
    ]
    reviews = table(spark, "reviews", rows)
    names = [("one", "A"), ("two", "B"), ("two", "C"), (None, "D")]
    businesses = table(
        spark, "businesses", [dict(business_id=key, name=name) for key, name in names]
    )
    enriched = enrichment.reviews_with_business(reviews, businesses).select(
        "business_id", "name"
    )
    assert_rows_equal(
        enriched,
        [("one", "A"), ("two", "B"), ("two", "C"), ("lost", None), (None, None)],
    )
    assert_rows_equal(
        history.daily_review_stats(reviews, businesses), [(None, 3.0, 5, 5)]
    )


def test_running_reports_take_any_frame_with_the_needed_columns(spark):
    columns = "extra string, user_id string, business_id string, review_id string, date string, stars long"
    days = [
        (None, 4),
        ("2022-01-01", 5),
        ("2022-01-02", 1),
        ("2022-01-02", 3),
        ("2022-01-03", None),
    ]
    rows = create_dataframe(
        spark,
        columns,
        [("x", "u", "b", "r", written, stars) for written, stars in days],
    )
    dimensions = table(spark, "businesses", []), table(spark, "users", [])
    reviews = history.running_review_stats(rows, *dimensions)
    reviews = reviews.select(
        "extra", "avg_user_business_stars", "num_user_business_reviews"
    )
    assert_rows_equal(
        reviews,
        [("x", 3.25, 4), ("x", 3.25, 4), ("x", 4.5, 2), ("x", 4.0, 1)],
        ordered=True,
    )
    tips = history.running_tip_compliments(
        rows.withColumnRenamed("stars", "compliment_count"), *dimensions
    )
    assert_rows_equal(
        tips.select("user_business_total_compliments"),
        [(13,), (13,), (9,), (4,)],
        ordered=True,
    )


def test_the_league_table_is_fully_ordered(spark, awkward_dir):
    expected = run_sql(awkward_dir, BUSINESS_LEAGUE_TABLE).fetchall()
    assert_rows_equal(business_league_table(spark, awkward_dir), expected, ordered=True)


@pytest.mark.parametrize("job", REPORT_SPECS, ids=lambda job: job.__name__)
def test_a_report_replaces_its_folder_and_stays_sorted_across_files(
    spark, awkward_dir, tmp_path, job
):
    name, order, descending = REPORT_SPECS[job]
    folder = tmp_path / f"{name}.csv"
    folder.mkdir()
    (folder / "part-00099-stale-c000.csv").write_text("stale\n")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report = job(spark, awkward_dir, str(tmp_path))
    written = read_first_records(spark, str(folder), report.schema, 10**6)

    def comparable(value):
        return value is not None, (
            math.inf if isinstance(value, float) and math.isnan(value) else value
        )

    # The returned rows are checked in full; in the files an empty state reads back as null.
    keys = [[comparable(row[column]) for column in order] for row in report.collect()]
    assert keys == sorted(keys, reverse=descending)
    as_written = [
        [(False, None) if key == (True, "") else key for key in row] for row in keys
    ]
    assert [
        [comparable(row[column]) for column in order] for row in written
    ] == as_written
    assert len(list_part_files(tmp_path)[name]) > 1


def test_the_batch_runs_from_json_files_to_csv_folders_with_previews(
    spark, tmp_path, capsys
):
    # A made-up export, with one line cut off on purpose.
    export = {
        "business": [
            dict(
                business_id="b",
                name="Inn, Old",
                city="Taos",
                state="NM",
                stars=2.5,
                review_count=8,
            )
        ]
        * 2,
        "user": [
            dict(
                user_id="u",
                name="Al",
                review_count=3,
                member_since="2015-01-02 03:04:05",
                average_stars=4,
            )
        ],
        "review": [
            dict(review_id="r", user_id="u", business_id="b", stars=4, date=str(day(n)))
            for n in range(12)
        ],
        "tip": [
            dict(
                text=text,
                date="2023-01-02",
                compliment_count=2,
                business_id="b",
                user_id="u",
            )
            for text in "aab"
        ],
    }
    for entity, records in export.items():
        (tmp_path / f"dump_{entity}.json").write_text(
            "\n".join([*map(json.dumps, records), '{"cut'])
        )
    batch.run_batch(spark, str(tmp_path), str(tmp_path / "out"), "NM", "Taos")

    def lines_of(report: str) -> list[str]:
        return "".join(
            file.read_text()
            for file in sorted(tmp_path.glob(f"out/{report}.csv/part-*"))
        ).splitlines()

    assert lines_of("business_review_counts") == ['b,"Inn, Old",8']
    assert lines_of("city_avg_stars") == ["Taos,2.5,1"]
    assert lines_of("city_top_rated") == ['b,"Inn, Old",2.5,8']
    assert lines_of("reviews_stats_business_over_time") == [
        f"{day(n)},4.0,,1" for n in range(11, -1, -1)
    ] + [",,,0"]
    assert lines_of("business_rating_reviews_stats") == [
        f'u,b,r,4.0,{day(n)},,,,Taos,NM,"Inn, Old",2.5,Al,3,2015-01-02,4.0,4.0,{n + 1}'
        for n in range(11, -1, -1)
    ]
    assert sorted(lines_of("good_bad_counts")) == ["bad,1", "good,0"]
    assert lines_of("good_bad_business_rating_by_state") == [",good,0", "NM,bad,1"]
    assert (
        lines_of("users_tips_by_business")
        == ["b,u,2023-01-02,2,3,2015-01-02,4.0,2.5,4"] * 2
    )

    previews = {
        block.split()[1]: block.splitlines()[2:]
        for block in capsys.readouterr().out.strip().split("\n\n")
    }
    assert [len(previews[name]) for name in REPORT_DIRS] == [
        min(10, len(lines_of(name))) for name in REPORT_DIRS
    ]


@pytest.mark.parametrize("finished", [0, 4, 7])
def test_a_restart_keeps_finished_reports_and_rewrites_the_rest(
    spark, awkward_dir, tmp_path, monkeypatch, finished
):
    write_csv = batch.write_csv

    def write_until_power_cut(rows, folder):
        if Path(folder).stem == REPORT_DIRS[finished]:
            write_csv(rows.limit(1), folder)
            raise OSError("power cut")
        write_csv(rows, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(batch, "write_csv", write_until_power_cut)
        batch.run_batch(
            spark,
            awkward_dir,
            str(tmp_path),
            input_format="parquet",
            run_id="monday",
            parallel_reports=1,
        )
    before = list_part_files(tmp_path)

    figures = jobs.report_batch_from_tables(
        spark, awkward_dir, str(tmp_path), run_id="monday"
    )
    assert_matches_sql(figures, awkward_dir, sql.REPORT_BATCH_FROM_TABLES)
    assert [
        name
        for name in REPORT_DIRS
        if list_part_files(tmp_path)[name] == before.get(name)
    ] == REPORT_DIRS[:finished]


@pytest.mark.parametrize(
    "change",
    [dict(run_id="tuesday"), dict(run_id=None), dict(run_id="monday", state="NM")],
)
def test_another_run_or_place_reuses_nothing(spark, empty_dir, tmp_path, change):
    jobs.report_batch_from_tables(spark, empty_dir, str(tmp_path), run_id="monday")
    before = list_part_files(tmp_path)
    jobs.report_batch_from_tables(spark, empty_dir, str(tmp_path), **change)
    assert all(
        files and not files & before[name]
        for name, files in list_part_files(tmp_path).items()
    )


def test_other_inputs_under_the_same_run_id_rewrite_the_reports(spark, tmp_path):
    for name, state in (("first", "CA"), ("second", "NM")):
        write_data_dir(
            tmp_path / name, {"businesses": [dict(business_id="b", state="TX")]}
        )
        for entity in ("business", "user", "review", "tip"):
            (tmp_path / name / f"{entity}.json").write_text(
                json.dumps(dict(business_id="b", state=state, region="OH"))
            )

    def published_state(name: str, **options) -> str:
        report = "good_bad_business_rating_by_state"
        batch.run_batch(
            spark,
            str(tmp_path / name),
            str(tmp_path / "out"),
            run_id="monday",
            only=[report],
            **options,
        )
        return "".join(
            file.read_text() for file in tmp_path.glob("out/*/part-*")
        ).partition(",")[0]

    assert published_state("first") == "CA"
    assert published_state("second") == "NM"
    assert published_state("second", input_format="parquet") == "TX"
    assert published_state("second") == "NM"
    assert published_state("second", field_names={"state": "region"}) == "OH"


def test_an_input_is_cleaned_only_once_and_only_for_an_unfinished_report(
    spark, awkward_dir, tmp_path, monkeypatch
):
    replace_table, cleaned = batch.replace_table, []
    monkeypatch.setattr(
        batch,
        "replace_table",
        lambda rows, path: cleaned.append(Path(path).name) or replace_table(rows, path),
    )

    def newly_cleaned(reports: list[str]) -> list[str]:
        cleaned.clear()
        batch.run_batch(
            spark,
            awkward_dir,
            str(tmp_path),
            input_format="parquet",
            run_id="monday",
            only=reports,
        )
        return sorted(cleaned)

    assert newly_cleaned(REPORT_DIRS[:4]) == ["businesses", "reviews"]
    assert newly_cleaned(REPORT_DIRS) == ["tips", "users"]
    assert newly_cleaned(REPORT_DIRS) == []


def test_a_missing_input_fails_before_any_report_is_replaced(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        batch.run_batch(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
