"""Tests for the command-line interface."""

import pytest

from starledger.catalog import JOBS
from starledger.cli import main
from starledger.plans.activity.sql import REVIEW_BURSTS
from tests.support import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    )
    assert descriptions == {name: job.__doc__ for name, job in JOBS.items()}


def test_run_passes_typed_options_and_saves_the_result(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "review_bursts",
            awkward_dir,
            "--min-reviews",
            "2",
            "--save",
            str(tmp_path / "bursts"),
        ]
    )
    expected_sql = REVIEW_BURSTS.replace("review_count >= 5", "review_count >= 2")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "bursts")), awkward_dir, expected_sql
    )


def test_job_that_writes_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["run", "label_counts", "data"])
    assert "--output-dir" in capsys.readouterr().err


def test_batch_publishes_eight_reports(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "batch",
            awkward_dir,
            str(tmp_path),
            "--input-format",
            "parquet",
            "--state",
            "NM",
            "--city",
            "Goleta",
        ]
    )
    assert len(list(tmp_path.glob("*.csv"))) == 8
    assert "row_count" in capsys.readouterr().out
