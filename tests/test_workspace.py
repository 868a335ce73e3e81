"""Tests for intermediate result storage and the session helpers."""

from types import SimpleNamespace

import pytest

from starledger import workspace
from starledger.session import run_concurrently, session_settings


def make_mock_session_without_shared_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    session, checkpoint_dirs = make_mock_session_without_shared_dir(master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
    assert checkpoint_dirs == []


def test_local_mode_falls_back_to_temp_dir():
    session, checkpoint_dirs = make_mock_session_without_shared_dir("local[2]")
    assert [workspace.shared_folder(session)] == checkpoint_dirs


def test_new_folder_uses_configured_checkpoint_dir():
    session, _ = make_mock_session_without_shared_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.new_folder(session, "step").startswith("hdfs:///shared/step-")


def test_materialized_dataframe_reads_from_shared_dir(spark):
    materialized = workspace.materialize(spark.range(3).selectExpr("uuid() AS token"))
    assert materialized.collect() == materialized.collect()
    assert all(
        workspace.shared_folder(spark).removeprefix("file:") in file
        for file in materialized.inputFiles()
    )


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxPlanStringLength": "999",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert {name: spark.conf.get(name) for name in settings} == settings
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [5, 1, 3]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
