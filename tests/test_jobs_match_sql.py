"""Tests that every job with a reference SQL statement matches DuckDB's result for that statement."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from starledger.catalog import JOB_MODULES, JOBS, get_module_jobs
from starledger.session import run_concurrently
from tests.support import assert_matches_sql, get_executed_plan


def load_sql_statements() -> dict[str, str]:
    """Map each job name to the matching uppercase constant in its sibling `sql` module."""
    statements = {}
    for module in JOB_MODULES:
        sql_module = f"{module.__package__}.sql"
        constants = vars(import_module(sql_module)) if find_spec(sql_module) else {}
        statements.update(
            {
                name: constants[name.upper()]
                for name in get_module_jobs(module)
                if name.upper() in constants
            }
        )
    return statements


SQL_STATEMENTS = load_sql_statements()


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the plans of written or checkpointed DataFrames, which no longer appear in a job's final plan."""
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, saved_plans, name
):
    def run_and_verify(data_dir):
        result = JOBS[name](spark, data_dir)
        assert_matches_sql(result, data_dir, SQL_STATEMENTS[name])
        return get_executed_plan(result)

    result_plans = run_concurrently(
        spark, run_and_verify, [sample_dir, awkward_dir, empty_dir]
    )
    for plan in result_plans + saved_plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapIn", plan)
