"""Every job runs on the smallest tables and returns a stable schema."""

import os

import pytest

from outreach_engine.plans.catalog import all_jobs

from .conftest import data_root

JOBS = all_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_with_stable_schema(spark, name):
    tables_dir = os.path.join(data_root(), "sf0.001")
    first = JOBS[name](spark, tables_dir)
    assert all(len(row) == len(first.columns) for row in first.collect())
    second = JOBS[name](spark, tables_dir)
    assert first.schema == second.schema and len(first.columns) == len(set(first.columns))
