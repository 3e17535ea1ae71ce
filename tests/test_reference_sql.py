"""Every job that has reference SQL returns exactly the rows of that SQL."""

import pytest

from outreach_engine.plans import jobs, reference_sql, sync_jobs

from .compare import bag, diff, duck


def job(name):
    return getattr(sync_jobs, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = job(name)(spark, tables_dir)
    cols, expected = duck(tables_dir, reference_sql.sql_for(name))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert bag(got) == bag(expected), diff(got, expected)
