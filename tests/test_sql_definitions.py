"""Check that every job with a reference SQL definition matches that query's result in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from touchline.catalog import JOBS, get_sql_definition, sql_files

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in sql_files()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_sql_definition(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(JOBS[name](spark, data_dir), get_sql_definition(name), data_dir)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_accept_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    num_terms = {"fit_win_curve": 2, "fit_goal_model": 4}.get(name, 0)
    assert [row[1:] for row in rows] == [(None, 0)] * num_terms
