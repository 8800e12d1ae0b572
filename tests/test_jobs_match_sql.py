"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import pytest

from tellerwatch.plans.catalog import JOBS, discover_jobs
from tellerwatch.plans.examples import jobs as examples
from tellerwatch.plans.expected import get_sql_path
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in (JOBS | discover_jobs(examples)).items()
    if get_sql_path(job).exists()
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, empty_dir, name):
    job = JOBS_WITH_SQL[name]
    rows = assert_matches_sql(job(spark, data_dir), job, data_dir)
    assert rows or data_dir == empty_dir, "the input gives the job nothing to find"
