"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from rostrum.jobs import JOBS
from rostrum.plans.statements import load_job_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_job_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, input_dir), JOBS[name], input_dir)
