"""Test that each job with reference SQL returns exactly what DuckDB computes from the same exports."""

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.statements import REFERENCE_SQL_BY_JOB


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(job, job_rows, exports_dir):
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], exports_dir)
    assert expected
    assert_same_rows(job_rows(job), expected)
