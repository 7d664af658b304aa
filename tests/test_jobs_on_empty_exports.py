"""Test that no job fails or returns spurious rows on empty tables, as in a shop's first nightly run."""

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import write_exports
from tests.support.statements import REFERENCE_SQL_BY_JOB
from tillhouse.jobs import get_all_jobs


@pytest.fixture(scope="module")
def exports_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", get_all_jobs().values())
def test_job_handles_empty_tables(job, job_rows, exports_dir):
    expected = (
        run_sql(REFERENCE_SQL_BY_JOB[job], exports_dir)
        if job in REFERENCE_SQL_BY_JOB
        else []
    )
    assert_same_rows(job_rows(job), expected)
