"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from servewatch.cli import get_builtin_jobs
from tests.compare import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "job", [job for job in get_builtin_jobs().values() if get_reference_sql(job)]
)
@pytest.mark.parametrize(
    ("session", "folder"),
    [("spark", "data_dir"), ("strained", "awkward_dir")],
    ids=["ordinary", "awkward"],
)
def test_job_matches_reference_sql(request, job_results, job, session, folder):
    assert_matches_sql(
        job_results[job, session, folder].result(),
        request.getfixturevalue(folder),
        get_reference_sql(job),
    )
