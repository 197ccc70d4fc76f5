"""Test that every job handles empty input tables, as on a fresh installation."""

import pytest

from servewatch.cli import get_builtin_jobs
from servewatch.schemas import INPUT_TABLES
from tests.samples import write_folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
    )


@pytest.mark.parametrize("job", get_builtin_jobs().values())
@pytest.mark.parametrize(("session", "folder"), [("spark", "empty_dir")], ids=["empty"])
def test_empty_input_produces_empty_output(job_results, job, session, folder):
    assert job_results[job, session, folder].result().num_rows == 0
