"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from servewatch.runtime.session import build_session, fork_session
from servewatch.scaling.sizing import ROWS_PER_TASK
from tests.awkward import write_edge_case_dataset


class JobArgs(NamedTuple):
    """The arguments passed to a built-in job."""

    spark: SparkSession
    data_dir: str


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The jobs are too short to benefit from the JVM's optimizing JIT compiler, which would use half the CPU time.
        # Without its native library, Hadoop spawns a process for every local file and directory it creates.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -Djdk.lang.Process.launchMechanism=VFORK",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces large-scale plans on tiny inputs: broadcast joins are off and hot keys are split.

    Its time zone has a half-hour UTC offset and switches to daylight saving time within the test data's range.
    """
    conf = {
        ROWS_PER_TASK: "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return fork_session(spark, conf)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["ordinary", "awkward"])
def setting(request) -> JobArgs:
    """Provide the standard dataset with the default session, then the edge-case dataset with ``strained``."""
    fixture_names = (
        ("spark", "data_dir")
        if request.param == "ordinary"
        else ("strained", "awkward_dir")
    )
    return JobArgs(*map(request.getfixturevalue, fixture_names))


@pytest.fixture(scope="module")
def job_results(request):
    """Yield result futures for a module's selected tests, keyed by their ``job``, ``session`` and ``folder`` params.

    The jobs run concurrently, because a single job leaves most cores idle on such small inputs.
    """

    def run_job(job, session, folder):
        return job(session, folder).toArrow()

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            job, *fixture_names = key = tuple(
                item.callspec.params[name] for name in ("job", "session", "folder")
            )
            futures[key] = pool.submit(
                run_job, job, *map(request.getfixturevalue, fixture_names)
            )
    yield futures
    pool.shutdown(cancel_futures=True)
