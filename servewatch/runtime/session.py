"""Spark session helpers. Jobs run on the session they are given and never modify its configuration."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A monitor micro-batch generates more classes than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("servewatch")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def fork_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the caller's configuration plus ``overrides``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # A session attached to a running application may list cluster-level configs that cannot be set at runtime.
            # They had no effect on the original session either.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to another session on the same cluster, to run with that session's config."""
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the cluster's default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(configured)
        if configured and configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs can use cores left idle by large ones.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
