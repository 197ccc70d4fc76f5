"""Run large multi-step jobs and clean up their intermediate files."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame

from servewatch.runtime.session import fork_session, rebind_to_session
from servewatch.runtime.workspace import materialize, scratch_space

# Each step is materialized to shared storage, so its shuffle files are not needed for failure recovery.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def run_with_cleanup(df: DataFrame, job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Materialize ``job(df)`` and clean up its intermediate tables and shuffle files."""
    spark = df.sparkSession
    outer_context = copy_context()
    with scratch_space(spark):
        result = job(rebind_to_session(df, fork_session(spark, _SHUFFLE_CLEANUP_CONF)))
        return outer_context.run(materialize, result, spark)
