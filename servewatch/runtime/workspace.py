"""Scratch space in the shared checkpoint directory, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from servewatch.runtime import filesystem

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_temp_folder()


@cache
def _create_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='servewatch-')}"


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/servewatch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, using ``session`` if given.

    This truncates the lineage and gives downstream joins accurate size statistics. The files are deleted when the
    enclosing ``scratch_space`` exits or, if there is none, when the application exits.
    """
    spark = session or rows.sparkSession
    scratch_dir = _scratch_folder.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else unique_folder_path(spark, "scratch")
    )
    rows.write.options(**filesystem.NO_SUCCESS_MARKER).parquet(path)
    if scratch_dir is None:
        file_system, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store everything materialized inside the block in a new scratch directory, and delete it on exit."""
    scratch_dir = unique_folder_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        file_system, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
