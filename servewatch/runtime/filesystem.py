"""File system operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

import fcntl
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext, suppress

from pyspark.sql import SparkSession

# Writer option that skips the _SUCCESS marker, for output that is only read after its job has finished.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, matching how Spark reports file paths."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as a percent-encoded URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([][{}*?,\\])", r"\\\1", path)


def staging_path(target: str) -> str:
    """Return a unique staging path next to ``target``, hidden from readers of the parent directory."""
    return f"{posixpath.dirname(target.rstrip('/')) or '.'}/_staging-{uuid.uuid4().hex}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    temp_path = staging_path(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file unless it already exists or a concurrent job creates it first."""
    if not exists(spark, path):
        with suppress(FileExistsError):
            write_text(spark, path, text)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List the names in ``folder`` that match a glob, in descending order. Names are fetched lazily from the JVM."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    statuses = file_system.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, destination = resolve_hadoop_path(spark, target)
    parent = file_system.makeQualified(destination).getParent()
    file_system.mkdirs(parent)
    with (
        _lock_folder(parent.toUri().getPath())
        if parent.toUri().getScheme() == "file"
        else nullcontext()
    ):
        if file_system.exists(destination) or not file_system.rename(
            resolve_hadoop_path(spark, source)[1], destination
        ):
            error_type = FileExistsError if file_system.exists(destination) else OSError
            raise error_type(f"could not move {source} to {target}")


@contextmanager
def _lock_folder(folder: str) -> Iterator[None]:
    """Exclusively lock a local directory across threads and processes. The lock is released if the job crashes.

    A local rename does not fail if the target is created after the existence check: it overwrites an existing file, or
    copies the source directory into an existing directory.
    """
    fd = os.open(folder, os.O_RDONLY)
    try:
        # Some mounted file systems do not support locking. They are still usable with a single writer.
        with suppress(OSError):
            fcntl.flock(fd, fcntl.LOCK_EX)
        yield
    finally:
        os.close(fd)
