"""Fault injection helpers for failing a job and verifying that it skips files."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from servewatch.runtime import filesystem


@contextmanager
def stopped_at(target_part: str) -> Iterator[None]:
    """Fail any rename to a path containing ``target_part``, and assert that the block raises that failure."""
    original_rename = filesystem.rename

    def failing_rename(spark, source, target):
        if target_part in target:
            raise OSError("made-up failure")
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(filesystem, "rename", failing_rename)
        with pytest.raises((OSError, StreamingQueryException), match="made-up failure"):
            yield


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes, preserving their size and modification time."""
    files = list(files)
    assert files, "there is nothing to spoil"
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def snapshot(folder: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
