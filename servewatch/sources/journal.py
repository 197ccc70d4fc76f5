"""Atomic multi-table transactions backed by a write-ahead log.

A transaction (a *step*) first stages all of its writes. It then commits by writing one small log entry listing the
renames that publish them. If the job fails partway through the renames, the next job completes them without needing
the original input. A transaction that fails before committing has no effect, so any job can reprocess its rows.
"""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from servewatch.runtime import filesystem
from servewatch.runtime.workspace import scratch_space
from servewatch.sources.manifest import Manifest, NumberedLog
from servewatch.sources.tables import StagedWrite, validate_label


class Journal:
    """Transaction log for the tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._steps = NumberedLog(spark, f"{folder}/_steps")

    def run(
        self, label_prefix: str, prepare: Callable[[str], Sequence[StagedWrite]]
    ) -> bool:
        """Run a transaction and return whether it wrote anything.

        ``prepare`` reads the tables and stages its writes under the given label. Concurrency is optimistic: if another
        job commits first, the reads are stale and ``prepare`` is retried. Anything it materializes is cleaned up after
        each attempt.
        """
        while True:
            txn_id = self.recover()
            label = f"{validate_label(label_prefix)}-{txn_id:010d}"
            try:
                with scratch_space(self.spark):
                    writes = prepare(label)
            except FileExistsError:
                if len(self._steps) == txn_id:
                    raise
                continue
            if not writes:
                return False
            moves = [
                [self._relative(write.staging), self._relative(write.target)]
                for write in writes
            ]
            if self._steps.add(txn_id, {"label": label, "moves": moves}):
                self.recover()
                return True

    def recover(self) -> int:
        """Roll the last transaction forward if its renames are incomplete, and return the number of transactions."""
        n_transactions = len(self._steps)
        done_marker = f"{self._steps.folder}/{n_transactions - 1:010d}.done"
        if n_transactions and not filesystem.exists(self.spark, done_marker):
            entry = self._steps.read(n_transactions - 1)
            for staging, target in entry["moves"]:
                StagedWrite(
                    self.spark, f"{self.folder}/{staging}", f"{self.folder}/{target}"
                ).commit()
                manifest = Manifest(
                    self.spark, f"{self.folder}/{posixpath.dirname(target)}"
                )
                if manifest.exists():
                    manifest.enter(entry["label"])
            filesystem.make_folder(self.spark, done_marker)
        return n_transactions

    def _relative(self, path: str) -> str:
        if not path.startswith(f"{self.folder}/"):
            raise ValueError(f"{path} is not under {self.folder}")
        return path.removeprefix(f"{self.folder}/")
