"""Settings for what a monitor computes and writes, persisted per project because stored state depends on them."""

import json
from dataclasses import asdict, dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from servewatch.operators.activity import (
    DEFAULT_SAMPLE_EVERY,
    ONE_SECOND,
    SlidingWindow,
)
from servewatch.operators.batching import ARCHIVE_BATCHES, BatchLimits
from servewatch.runtime import filesystem


@dataclass(frozen=True)
class MonitorSettings:
    """Configuration for a project's monitor.

    With ``keep_batches_open``, a batch is archived when it is full or times out, rather than at the end of every step.

    With ``mixed_values``, inputs and outputs may be any JSON values and are stored with their types. Otherwise they are
    stored as plain numbers, and events with non-numeric inputs or outputs are rejected.
    """

    window: SlidingWindow = ONE_SECOND
    sample_every: int = DEFAULT_SAMPLE_EVERY
    batches: BatchLimits = ARCHIVE_BATCHES
    write_series: bool = True
    write_archive: bool = True
    keep_batches_open: bool = False
    mixed_values: bool = False

    def __post_init__(self):
        if self.sample_every < 1:
            raise ValueError("sample_every must be positive")
        if self.keep_batches_open and not self.write_archive:
            raise ValueError("batches can be kept open only for an archive")

    @classmethod
    def of_project(
        cls, spark: SparkSession, folder: str, requested: Self | None = None
    ) -> Self:
        """Load the stored settings, raising if ``requested`` differs. New projects use ``requested`` or defaults."""
        if not filesystem.exists(spark, _settings_path(folder)):
            return requested or cls()
        values = json.loads(filesystem.read_text(spark, _settings_path(folder)))
        nested = {
            "window": SlidingWindow(**values["window"]),
            "batches": BatchLimits(**values["batches"]),
        }
        stored = cls(**values | nested)
        if requested not in (None, stored):
            mismatched_fields = [
                field.name
                for field in fields(cls)
                if getattr(requested, field.name) != getattr(stored, field.name)
            ]
            details = ", ".join(
                f"{name}={getattr(stored, name)}" for name in mismatched_fields
            )
            raise ValueError(f"{folder} was started with other settings: {details}")
        return stored

    def store(self, spark: SparkSession, folder: str) -> None:
        """Persist these settings for a project, raising if it already has different ones."""
        filesystem.write_text_if_absent(
            spark, _settings_path(folder), json.dumps(asdict(self))
        )
        self.of_project(spark, folder, self)


DEFAULT_SETTINGS = MonitorSettings()


def _settings_path(folder: str) -> str:
    return f"{folder}/settings.json"
