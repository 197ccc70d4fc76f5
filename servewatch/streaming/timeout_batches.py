"""Batches by arrival time, kept open across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch.functions import exprs
from servewatch.operators.batching import ARCHIVE_BATCHES, BatchLimits
from servewatch.operators.events import valid_requests
from servewatch.operators.timeout_batching import build_batches
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import ARRIVAL
from servewatch.sources.tables import AppendTable, KeyedTable
from servewatch.streaming.runner import for_each_batch


class TimeoutBatches:
    """Appends each batch to ``closed`` once a later one opens, and upserts each endpoint's latest into ``open``."""

    SCHEMA = "endpoint_id string, batch_no bigint, opened_at timestamp, row_count bigint, batch_timestamp timestamp"

    def __init__(
        self, spark: SparkSession, folder: str, limits: BatchLimits = ARCHIVE_BATCHES
    ):
        self.spark = spark
        self.folder = folder
        self.limits = limits
        self.closed = AppendTable(spark, f"{folder}/closed", self.SCHEMA)
        self.open = KeyedTable(spark, f"{folder}/open", self.SCHEMA, ["endpoint_id"])

    def stream(self, events: DataFrame) -> DataStreamWriter:
        """Build a stream writer for events with a ``received_at``. Micro-batches must arrive in ``seq`` order."""
        columns = [
            *ARRIVAL,
            "endpoint_id",
            "received_at",
            "event_time",
            "prediction_count",
        ]
        return for_each_batch(
            valid_requests(events).select(*columns),
            self.folder,
            self._process,
            self.open,
        )

    def read(self) -> DataFrame:
        """Return all batches, both closed and open."""
        return self.closed.read().unionByName(self.open.read())

    def _process(self, micro_batch: DataFrame, label: str) -> None:
        batches = materialize(
            build_batches(
                materialize(micro_batch, self.spark), self.open.read(), self.limits
            )
        )
        latest_batches = (
            batches.groupBy("endpoint_id")
            .agg(*exprs("max_by(struct(*), batch_no) AS last"))
            .select("last.*")
        )
        self.closed.append(
            lookup_join(
                batches, latest_batches, ["endpoint_id", "batch_no"], "left_anti"
            ),
            label,
        )
        self.open.upsert(latest_batches, label)
