"""Log each endpoint's first request time, last request time and error count after every event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch.functions import exprs
from servewatch.operators.activity import (
    FINAL_COUNTERS,
    plan_arrival_scan,
    resume_counters,
    with_counters,
)
from servewatch.operators.events import endpoint_requests
from servewatch.runtime.workspace import materialize
from servewatch.schemas import ARRIVAL
from servewatch.sources.tables import AppendTable, KeyedTable
from servewatch.streaming.runner import for_each_batch

_COUNTERS = """
    endpoint_id string, first_request timestamp, last_request timestamp, error_count bigint, prediction_total bigint
"""


class CounterLog:
    """Appends one row per event to ``log``. Counters for newly seen endpoints are initialized from ``records``."""

    def __init__(self, spark: SparkSession, folder: str, records: DataFrame):
        self.spark = spark
        self.folder = folder
        self.log = AppendTable(
            spark, f"{folder}/log", f"seq bigint, item int, {_COUNTERS}"
        )
        self._counters = KeyedTable(
            spark, f"{folder}/counters", _COUNTERS, ["endpoint_id"]
        )
        self._restored = records.select("endpoint_id", "first_request", "error_count")

    def stream(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Micro-batches must arrive in ``seq`` order."""
        columns = [
            *ARRIVAL,
            "endpoint_id",
            "event_time",
            "reject_reason",
            "prediction_count",
        ]
        return for_each_batch(
            endpoint_requests(events).select(*columns),
            self.folder,
            self._process,
            self._counters,
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        stored = self._counters.read()
        initial_state = stored.unionByName(
            self._restored.join(stored, "endpoint_id", "left_anti"),
            allowMissingColumns=True,
        )
        requests = materialize(batch, self.spark)
        scan = plan_arrival_scan(requests)
        self.log.append(
            resume_counters(
                with_counters(scan.sliced(requests), scan), initial_state, scan
            ),
            label,
        )
        latest = (
            self.log.read(label)
            .groupBy("endpoint_id")
            .agg(*exprs(f"{FINAL_COUNTERS} AS counters"))
        )
        self._counters.upsert(latest.selectExpr("endpoint_id", "counters.*"), label)
