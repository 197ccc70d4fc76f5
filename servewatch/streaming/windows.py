"""Streaming aggregations that stay exact under arbitrarily late data.

The windowed jobs keep no state on the executors, where it would grow without bound. Each micro-batch is aggregated
independently and merged with the stored rows of the affected windows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch.functions import exprs, named
from servewatch.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
)
from servewatch.operators.activity import LATENCY_TOTAL, SlidingWindow
from servewatch.operators.events import endpoint_requests, valid_requests
from servewatch.runtime.workspace import materialize
from servewatch.sources.tables import AppendTable, KeyedTable
from servewatch.streaming.runner import for_each_batch


class TrafficWindows:
    """Maintains prediction counts, request counts and latency per endpoint and event-time window in ``table``."""

    SCHEMA = """
        endpoint_id string, window_start timestamp,
        prediction_count bigint, request_count bigint, latency_total decimal(38, 0), latency_max bigint
    """

    def __init__(self, spark: SparkSession, folder: str, window: SlidingWindow):
        self.window = window
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/windows", self.SCHEMA, ["endpoint_id", "window_start"]
        )

    def stream(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Requests are pre-aggregated per period before being exploded into windows."""
        requests = valid_requests(events).filter("prediction_count > 0")
        increments = requests.selectExpr(
            "endpoint_id",
            f"{floor_time('event_time', self.window.period)} AS window_start",
            "prediction_count",
            "1 AS request_count",
            f"{LATENCY_TOTAL} AS latency_total",
            "latency AS latency_max",
        )
        agg_funcs = {
            "prediction_count": "sum",
            "request_count": "sum",
            "latency_total": "sum",
            "latency_max": "max",
        }
        return _merge_into(
            self.table, increments, agg_funcs, self.folder, self._to_windows
        )

    def read(self) -> DataFrame:
        """Return the current window aggregates with their mean latency per prediction."""
        avg_expr = "double(latency_total) / prediction_count AS latency_avg"
        return self.table.read().selectExpr(
            "* EXCEPT (latency_total, latency_max)", avg_expr, "latency_max"
        )

    def _to_windows(self, periods: DataFrame) -> DataFrame:
        exploded = periods.selectExpr(
            "*", f"explode(sequence(0, {self.window.n_periods - 1})) AS periods_back"
        )
        start = add_seconds("window_start", f"-periods_back * {self.window.period}L")
        return exploded.withColumns(named(window_start=start)).drop("periods_back")


class FailureBursts:
    """Sessionizes each endpoint's failures into bursts, with at most ``gap_seconds`` between consecutive failures.

    Failures in the same time slot of that length always belong to one burst, so only per-slot aggregates are stored.
    Unlike a session window, this spreads a failing endpoint over many tasks and needs no watermark to emit results.
    """

    SCHEMA = """
        endpoint_id string, slot timestamp,
        burst_start timestamp, burst_end timestamp, failure_count bigint, error_events bigint
    """
    _MERGES = {
        "burst_start": "min",
        "burst_end": "max",
        "failure_count": "sum",
        "error_events": "sum",
    }

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 60):
        self.gap_seconds = gap_seconds
        self.folder = folder
        self._slots = KeyedTable(
            spark, f"{folder}/slots", self.SCHEMA, ["endpoint_id", "slot"]
        )

    def stream(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer that aggregates failures per endpoint and time slot."""
        failures = endpoint_requests(events).filter(
            "reject_reason IS NOT NULL AND event_time IS NOT NULL"
        )
        increments = failures.selectExpr(
            "endpoint_id",
            f"{floor_time('event_time', self.gap_seconds)} AS slot",
            "event_time AS burst_start",
            "event_time AS burst_end",
            "1 AS failure_count",
            "int(reject_reason = 'error') AS error_events",
        )
        return _merge_into(self._slots, increments, self._MERGES, self.folder)

    def bursts(self, min_failures: int = 3) -> DataFrame:
        """Return the bursts so far. An endpoint has at most one slot per gap interval, regardless of failure rate."""
        over_clause = "OVER (PARTITION BY endpoint_id ORDER BY slot)"
        gap_micros = micros_between(f"lag(burst_end) {over_clause}", "burst_start")
        return (
            self._slots.read()
            .selectExpr(
                "*", f"{gap_micros} > {self.gap_seconds * MICROS_PER_SECOND} AS opens"
            )
            .selectExpr("*", f"count_if(opens) {over_clause} AS burst")
            .groupBy("endpoint_id", "burst")
            .agg(*_aggregate_exprs(self._MERGES))
            .filter(f"failure_count >= {min_failures}")
            .drop("burst")
        )


class FirstRequests:
    """Appends the first valid occurrence of each request to ``table``; micro-batches must arrive in ``seq`` order.

    Request IDs are kept in state indefinitely, because a retry can arrive at any time.
    """

    SCHEMA = """
        endpoint_id string, request_id string, seq bigint, item int,
        event_time timestamp, latency bigint, prediction_count int
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = AppendTable(spark, f"{folder}/requests", self.SCHEMA)

    def stream(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer that deduplicates requests.

        ``dropDuplicates`` would keep an arbitrary occurrence within a micro-batch and shuffle all duplicates of a
        request to one task. Instead, the state store only counts occurrences. Each micro-batch unions its requests
        with their updated counts, and a request is new if the micro-batch contains all of its occurrences so far.
        """
        requests = valid_requests(events).select(*self.table.schema.names)
        running_counts = requests.groupBy("request_id", "endpoint_id").agg(
            *exprs("count(*) AS sendings")
        )
        combined = requests.unionByName(running_counts, allowMissingColumns=True)
        return for_each_batch(
            combined, self.folder, self._process, self.table, mode="update"
        )

    def _process(self, batch_df: DataFrame, label: str) -> None:
        agg_exprs = exprs(
            "min(struct(seq, item, event_time, latency, prediction_count)) FILTER (WHERE sendings IS NULL) AS first",
            "count_if(sendings IS NULL) = max(sendings) AS is_new",
        )
        new_requests = (
            batch_df.groupBy("endpoint_id", "request_id")
            .agg(*agg_exprs)
            .filter("is_new")
        )
        self.table.append(
            new_requests.select("endpoint_id", "request_id", "first.*"), label
        )


def _merge_into(
    table: KeyedTable,
    stream_df: DataFrame,
    agg_funcs: Mapping[str, str],
    folder: str,
    expand_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Upsert a stream into a table keyed by endpoint and time, merging each column with its entry in ``agg_funcs``.

    With map-side aggregation, a hot endpoint shuffles only one row per key and task. ``expand_keys`` replicates the
    aggregates to every key they contribute to.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        updates = expand_keys(
            materialize(
                batch_df.groupBy(*table.key).agg(*_aggregate_exprs(agg_funcs)),
                table.spark,
            )
        )
        combined = updates.unionByName(
            table.read_for(updates.select(*table.key).distinct(), table.key[-1])
        )
        table.upsert(
            combined.groupBy(*table.key).agg(*_aggregate_exprs(agg_funcs)), label
        )

    return for_each_batch(stream_df, folder, upsert_batch, table)


def _aggregate_exprs(agg_funcs: Mapping[str, str]) -> list:
    return exprs(
        *(f"{func}({column}) AS {column}" for column, func in agg_funcs.items())
    )
