"""Processes inference events into an endpoint table, metric time series, a prediction archive and a rejects table.

All ingestion modes share one processing step. It uses batch operators that split skewed endpoints, which a per-key
state function could not do. State between steps is stored in tables: counters and feature names in the endpoint table,
per-period totals, and an ingestion ledger for each source. A step updates all of them atomically. As a result, streams
and backfills can resume from each other and overlap in any way, events can be arbitrarily late, and no executor holds
unbounded state.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import DataStreamWriter

from servewatch import schemas
from servewatch.functions import exprs
from servewatch.functions.times import to_days
from servewatch.operators import activity, batching
from servewatch.operators.endpoints import build_updated_records
from servewatch.operators.events import to_requests, rejected_events
from servewatch.operators.naming import resolve_feature_names
from servewatch.operators.series import to_series
from servewatch.operators.values import with_typed_values
from servewatch.runtime import filesystem
from servewatch.runtime.session import rebind_to_session, run_concurrently
from servewatch.runtime.workspace import materialize, scratch_space
from servewatch.scaling.running import OrderedScan
from servewatch.scaling.sizing import (
    requests_per_task,
    rows_per_task,
    session_for_requests,
)
from servewatch.sources import event_logs, growing_logs, rotated_logs
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.endpoint_table import EndpointTable
from servewatch.sources.growing_logs import GrowingLogLedger, LogSegment
from servewatch.sources.intake import IntakeLedger, SourceFile, list_files
from servewatch.sources.journal import Journal
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.messages import decode_messages
from servewatch.sources.rotated_logs import RotatedLogLedger, FileObservation
from servewatch.sources.tables import (
    AppendTable,
    StagedWrite,
    to_struct_type,
    validate_label,
)
from servewatch.streaming.open_batches import OpenBatches
from servewatch.streaming.replay import replay
from servewatch.streaming.runner import for_each_batch, stream_session, trigger_stream
from servewatch.streaming.settings import MonitorSettings
from servewatch.streaming.window_state import WindowState

# Default source names for typed events, messages and logs.
EVENTS = "inference_events"
MESSAGES = "raw_messages"
LOGS = "event_logs"

# The name and line reader of each log ingestion mode, keyed by ledger class.
_WAY_NAMES = {
    IntakeLedger: "as whole files",
    GrowingLogLedger: "as they grow",
    RotatedLogLedger: "as they rotate",
}
_LINE_READERS = {
    IntakeLedger: event_logs,
    GrowingLogLedger: growing_logs,
    RotatedLogLedger: rotated_logs,
}

_IS_THROUGHPUT = (
    "record_type = 'base_metrics' AND name = 'predictions_per_second_count_1s'"
)
SERIES_TOTALS = {
    "series_rows": "count(*)",
    "throughput_sum": f"sum(bigint(IF({_IS_THROUGHPUT}, value, 0)))",
}

# Given a source's ledger, returns the files or file segments to ingest in a step, and the candidate input rows.
_InputProvider = Callable[
    [IntakeLedger],
    tuple[Sequence[SourceFile | LogSegment | FileObservation], DataFrame | None],
]


class Monitor:
    """Manages one project's tables under ``root`` and ingests data into them.

    Input is typed events, messages with a ``payload``, or logs. A *source* is a single sequence of offsets, such as a
    topic. Each offset is ingested exactly once per ``source`` name, regardless of the ingestion method or how often it
    is delivered. If ``settings`` is omitted, the project's stored settings apply.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        project: str,
        settings: MonitorSettings | None = None,
    ):
        self.spark = spark
        self.folder = folder = f"{root}/{project}"
        self.settings = settings = MonitorSettings.of_project(spark, folder, settings)
        self._schemas = (
            schemas.MIXED_VALUES if settings.mixed_values else schemas.NUMBERS
        )
        self.endpoints = EndpointTable(spark, f"{folder}/endpoints")
        self.series = ManifestTable(
            spark,
            f"{folder}/series",
            f"{self._schemas.series}, {schemas.LOG_LINE}",
            position="unix_date(event_date)",
            partition_by=["record_type", "event_date"],
            optional=schemas.OPTIONAL_COLUMNS,
        )
        self._archived = f"{self._schemas.archive}, {schemas.LOG_LINE}, batch_no bigint"
        self.catalog = BatchCatalog(spark, f"{folder}/archive", self._archived)
        self.archive = self.catalog.table
        self.rejects = AppendTable(
            spark, f"{folder}/rejects", f"{schemas.REJECTS}, {schemas.LOG_LINE}"
        )
        self.batches = OpenBatches(
            spark, f"{folder}/batches", self.archive, settings.batches
        )
        self.windows = WindowState(spark, f"{folder}/windows", settings.window)
        self._journal = Journal(spark, folder)

    def stream(self, events: DataFrame, source: str | None = None) -> DataStreamWriter:
        """Build a stream writer for typed events or messages. Each micro-batch is ordered after all earlier ones."""
        ledger = self._open(source or _infer_source(events))

        def process_batch(batch: DataFrame, _: str) -> None:
            # Only the micro-batch has the size estimate needed to spread messages from a few files across all cores.
            requests = materialize(self._requests(batch), self.spark)
            self._take("stream", ledger, lambda _: ([], requests), are_checked=True)

        return for_each_batch(events, ledger.folder, process_batch)

    def catch_up(self, data_dir: str, parts: int = 1, table: str = MESSAGES) -> None:
        """Stream the unprocessed files of ``table`` in ``data_dir``, in at least ``parts`` steps.

        They are ordered after all previously ingested files, regardless of offset. Writes nothing if no files are new.
        """
        replay(
            self.spark,
            data_dir,
            table,
            self._open(table).folder,
            partial(self.stream, source=table),
            parts,
        )

    def backfill(self, events: DataFrame, source: str | None = None) -> None:
        """Ingest stored events or messages in a single step, skipping those already ingested."""
        self._take(
            "backfill",
            self._open(source or _infer_source(events)),
            lambda _: ([], events),
        )

    def backfill_files(
        self,
        path: str,
        table: str = EVENTS,
        file_format: str = "parquet",
        source: str | None = None,
    ) -> None:
        """Backfill from files with the schema of an input ``table``. Files already ingested are not opened."""

        def read_new_files(
            ledger: IntakeLedger,
        ) -> tuple[Sequence[SourceFile], DataFrame | None]:
            files = ledger.files.unseen(list_files(self.spark, path), may_change=True)
            reader = self.spark.read.schema(schemas.INPUT_TABLES[table]).format(
                file_format
            )
            return files, reader.load([file.path for file in files]) if files else None

        self._take("backfill", self._open(source or table), read_new_files)

    def backfill_logs(
        self,
        folder: str,
        before: str | None = None,
        source: str = LOGS,
        growing: bool = False,
        rotating: bool = False,
    ) -> None:
        """Ingest new JSON Lines files under ``folder``, with ``before`` as an exclusive upper bound on file names.

        Each line is a message, and rows derived from it are stored with its ``file_name`` and ``line_no``. New files
        are ordered by name. A file must be complete when it appears, unless the logs are ``growing``, in which case
        each line is ingested once its newline is written. ``rotating`` logs also grow, but are identified by content
        and ordered by modification time. All jobs for a source must use the same ingestion mode.
        """
        listing = event_logs.list_logs(self.spark, folder, may_vanish=rotating)
        with scratch_space(self.spark):
            selected_files = (
                listing if before is None else listing.filter(col("name") < before)
            )
            self._take_logs(
                "backfill", self._open_logs(source, growing, rotating), selected_files
            )

    def stream_logs(
        self,
        folder: str,
        source: str = LOGS,
        growing: bool = False,
        rotating: bool = False,
    ) -> DataStreamWriter:
        """Build a stream writer that ingests logs as they appear, with the same semantics as ``backfill_logs``.

        A file stream does not detect appends, so growing logs are listed on every trigger and need a trigger interval.
        """
        ledger = self._open_logs(source, growing, rotating)
        session = stream_session(self.spark)
        growing = growing or rotating

        def process_batch(batch: DataFrame, _: str) -> None:
            listing = (
                event_logs.list_logs(self.spark, folder, may_vanish=rotating)
                if growing
                else batch
            )
            self._take_logs("stream", ledger, listing)

        stream = (
            trigger_stream(session)
            if growing
            else event_logs.stream_logs(session, folder)
        )
        return for_each_batch(stream, ledger.folder, process_batch)

    def advance_clock(self, time: datetime) -> None:
        """Close the open batches that have timed out as of ``time``. Use this when all traffic has stopped."""
        if self.settings.keep_batches_open:
            self.settings.store(self.spark, self.folder)
            self._journal.run("tick", partial(self.batches.stage_tick, time))
            run_concurrently(self.spark, self.archive.tidy, self.batches.tidy)

    def compact_series(
        self, start: date | None = None, end: date | None = None
    ) -> None:
        """Compact the series partitions from ``start`` (inclusive) to ``end`` (exclusive) into a single commit."""
        self.series.compact(
            self._clustered, start and to_days(start), end and to_days(end) - 1
        )

    def expire_series(self, before: date, label: str) -> None:
        """Drop series partitions for UTC dates earlier than ``before``, once per label, without reading their files.

        Late events still add points to expired dates. Those remain until expiry runs again with a different label.
        """
        if self.series.manifest.exists():
            self.series.drop(
                label,
                lambda index: index.withColumn("is_wanted", lit(True)),
                high=to_days(before) - 1,
            )

    def retired_folders(self) -> DataFrame:
        """Return the ``path`` of every folder made obsolete by expiry, compaction or a batch closing."""
        tables = (
            self.archive,
            self.series,
            self.windows.table,
            self.batches.held,
            self.batches.closed,
        )
        paths = (
            table.retired().select(
                concat(lit(f"{table.path}/"), "folder").alias("path")
            )
            for table in tables
        )
        return reduce(DataFrame.union, paths)

    def summary(self, series_aggs: Mapping[str, str] = SERIES_TOTALS) -> DataFrame:
        """Return each endpoint's stored counters, ``archived_rows`` and series aggregates (0 if it has no rows)."""
        archive, series = run_concurrently(
            self.spark, partial(self.archive.read, columns=[]), self.series.read
        )
        archive_counts = archive.groupBy("endpoint_id").agg(
            *exprs("count(*) AS archived_rows")
        )
        agg_exprs = exprs(
            *(f"{expression} AS {name}" for name, expression in series_aggs.items())
        )
        return (
            self.endpoints.read()
            .select("endpoint_id", "first_request", "last_request", "error_count")
            .join(archive_counts, "endpoint_id", "left")
            .join(series.groupBy("endpoint_id").agg(*agg_exprs), "endpoint_id", "left")
            .fillna(0, ["archived_rows", *series_aggs])
        )

    def trace_lines(self) -> DataFrame:
        """Return the lineage of ingested log lines: one row per reject and per event that has stored rows.

        ``error_count`` is the endpoint's running count on the event's ``archived_rows``, or null if there are none.
        """
        event_key = [*schemas.LINE_KEY, "item", "endpoint_id"]
        read_archive = partial(self.archive.read, columns=[*event_key, "error_count"])
        rejects, archive, series = run_concurrently(
            self.spark, self.rejects.read, read_archive, self.series.read
        )
        stored_rows = (
            rejects.select(*event_key, "reject_reason")
            .unionByName(
                archive.selectExpr(*event_key, "error_count", "1 AS archived"),
                allowMissingColumns=True,
            )
            .unionByName(
                series.selectExpr(*event_key, "1 AS sampled"), allowMissingColumns=True
            )
        )
        agg_exprs = exprs(
            "max(reject_reason) AS reject_reason",
            "count(archived) AS archived_rows",
            "count(sampled) AS series_rows",
            "max(error_count) AS error_count",
        )
        return (
            stored_rows.filter("file_name IS NOT NULL")
            .groupBy(*event_key)
            .agg(*agg_exprs)
        )

    def _open(self, source: str) -> IntakeLedger:
        """Prepare the project for ingestion and return the source's ledger."""
        if missing_columns := [
            field.name
            for field in to_struct_type(self._archived)
            if field not in self.archive.schema
        ]:
            raise ValueError(
                f"{self.archive.path} was not started by a monitor and cannot hold {', '.join(missing_columns)}"
            )
        self.settings.store(self.spark, self.folder)
        if self.settings.write_archive:
            self.archive.start()
        self._journal.recover()
        return IntakeLedger(
            self.spark, f"{self.folder}/sources/{validate_label(source)}"
        )

    def _open_logs(self, source: str, growing: bool, rotating: bool) -> IntakeLedger:
        """Open a log source and reject mode changes, which would duplicate lines as each mode has its own ledger."""
        ledger = self._open(source)
        ledger_cls = (
            RotatedLogLedger
            if rotating
            else GrowingLogLedger if growing else IntakeLedger
        )
        initial_ledger_cls = (
            IntakeLedger if ledger.files.table.manifest.exists() else ledger_cls
        )
        filesystem.write_text_if_absent(
            self.spark, f"{ledger.folder}/taken", _WAY_NAMES[initial_ledger_cls]
        )
        if (
            stored_mode := filesystem.read_text(self.spark, f"{ledger.folder}/taken")
        ) != _WAY_NAMES[ledger_cls]:
            raise ValueError(f"the logs of {source} are taken {stored_mode}")
        return ledger_cls(self.spark, ledger.folder)

    def _requests(self, events: DataFrame) -> DataFrame:
        """Return one request row per event. An empty message yields a row with a null ``item`` to advance the clock."""
        if "function_uri" in events.columns:
            return to_requests(
                with_typed_values(events) if self.settings.mixed_values else events
            )
        return to_requests(
            decode_messages(events, self._schemas.event_fields, keep_empty=True)
        )

    def _checked(self, events: DataFrame) -> DataFrame:
        """Return ``_requests``, materialized for raw messages so that reuse does not decode them again."""
        return (
            self._requests(events)
            if "function_uri" in events.columns
            else materialize(self._requests(events))
        )

    def _take_logs(
        self, operation: str, ledger: IntakeLedger, listing: DataFrame
    ) -> None:
        input_provider = partial(
            _LINE_READERS[type(ledger)].next_lines, materialize(listing, self.spark)
        )
        while self._take(operation, ledger, input_provider):
            pass

    def _take(
        self,
        operation: str,
        ledger: IntakeLedger,
        input_provider: _InputProvider,
        are_checked: bool = False,
    ) -> bool:
        """Ingest new data from ``input_provider`` in one step, and return whether there was any."""

        def stage_writes(label: str) -> list[StagedWrite]:
            files, rows = input_provider(ledger)
            writes = [lambda: [ledger.files.stage(files, label)]] if files else []
            if rows is not None and (new_rows := ledger.unseen(rows)) is not None:
                writes.append(lambda: [ledger.stage(new_rows, label)])
                writes.append(
                    lambda: self._stage(
                        new_rows if are_checked else self._checked(new_rows), label
                    )
                )
            return _stage_concurrently(self.spark, writes)

        if not self._journal.run(operation, stage_writes):
            return False
        run_concurrently(
            self.spark,
            ledger.tidy,
            self.windows.tidy,
            self.series.tidy,
            self.archive.tidy,
            self.batches.tidy,
        )
        return True

    def _stage(self, messages: DataFrame, label: str) -> list[StagedWrite]:
        settings = self.settings
        requests = messages.filter("item IS NOT NULL")
        identified = requests.filter("function_uri IS NOT NULL AND model IS NOT NULL")
        n_requests, records, scan, prior_totals, rejects = run_concurrently(
            self.spark,
            identified.count,
            lambda: materialize(self.endpoints.read_keys(identified)),
            lambda: activity.plan_arrival_scan(
                identified,
                min(requests_per_task(self.spark), rows_per_task(self.spark)),
            ),
            lambda: (
                None
                if (totals := self.windows.earlier(identified)) is None
                else materialize(totals)
            ),
            lambda: self.rejects.stage(
                rejected_events(requests).to(self.rejects.schema), label
            ),
        )
        sized_session = session_for_requests(self.spark, n_requests)
        enriched = materialize(
            rebind_to_session(
                self._track(identified, records, scan, prior_totals), sized_session
            ),
            self.spark,
        )

        def stage_archive() -> list[StagedWrite]:
            if settings.keep_batches_open:
                return self.batches.stage(messages, enriched, label)
            rows = batching.to_archive_rows(
                rebind_to_session(enriched, sized_session), settings.batches, scan
            )
            timestamps = batching.to_archive_timestamps(enriched, settings.batches)
            return [
                self.archive.stage(rows, label, is_grouped=True, outline=timestamps)
            ]

        def stage_series() -> list[StagedWrite]:
            series = self._clustered(to_series(enriched, settings.sample_every))
            return [self.series.stage(rebind_to_session(series, sized_session), label)]

        writes = [
            *[stage_archive] * settings.write_archive,
            *[stage_series] * settings.write_series,
            lambda: [self.windows.stage(enriched, label)],
            lambda: [
                self.endpoints.stage(build_updated_records(records, enriched), label)
            ],
        ]
        return [rejects, *_stage_concurrently(self.spark, writes)]

    def _track(
        self,
        requests: DataFrame,
        records: DataFrame,
        scan: OrderedScan,
        earlier: DataFrame | None,
    ) -> DataFrame:
        """Enrich requests with state-dependent columns: counters, window totals, batches and feature names."""
        settings = self.settings
        enriched = activity.with_counters(scan.sliced(requests).drop("payload"), scan)
        if settings.write_archive and not settings.keep_batches_open:
            enriched = batching.with_buckets(enriched, scan, settings.batches)
        if not settings.write_archive and not settings.write_series:
            enriched = enriched.drop("inputs", "outputs", "metrics", "entities")
        enriched = activity.with_window_totals(enriched, scan, settings.window, earlier)
        counters = records.select("endpoint_id", *activity.COUNTERS)
        initial_state = resolve_feature_names(requests, records).join(
            counters, "endpoint_id", "full"
        )
        return activity.resume_counters(enriched, initial_state, scan)

    def _clustered(self, series: DataFrame) -> DataFrame:
        """Rebalance into a few evenly sized files per partition, sorted for data skipping by endpoint and time."""
        partition_cols = self.series.partition_by
        return series.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, "endpoint_id", "event_time"
        )


def _infer_source(events: DataFrame) -> str:
    return MESSAGES if "payload" in events.columns else EVENTS


def _stage_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], list[StagedWrite]]]
) -> list[StagedWrite]:
    return [
        staged
        for staged_writes in run_concurrently(spark, *writes)
        for staged in staged_writes
    ]
