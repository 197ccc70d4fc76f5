"""Command-line interface. Run ``python -m servewatch <command>``, or pass the same arguments via ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch import schemas
from servewatch.operators.drift import batch_drift
from servewatch.operators.profiles import filter_baselines_by_kind
from servewatch.operators.values import profile_values
from servewatch.plans import (
    archive,
    documents,
    drift,
    estimates,
    ingest,
    models,
    monitoring,
    outcomes,
    profiles,
    registry,
    streams,
    traffic,
)
from servewatch.runtime.session import build_session, fork_session
from servewatch.sources.archive import (
    append_to_archive,
    compact_archive,
    read_archive,
    read_latest_batches,
)
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.inputs import (
    BYTES_PER_MICRO_BATCH,
    DEFAULT_BYTES_PER_MICRO_BATCH,
    file_stream,
)
from servewatch.sources.tables import publish, publish_all
from servewatch.streaming.live_drift import BatchDriftHistory, ClosedBatchDrift
from servewatch.streaming.monitor import EVENTS, LOGS, MESSAGES, Monitor
from servewatch.streaming.runner import run_available_now, stream_session
from servewatch.streaming.settings import MonitorSettings

_LOG_FORMAT = "jsonl"

JOB_MODULES = (
    monitoring,
    ingest,
    registry,
    traffic,
    archive,
    profiles,
    documents,
    drift,
    outcomes,
    streams,
    estimates,
    models,
)


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _monitor(options: argparse.Namespace) -> None:
    """Stream raw messages or JSON-lines logs from a directory into a project's tables."""
    spark = fork_session(
        build_session(), {BYTES_PER_MICRO_BATCH: str(options.max_bytes)}
    )
    monitor = _open_project(spark, options)
    if options.format == _LOG_FORMAT:
        log_writer = monitor.stream_logs(
            options.inbox, options.source or LOGS, options.growing, options.rotating
        )
        _run_stream(log_writer, options.every)
        return
    reader = file_stream(stream_session(spark), schemas.RAW_MESSAGES).format(
        options.format
    )
    messages_df = reader.option("maxBytesPerTrigger", options.max_bytes).load(
        options.inbox
    )
    _run_stream(monitor.stream(messages_df, options.source), options.every)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill a project's tables from stored inference events, raw messages or JSON-lines logs."""
    monitor = _open_project(build_session(), options)
    if options.format == _LOG_FORMAT:
        monitor.backfill_logs(
            options.events,
            options.before,
            options.source or LOGS,
            options.growing,
            options.rotating,
        )
    else:
        monitor.backfill_files(
            options.events,
            MESSAGES if options.messages else EVENTS,
            options.format,
            options.source,
        )


def _close_batches(options: argparse.Namespace) -> None:
    """Archive open batches that have timed out, even if no new messages have arrived."""
    Monitor(build_session(), options.root, options.project).advance_clock(
        options.at or datetime.now(UTC)
    )


def _compact_series(options: argparse.Namespace) -> None:
    """Compact the small per-trigger directories of a project's metric series into a single commit."""
    Monitor(build_session(), options.root, options.project).compact_series(
        options.start, options.end
    )


def _expire_series(options: argparse.Namespace) -> None:
    """Expire data before a cutoff date from a project's metric series."""
    Monitor(build_session(), options.root, options.project).expire_series(
        options.before, options.label
    )


def _retired(options: argparse.Namespace) -> None:
    """List the project directories that readers no longer need."""
    _show_or_publish(
        Monitor(build_session(), options.root, options.project).retired_folders(),
        options.result,
    )


def _trace(options: argparse.Namespace) -> None:
    """List the processing outcome of each line in a project's logs."""
    _show_or_publish(
        Monitor(build_session(), options.root, options.project).trace_lines(),
        options.result,
    )


def _profile_values(options: argparse.Namespace) -> None:
    """Profile the numeric and string values in a mixed-type archive."""
    archive_df = read_archive(
        build_session(), options.archive, options.start, options.end
    )
    _show_or_publish(profile_values(archive_df), options.result)


def _follow_drift(options: argparse.Namespace) -> None:
    """Compute drift for each batch as it is committed to a project's archive."""
    spark = build_session()
    monitor = Monitor(spark, options.root, options.project)
    job_class = (
        ClosedBatchDrift if monitor.settings.keep_batches_open else BatchDriftHistory
    )
    _run_stream(
        job_class(spark, options.output, _read_baselines(spark, options)).follow(
            monitor.archive
        ),
        options.every,
    )


def _batch_drift(options: argparse.Namespace) -> None:
    """Compute drift between each endpoint's latest archived batch and its baseline."""
    spark = build_session()
    latest_df = read_latest_batches(spark, options.archive, options.start, options.end)
    result = batch_drift(latest_df, _read_baselines(spark, options))
    publish_all(options.output, endpoints=result.endpoints, features=result.features)


def _compact(options: argparse.Namespace) -> None:
    """Compact archived batches into deduplicated daily files."""
    compact_archive(
        read_archive(build_session(), options.archive, options.start, options.end),
        options.output,
    )


def _adopt(options: argparse.Namespace) -> None:
    """Create a catalog for an archive that has none, without modifying its data files."""
    BatchCatalog(build_session(), options.archive).adopt()


def _append(options: argparse.Namespace) -> None:
    """Append predictions to a cataloged archive, using the label as an idempotency key."""
    predictions_df = (
        build_session()
        .read.schema(schemas.PREDICTION_ARCHIVE)
        .parquet(options.predictions)
    )
    append_to_archive(predictions_df, options.archive, options.label)


def _expire(options: argparse.Namespace) -> None:
    """Expire old batches from a cataloged archive, retaining each endpoint's latest batch."""
    BatchCatalog(build_session(), options.archive).expire(options.before, options.label)


def _catalog(options: argparse.Namespace) -> None:
    """List the batches in a cataloged archive."""
    catalog = BatchCatalog(build_session(), options.archive)
    _show_or_publish(
        catalog.retired_folders() if options.retired else catalog.read(), options.result
    )


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    _show_or_publish(
        get_builtin_jobs()[options.job](build_session(), options.data_dir),
        options.result,
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_builtin_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _show_or_publish(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show()
    else:
        publish(df, path)


def _run_stream(writer: DataStreamWriter, trigger_interval: str | None) -> None:
    if trigger_interval is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=trigger_interval).start().awaitTermination()


def _read_baselines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return filter_baselines_by_kind(
        spark.read.schema(schemas.BASELINE_PROFILES).parquet(options.baselines)
    )


def _open_project(spark: SparkSession, options: argparse.Namespace) -> Monitor:
    """Create the project's monitor, falling back to its stored settings for unspecified options."""

    def with_overrides(base: object, **overrides: object) -> object:
        return replace(
            base,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    if (options.growing or options.rotating) and options.format != _LOG_FORMAT:
        raise ValueError(f"only logs can grow; give --format {_LOG_FORMAT}")
    stored_settings = MonitorSettings.of_project(
        spark, f"{options.root}/{options.project}"
    )
    settings = with_overrides(
        stored_settings,
        window=with_overrides(
            stored_settings.window,
            length=options.window_seconds,
            period=options.period_seconds,
        ),
        batches=with_overrides(
            stored_settings.batches,
            rows=options.batch_rows,
            seconds=options.batch_seconds,
        ),
        sample_every=options.sample_every,
        keep_batches_open=options.keep_batches_open,
        mixed_values=options.mixed_values,
    )
    monitor = Monitor(spark, options.root, options.project, settings)
    if options.records is not None:
        monitor.endpoints.seed(
            spark.read.schema(schemas.ENDPOINT_RECORDS).parquet(options.records)
        )
    if options.adopt_archive:
        monitor.catalog.adopt()
    return monitor


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="servewatch")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for argument in positional:
            command_parser.add_argument(argument)
        return command_parser

    monitor = add_command("monitor", _monitor, "inbox", "root", "project")
    monitor.add_argument(
        "--max-bytes",
        type=int,
        default=DEFAULT_BYTES_PER_MICRO_BATCH,
        help="most per micro-batch",
    )
    for subparser in (
        monitor,
        add_command(
            "follow-drift", _follow_drift, "root", "project", "baselines", "output"
        ),
    ):
        subparser.add_argument(
            "--every",
            help='trigger interval such as "5 minutes"; without it, stop when caught up',
        )
    backfill = add_command("backfill", _backfill, "events", "root", "project")
    backfill.add_argument(
        "--messages",
        action="store_true",
        help="the files hold raw messages, not typed events",
    )
    backfill.add_argument("--before", help="first name of a log not to take")
    for subparser in (monitor, backfill):
        subparser.add_argument(
            "--format",
            default="parquet",
            help=f'format of the files; "{_LOG_FORMAT}" for plain logs',
        )
        subparser.add_argument(
            "--growing", action="store_true", help="the logs are still being written"
        )
        subparser.add_argument(
            "--rotating",
            action="store_true",
            help="the logs also get renamed, truncated or compressed",
        )
        subparser.add_argument(
            "--source",
            help="name under which each offset is taken once; by default the kind of input",
        )
        subparser.add_argument(
            "--records", help="endpoint records to start a new project from"
        )
        subparser.add_argument(
            "--adopt-archive",
            action="store_true",
            help="go on with an archive that has no catalog",
        )
        for int_option in (
            "window-seconds",
            "period-seconds",
            "sample-every",
            "batch-rows",
            "batch-seconds",
        ):
            subparser.add_argument(
                f"--{int_option}", type=int, help="setting of a new project"
            )
        for flag in ("keep-batches-open", "mixed-values"):
            subparser.add_argument(
                f"--{flag}",
                action="store_const",
                const=True,
                help="setting of a new project",
            )
    close_batches = add_command("close-batches", _close_batches, "root", "project")
    close_batches.add_argument(
        "--at",
        type=_time,
        help="time up to which all messages have been taken; by default now",
    )
    compact_series = add_command("compact-series", _compact_series, "root", "project")
    compact_series.add_argument(
        "--start", type=date.fromisoformat, help="first UTC day to compact"
    )
    compact_series.add_argument(
        "--end", type=date.fromisoformat, help="first UTC day not to compact"
    )
    expire_series = add_command(
        "expire-series", _expire_series, "root", "project", "label"
    )
    expire_series.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first UTC day to keep"
    )
    profile = add_command("profile-values", _profile_values, "archive")
    for subparser in (
        add_command("batch-drift", _batch_drift, "archive", "baselines", "output"),
        add_command("compact", _compact, "archive", "output"),
        profile,
    ):
        subparser.add_argument(
            "--start",
            type=_time,
            help="first batch time to read (ISO 8601, UTC by default)",
        )
        subparser.add_argument("--end", type=_time, help="first batch time not to read")
    add_command("adopt", _adopt, "archive")
    add_command("append", _append, "predictions", "archive", "label")
    expire = add_command("expire", _expire, "archive", "label")
    expire.add_argument(
        "--before", type=_time, required=True, help="first batch time to keep"
    )
    catalog = add_command("catalog", _catalog, "archive")
    catalog.add_argument(
        "--retired", action="store_true", help="list the folders of expired batches"
    )
    run = add_command("run", _run)
    run.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run.add_argument("data_dir")
    retired = add_command("retired", _retired, "root", "project")
    trace = add_command("trace", _trace, "root", "project")
    for subparser in (run, catalog, retired, trace, profile):
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, some rows are shown",
        )
    add_command("jobs", _jobs)
    return parser
