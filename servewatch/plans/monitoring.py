"""Jobs that run the monitoring pipeline on a data directory.

If ``output`` was already used by any of these jobs, only new events are processed. A job fails if the existing project
was initialized with different settings, because its tables would be missing data the job needs to return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from servewatch.functions import exprs
from servewatch.functions.maps import map_size
from servewatch.operators.batching import ARCHIVE_BATCHES, BatchLimits
from servewatch.operators.endpoints import FEATURE_NAME_COUNT
from servewatch.operators.profiles import filter_baselines_by_kind
from servewatch.runtime.workspace import unique_folder_path
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import (
    BATCH_KEY,
    ENDPOINT_RECORDS,
    LINE_KEY,
    NUMBERED_BATCH_KEY,
    PREDICTION_KEY,
)
from servewatch.sources.inputs import read_optional_input
from servewatch.streaming.counters import CounterLog
from servewatch.streaming.live_drift import ClosedBatchDrift
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.replay import replay
from servewatch.streaming.runner import run_available_now
from servewatch.streaming.settings import DEFAULT_SETTINGS, MonitorSettings

DEFAULT_PROJECT = "default"

_SERIES_COUNTS = {
    "base_rows": "base_metrics",
    "feature_rows": "endpoint_features",
    "custom_rows": "custom_metrics",
}


def monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Stream raw messages through the full monitoring pipeline and summarize its tables per endpoint."""
    monitor = _create_monitor(spark, data_dir, output, project)
    monitor.catch_up(data_dir, parts=2)
    return monitor.summary(
        {
            name: f"count_if(record_type = '{record_type}')"
            for name, record_type in _SERIES_COUNTS.items()
        }
    )


def monitor_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Backfill the monitoring pipeline from stored events in a single step and summarize each archived batch."""
    monitor = _create_monitor(spark, data_dir, output, project)
    monitor.backfill_files(f"{data_dir}/inference_events.parquet")
    archive = monitor.archive.read(
        columns=[*PREDICTION_KEY, "named_features", "error_count"]
    )
    predictions = archive.selectExpr(
        "* EXCEPT (named_features)", f"{map_size('named_features')} AS named_count"
    )
    series_counts = monitor.series.read().groupBy(*PREDICTION_KEY).count()
    aggregations = exprs(
        "count(*) AS archived_rows",
        "count(DISTINCT seq) AS request_count",
        "sum(named_count) AS named_values",
        "sum(coalesce(count, 0)) AS series_rows",
        "max(error_count) AS error_count",
    )
    return (
        lookup_join(predictions, series_counts, PREDICTION_KEY, "left")
        .groupBy(*BATCH_KEY)
        .agg(*aggregations)
    )


def monitor_closed_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = DEFAULT_PROJECT,
    limits: BatchLimits = ARCHIVE_BATCHES,
) -> DataFrame:
    """Stream raw messages into batches that close at a size or age limit, computing drift as each is archived.

    Returns one row per batch. Open batches have a null timestamp and null drift metrics.
    """
    monitor = _create_monitor(
        spark,
        data_dir,
        output,
        project,
        MonitorSettings(batches=limits, keep_batches_open=True),
    )
    monitor.catch_up(data_dir, parts=2)
    baselines = filter_baselines_by_kind(
        read_optional_input(spark, data_dir, "baseline_profiles")
    )
    drift_job = ClosedBatchDrift(spark, f"{monitor.folder}/batch_drift", baselines)
    run_available_now(drift_job.follow(monitor.archive))
    drift_metrics = drift_job.table.read().drop("batch_timestamp", "row_count")
    return lookup_join(
        monitor.batches.read(), drift_metrics, NUMBERED_BATCH_KEY, "left"
    )


def stream_endpoint_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the event stream into one current status record per endpoint and return the final table."""
    monitor = _run_streaming_monitor(
        spark,
        data_dir,
        output,
        MonitorSettings(write_series=False, write_archive=False),
    )
    records = monitor.endpoints.read().select(
        *StructType.fromDDL(ENDPOINT_RECORDS).names
    )
    return records.selectExpr(
        "* EXCEPT (feature_names)", f"{FEATURE_NAME_COUNT} AS name_count"
    )


def stream_metric_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build sampled time series of throughput, latency, feature values and custom metrics from the event stream."""
    series = _run_streaming_monitor(
        spark, data_dir, output, MonitorSettings(write_archive=False)
    ).series.read()
    return series.drop("item", "event_date", *LINE_KEY)


def stream_prediction_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every prediction in the event stream and return the archive with maps replaced by their sizes."""
    map_columns = {
        "label_count": "labels",
        "metric_count": "metrics",
        "entity_count": "entities",
    }
    base_columns = [
        "seq",
        "pos",
        *BATCH_KEY,
        "event_time",
        "request_id",
        "latency",
        "prediction",
    ]
    counter_columns = ["first_request", "last_request", "error_count"]
    archive = _run_streaming_monitor(
        spark, data_dir, output, MonitorSettings(write_series=False)
    ).archive
    return archive.read(
        columns=[
            *base_columns,
            "named_features",
            *counter_columns,
            *map_columns.values(),
        ]
    ).selectExpr(
        *base_columns,
        f"{map_size('named_features')} AS named_count",
        *counter_columns,
        *(f"{map_size(column)} AS {alias}" for alias, column in map_columns.items()),
    )


def stream_resume_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each endpoint's first request, last request and error count after every event.

    State is resumed from the stored endpoint records.
    """
    records = read_optional_input(spark, data_dir, "endpoint_records")
    job = CounterLog(spark, output or unique_folder_path(spark, "counters"), records)
    replay(spark, data_dir, "inference_events", job.folder, job.stream, parts=2)
    return job.log.read().drop("item", "prediction_total")


def _create_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    project: str,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> Monitor:
    monitor = Monitor(
        spark, output or unique_folder_path(spark, "monitor"), project, settings
    )
    monitor.endpoints.seed(read_optional_input(spark, data_dir, "endpoint_records"))
    return monitor


def _run_streaming_monitor(
    spark: SparkSession, data_dir: str, output: str | None, settings: MonitorSettings
) -> Monitor:
    monitor = _create_monitor(spark, data_dir, output, DEFAULT_PROJECT, settings)
    monitor.catch_up(data_dir, table="inference_events")
    return monitor
