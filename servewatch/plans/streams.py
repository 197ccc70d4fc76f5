"""Streaming analytics over a data directory. Each job processes all available input and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from servewatch.operators.activity import ONE_SECOND, SlidingWindow
from servewatch.operators.profiles import filter_baselines_by_kind
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.archive import stream_archive
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.inputs import read_input, read_optional_input, stream_input
from servewatch.sources.messages import decode_messages
from servewatch.streaming.feedback import FeedbackMatches
from servewatch.streaming.live_drift import BatchDriftHistory, HourlyDrift
from servewatch.streaming.replay import replay
from servewatch.streaming.runner import run_available_now, stream_session
from servewatch.streaming.timeout_batches import TimeoutBatches
from servewatch.streaming.windows import FailureBursts, FirstRequests, TrafficWindows


def stream_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute prediction count and mean latency per endpoint in one-second tumbling windows."""
    return _run_traffic_windows(spark, data_dir, output, ONE_SECOND).selectExpr(
        "endpoint_id",
        "window_start",
        "prediction_count AS predictions_per_second_count_1s",
        "latency_avg AS latency_avg_1s",
    )


def stream_sliding_latency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_seconds: int = 300,
    period_seconds: int = 60,
) -> DataFrame:
    """Compute throughput and latency per endpoint in sliding windows (default: five minutes, sliding every minute)."""
    return _run_traffic_windows(
        spark, data_dir, output, SlidingWindow(window_seconds, period_seconds)
    )


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of three or more failures per endpoint, with at most one minute between consecutive failures."""
    job = FailureBursts(spark, output or unique_folder_path(spark, "bursts"))
    run_available_now(
        job.stream(stream_input(stream_session(spark), data_dir, "inference_events"))
    )
    return job.bursts()


def stream_dedup_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate requests so that retries do not inflate the metrics."""
    job = FirstRequests(spark, output or unique_folder_path(spark, "requests"))
    replay(spark, data_dir, "inference_events", job.folder, job.stream)
    return job.table.read().drop("item")


def stream_feedback_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the prediction and ground-truth streams, matching labels recorded up to two days after the prediction."""
    job = FeedbackMatches(spark, output or unique_folder_path(spark, "feedback"))
    session = stream_session(spark)
    predictions = stream_input(session, data_dir, "prediction_archive")
    run_available_now(
        job.stream(predictions, stream_input(session, data_dir, "ground_truth"))
    )
    return job.table.read().drop("item")


def stream_timeout_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Batch predictions per endpoint, closing each batch when full or one hour after it opened, by arrival time."""
    job = TimeoutBatches(spark, output or unique_folder_path(spark, "batches"))
    replay(
        spark,
        data_dir,
        "raw_messages",
        job.folder,
        lambda stream: job.stream(decode_messages(stream)),
    )
    return job.read()


def stream_hourly_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly feature drift per endpoint directly from the event stream, without waiting for the archive."""
    records = read_optional_input(spark, data_dir, "endpoint_records")
    job = HourlyDrift(
        spark,
        output or unique_folder_path(spark, "drift"),
        records,
        _read_baselines(spark, data_dir),
    )
    replay(spark, data_dir, "inference_events", job.folder, job.stream)
    return job.table.read().drop("counts")


def stream_batch_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute the mean drift of each archived batch, reading each file once."""
    job = BatchDriftHistory(
        spark,
        output or unique_folder_path(spark, "drift"),
        _read_baselines(spark, data_dir),
    )
    catalog = BatchCatalog(spark, f"{data_dir}/prediction_archive.parquet")
    if catalog.exists():
        run_available_now(job.follow(catalog.table))
    else:
        run_available_now(
            job.stream(stream_archive(stream_session(spark), catalog.path))
        )
    return job.table.read().drop("histograms")


def _run_traffic_windows(
    spark: SparkSession, data_dir: str, output: str | None, window: SlidingWindow
) -> DataFrame:
    job = TrafficWindows(spark, output or unique_folder_path(spark, "windows"), window)
    run_available_now(
        job.stream(stream_input(stream_session(spark), data_dir, "inference_events"))
    )
    return job.read()


def _read_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_baselines_by_kind(read_input(spark, data_dir, "baseline_profiles"))
