"""Jobs that analyze throughput, latency and arrival order."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from servewatch.functions import literal, named
from servewatch.operators import activity, batching, naming, series, traffic
from servewatch.operators.events import (
    endpoint_requests,
    to_predictions,
    valid_requests,
)
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.inputs import read_input, read_optional_input
from servewatch.sources.tables import save

SINK_LIMITS = {"archive": batching.ARCHIVE_BATCHES, "series": batching.SERIES_BATCHES}


def prediction_window_metrics(
    spark: SparkSession, data_dir: str, window_seconds: int = 1, period_seconds: int = 1
) -> DataFrame:
    """Annotate each prediction with the throughput and mean latency of its endpoint's current window."""
    requests = _requests(spark, data_dir)
    window = activity.SlidingWindow(window_seconds, period_seconds)
    metrics = activity.window_metrics()
    return (
        activity.with_window_totals(
            requests, activity.plan_arrival_scan(requests), window
        )
        .filter("prediction_count > 0")
        .selectExpr("*", "explode(sequence(0, prediction_count - 1)) AS pos")
        .withColumns(named(**metrics))
        .select("seq", "pos", "endpoint_id", "event_time", *metrics)
    )


def sliding_prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 10,
    period_seconds: int = 1,
) -> DataFrame:
    """Annotate each prediction with its endpoint's sliding-window count and mean latency as of its arrival.

    The window ends with the period containing the prediction's event time. Metric columns are suffixed with the
    window length.
    """
    renames = {
        name: f"{name.removesuffix('_1s')}_{window_seconds}s"
        for name in activity.window_metrics()
    }
    return prediction_window_metrics(
        spark, data_dir, window_seconds, period_seconds
    ).withColumnsRenamed(renames)


def sample_predictions(
    spark: SparkSession, data_dir: str, every: int = activity.DEFAULT_SAMPLE_EVERY
) -> DataFrame:
    """Downsample each endpoint's predictions to one in ``every``, in arrival order."""
    # The feature vectors are not returned, so clear them to avoid shuffling them.
    requests = _requests(spark, data_dir).withColumns(named(inputs="array()"))
    predictions = to_predictions(
        activity.with_counters(requests, activity.plan_arrival_scan(requests))
    )
    return activity.sample(predictions, every).selectExpr(
        "seq",
        "pos",
        "endpoint_id",
        f"{activity.ORDINAL} AS ordinal",
        "event_time",
        "prediction",
    )


def batch_by_endpoint(
    spark: SparkSession,
    data_dir: str,
    sinks: Mapping[str, batching.BatchLimits] = SINK_LIMITS,
) -> DataFrame:
    """List each endpoint's prediction batches under each sink's batch limits."""
    requests = _requests(spark, data_dir)
    scan = activity.plan_arrival_scan(requests)
    sink_batches = []
    for sink, limits in sinks.items():
        batches = batching.list_batches(
            batching.with_buckets(requests, scan, limits), limits
        )
        sink_batches.append(batches.selectExpr(f"{literal(sink)} AS sink", "*"))
    return reduce(DataFrame.unionByName, sink_batches)


def metric_series_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the sampled metric series by hour and write them to the ``hourly_series`` table."""
    output = output or unique_folder_path(spark, "series")
    requests = _requests(spark, data_dir)
    scan = activity.plan_arrival_scan(requests)
    names = naming.resolve_feature_names(
        requests, read_optional_input(spark, data_dir, "endpoint_records")
    )
    requests_with_totals = activity.with_window_totals(
        activity.with_counters(requests, scan), scan
    )
    hourly_series = series.hourly_rollup(
        series.to_series(naming.attach_feature_names(requests_with_totals, names))
    )
    return save(hourly_series, f"{output}/hourly_series", partition_by=["record_type"])


def hourly_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics per endpoint and hour: traffic, failures, latency and peak throughput."""
    return traffic.hourly_health(
        endpoint_requests(read_input(spark, data_dir, "inference_events"))
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail latency of each endpoint's valid requests."""
    return traffic.exact_latency_percentiles(_requests(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order events per endpoint, which indicates the watermark delay windows need."""
    return traffic.lateness_report(_requests(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived usage and latency by endpoint, function and project, with a grand total."""
    return traffic.usage_by_level(read_input(spark, data_dir, "prediction_archive"))


def entity_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction and the previous request's, per endpoint and entity (e.g. account or device)."""
    return traffic.latest_entity_predictions(
        read_input(spark, data_dir, "prediction_archive")
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(read_input(spark, data_dir, "inference_events"))
