"""Ingestion jobs that decode, validate and flatten events."""

from pyspark.sql import DataFrame, SparkSession

from servewatch.functions.maps import map_size
from servewatch.operators.events import (
    with_validation_columns,
    rejected_events,
    to_predictions,
    valid_requests,
)
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.inputs import read_input
from servewatch.sources.messages import decode_messages
from servewatch.sources.tables import save


def parse_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode JSON messages and envelopes into the typed ``events`` table and return its main fields."""
    output = output or unique_folder_path(spark, "messages")
    decoded = decode_messages(read_input(spark, data_dir, "raw_messages"))
    events = decoded.filter("NOT malformed").drop(
        "malformed", "payload", "has_siblings"
    )
    return save(events, f"{output}/events").selectExpr(
        "seq",
        "item",
        "function_uri",
        "model",
        "version",
        "when_text",
        "microsec",
        "request.id AS request_id",
        "array_size(request.inputs) AS input_count",
        "array_size(resp.outputs) AS output_count",
        "error IS NOT NULL AS has_error",
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid messages and events to ``quarantine`` with their payload and reject reason, to debug producers."""
    output = output or unique_folder_path(spark, "messages")
    rejects = rejected_events(
        with_validation_columns(
            decode_messages(read_input(spark, data_dir, "raw_messages"))
        )
    )
    return save(rejects, f"{output}/quarantine").drop("payload")


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate events and return each event's reject reason, if any.

    Writes the ``events/verdict=valid`` and ``events/verdict=rejected`` partitions in a single pass.
    """
    output = output or unique_folder_path(spark, "validation")
    events = with_validation_columns(read_input(spark, data_dir, "inference_events"))
    with_verdict = events.selectExpr(
        "*", "IF(reject_reason IS NULL, 'valid', 'rejected') AS verdict"
    )
    return save(with_verdict, f"{output}/events", partition_by=["verdict"]).select(
        "seq", "endpoint_id", "reject_reason"
    )


def normalize_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid events to the flat ``requests`` table and return it with arrays and maps replaced by their sizes."""
    output = output or unique_folder_path(spark, "requests")
    requests = valid_requests(read_input(spark, data_dir, "inference_events")).drop(
        "reject_reason"
    )
    return save(requests, f"{output}/requests").selectExpr(
        "seq",
        "endpoint_id",
        "function_uri",
        "model",
        "model_class",
        "event_time",
        "request_id",
        "latency",
        "array_size(inputs) AS input_count",
        "array_size(outputs) AS output_count",
        f"{map_size('labels')} AS label_count",
        f"{map_size('metrics')} AS metric_count",
        f"{map_size('entities')} AS entity_count",
    )


def flatten_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests into one row per input vector, paired with the output at the same position."""
    predictions = to_predictions(
        valid_requests(read_input(spark, data_dir, "inference_events"))
    )
    return predictions.select(
        "seq",
        "pos",
        "endpoint_id",
        "event_time",
        "request_id",
        "latency",
        "features",
        "prediction",
    )
