"""Metric time series in long format: one row per endpoint, timestamp, record type and name."""

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.json_values import number_to_typed_value
from servewatch.functions.maps import merge_maps
from servewatch.functions.numeric import clamp, is_finite
from servewatch.functions.times import SECONDS_PER_HOUR, floor_time, utc_date
from servewatch.operators.activity import DEFAULT_SAMPLE_EVERY, sample, window_metrics
from servewatch.operators.naming import to_named_predictions
from servewatch.operators.values import has_typed_values
from servewatch.schemas import LINE_KEY, PREDICTION_KEY


def to_series(
    requests: DataFrame, sample_every: int = DEFAULT_SAMPLE_EVERY
) -> DataFrame:
    """Convert sampled predictions to time series rows. ``requests`` must have counters, window totals and names.

    There are three record types: ``base_metrics`` holds throughput and latency, ``endpoint_features`` holds the output
    and named inputs (an input named ``prediction`` overwrites the output), and ``custom_metrics`` holds the metrics
    reported by the producer. Non-numeric typed values go to the ``text``, ``list`` and ``json`` columns.
    """
    sampled = sample(to_named_predictions(requests), sample_every)
    base = (
        "map("
        + ", ".join(
            f"'{name}', double({value})" for name, value in window_metrics().items()
        )
        + ")"
    )
    custom, value_exprs = "metrics", ["value"]
    if has_typed_values(sampled):
        base, custom = (
            f"transform_values({map_expr}, (_, x) -> {number_to_typed_value('x')})"
            for map_expr in (base, custom)
        )
        value_exprs = [
            "value.number AS value",
            "value.text",
            "value.list",
            "value.json",
        ]
    features = merge_maps("map('prediction', prediction)", "named_features")
    records_expr = f"map('base_metrics', {base}, 'endpoint_features', {features}, 'custom_metrics', {custom})"
    id_cols = [
        "endpoint_id",
        *PREDICTION_KEY,
        *(name for name in LINE_KEY if name in requests.columns),
        "event_time",
    ]
    return (
        sampled.selectExpr(
            *id_cols, f"explode({records_expr}) AS (record_type, record)"
        )
        .selectExpr(*id_cols, "record_type", "explode(record) AS (name, value)")
        .selectExpr(
            *id_cols,
            "record_type",
            "name",
            *value_exprs,
            f"{utc_date('event_time')} AS event_date",
        )
    )


def hourly_rollup(series: DataFrame) -> DataFrame:
    """Aggregate finite values into one point per series and UTC hour."""
    aggs = exprs(
        "count(*) AS point_count",
        f"{clamp('avg(value)', 'min(value)', 'max(value)')} AS mean_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "max_by(value, struct(event_time, seq, item, pos)) AS last_value",
    )
    return (
        series.filter(is_finite("value"))
        .selectExpr("*", f"{floor_time('event_time', SECONDS_PER_HOUR)} AS hour_start")
        .groupBy("endpoint_id", "record_type", "name", "hour_start")
        .agg(*aggs)
    )
