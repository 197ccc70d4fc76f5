"""Exact traffic metrics: health, usage, latency, lateness and the latest predictions per entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.identity import project_name
from servewatch.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_time,
    micros_between,
)
from servewatch.operators.activity import LATENCY_TOTAL, plan_arrival_scan
from servewatch.operators.archive import deduplicate_predictions, explode_entities
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.running import OrderedScan, running_max_exclusive, running_sum
from servewatch.schemas import ARRIVAL, PREDICTION_KEY

LATENCY_PERCENTILE_RANKS = (50, 95, 99)

# Maps each lateness report column to the delay, in seconds, that an event must exceed to be counted.
LATENESS_THRESHOLDS = {"late_count": 0, "over_1s": 1, "over_10m": 600, "over_1h": 3_600}


def hourly_health(requests: DataFrame) -> DataFrame:
    """Aggregate events, failures, latency and peak throughput per endpoint and UTC hour (null if no event time)."""
    per_second = requests.groupBy(
        *exprs("endpoint_id", f"{floor_time('event_time', 1)} AS second")
    ).agg(
        *exprs(
            "count(*) AS events",
            "count(reject_reason) AS failures",
            "count_if(reject_reason = 'error') AS errors",
            "sum(prediction_count) AS predictions",
            f"sum({LATENCY_TOTAL}) AS latency",
        )
    )
    return per_second.groupBy(
        *exprs("endpoint_id", f"{floor_time('second', SECONDS_PER_HOUR)} AS hour_start")
    ).agg(
        *exprs(
            "sum(events) AS event_count",
            "sum(errors) AS error_events",
            "sum(failures - errors) AS invalid_events",
            "sum(failures) / sum(events) AS failure_rate",
            "sum(predictions) AS prediction_count",
            "try_divide(double(sum(latency)), sum(predictions)) AS latency_avg",
            "max(predictions) AS peak_per_second",
        )
    )


def usage_by_level(archive: DataFrame) -> DataFrame:
    """Roll up usage and latency of deduplicated predictions by ``endpoint``, ``function``, ``project`` and ``all``."""
    endpoint_cols = ["function_uri", "endpoint_id"]
    requests = (
        archive.selectExpr(*PREDICTION_KEY, *endpoint_cols, "latency")
        .distinct()
        .groupBy(*ARRIVAL, *endpoint_cols)
        .agg(
            *exprs(
                "count(*) AS predictions",
                "sum(double(latency)) AS latency",
                "max(latency) AS slowest",
            )
        )
    )
    endpoint_aggs = (
        "count(*) AS requests",
        "sum(predictions) AS predictions",
        "sum(latency) AS latency",
    )
    endpoints = requests.groupBy(*endpoint_cols).agg(
        *exprs(*endpoint_aggs, "max(slowest) AS slowest")
    )
    rollup_aggs = exprs(
        "array('endpoint', 'function', 'project', 'all')[bit_count(grouping_id())] AS level",
        "count(DISTINCT endpoint_id) AS endpoint_count",
        "sum(requests) AS request_count",
        "sum(predictions) AS prediction_count",
        "sum(latency) / sum(predictions) AS latency_avg",
        "max(slowest) AS latency_max",
    )
    levels = endpoints.selectExpr(
        "*", f"{project_name('function_uri')} AS project"
    ).rollup("project", *endpoint_cols)
    return levels.agg(*rollup_aggs).selectExpr("level", "* EXCEPT (level)")


def exact_latency_percentiles(
    requests: DataFrame, percents: Sequence[int] = LATENCY_PERCENTILE_RANKS
) -> DataFrame:
    """Compute nearest-rank percentiles per endpoint from a cumulative count over its distinct latencies."""
    counts = materialize(requests.groupBy("endpoint_id", "latency").count())
    ranked = OrderedScan.plan(counts, "endpoint_id", ["latency"]).running(
        counts, {"rank": running_sum("count")}
    )
    totals = counts.groupBy("endpoint_id").agg(*exprs("sum(count) AS request_count"))
    percentiles = (
        f"min(latency) FILTER (WHERE rank * 100 >= {k} * request_count) AS p{k}"
        for k in percents
    )
    return (
        lookup_join(ranked, totals, ["endpoint_id"], spread_by=["latency"])
        .groupBy("endpoint_id", "request_count")
        .agg(*exprs(*percentiles, "max(latency) AS latency_max"))
    )


def lateness_report(requests: DataFrame) -> DataFrame:
    """Report how often and how far each endpoint's requests lag behind the maximum event time seen before them."""
    late_aggs = (
        f"count_if(late > {seconds * MICROS_PER_SECOND}) AS {name}"
        for name, seconds in LATENESS_THRESHOLDS.items()
    )
    return (
        plan_arrival_scan(requests)
        .running(requests, {"newest": running_max_exclusive("event_time")})
        .selectExpr(
            "endpoint_id",
            f"greatest({micros_between('event_time', 'newest')}, 0) AS late",
        )
        .groupBy("endpoint_id")
        .agg(*exprs("count(*) AS event_count", *late_aggs, "max(late) AS max_lateness"))
    )


def latest_entity_predictions(archive: DataFrame) -> DataFrame:
    """Return activity metrics per endpoint and entity, with the last prediction of each of its two latest requests."""
    entity_cols = ["endpoint_id", "entity_key", "entity_value"]
    predictions = deduplicate_predictions(archive.filter("entities IS NOT NULL"))
    mentions = explode_entities(
        predictions, ["endpoint_id", *PREDICTION_KEY, "event_time", "prediction"]
    )
    request_aggs = exprs(
        "count(*) AS predictions",
        "min(event_time) AS first_seen",
        "max(event_time) AS last_seen",
        "max_by(prediction, struct(event_time, pos)) AS prediction",
    )
    requests = materialize(mentions.groupBy(*ARRIVAL, *entity_cols).agg(*request_aggs))
    activity_aggs = exprs(
        "sum(predictions) AS prediction_count",
        "count(*) AS request_count",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    )
    latest_aggs = exprs(
        "max(prediction) FILTER (WHERE age = 1) AS latest_prediction",
        "max(prediction) FILTER (WHERE age = 2) AS previous_prediction",
    )
    # Each task keeps only its two latest requests per entity before the shuffle, which avoids skew from a hot entity.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(entity_cols)} ORDER BY last_seen DESC, seq DESC, item DESC) AS age"
    last_two = (
        requests.selectExpr("*", rank_expr)
        .filter("age <= 2")
        .groupBy(*entity_cols)
        .agg(*latest_aggs)
    )
    return lookup_join(
        requests.groupBy(*entity_cols).agg(*activity_aggs), last_two, entity_cols
    )
