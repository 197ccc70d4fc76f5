"""Tests for counters, windows and batches that depend on arrival order."""

from random import Random

import pytest

from servewatch.functions import exprs
from servewatch.operators import activity, batching
from servewatch.operators.events import endpoint_requests
from servewatch.operators.timeout_batching import build_batches
from servewatch.plans import traffic
from servewatch.scaling.ranges import explode_to_dyadic_ranges
from servewatch.streaming.timeout_batches import TimeoutBatches
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import at, event, make_df, make_endpoint_id, write_folder


def test_counters_follow_arrival_order_and_late_validation_failures_update_timestamps(
    spark,
):
    events = [
        event(1, 9, error="down"),
        event(2, 5),
        event(3, 7, when_text=None),
        event(4, 2, request=None),
    ]
    requests = endpoint_requests(make_df(spark, "inference_events", events))
    counters_df = activity.with_counters(requests, activity.plan_arrival_scan(requests))
    expected = [
        (1, None, None, 1),
        (2, at(5), at(5), 1),
        (3, at(5), at(5), 2),
        (4, at(5), at(2), 3),
    ]
    assert_same_rows(
        counters_df.select("seq", "first_request", "last_request", "error_count"),
        expected,
    )


def test_window_metrics_weight_requests_by_prediction_count(spark, tmp_path):
    events = [
        event(1, 0.9, [[1]] * 3, microsec=10),
        event(2, 1.0, microsec=99),
        event(3, 0.1, microsec=50),
    ]
    metrics = traffic.prediction_window_metrics(
        spark, write_folder(tmp_path, inference_events=events)
    )
    assert [row[4:] for row in to_sorted_rows(metrics)] == [
        (1, 10),
        (2, 10),
        (3, 10),
        (1, 99),
        (4, 20),
    ]


def test_multi_period_windows_include_earlier_arrivals(strained, tmp_path):
    rng = Random(5)
    requests = [
        (seq, rng.uniform(0, 40), rng.randrange(4), rng.randrange(100))
        for seq in range(300)
    ]
    events = [
        event(seq, second, [[1]] * n, microsec=latency)
        for seq, second, n, latency in requests
    ]
    seen, expected = [], []
    for seq, second, n, latency in requests:
        for pos in range(n):
            seen.append((second // 2, latency))
            window = [
                latency for period, latency in seen if 0 <= second // 2 - period < 3
            ]
            expected.append((seq, pos, len(window), sum(window) / len(window)))
    metrics = traffic.prediction_window_metrics(
        strained, write_folder(tmp_path, inference_events=events), 6, 2
    )
    assert_same_rows(metrics.drop("endpoint_id", "event_time"), expected)


@pytest.mark.parametrize(
    ("length", "period"), [(2, 1), (10, 1), (64, 1), (69, 3), (3600, 1)]
)
def test_sliding_windows_span_blocks_and_empty_periods(
    strained, tmp_path, length, period
):
    rng = Random(length)
    requests = [
        (seq, rng.uniform(-90, 90), rng.randrange(4), rng.randrange(2**62))
        for seq in range(300)
    ]
    events = [
        event(seq, second, [[1]] * n, microsec=latency)
        for seq, second, n, latency in requests
    ]
    seen, expected = [], []
    for seq, second, n, latency in requests:
        for pos in range(n):
            seen.append((second // period, latency))
            window = [
                latency
                for period_idx, latency in seen
                if 0 <= second // period - period_idx < length // period
            ]
            expected.append((seq, pos, len(window), sum(window) / len(window)))
    data_dir = write_folder(tmp_path, inference_events=events)
    metrics = traffic.sliding_prediction_metrics(strained, data_dir, length, period)
    metric_cols = (f"predictions_per_second_count_{length}s", f"latency_avg_{length}s")
    assert_same_rows(metrics.select("seq", "pos", *metric_cols), expected)


@pytest.mark.parametrize(
    ("n_periods", "most_copies"), [(2, 2), (7, 6), (8, 6), (3600, 24)]
)
def test_dyadic_ranges_exactly_cover_preceding_periods_with_bounded_fanout(
    spark, n_periods, most_copies
):
    df = spark.range(-2 * n_periods, n_periods).selectExpr(
        "id", "id AS period", "1 AS value"
    )
    ranges = explode_to_dyadic_ranges(df, n_periods, ["value"])
    assert (
        ranges.groupBy("id").count().selectExpr("max(count)").first()[0] == most_copies
    )
    aggs = exprs("min(id) AS low", "max(id) AS high", "sum(value) AS n")
    joined = ranges.filter("asks").join(
        ranges.filter("NOT asks").groupBy("size", "first").agg(*aggs), ["size", "first"]
    )
    coverage = (
        joined.filter(f"id >= -{n_periods}")
        .groupBy("id")
        .agg(*exprs("id - min(low)", "id - max(high)", "sum(n)"))
    )
    assert to_sorted_rows(coverage.drop("id").distinct()) == [
        (n_periods - 1, 1, n_periods - 1)
    ]


def test_rejects_invalid_window_and_batch_settings():
    with pytest.raises(ValueError, match="multiple"):
        activity.SlidingWindow(length=5, period=2)
    with pytest.raises(ValueError, match="positive"):
        batching.BatchLimits(rows=0, seconds=1)


def test_request_splits_across_batches_timestamped_by_last_row(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, inference_events=[event(1, 9, [[1]] * 7), event(2, 70), event(3, 2)]
    )
    batches = traffic.batch_by_endpoint(
        spark, data_dir, {"small": batching.BatchLimits(rows=3, seconds=60)}
    )
    expected = [
        (at(0), 0, 3, 1, 1, at(9)),
        (at(0), 1, 3, 1, 1, at(9)),
        (at(0), 2, 2, 1, 3, at(2)),
    ]
    assert_same_rows(
        batches,
        [
            ("small", make_endpoint_id(), *row)
            for row in [*expected, (at(60), 0, 1, 2, 2, at(70))]
        ],
    )


@pytest.mark.parametrize("size", [1, 7, 40])
def test_timeout_batches_match_sequential_reference(strained, size):
    """Cover idle gaps, bursts, large requests and backward clock jumps, carrying an open batch across two chunks."""
    rng = Random(size)
    requests = []
    second = 0
    expected = {"busy": [], "quiet": []}
    for seq in range(500):
        second += rng.choice([0] * 30 + [1, 1, 4, 10, -12])
        endpoint, count = rng.choice(["busy"] * 9 + ["quiet"]), rng.choice(
            [0, 1, 1, 2, 17]
        )
        timestamps = {"received_at": at(second), "event_time": at(seq)}
        requests.append(
            {"seq": seq, "item": 0, "endpoint_id": endpoint, "prediction_count": count}
            | timestamps
        )
        batches = expected[endpoint]
        for _ in range(count):
            if (
                not batches
                or batches[-1][3] == size
                or (at(second) - batches[-1][2]).total_seconds() >= 10
            ):
                batches.append([endpoint, len(batches), at(second), 0, None])
            batches[-1][3:] = batches[-1][3] + 1, at(seq)
    schema = "seq long, item int, endpoint_id string, prediction_count int, received_at timestamp, event_time timestamp"
    actual = {}
    for chunk in (requests[:230], requests[230:]):
        latest_by_endpoint = {
            endpoint: row for (endpoint, _), row in sorted(actual.items())
        }
        open_batches = make_df(
            strained, TimeoutBatches.SCHEMA, list(latest_by_endpoint.values())
        )
        batches_df = build_batches(
            make_df(strained, schema, chunk),
            open_batches,
            batching.BatchLimits(size, 10),
        )
        actual |= {
            (row["endpoint_id"], row["batch_no"]): row
            for row in batches_df.toArrow().to_pylist()
        }
    assert_same_rows(
        (row.values() for row in actual.values()), expected["busy"] + expected["quiet"]
    )
