"""Test each job on a small input dataset against manually calculated expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from servewatch.plans import (
    archive,
    drift,
    models,
    outcomes,
    profiles,
    registry,
    streams,
    traffic,
)
from servewatch.schemas import INPUT_TABLES
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import (
    URI,
    make_archive_row,
    at,
    baseline,
    event,
    make_endpoint_id,
    make_message,
    to_wire_format,
    write_folder,
)

DAY, NAN, INFINITY = 86_400, math.nan, math.inf

# Expected (total variation distance, Hellinger distance, symmetric KL divergence) for the distributions
# (1/2, 1/2) vs. (1, 0), (1, 0) vs. (0, 1), and two identical distributions, respectively.
HALF_OVERLAP_METRICS = (0.5, math.sqrt(1 - math.sqrt(0.5)), math.log(100))
DISJOINT_METRICS = (1.0, 1.0, 2 * math.log(10_000))
IDENTICAL_METRICS = (0.0, 0.0, 0.0)


def march(day: int) -> date:
    return date(2025, 3, day)


def outcome(feedback_id: int, request_seq: int, label: float | None) -> dict:
    join_keys = {"endpoint_id": "e", "request_id": f"r{request_seq}", "pos": 0}
    return join_keys | {
        "feedback_id": feedback_id,
        "label": label,
        "labeled_at": at(60),
    }


def make_classifier_row(seq: int, prediction: float, **fields) -> dict:
    return make_archive_row(
        seq, {}, prediction=prediction, model_class="classifier", **fields
    )


def weight(endpoint_id: str, feature: str, value: float | None) -> dict:
    return {"endpoint_id": endpoint_id, "feature": feature, "weight": value}


def report_rows(scope: str, name: str, values: tuple) -> list[tuple]:
    return [
        ("e", at(0), scope, name, metric, value)
        for metric, value in zip(("tvd", "hellinger", "kld"), values)
    ]


_OUTPUT_BASELINE = baseline("prediction", [1, 1], kind="prediction")
_LABEL_BASELINE = baseline("label", [1, 1], kind="label", mean=0.5)
_SERVED_BASELINE = baseline("f0", [1, 1], endpoint_id=make_endpoint_id())
_LABELED = {
    "prediction_archive": [
        make_classifier_row(1, 0.9),
        make_classifier_row(1, 0.9),
        make_classifier_row(2, 0.5),
        make_classifier_row(3, 0.5),
        make_classifier_row(4, NAN),
    ],
    "ground_truth": [
        outcome(1, 1, 0),
        outcome(2, 1, 1),
        outcome(3, 2, 1),
        outcome(4, 3, 0),
        outcome(5, 4, 1),
    ],
}

# Maps each job to (input tables, expected rows).
EXAMPLES = {
    registry.request_shape_audit: (
        {
            "inference_events": [
                event(1, 0, [[1, 2], None, [1], [1, 2, 3, 4], [9]], [0] * 4),
                event(2, 0, [], [0, 0]),
            ]
        },
        [(make_endpoint_id(), 2, 1, 1, 2, 2, 1, 1, 1, 2)],
    ),
    traffic.metric_series_rollup: (
        # The first and eleventh predictions are sampled; the eleventh has the earlier timestamp.
        {
            "inference_events": [
                event(1, 9, [[4]] * 10),
                event(2, 5, [[NAN]], [1.5], microsec=30),
            ]
        },
        [
            (
                make_endpoint_id(),
                "base_metrics",
                "predictions_per_second_count_1s",
                at(0),
                2,
                1.0,
                1.0,
                1.0,
                1.0,
            ),
            (
                make_endpoint_id(),
                "base_metrics",
                "latency_avg_1s",
                at(0),
                2,
                20.0,
                10.0,
                30.0,
                10.0,
            ),
            (
                make_endpoint_id(),
                "endpoint_features",
                "prediction",
                at(0),
                2,
                1.0,
                0.5,
                1.5,
                0.5,
            ),
            (
                make_endpoint_id(),
                "endpoint_features",
                "f0",
                at(0),
                1,
                4.0,
                4.0,
                4.0,
                4.0,
            ),
        ],
    ),
    traffic.hourly_endpoint_health: (
        {
            "inference_events": [
                *(
                    event(1, 0.1, [[1]] * 2),
                    event(2, 0.9, microsec=50),
                    event(3, 1, microsec=30),
                ),
                *(event(4, error=""), event(5, when_text="never")),
            ]
        },
        [
            (make_endpoint_id(), at(0), 4, 1, 0, 0.25, 4, 25.0, 3),
            (make_endpoint_id(), None, 1, 0, 1, 1.0, 0, None, 0),
        ],
    ),
    traffic.latency_percentiles: (
        {"inference_events": [event(seq, microsec=seq * seq) for seq in range(1, 22)]},
        [(make_endpoint_id(), 21, 121, 400, 441, 441)],
    ),
    traffic.late_event_report: (
        {
            "inference_events": [
                event(seq, second)
                for seq, second in enumerate([5000, 5000, 4999, 4000, 0])
            ]
        },
        [(make_endpoint_id(), 5, 3, 2, 2, 1, 5_000_000_000)],
    ),
    traffic.traffic_rollup: (
        {
            "prediction_archive": [
                *(
                    make_archive_row(1, {}),
                    make_archive_row(1, {}),
                    make_archive_row(1, {}, pos=1),
                ),
                make_archive_row(2, {}, endpoint_id="f", latency=40),
            ]
        },
        [
            ("endpoint", "shop", URI, "e", 1, 1, 2, 10.0, 10),
            ("endpoint", "shop", URI, "f", 1, 1, 1, 40.0, 40),
            ("function", "shop", URI, None, 2, 2, 3, 20.0, 40),
            ("project", "shop", None, None, 2, 2, 3, 20.0, 40),
            ("all", None, None, None, 2, 2, 3, 20.0, 40),
        ],
    ),
    traffic.entity_latest_predictions: (
        {
            "prediction_archive": [
                make_archive_row(
                    seq,
                    {},
                    second,
                    pos=pos,
                    prediction=value,
                    entities={"user": "u", "shop": None},
                )
                for seq, pos, second, value in [
                    (1, 0, 9, 0.1),
                    (1, 1, 9, 0.2),
                    (1, 1, 9, 0.2),
                    (2, 0, 3, 0.3),
                ]
            ]
        },
        [("e", "user", "u", 3, 2, at(3), at(9), 0.2, 0.3)],
    ),
    archive.expand_features: (
        {
            "prediction_archive": [
                make_archive_row(1, {"b": 2.0, "B": 1.0}),
                make_archive_row(2, {"a": INFINITY}),
            ]
        },
        [
            (1, 0, "e", at(0), ["B", "a", "b"], [1.0, None, 2.0]),
            (2, 0, "e", at(0), [*"Bab"], [None, INFINITY, None]),
        ],
    ),
    profiles.feature_quality: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": x})
                for x in (None, NAN, -INFINITY, -1, 0, 2, 3)
            ]
            + [make_archive_row(2, {"y": 1.0})],
            "baseline_profiles": [baseline("x", [1, 1])],
        },
        [("e", "x", 8, 1, 1, 1, 1, 4, 1, 1), ("e", "y", 8, 7, 0, 0, 0, 1, None, None)],
    ),
    drift.events_to_drift: (
        {
            "raw_messages": [
                make_message(1, to_wire_format(event(1, 0, [[0.5, 7], [-9, 7]]))),
                make_message(2, "{"),
            ],
            "baseline_profiles": [
                _SERVED_BASELINE,
                baseline("gone", [1], endpoint_id=make_endpoint_id()),
            ],
        },
        [(make_endpoint_id(), "f0", 2, *HALF_OVERLAP_METRICS)],
    ),
    drift.latest_batch_report: (
        {
            "prediction_archive": [
                *(
                    make_archive_row(0, {"old": 1.0}, -5),
                    make_archive_row(1, {"x": 0.5}),
                    make_archive_row(1, {"x": 0.5}),
                ),
                *(
                    make_archive_row(2, {"x": 0.5}),
                    make_archive_row(3, {"x": 0.5, "new": 1.0}, endpoint_id="f"),
                ),
            ],
            "baseline_profiles": [
                *(baseline("x", [1, 1]), _OUTPUT_BASELINE, _LABEL_BASELINE),
                *(
                    baseline(feature, [1, 1], endpoint_id="f")
                    for feature in ("x", "gone")
                ),
            ],
            "ground_truth": [outcome(1, 1, 0), outcome(2, 2, 1)],
        },
        [
            *report_rows("feature", "x", HALF_OVERLAP_METRICS),
            *report_rows("prediction", "prediction", HALF_OVERLAP_METRICS),
            *report_rows("label", "label", IDENTICAL_METRICS),
            *report_rows("total", "sum", [2 * value for value in HALF_OVERLAP_METRICS]),
            *report_rows(
                "total", "mean", [2 * value / 3 for value in HALF_OVERLAP_METRICS]
            ),
            ("f", at(0), "mismatch", "new", "only_in_traffic", None),
            ("f", at(0), "mismatch", "gone", "only_in_baseline", None),
        ],
    ),
    drift.prediction_drift: (
        {
            "prediction_archive": [
                make_archive_row(1, {"prediction": 9.0}),
                make_archive_row(2, {}, DAY),
                make_classifier_row(3, 7, second=DAY),
            ],
            "baseline_profiles": [_OUTPUT_BASELINE],
        },
        [
            ("e", march(9), 1, *HALF_OVERLAP_METRICS),
            ("e", march(10), 2, *IDENTICAL_METRICS),
        ],
    ),
    drift.label_drift: (
        {
            "ground_truth": [
                outcome(1, 1, 0),
                outcome(2, 1, 1),
                outcome(3, 1, NAN),
                *[outcome(4, 2, 1)] * 2,
            ],
            "baseline_profiles": [_LABEL_BASELINE],
        },
        [("e", 2, *HALF_OVERLAP_METRICS)],
    ),
    drift.weighted_drift_ranking: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": 0.5}, endpoint_id=endpoint_id)
                for endpoint_id in "efg"
            ],
            "baseline_profiles": [
                baseline("x", [1, 1], endpoint_id=endpoint_id) for endpoint_id in "efg"
            ],
            "feature_weights": [
                weight("e", "x", 1),
                weight("f", "x", 2),
                weight("g", "x", None),
            ],
        },
        [
            ("f", 1, *(2 * value for value in HALF_OVERLAP_METRICS), 1),
            ("e", 1, *HALF_OVERLAP_METRICS, 2),
        ],
    ),
    drift.top_drifted_features: (
        {
            "prediction_archive": [
                make_archive_row(1, dict.fromkeys("abcd", 1.5)),
                make_archive_row(2, {"a": 0.5}, -DAY),
            ],
            "baseline_profiles": list(
                map(baseline, "abcd", ([1, 1], [0, 1], [1, 0], [1, 1]))
            ),
        },
        [
            ("e", 1, "c", 1, 1.0, 1),
            ("e", 2, "a", 1, HALF_OVERLAP_METRICS[1], 1),
            ("e", 3, "d", 1, HALF_OVERLAP_METRICS[1], 1),
        ],
    ),
    drift.period_drift: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": x}, day * DAY)
                for x, day in [(0, -2), (20, -2), (99, 0)]
            ]
        },
        [("e", "x", 2, 1, *HALF_OVERLAP_METRICS)],
    ),
    drift.rolling_drift: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": x}, day * DAY)
                for x, day in [(0, 0), (1, 1), (1, 7), (1, 8)]
            ],
            "baseline_profiles": [baseline("x", [0, 0])],
        },
        [
            ("e", march(10), "x", 1, 1, 1, *DISJOINT_METRICS),
            ("e", march(16), "x", 1, 2, 2, *HALF_OVERLAP_METRICS),
            ("e", march(17), "x", 1, 2, 2, *IDENTICAL_METRICS),
        ],
    ),
    drift.batch_to_batch_drift: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": x}, second)
                for x, second in [(0, 0), (9, 0), (9, 1), (NAN, 2), (9, 3)]
            ]
        },
        [("e", at(1), "x", at(0), 2, 1, *HALF_OVERLAP_METRICS)],
    ),
    drift.segment_drift: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": x}, labels={"region": region})
                for x, region in [(0, "eu"), (9, ""), (9, None)]
            ]
        },
        [
            ("e", "eu", "x", 1, 2, *DISJOINT_METRICS),
            ("e", "", "x", 1, 2, *HALF_OVERLAP_METRICS),
        ],
    ),
    drift.drift_episodes: (
        {
            "prediction_archive": [
                make_archive_row(1, {"x": 0.5}, day * DAY)
                for day, row_count in enumerate([20, 20, 19, 20])
                for _ in range(row_count)
            ],
            "baseline_profiles": [baseline("x", [1, 1])],
        },
        [
            ("e", "x", march(9), march(10), 2, 0.5, False),
            ("e", "x", march(12), march(12), 1, 0.5, True),
        ],
    ),
    outcomes.model_performance: (
        _LABELED,
        [("e", march(9), 3, 1.1 / 3, math.sqrt(0.17), 3, 2 / 3)],
    ),
    outcomes.classifier_auc: (_LABELED, [("e", 2, 1, 0.75, 0.17)]),
    outcomes.drift_versus_error: (
        {
            "prediction_archive": [
                make_archive_row(day, {"x": day % 2}, day * DAY, prediction=0.0)
                for day in range(5)
            ],
            "ground_truth": [outcome(day, day, 3 - 2 * (day % 2)) for day in range(5)],
            "baseline_profiles": [baseline("x", [1, 0])],
        },
        [("e", "x", 5, 0.4, 2.2, -1.0)],
    ),
    models.label_shift_estimate: (
        # With a single score of 0.8, each iteration multiplies the estimated positive-class odds by 4.
        {
            "prediction_archive": [
                make_classifier_row(1, 0.8),
                make_classifier_row(2, 1.0),
            ],
            "baseline_profiles": [_LABEL_BASELINE],
        },
        [("e", 1, 0.8, 0.5, 4**8 / (4**8 + 1), 8)],
    ),
    streams.stream_sliding_latency: (
        {"inference_events": [event(1, 240, [[1]] * 3, microsec=50), event(2, 59.9)]},
        [
            *(
                (make_endpoint_id(), at(60 * minute), 1, 1, 10.0, 10)
                for minute in range(-4, 0)
            ),
            (make_endpoint_id(), at(0), 4, 2, 40.0, 50),
            *(
                (make_endpoint_id(), at(60 * minute), 3, 1, 50.0, 50)
                for minute in range(1, 5)
            ),
        ],
    ),
    streams.stream_dedup_requests: (
        {
            "inference_events": [
                event(7, 9) | {"seq": 3},
                event(7, 5) | {"seq": 2},
                event(7, error="") | {"seq": 1},
            ]
        },
        [(make_endpoint_id(), "r7", 2, at(5), 10, 1)],
    ),
    streams.stream_hourly_drift: (
        {
            "inference_events": [
                event(1, 0, [[0.5]]),
                event(2, 3600, [[0.5]]),
                event(3, 3599, [[1.5]]),
            ],
            "baseline_profiles": [_SERVED_BASELINE],
        },
        [
            (make_endpoint_id(), at(0), "f0", 2, *IDENTICAL_METRICS),
            (make_endpoint_id(), at(3600), "f0", 1, *HALF_OVERLAP_METRICS),
        ],
    ),
}


def write_example_dataset(job, tmp_path) -> str:
    return write_folder(tmp_path, **dict.fromkeys(INPUT_TABLES, []) | EXAMPLES[job][0])


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(
            run_job, job, write_example_dataset(job, tmp_path_factory.mktemp("example"))
        )
        for job in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][1])


def test_events_to_drift_writes_unmatched_features_and_rejects(spark, tmp_path):
    drift.events_to_drift(
        spark,
        write_example_dataset(drift.events_to_drift, tmp_path),
        f"{tmp_path}/output",
    )
    unmatched_df = spark.read.parquet(f"{tmp_path}/output/unmatched_features")
    assert to_sorted_rows(unmatched_df) == [
        (make_endpoint_id(), "f1", "traffic"),
        (make_endpoint_id(), "gone", "baseline"),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/rejects").select("seq", "payload")
    ) == [(2, "{")]
