"""Test that strings, lists and other values in model inputs and outputs retain their types."""

import json

import pytest

from servewatch.operators.drift import batch_drift
from servewatch.operators.values import profile_values
from servewatch.schemas import MIXED_VALUES
from servewatch.sources.archive import (
    compact_archive,
    read_archive,
    read_latest_batches,
    stream_archive,
)
from servewatch.sources.messages import decode_messages
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.runner import run_available_now
from servewatch.streaming.settings import MonitorSettings
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import (
    baseline,
    event,
    make_df,
    make_endpoint_id,
    make_message,
    to_wire_format,
)

# (input vector, model output) pairs.
INPUT_OUTPUT_CASES = [
    (["eu", 0.5], [0.25, 0.75]),
    (["12", 1.5, "unnamed"], "cat"),
    (["", None], None),
    (["Eu", True], []),
    (["eu", [1, "a"]], [None, "dog", 3]),
    (["Eu"], 2),
    (None, {"label": "~x"}),
]


def plain(value: dict | None) -> object:
    """Convert a typed value struct back to the JSON value it represents."""
    if value is None:
        return None
    ((kind, content),) = (
        (kind, content) for kind, content in value.items() if content is not None
    )
    return (
        list(map(plain, content))
        if kind == "list"
        else json.loads(content) if kind == "json" else content
    )


def make_mixed_message(seq: int, inputs: object, outputs: object) -> dict:
    overrides = {
        "request": {"id": "r", "inputs": inputs},
        "resp": {"outputs": outputs},
        "metrics": {"load": 2},
    }
    return make_message(seq, to_wire_format(event(seq)) | overrides)


@pytest.fixture(scope="module")
def monitor(spark, tmp_path_factory) -> Monitor:
    settings = MonitorSettings(sample_every=1, mixed_values=True)
    monitor = Monitor(spark, str(tmp_path_factory.mktemp("mixed")), "shop", settings)
    messages = [
        make_mixed_message(seq, [vector], [output])
        for seq, (vector, output) in enumerate(INPUT_OUTPUT_CASES)
    ]
    monitor.backfill(
        make_df(
            spark,
            "raw_messages",
            [
                *messages,
                make_mixed_message(20, ["flat"], [1]),
                make_mixed_message(21, [[1]], "no list"),
            ],
        )
    )
    return monitor


def test_decoding_preserves_json_types(spark):
    values = [
        0,
        -1.5e-300,
        0.1 + 0.2,
        "",
        "1",
        "NaN",
        "[1]",
        "null",
        '~"\\é😀\n',
        None,
        True,
        False,
        [],
        {},
        [None],
    ]
    values += [[1, "1", None], [[1], 2], [True], {"~a": ['"~', {"b": None}], "": 1e22}]
    messages_df = make_df(
        spark, "raw_messages", [make_mixed_message(1, [values, None, []], values)]
    )
    (decoded,) = (
        decode_messages(messages_df, MIXED_VALUES.event_fields).toArrow().to_pylist()
    )
    vector, *other_vectors = decoded["request"]["inputs"]
    assert (
        list(map(plain, vector))
        == list(map(plain, decoded["resp"]["outputs"]))
        == values
    )
    assert other_vectors == [None, []]
    assert [value["json"] for value in vector[10:12]] == ["true", "false"]


def test_archive_round_trips_mixed_values_for_all_readers(spark, monitor, tmp_path):
    writer = stream_archive(spark, monitor.archive.path).writeStream.format("parquet")
    run_available_now(
        writer.options(
            path=f"{tmp_path}/streamed", checkpointLocation=f"{tmp_path}/checkpoint"
        )
    )
    archive_df = read_archive(spark, monitor.archive.path)
    for df in (
        archive_df,
        compact_archive(archive_df, f"{tmp_path}/daily"),
        spark.read.parquet(f"{tmp_path}/streamed"),
    ):
        rows = df.toArrow().sort_by("seq").to_pylist(maps_as_pydicts="strict")
        vectors = [
            row["features"] and list(map(plain, row["features"])) for row in rows
        ]
        assert (
            list(zip(vectors, (plain(row["prediction"]) for row in rows)))
            == INPUT_OUTPUT_CASES
        )
        assert {
            name: plain(value) for name, value in rows[1]["named_features"].items()
        } == {"f0": "12", "f1": 1.5}
    assert to_sorted_rows(monitor.rejects.read().select("reject_reason")) == [
        ("request.inputs",),
        ("resp.outputs",),
    ]


def test_series_store_strings_and_lists_alongside_numbers(monitor):
    typed_value_expr = "struct(value AS number, text, list, json) AS held"
    points_df = (
        monitor.series.read().filter("seq = 0").selectExpr("name", typed_value_expr)
    )
    assert {
        row["name"]: plain(row["held"]) for row in points_df.toArrow().to_pylist()
    } == {
        "predictions_per_second_count_1s": 1,
        "latency_avg_1s": 10,
        "load": 2,
        "f0": "eu",
        "f1": 0.5,
        "prediction": [0.25, 0.75],
    }


def test_profiles_values_by_type_and_breaks_ties_lexicographically(monitor):
    expected = [
        ("feature", "f0", 0, 0, 6, None, None, None, 4, "Eu", 0),
        ("feature", "f1", 1, 2, 0, 1.0, 0.5, 1.5, 0, None, 2),
        ("output", "prediction", 1, 1, 1, 2.0, 2.0, 2.0, 1, "cat", 1),
        ("output", "prediction_0", 1, 1, 0, 0.25, 0.25, 0.25, 0, None, 0),
        ("output", "prediction_1", 0, 1, 1, 0.75, 0.75, 0.75, 1, "dog", 0),
        ("output", "prediction_2", 0, 1, 0, 3.0, 3.0, 3.0, 0, None, 0),
    ]
    assert_same_rows(
        profile_values(monitor.archive.read()).drop("endpoint_id"), expected
    )


def test_drift_uses_only_numeric_values(spark, monitor):
    baselines_df = make_df(
        spark,
        "baseline_profiles",
        [baseline(f"f{n}", [1, 0], endpoint_id=make_endpoint_id()) for n in (0, 1)],
    )
    feature_drift_df = batch_drift(
        read_latest_batches(spark, monitor.archive.path), baselines_df
    ).features
    assert to_sorted_rows(feature_drift_df.select("feature", "value_count", "tvd")) == [
        ("f1", 2, 0.5)
    ]
