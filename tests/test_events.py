"""Decoding, validating, flattening and naming. The payloads are made up, and many are corrupted on purpose."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from servewatch.operators import naming
from servewatch.operators.events import (
    with_validation_columns,
    to_predictions,
    valid_requests,
)
from servewatch.plans import ingest, registry
from servewatch.schemas import EVENT_FIELDS
from servewatch.sources.endpoint_table import EndpointTable
from servewatch.sources.messages import decode_messages
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import (
    event,
    make_df,
    make_endpoint_id,
    make_message,
    to_wire_format,
    write_folder,
)


def decode(spark, *bodies, **options):
    messages = [make_message(seq, body) for seq, body in enumerate(bodies)]
    return decode_messages(make_df(spark, "raw_messages", messages), **options)


def test_envelope_zips_to_shorter_list_and_keeps_last_duplicate_header(spark):
    envelope = {
        "headers": ["model", "version", "model"],
        "values": [["a", 2, "b", "extra"], ["a", "3"], 7, []],
    }
    decoded_df = decode(
        spark,
        envelope,
        {"headers": ["model"], "model": "plain"},
        {"headers": [], "values": []},
    )
    assert decoded_df.orderBy("seq", "item").select(
        "seq", "item", "malformed", "model", "version"
    ).collect() == [
        (0, 0, False, "b", "2"),
        (0, 1, False, "a", "3"),
        (0, 2, True, None, None),
        (0, 3, False, None, None),
        (1, 0, False, "plain", None),
    ]


def test_invalid_json_objects_are_marked_malformed(spark):
    bodies = [
        None,
        "",
        "null",
        "[{}]",
        '"text"',
        "{",
        "{} {}",
        "{}, {}",
        "{'a': 1}",
        '{"a": NaN}',
        "[" * 5000,
    ]
    bodies += [
        "{}]",
        "{}] garbage",
        "{}],[{}",
        '{},{"end":"end"}]',
        "{},null]",
        "{},{}]",
    ]
    bodies += [{"headers": None, "values": [[]]}, {"headers": [], "values": "[]"}]
    assert to_sorted_rows(decode(spark, *bodies).select("item", "malformed")) == [
        (0, True)
    ] * len(bodies)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = {
        "function_uri": 12,
        "model": True,
        "Model": "wrong case",
        "version": 1.5,
        "microsec": "12",
        "request": {
            "id": 10**20,
            "inputs": [[1, "2"]],
            "entities": {"user": 5, "none": None},
        },
        "resp": {"outputs": [1, 2.5, None, 1e3]},
        "metrics": "off",
    }
    row = decode(spark, body).first()
    assert (row.function_uri, row.model, row.version, row.microsec, row.metrics) == (
        "12",
        None,
        None,
        None,
        None,
    )
    assert row.request == (str(10**20), None, {"user": "5", "none": None})
    assert row.resp.outputs == [1, 2.5, None, 1000]


def test_invalid_numeric_arrays_decode_to_null(spark):
    invalid_inputs = [
        [[1], ["NaN"]],
        [[1], [True]],
        [[1], 2],
        [[1], [[2]]],
        [[1], {}],
        "[[1]]",
        {"0": [1]},
        1,
        "",
    ]
    decoded_df = decode(
        spark,
        *(
            {"request": {"inputs": inputs}, "microsec": 1.5}
            for inputs in invalid_inputs
        ),
    )
    assert to_sorted_rows(decoded_df.select("request.inputs", "microsec")) == [
        (None, None)
    ] * len(invalid_inputs)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text('~"\\/$1{}[]:, \n\u2028é😀', max_size=6), min_size=30, max_size=30
    ),
    st.booleans(),
)
def test_strings_round_trip_through_plain_events_and_envelopes(
    spark, texts, ascii_only
):
    events = [
        {"model": text, "request": {"id": text}, "labels": {text: text}}
        for text in texts
    ]
    envelope = {
        "headers": list(events[0]),
        "values": [list(body.values()) for body in events],
    }
    decoded_df = decode(
        spark,
        *(json.dumps(body, ensure_ascii=ascii_only) for body in [*events, envelope]),
    )
    expected = [(text, text, {text: text}) for text in texts * 2]
    assert_same_rows(decoded_df.select("model", "request.id", "labels"), expected)


def test_long_escaped_string_is_decoded_without_truncation(spark):
    text = 'a"\\' * 300_000
    truncated = json.dumps({"model": text})[:-3]
    assert to_sorted_rows(
        decode(spark, {"model": text}, truncated).select("seq", "model")
    ) == [(0, text), (1, None)]


def test_duplicate_keys_keep_last_value_at_any_depth(spark):
    plain_event = '{"model": "a", "model": "b", "labels": {"k": 1, "k": 2}, "request": {"id": "x", "id": "y"}}'
    envelope = '{"headers": ["model", "labels"], "values": [["c", {"k": 3, "k": 4}]]}'
    decoded_df = decode(spark, plain_event, envelope).select(
        "model", "labels", "request.id"
    )
    assert to_sorted_rows(decoded_df) == [
        ("b", [("k", "2")], "y"),
        ("c", [("k", "4")], None),
    ]


def test_top_level_error_key_rejects_event_regardless_of_value(spark):
    valid_event = to_wire_format(event(0))
    bodies = [
        valid_event | extra
        for extra in (
            {"error": None},
            {"error": {"code": 5}},
            {"trace": {"error": "nested"}},
        )
    ]
    validated_df = with_validation_columns(decode(spark, *bodies))
    assert to_sorted_rows(validated_df.select("seq", "reject_reason")) == [
        (0, "error"),
        (1, "error"),
        (2, None),
    ]


def test_input_types_are_configurable(spark):
    fields = EVENT_FIELDS.replace("array<array<double>>", "array<array<string>>")
    decoded_df = decode(
        spark, to_wire_format(event(0, inputs=[["red", "small"]])), event_fields=fields
    )
    assert to_predictions(valid_requests(decoded_df)).first().features == [
        "red",
        "small",
    ]


def test_reject_reason_is_first_failed_check(spark):
    overrides_by_reason = {
        "function_uri": {"function_uri": None},
        "model": {"model": None},
        "error": {"error": ""},
        "when": {"when_text": "yesterday"},
        "request.id": {"request": None},
        "microsec": {"microsec": None},
        "request.inputs": {"request": {"id": "r"}},
        "resp.outputs": {"resp": None},
        None: {"model": "", "microsec": 0},
    }
    events, merged_overrides = [], {}
    for seq, overrides in reversed(list(enumerate(overrides_by_reason.values()))):
        merged_overrides |= overrides
        events.append(event(seq, inputs=[], **merged_overrides))
    validated_df = with_validation_columns(make_df(spark, "inference_events", events))
    assert to_sorted_rows(validated_df.select("seq", "reject_reason")) == list(
        enumerate(overrides_by_reason)
    )


def test_valid_and_rejected_events_are_written_to_separate_partitions(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, inference_events=[event(1), event(2, error="down")]
    )
    ingest.validate_events(spark, data_dir, output=str(tmp_path))
    for verdict, seq in {"valid": 1, "rejected": 2}.items():
        assert to_sorted_rows(
            spark.read.parquet(f"{tmp_path}/events/verdict={verdict}").select("seq")
        ) == [(seq,)]


def test_quarantine_preserves_original_payload(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        raw_messages=[
            make_message(1, '{"cut": '),
            make_message(2, to_wire_format(event(2))),
        ],
    )
    ingest.quarantine_messages(spark, data_dir, output=str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert to_sorted_rows(quarantine_df.select("payload", "reject_reason")) == [
        ('{"cut": ', "malformed")
    ]


def test_quarantine_stores_envelope_payload_only_on_first_rejected_row(spark, tmp_path):
    body = to_wire_format(event(1))
    valid, mixed = (
        {"headers": list(body), "values": [list(body.values())] * 2 + invalid}
        for invalid in ([], [[], 7])
    )
    data_dir = write_folder(
        tmp_path, raw_messages=[make_message(1, valid), make_message(2, mixed)]
    )
    ingest.quarantine_messages(spark, data_dir, output=str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "seq", "item", "reject_reason", "payload"
    )
    assert to_sorted_rows(quarantine_df) == [
        (2, 2, "function_uri", json.dumps(mixed)),
        (2, 3, "malformed", None),
    ]


def test_feature_names_are_regenerated_when_stored_json_is_malformed(spark):
    texts = ['["a","b"]]', '["a"],["end"]]', '["a"]] garbage', ' ["a","b"] ']
    records = [
        {"endpoint_id": make_endpoint_id(f"m{n}"), "feature_names": text}
        for n, text in enumerate(texts)
    ]
    requests_df = valid_requests(
        make_df(spark, "inference_events", [event(n, model=f"m{n}") for n in range(4)])
    )
    names_df = naming.resolve_feature_names(
        requests_df, make_df(spark, "endpoint_records", records)
    )
    assert to_sorted_rows(
        names_df.filter("origin = 'registered'").select("endpoint_id")
    ) == [(make_endpoint_id("m3"),)]


def test_feature_names_are_generated_from_first_vector_with_a_prediction(spark):
    events = [
        event(3, inputs=[[1, 2, 3]]),
        event(1, inputs=[None, [], [9]], outputs=[0, 0]),
        event(2, inputs=[[4, None]]),
    ]
    requests_df = valid_requests(make_df(spark, "inference_events", events))
    names_df = naming.resolve_feature_names(
        requests_df, make_df(spark, "endpoint_records", [])
    )
    result_df = naming.to_named_predictions(
        naming.attach_feature_names(requests_df, names_df)
    ).orderBy("seq", "pos")
    assert [row.named_features for row in result_df.collect()] == [
        {},
        {},
        {"f0": 4, "f1": None},
        {"f0": 1, "f1": 2},
    ]


def test_registering_feature_names_preserves_other_columns_and_existing_names(
    spark, tmp_path
):
    record = {
        "endpoint_id": make_endpoint_id(),
        "error_count": 3,
        "labels": '{"a": 1}',
        "feature_names": "[]",
    }
    for seq, vector in enumerate([[1, 2], [1, 2, 3]]):
        tables = {
            "inference_events": [event(seq, inputs=[vector])],
            "endpoint_records": [record],
        }
        registry.register_feature_names(
            spark, write_folder(tmp_path / str(seq), **tables), output=str(tmp_path)
        )
        (stored,) = EndpointTable(spark, f"{tmp_path}/endpoints").read().collect()
        assert (
            json.loads(stored.feature_names),
            stored.error_count,
            stored.labels,
        ) == (["f0", "f1"], 3, '{"a": 1}')


def test_missing_endpoint_table_is_treated_as_empty(spark, tmp_path):
    result_df = registry.endpoint_lookup(
        spark, write_folder(tmp_path, inference_events=[event(1)])
    )
    assert to_sorted_rows(result_df) == [
        (make_endpoint_id(), "unregistered", 1, None, None, None, None)
    ]
