"""A small synthetic test dataset with frequent edge cases, skewed so that one endpoint has half the traffic.

Its malformed payloads, names and documents are intentional.
"""

import json
import math
from pathlib import Path
from random import Random

from tests.samples import (
    make_archive_row,
    at,
    baseline,
    make_document,
    event,
    make_endpoint_id,
    make_message,
    to_wire_format,
    write_folder,
)

DAY = 86_400

# Function URI, model and traffic weight.
ENDPOINTS = [
    ("shop/score:v1", "m", 10),
    ("shop/score:v1", "M ", 4),
    ("shop/rank:a:b", "", 4),
    ("bare", "m_2", 1.5),
    ("/x:", "é", 0.5),
]
FEATURES = ["a", "A", "b.c (d)", "prediction", "温度", "huge", "flat"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 999.0]

INVALID_EVENT_OVERRIDES = [
    {"function_uri": None},
    {"model": None},
    {"error": ""},
    {"error": "line one\nline two", "when_text": None},
    {"when_text": "2025-02-30 10:00:00"},
    {"when_text": "2025-03-09 24:00:00"},
    {"when_text": "2025-03-09 05:00:00\n"},
    {"request": None},
    {"resp": None},
    {"microsec": None},
    {"function_uri": "bare", "model": "m", "version": "2"},
    {"model": "only fails", "error": "down"},
]


def write_edge_case_dataset(folder: Path) -> str:
    rng = Random(7)
    archive = _generate_archive(rng)
    return write_folder(
        folder,
        inference_events=_generate_events(rng, EDGE_CASE_NUMBERS),
        raw_messages=_generate_messages(rng),
        endpoint_records=_generate_endpoint_records(),
        prediction_archive=archive,
        ground_truth=_generate_feedback(rng, archive),
        baseline_profiles=_generate_baselines(rng),
        profile_documents=_generate_documents(rng),
        feature_weights=_generate_weights(rng),
    )


def _random_endpoint(rng: Random) -> tuple[str, str]:
    return rng.choices(ENDPOINTS, [weight for *_, weight in ENDPOINTS])[0][:2]


def _random_user(rng: Random) -> str:
    return f"u{rng.randrange(200)}"


def _endpoint_ids() -> list[str]:
    return [make_endpoint_id(model, uri) for uri, model, _ in ENDPOINTS]


def _random_map(rng: Random, keys: list[str], values: list) -> dict | None:
    return rng.choice(
        [None, *[{key: rng.choice(values) for key in keys if rng.random() < 0.6}] * 4]
    )


def _generate_events(rng: Random, edge_case_numbers: list) -> list[dict]:
    def random_number() -> float | None:
        return (
            rng.choice(edge_case_numbers)
            if rng.random() < 0.1
            else round(rng.uniform(-1, 5), 1)
        )

    def random_vector() -> list | None:
        return (
            None
            if rng.random() < 0.1
            else [random_number() for _ in range(rng.choice([0, 2, 4, 4, 4, 6]))]
        )

    events, seq, offset_seconds = [], -50, 0.0
    for _ in range(400):
        seq += rng.choice([1, 2, 1000, 10**12])
        offset_seconds += rng.choice([0, 0, 0.001, 0.3, 0.3, 20, 60, 200])
        uri, model = _random_endpoint(rng)
        inputs = [random_vector() for _ in range(rng.choice([0, 1, 1, 2, 3, 12]))]
        outputs = [
            random_number()
            for _ in range(max(0, len(inputs) + rng.choice([0, 0, 0, 1, -1])))
        ]
        lateness = rng.choice([0] * 6 + [0.5, 700, offset_seconds])
        row = event(
            seq,
            offset_seconds - lateness,
            inputs,
            outputs,
            function_uri=uri,
            model=model,
        )
        row["request"]["id"] = rng.choice([f"r{seq}", f"r{seq}", "", "again"])
        row["request"]["entities"] = _random_map(rng, ["u"], ["1"])
        label_keys = [
            "tier",
            "Tier",
            "a.b `c`",
            "it's",
            *["late"] * (len(events) > 300),
        ]
        row |= {
            "microsec": rng.choice([0, 10, 55, 2**40]),
            "model_class": rng.choice([None, "", "classifier"]),
            "class": rng.choice([None, "regressor"]),
            "labels": _random_map(rng, label_keys, ["x", "", None]),
            "metrics": _random_map(
                rng, ["load", "latency_avg_1s"], [1.5, *edge_case_numbers]
            ),
        }
        events.append(
            row | (rng.choice(INVALID_EVENT_OVERRIDES) if rng.random() < 0.3 else {})
        )
    rng.shuffle(events)
    return events


def _generate_messages(rng: Random) -> list[dict]:
    bodies = [
        to_wire_format(row)
        for row in sorted(_generate_events(rng, [None]), key=lambda row: row["seq"])
    ]
    headers = [
        "model",
        "function_uri",
        "when",
        "microsec",
        "request",
        "resp",
        "model",
        "labels",
        "error",
    ]
    overrides = [
        {"error": None},
        {"microsec": "12"},
        {"version": 2},
        {"request": "x"},
        {"model": 1.5},
        {"headers": []},
    ]
    malformed_payloads = [
        None,
        "",
        "[1]",
        '{"model": ',
        {"headers": [], "values": []},
        {"headers": 1, "values": []},
    ]
    payloads = []
    while bodies:
        if rng.random() < 0.15:
            batch, bodies = bodies[:6], bodies[6:]
            rows = [
                ["unused", *map(body.get, headers[1:])][: rng.choice([4, 8, 8, 8, 9])]
                for body in batch
            ]
            payloads.append(
                {"headers": headers, "values": [*rows, *[7] * rng.randrange(2)]}
            )
        else:
            payloads.append(
                bodies.pop(0) | (rng.choice(overrides) if rng.random() < 0.15 else {})
            )
        if rng.random() < 0.1:
            payloads.append(rng.choice(malformed_payloads))
    return [
        make_message(3 * seq, body, 60 * seq + rng.choice([0] * 8 + [-5000]))
        for seq, body in enumerate(payloads)
    ]


def _generate_endpoint_records() -> list[dict]:
    names = [
        json.dumps(["a", "prediction", "a", "A", "prediction"]),
        '["a", 1]',
        '["cut',
        "[]",
    ]
    labels = ['{"tier": 3, "old": "kept"}', "[1]", None, "{"]
    return [
        {
            "endpoint_id": make_endpoint_id(model, uri),
            "function_uri": uri,
            "feature_names": names[i],
            "labels": labels[i],
        }
        | (
            {"first_request": at(-DAY), "last_request": at(-5), "error_count": 5}
            if i % 2 == 0
            else {}
        )
        for i, (uri, model, _) in enumerate(ENDPOINTS[:4])
    ] + [{"endpoint_id": "00123", "model": "silent"}]


def _generate_archive(rng: Random) -> list[dict]:
    rows = []
    for seq in range(900):
        uri, model = _random_endpoint(rng)
        day = rng.choice([-8, -7, -6, -5, -3, -2, -1, 0, 1, 3])
        offset_seconds = day * DAY + rng.uniform(0, 3 * 3600)
        drift = 3 * (day >= -2) + 2 * (day >= 1)
        fields = {
            "endpoint_id": make_endpoint_id(model, uri),
            "function_uri": uri,
            "model_class": rng.choice(["classifier"] * 8 + ["Classifier", None]),
            "batch_timestamp": at(day * DAY + rng.choice([0.5, 3 * 3600.000001])),
            "request_id": rng.choice([f"r{seq}"] * 9 + [f"r{seq - 1}"]),
            "latency": rng.choice([0, 2**40, *[rng.randrange(1000)] * 6]),
            "labels": _random_map(rng, ["region"], ["north", "North", "", None])
            or None,
            "metrics": _random_map(rng, ["latency", "a"], [1.5, None]) or None,
            "entities": _random_map(
                rng, ["user", "User"], ["", None, "heavy", *[_random_user(rng)] * 3]
            )
            or None,
        }
        for pos in range(rng.choice([1, 1, 2, 3])):
            a = rng.gauss(1 + drift, 1)
            values = [
                a,
                round(a + rng.gauss(0, 1)),
                rng.uniform(0, 4),
                1,
                None,
                1.7e9 + rng.randrange(9),
                0.1,
            ]
            features = {
                name: (
                    rng.choice(EDGE_CASE_NUMBERS)
                    if name != "flat" and rng.random() < 0.04
                    else value
                )
                for name, value in rng.sample(
                    list(zip(FEATURES, values)), rng.choice([0, 5, *[7] * 10])
                )
            }
            score = round(1 / (1 + math.exp(2 - a)), 3) if model else 0.25
            prediction = rng.choice([None, math.nan, 0.0, 1.0, *[score] * 30])
            n_copies = rng.choice([1] * 20 + [3])
            rows += [
                make_archive_row(
                    seq,
                    features,
                    offset_seconds,
                    pos=pos,
                    prediction=prediction,
                    **fields,
                )
            ] * n_copies
    rows += [rows[0]] * 150
    rng.shuffle(rows)
    return rows


def _generate_feedback(rng: Random, archive: list[dict]) -> list[dict]:
    rows = []
    for feedback_id, row in enumerate(rng.choices(archive, k=1200)):
        delay = rng.choice(
            [-1, 0, 3600, 3600, 2 * DAY, 2 * DAY + 0.000001, 2 * DAY - 1800]
        )
        label = rng.choice(
            [
                None,
                math.nan,
                -1.0,
                *[float(rng.random() < (row["prediction"] or 0))] * 12,
            ]
        )
        labeled_at = row["event_time"] + (at(delay) - at(0))
        join_keys = {
            key: row[key]
            for key in ("endpoint_id", "request_id", "pos")
            if rng.random() < 0.97
        }
        rows += [
            join_keys
            | {"feedback_id": feedback_id, "label": label, "labeled_at": labeled_at}
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_baselines(rng: Random) -> list[dict]:
    def random_counts(n_bins: int) -> list[int]:
        return [rng.choice([0, 1, 5, 20]) for _ in range(n_bins)]

    rows = []
    for endpoint in _endpoint_ids()[:4]:
        histograms = {
            "a": ([10, 30, 30, 10, 0], [-1, 0, 1, 2, 3, 4]),
            "A": ([10, 30, 20, 1], [-1, 0, 1.5, 3, 100]),
            "b.c (d)": (random_counts(70), [step / 20 for step in range(71)]),
            "prediction": ([0, 0], [0, 1, 2]),
            "温度": ([4], [0, 1]),
            "huge": (random_counts(4), [1.7e9 + 2 * step for step in range(5)]),
            rng.choice(["flat", "flat", "gone"]): (random_counts(2), [0, 0.1, 0.2]),
        }
        rows += [
            baseline(name, *histogram, endpoint)
            for name, histogram in histograms.items()
        ]
        for kind in ("prediction", "label"):
            rows.append(
                baseline(
                    kind,
                    random_counts(4),
                    [0, 0.25, 0.5, 0.75, 1],
                    endpoint,
                    kind,
                    mean=0.4,
                )
            )
    return rows


def _generate_documents(rng: Random) -> list[dict]:
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        names = ["a", "sum", "label", "prediction", *["A "] * (rng.random() < 0.15)]
        body = {
            name: [rng.choice([0, 0, 3, 9]) for _ in range(rng.choice([1, 3, 4]))]
            for name in names
        }
        rows.append(
            make_document(
                doc_id,
                rng.choice(["baseline", "current", "current", "current", "other"]),
                rng.choice(
                    [body] * 12 + [None, "", "export failed", '{"a": {"count": 1}}']
                ),
                rng.choice(["json", "yaml"]),
                endpoint_id=make_endpoint_id(*reversed(_random_endpoint(rng))),
                created_at=at(rng.randrange(3)),
            )
        )
    return rows


def _generate_weights(rng: Random) -> list[dict]:
    valid = [0.0, 0.5, 2.0]
    return [
        {"endpoint_id": endpoint, "feature": name, "weight": rng.choice(weights)}
        for endpoint, weights in zip(
            _endpoint_ids(), [valid, valid, [*valid, math.nan, None], valid]
        )
        for name in [*FEATURES, "sum", "label"]
    ]
