"""Validate batches that stay open across steps against a message-by-message simulation."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from servewatch.operators.batching import ARCHIVE_BATCHES, BatchLimits
from servewatch.plans import monitoring
from servewatch.plans.shared_sql import MESSAGE_TRAFFIC_CTES
from servewatch.sources.archive import read_archive
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.settings import MonitorSettings
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.faults import corrupt_files, stopped_at
from tests.samples import (
    at,
    baseline,
    event,
    make_df,
    make_endpoint_id,
    load,
    make_message,
    to_wire_format,
    write_file,
    write_folder,
)

PREDICTIONS = f"""
WITH {MESSAGE_TRAFFIC_CTES}
SELECT seq, endpoint_id, event_time, coalesce(features_by_name, MAP {{}}) AS features FROM predictions
LEFT JOIN (
    SELECT seq, item, pos, map(list(feature), list(value)) AS features_by_name
    FROM named WHERE isfinite(value) GROUP BY ALL
) USING (seq, item, pos)
ORDER BY seq, item, pos
"""


def mean_drift(rows: list[dict], baselines: list[dict]) -> tuple:
    distances = []
    for profile in baselines:
        values = [
            row["features"][profile["feature"]]
            for row in rows
            if profile["feature"] in row["features"]
        ]
        if values and profile["kind"] == "feature" and any(profile["counts"]):
            counts = np.bincount(
                np.searchsorted(profile["edges"][1:-1], values, "right"),
                minlength=len(profile["counts"]),
            )
            p, q = np.divide(profile["counts"], sum(profile["counts"])), counts / len(
                values
            )
            kld = sum(
                a * np.log(a / (b or 0.0001)) for a, b in [*zip(p, q), *zip(q, p)] if a
            )
            distances.append(
                (abs(p - q).sum() / 2, np.sqrt(((p**0.5 - q**0.5) ** 2).sum() / 2), kld)
            )
    return len(distances), *(
        np.mean(distances, axis=0).tolist() if distances else [None] * 3
    )


def simulate_batches(data_dir: str, limits: BatchLimits) -> list[tuple]:
    rows_by_seq = defaultdict(list)
    baselines = defaultdict(list)
    batches = defaultdict(list)
    for row in run_sql(data_dir, PREDICTIONS).to_pylist(maps_as_pydicts="strict"):
        rows_by_seq[row["seq"]].append(row)
    for profile in load(data_dir, "baseline_profiles"):
        baselines[profile["endpoint_id"]].append(profile)
    clock = at(-(10**9))
    for message in sorted(
        load(data_dir, "raw_messages"), key=lambda message: message["seq"]
    ):
        clock = max(clock, message["received_at"])
        for *_, last_batch in batches.values():
            if last_batch["state"] == "open" and clock - last_batch[
                "opened_at"
            ] >= timedelta(seconds=limits.seconds):
                last_batch["state"] = "timeout"
        for row in rows_by_seq[message["seq"]]:
            endpoint_batches = batches[row["endpoint_id"]]
            if not endpoint_batches or endpoint_batches[-1]["state"] != "open":
                endpoint_batches.append(
                    {"opened_at": clock, "state": "open", "rows": []}
                )
            endpoint_batches[-1]["rows"].append(row)
            if len(endpoint_batches[-1]["rows"]) == limits.rows:
                endpoint_batches[-1]["state"] = "full"

    def summarize_batch(
        endpoint: str, batch_no: int, opened_at, state: str, rows: list[dict]
    ) -> tuple:
        closing_fields = (
            [None] * 5
            if state == "open"
            else [rows[-1]["event_time"], *mean_drift(rows, baselines[endpoint])]
        )
        return endpoint, batch_no, opened_at, state, len(rows), *closing_fields

    return [
        summarize_batch(endpoint, batch_no, **batch)
        for endpoint, endpoint_batches in batches.items()
        for batch_no, batch in enumerate(endpoint_batches)
    ]


@pytest.mark.parametrize(
    ("session", "folder", "limits"),
    [
        ("spark", "data_dir", ARCHIVE_BATCHES),
        ("strained", "awkward_dir", BatchLimits(7, 900)),
    ],
)
def test_batches_and_drift_match_sequential_simulation(
    request, tmp_path, session, folder, limits
):
    spark, data_dir = map(request.getfixturevalue, (session, folder))
    expected = simulate_batches(data_dir, limits)
    assert {batch[3] for batch in expected} >= {"open", "timeout"}
    assert_same_rows(
        monitoring.monitor_closed_batches(
            spark, data_dir, str(tmp_path), "shop", limits
        ),
        expected,
    )
    archive_by_batch = read_archive(spark, f"{tmp_path}/shop/archive").groupBy(
        "endpoint_id", "batch_no", "batch_timestamp"
    )
    assert_same_rows(
        archive_by_batch.count(),
        [(*batch[:2], batch[5], batch[4]) for batch in expected if batch[3] != "open"],
    )


def test_open_batch_survives_failure_and_any_message_advances_clock(spark, tmp_path):
    def make_inference_message(
        seq: int, received_second: int, *values: float, model: str = "m"
    ) -> dict:
        return make_message(
            seq,
            to_wire_format(event(seq, 5, [[value] for value in values], model=model)),
            received_second,
        )

    def run_monitor(*messages: dict):
        if messages:
            write_file(
                tmp_path / "raw_messages.parquet" / f"{messages[0]['seq']}.parquet",
                "raw_messages",
                messages,
            )
        result_df = monitoring.monitor_closed_batches(
            spark, data_dir, f"{tmp_path}/out", "shop", BatchLimits(2, 60)
        )
        return result_df.drop("hellinger_mean", "kld_mean")

    data_dir = write_folder(
        tmp_path,
        baseline_profiles=[baseline("f0", [1, 0], endpoint_id=make_endpoint_id())],
    )
    assert_same_rows(
        run_monitor(make_inference_message(1, 10, 0.5)),
        [(make_endpoint_id(), 0, at(10), "open", 1, None, None, None)],
    )
    assert read_archive(spark, f"{tmp_path}/out/shop/archive").isEmpty()

    # The clock is monotonic, and drift is computed separately for batches that share a timestamp.
    with stopped_at("/batches/last/version="):
        run_monitor(make_inference_message(2, 0, 0.5, 1.5, 1.5, 1.5))
    full_batches = [
        (make_endpoint_id(), 0, at(10), "full", 2, at(5), 1, 0.0),
        (make_endpoint_id(), 1, at(10), "full", 2, at(5), 1, 1.0),
    ]
    assert_same_rows(
        run_monitor(),
        [*full_batches, (make_endpoint_id(), 2, at(10), "open", 1, None, None, None)],
    )

    corrupt_files(tmp_path.glob("out/shop/archive/commit=*/endpoint_id=*/*/*.parquet"))
    after_timeout_df = run_monitor(make_message(3, {"headers": [], "values": []}, 70))
    assert_same_rows(
        after_timeout_df,
        [*full_batches, (make_endpoint_id(), 2, at(10), "timeout", 1, at(5), 1, 1.0)],
    )


def test_advance_clock_closes_idle_batches_without_new_messages(spark, tmp_path):
    monitor = Monitor(
        spark,
        str(tmp_path),
        "shop",
        MonitorSettings(keep_batches_open=True, mixed_values=True),
    )
    monitor.backfill(
        make_df(spark, "inference_events", [event(1), event(2, model="other")])
    )
    opened_at = monitor.batches.read().toArrow()["opened_at"][0].as_py()
    monitor.advance_clock(opened_at + timedelta(seconds=3599))
    assert monitor.archive.read().isEmpty() and monitor.retired_folders().isEmpty()
    monitor.advance_clock(opened_at + timedelta(seconds=3600))
    assert to_sorted_rows(monitor.archive.read().select("seq", "features.number")) == [
        (1, [1, 2]),
        (2, [1, 2]),
    ]
    assert to_sorted_rows(monitor.retired_folders()) == [
        (f"{monitor.batches.held.path}/commit=backfill-0000000000",)
    ]
