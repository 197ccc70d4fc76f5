"""Test that the monitor ingests JSON Lines logs and preserves each line's offset and lineage."""

import gzip
import json
import os
from pathlib import Path

import pytest

from servewatch.runtime.session import fork_session
from servewatch.sources.event_logs import LINE_BITS, list_logs, next_lines
from servewatch.sources.inputs import BYTES_PER_MICRO_BATCH
from servewatch.sources.intake import IntakeLedger
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.runner import run_available_now
from servewatch.streaming.settings import MonitorSettings
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import snapshot, corrupt_files, stopped_at
from tests.samples import event, make_endpoint_id, to_wire_format

SINGLE_ROW_EVENT = to_wire_format(event(1, inputs=[[1.0]]))
MULTI_ROW_EVENT = to_wire_format(event(2, inputs=[[1.0, 2.0]] * 2))
ENVELOPE = {
    "headers": list(SINGLE_ROW_EVENT),
    "values": [list(SINGLE_ROW_EVENT.values()), 7, list(MULTI_ROW_EVENT.values())],
}

LOGS = {
    "01.jsonl": [SINGLE_ROW_EVENT, "", SINGLE_ROW_EVENT],
    "02 [b],%.jsonl": [
        SINGLE_ROW_EVENT | {"error": None},
        {"headers": [], "values": []},
        ENVELOPE,
    ],
    "03/late.jsonl": ["{cut off", SINGLE_ROW_EVENT],
}

# Every second prediction is sampled, with throughput, latency, the output and the first vector's only feature.
EXPECTED_LINEAGE = [
    ("01.jsonl", 1, 0, make_endpoint_id(), None, 1, 4, 0),
    ("01.jsonl", 2, 0, None, "malformed", 0, 0, None),
    ("01.jsonl", 3, 0, make_endpoint_id(), None, 1, 0, 0),
    ("02 [b],%.jsonl", 1, 0, make_endpoint_id(), "error", 0, 0, None),
    ("02 [b],%.jsonl", 3, 0, make_endpoint_id(), None, 1, 4, 1),
    ("02 [b],%.jsonl", 3, 1, None, "malformed", 0, 0, None),
    ("02 [b],%.jsonl", 3, 2, make_endpoint_id(), None, 2, 4, 1),
    ("03/late.jsonl", 1, 0, None, "malformed", 0, 0, None),
    ("03/late.jsonl", 2, 0, make_endpoint_id(), None, 1, 0, 1),
]


@pytest.fixture
def logs(tmp_path) -> Path:
    for age_months, (name, lines) in enumerate(LOGS.items()):
        file = tmp_path / "logs" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "".join(
                f"{line if isinstance(line, str) else json.dumps(line)}\n"
                for line in lines
            )
        )
        # Set modification times in reverse file name order.
        os.utime(file, (0, 10**9 - age_months * 30 * 86_400))
    return tmp_path / "logs"


@pytest.mark.parametrize("split_bytes", [61, 1000, 2**20])
def test_line_offsets_are_independent_of_split_size(strained, tmp_path, split_bytes):
    lines = ["é😀" * (i % 7) + "\r" * (i % 11 == 0) for i in range(150)]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.jsonl").write_bytes("\n".join(lines).encode())
    (tmp_path / "logs" / "b.jsonl.gz").write_bytes(gzip.compress(b"\n\nlast\n"))
    (tmp_path / "logs" / "_unfinished.jsonl").write_text("hidden")
    session = fork_session(
        strained, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )
    _, lines_df = next_lines(
        list_logs(session, f"{tmp_path}/logs/"),
        IntakeLedger(session, f"{tmp_path}/ledger"),
    )
    files = enumerate({"a.jsonl": lines, "b.jsonl.gz": ["", "", "last"]}.items(), 1)
    expected = [
        (i << LINE_BITS | j, name, j, line)
        for i, (name, texts) in files
        for j, line in enumerate(texts, 1)
    ]
    assert_same_rows(lines_df, expected)


def test_stream_resumes_from_backfill_without_rereading_files(spark, logs, tmp_path):
    monitor = Monitor(spark, str(tmp_path), "shop", MonitorSettings(sample_every=2))
    monitor.backfill_logs(str(logs), before="02")
    corrupt_files([logs / "01.jsonl"])
    run_available_now(monitor.stream_logs(str(logs)))
    assert_same_rows(monitor.trace_lines(), EXPECTED_LINEAGE)
    counts_df = monitor.series.read().filter("name = 'predictions_per_second_count_1s'")
    assert to_sorted_rows(counts_df.select("value")) == [(1,), (3,), (5,)]

    corrupt_files(logs.rglob("*.jsonl"))
    snapshot_before = snapshot(monitor.folder)
    run_available_now(monitor.stream_logs(str(logs)))
    monitor.backfill_logs(str(logs))
    assert snapshot(monitor.folder) == snapshot_before

    (logs / "01.jsonl").write_text("rewritten\n")
    with pytest.raises(ValueError, match="01.jsonl has changed"):
        monitor.backfill_logs(str(logs))


def test_backfill_resumes_from_stream_interrupted_in_second_file(spark, logs, tmp_path):
    small_batch_session = fork_session(spark, {BYTES_PER_MICRO_BATCH: "1"})
    stream_monitor = Monitor(
        small_batch_session, str(tmp_path), "shop", MonitorSettings(sample_every=2)
    )
    with stopped_at("/archive/commit=stream-0000000001"):
        run_available_now(stream_monitor.stream_logs(str(logs)))
    Monitor(spark, str(tmp_path), "shop").backfill_logs(str(logs))
    run_available_now(stream_monitor.stream_logs(str(logs)))
    assert_same_rows(stream_monitor.trace_lines(), EXPECTED_LINEAGE)
    offsets = {
        (row.file_name[:2], row.seq >> LINE_BITS)
        for row in stream_monitor.archive.read().collect()
    }
    assert offsets == {("01", 1), ("02", 2), ("03", 3)}
