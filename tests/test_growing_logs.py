"""Test that each complete line of a growing log is ingested exactly once, regardless of batch boundaries."""

import json
from codecs import BOM_UTF8
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from servewatch.cli import main
from servewatch.runtime.session import fork_session
from servewatch.sources import growing_logs
from servewatch.sources.event_logs import list_logs
from servewatch.sources.growing_logs import (
    GrowingLogLedger,
    read_lines_in_range,
    next_lines,
)
from servewatch.sources.inputs import BYTES_PER_MICRO_BATCH
from servewatch.sources.journal import Journal
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.runner import run_available_now
from servewatch.streaming.settings import MonitorSettings
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import snapshot, stopped_at
from tests.test_event_logs import LOGS, EXPECTED_LINEAGE


def extend(file: Path, data: bytes) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    with file.open("ab") as log:
        log.write(data)


def run_step(spark, root: Path, listing_df=None) -> list[tuple] | None:
    """Run one step and return (file, line number, text) tuples in offset order, or None if there is no new data."""
    ledger = GrowingLogLedger(spark, f"{root}/ledger")
    ingested_lines = []

    def stage_writes(label: str) -> list:
        byte_ranges, lines_df = next_lines(
            listing_df or list_logs(spark, f"{root}/logs"), ledger
        )
        if not byte_ranges:
            return []
        ingested_lines.extend(line[1:] for line in sorted(lines_df.collect()))
        return [ledger.files.stage(byte_ranges, label), ledger.stage(lines_df, label)]

    if not Journal(spark, str(root)).run("step", stage_writes):
        return None
    ledger.tidy()
    return ingested_lines


@given(
    st.lists(st.sampled_from([b"\n", b"\r", "é😀".encode(), b"x" * 5000])),
    st.lists(st.floats(0, 1)),
    st.sampled_from([b"", BOM_UTF8]),
)
def test_arbitrary_byte_range_splits_yield_each_complete_line_once(
    parts, split_fractions, bom
):
    data = bom + b"".join(parts)
    bounds = sorted(
        {0, len(data), *(int(fraction * len(data)) for fraction in split_fractions)}
    )
    actual = [
        line
        for span in pairwise(bounds)
        for line in read_lines_in_range(pa.BufferReader(data), *span).to_pylist()
    ]
    assert actual == b"".join(parts).split(b"\n")[:-1]


def test_large_log_is_split_across_tasks_and_steps(strained, tmp_path, monkeypatch):
    monkeypatch.setattr(growing_logs, "PIECE_BYTES", 23)
    lines = ["é😀" * (i % 7) for i in range(150)]
    extend(tmp_path / "logs/a [1]%.jsonl", "\n".join([*lines, "unfinished"]).encode())
    extend(tmp_path / "logs/b.jsonl", b"last\n")
    extend(tmp_path / "logs/empty.jsonl", b"")
    session = fork_session(strained, {BYTES_PER_MICRO_BATCH: "700"})
    steps = list(iter(lambda: run_step(session, tmp_path), None))
    expected = [
        ("a [1]%.jsonl", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert len(steps) == 5 and sum(steps, []) == [*expected, ("b.jsonl", 1, "last")]


def test_skips_ingested_lines_and_rejects_replaced_log(spark, tmp_path):
    log = tmp_path / "logs/a.jsonl"
    first_line = b"first" * 300 + b"\n"
    extend(log, first_line + b"old\n" * 5 + b"ha")
    stale_listing_df = list_logs(spark, f"{tmp_path}/logs")
    stale_listing_df = spark.createDataFrame(
        stale_listing_df.collect(), stale_listing_df.schema
    )
    assert len(run_step(spark, tmp_path)) == 6
    # Overwrite ingested lines with filler bytes, so recounting them would produce lower line numbers.
    log.write_bytes(first_line + b"?" * 19 + b"\nhalf\n")
    assert run_step(spark, tmp_path) == [("a.jsonl", 7, "half")]
    assert run_step(spark, tmp_path, stale_listing_df) is None
    for content in (first_line, b"other\n" * 300):
        log.write_bytes(content)
        with pytest.raises(ValueError, match="a.jsonl has been replaced"):
            run_step(spark, tmp_path)


def test_rejects_compressed_log(spark, tmp_path):
    extend(tmp_path / "logs/a.jsonl.gz", b"\x1f\x8b\n")
    with pytest.raises(ValueError, match="compressed"):
        run_step(spark, tmp_path)


def test_tailing_logs_matches_ingesting_complete_files(spark, tmp_path):
    logs = tmp_path / "logs"
    monitor = Monitor(spark, str(tmp_path), "shop", MonitorSettings(sample_every=2))
    first, second, third = LOGS
    contents = {
        name: "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ).encode()
        for name, lines in LOGS.items()
    }
    extend(logs / first, contents[first][:-9])
    main(
        [
            "backfill",
            str(logs),
            str(tmp_path),
            "shop",
            "--format",
            "jsonl",
            "--growing",
            "--sample-every",
            "2",
        ]
    )
    assert to_sorted_rows(monitor.archive.read().select("line_no")) == [(1,)]

    extend(logs / first, contents[first][-9:])
    extend(logs / second, contents[second][:-1])
    with stopped_at("/archive/commit=stream-"):
        run_available_now(monitor.stream_logs(str(logs), growing=True))
    extend(logs / second, b"\n")
    extend(logs / third, contents[third])
    run_available_now(monitor.stream_logs(str(logs), growing=True))
    assert_same_rows(monitor.trace_lines(), EXPECTED_LINEAGE)

    snapshot_before = snapshot(monitor.folder)
    monitor.backfill_logs(str(logs), growing=True)
    assert snapshot(monitor.folder) == snapshot_before
    with pytest.raises(ValueError, match="as they grow"):
        monitor.backfill_logs(str(logs))

    extend(logs / first, b"\n")
    run_available_now(monitor.stream_logs(str(logs), growing=True))
    assert to_sorted_rows(
        monitor.rejects.read().filter(f"file_name = '{first}'").select("line_no")
    ) == [(2,), (4,)]
