"""Test exactly-once ingestion of logs that are renamed, copied, truncated and compressed. All data is synthetic."""

import gzip
import json
import os
import random
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from servewatch.cli import main
from servewatch.runtime.session import fork_session
from servewatch.sources import rotated_logs
from servewatch.sources.event_logs import list_logs
from servewatch.sources.growing_logs import read_lines_in_range
from servewatch.sources.inputs import BYTES_PER_MICRO_BATCH
from servewatch.sources.journal import Journal
from servewatch.sources.rotated_logs import MARK_BYTES, RotatedLogLedger, next_lines
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.runner import run_available_now
from tests.compare import assert_same_rows
from tests.faults import snapshot, corrupt_files, stopped_at
from tests.test_event_logs import LOGS, EXPECTED_LINEAGE


class FakeLogHost:
    """Simulate a log directory and a job that tails it. Each write gets an mtime one second after the last."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.logs = root / "logs"
        self._clock = count(10**9)
        self.ledger = RotatedLogLedger(spark, f"{root}/ledger")
        self.logs.mkdir()

    def write(self, name: str, data: bytes, mode: str = "ab") -> None:
        with (self.logs / name).open(mode) as file:
            file.write(data)
        os.utime(self.logs / name, (0, next(self._clock)))

    def rename(self, name: str, new_name: str) -> None:
        (self.logs / name).rename(self.logs / new_name)

    def take(self) -> list[tuple]:
        """Ingest all new lines and return (log, line number, text) tuples ordered by offset."""
        listing_df, ingested = list_logs(self.spark, str(self.logs)), []
        listing_df = self.spark.createDataFrame(listing_df.toArrow(), listing_df.schema)

        def stage_writes(label: str) -> list:
            seen_files_df, lines_df = next_lines(listing_df, self.ledger)
            writes = (
                [self.ledger.files.stage(seen_files_df, label)] if seen_files_df else []
            )
            if lines_df is not None:
                ingested.extend(lines_df.collect())
                writes.append(self.ledger.stage(lines_df, label))
            return writes

        while Journal(self.spark, str(self.root)).run("step", stage_writes):
            self.ledger.tidy()
        return [line[1:] for line in sorted(ingested)]


@pytest.fixture
def host(spark, tmp_path) -> FakeLogHost:
    return FakeLogHost(spark, tmp_path)


@given(
    st.lists(st.sampled_from([b"\n", b"\xef\xbb\xbf", b"x" * 9]), min_size=1), st.data()
)
def test_compressed_and_uncompressed_readers_return_same_lines(parts, data):
    content = b"".join(parts)
    start = data.draw(st.integers(0, len(content) - 1))
    stop = data.draw(st.integers(start + 1, len(content)))
    file = pa.BufferReader(content)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rotated_logs, "PIECE_BYTES", 5)
        chunks = list(
            rotated_logs._iter_decompressed_line_chunks(file, file.read(7), start, stop)
        )
    actual = [line for _, lines in chunks for line in lines.to_pylist()]
    assert (
        actual == read_lines_in_range(pa.BufferReader(content), start, stop).to_pylist()
    )


def test_renamed_logs_are_fully_read_before_newer_logs(host):
    host.write("app [1]", b"a1\na")
    assert host.take() == [("app [1]#1", 1, "a1")]
    host.write("app [1]", b"2\n")
    host.rename("app [1]", "app.2")
    host.write("app.1", b"b1\n")
    host.write("app [1]", b"c1\n")
    assert host.take() == [
        ("app [1]#1", 2, "a2"),
        ("app.1#1", 1, "b1"),
        ("app [1]#2", 1, "c1"),
    ]
    corrupt_files(host.logs.iterdir())
    assert host.take() == []


def test_copytruncate_rotation_does_not_duplicate_lines(host):
    host.write("app.1", b"a1\n")
    host.write("app", b"a1\na2\n")
    assert host.take() == [("app.1#1", 1, "a1"), ("app.1#1", 2, "a2")]
    host.write("old copy", b"a1\n")
    host.write("app.1", b"a2\na3\n")
    host.write("app", b"b", "wb")
    assert host.take() == [("app.1#1", 3, "a3")]
    host.write("app", b"1\n")
    assert host.take() == [("app#1", 1, "b1")]


def test_ingestion_resumes_from_compressed_copy_once_fully_written(host):
    lines = [random.Random(seed).randbytes(40).hex() for seed in range(300)]
    content = "".join(f"{line}\n" for line in lines).encode()
    compressed = gzip.compress(content)
    host.write("app", content[:10_000])
    host.write("app.1.gz", compressed[:-100])
    host.write("app.2.gz", compressed[:100])
    host.write("app.3.gz", b"")
    ingested = host.take()
    host.write("app.1.gz", compressed[-100:])
    host.write("app", b"", "wb")
    assert len(ingested) == 123 and ingested + host.take() == [
        ("app#1", *line) for line in enumerate(lines, 1)
    ]
    host.rename("app.1.gz", "app.4.gz")
    assert host.take() == []


def test_logs_with_same_prefix_are_distinguished_by_later_content(strained, tmp_path):
    host = FakeLogHost(strained, tmp_path)
    long_header = "=" * MARK_BYTES
    lines_by_file = {
        "a": ["started", "a"],
        "b": ["started", "b"],
        "c": [long_header, "c"],
        "d": [long_header, "dd"],
    }
    for name, lines in lines_by_file.items():
        host.write(name, "\n".join([*lines, ""]).encode())
    assert host.take() == [
        (f"{name}#1", *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]


def test_header_only_log_is_resumed_from_only_one_file(host):
    host.write("a", b"started\n")
    assert host.take() == [("a#1", 1, "started")]
    host.write("a", b"a\n")
    host.write("b", b"started\nb\n")
    assert host.take() == [("a#1", 2, "a"), ("b#1", 1, "started"), ("b#1", 2, "b")]


def test_large_logs_are_split_across_tasks_and_steps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rotated_logs, "PIECE_BYTES", 230)
    host = FakeLogHost(fork_session(spark, {BYTES_PER_MICRO_BATCH: "5000"}), tmp_path)
    lines_by_file = {
        name: [f"{name} é😀 {number}" for number in range(400)]
        for name in ("old.zst", "new")
    }
    old_content, new_content = (
        "\n".join([*lines, "unfinished"]).encode() for lines in lines_by_file.values()
    )
    host.write("old.zst", pa.compress(old_content, "zstd", asbytes=True))
    host.write("new", new_content)
    assert host.take() == [
        (f"{name}#1", *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert Journal(spark, str(tmp_path)).recover() == 4


@pytest.mark.parametrize("successor", [b"b\n", b"b is longer than a\n"])
def test_mid_step_rotation_defers_ingestion_without_data_loss(
    host, monkeypatch, successor
):
    original_unread = host.ledger.files.unread

    def rotate_after_listing(listing_df):
        unread_files_df = original_unread(listing_df)
        host.rename("app", "app.1")
        host.write("app", successor)
        return unread_files_df

    host.write("app", b"first a\n")
    with monkeypatch.context() as patch:
        patch.setattr(host.ledger.files, "unread", rotate_after_listing)
        assert host.take() == []
    assert host.take() == [
        ("app.1#1", 1, "first a"),
        ("app#1", 1, successor.decode().strip()),
    ]


def test_file_rotated_during_listing_is_skipped(spark, host):
    host.write("a", b"a\n")
    host.write("b", b"b\n")
    listing_df = list_logs(spark, str(host.logs), may_vanish=True)
    host.rename("a", "a.1")
    assert [file.name for file in listing_df.collect()] == ["b"]


def test_tailing_rotated_logs_matches_whole_file_ingestion(spark, host):
    first_log, second_log, third_log = (
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ).encode()
        for lines in LOGS.values()
    )
    log_dir, root = str(host.logs), str(host.root)
    host.write("app", first_log[:-9])
    main(
        [
            "backfill",
            log_dir,
            root,
            "shop",
            "--format",
            "jsonl",
            "--rotating",
            "--sample-every",
            "2",
        ]
    )
    host.write("app.2.gz", gzip.compress(first_log))
    host.write("app.1", second_log)
    host.write("app", third_log, "wb")
    monitor = Monitor(spark, root, "shop")
    with stopped_at("/archive/commit=stream-"):
        run_available_now(monitor.stream_logs(log_dir, rotating=True))
    run_available_now(monitor.stream_logs(log_dir, rotating=True))
    log_ids = dict(zip(LOGS, ["app#1", "app.1#1", "app#2"]))
    assert_same_rows(
        monitor.trace_lines(),
        [(log_ids[name], *rest) for name, *rest in EXPECTED_LINEAGE],
    )

    snapshot_before = snapshot(monitor.folder)
    monitor.backfill_logs(log_dir, rotating=True)
    assert snapshot(monitor.folder) == snapshot_before
    with pytest.raises(ValueError, match="as they rotate"):
        monitor.backfill_logs(log_dir, growing=True)
