"""Test that manifests, compaction, window state and bucketing keep reads cheap as tables grow."""

from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from servewatch.cli import main
from servewatch.operators.activity import ONE_SECOND
from servewatch.runtime.session import fork_session
from servewatch.sources import tables
from servewatch.sources.endpoint_table import ENDPOINT_BUCKETS, EndpointTable
from servewatch.sources.journal import Journal
from servewatch.sources.manifest_table import ManifestTable
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.settings import MonitorSettings
from servewatch.streaming.window_state import WindowState
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import snapshot, corrupt_files, stopped_at
from tests.samples import at, event, make_df


def numbers(spark, path: Path) -> ManifestTable:
    return ManifestTable(
        spark, str(path), "id bigint, tens bigint", position="id", partition_by=["tens"]
    )


def add(table: ManifestTable, label: str, *range_args: int) -> None:
    table.append(
        table.spark.range(*range_args, numPartitions=1).selectExpr(
            "id", "id DIV 10 AS tens"
        ),
        label,
    )


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def input_file_paths(df) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_index_parts_are_merged_and_pruned_by_range(spark, tmp_path):
    table = numbers(spark, tmp_path)
    for step in range(9):
        add(table, f"step-{step}", 10 * step, 10 * step + 10)
        table.tidy()
    assert [part[1:] for part in table.parts()] == [
        (4, 0, 39),
        (4, 40, 79),
        (1, 80, 89),
    ]
    assert ids(table.read()) == list(range(90))
    assert table.has("step-0") and not table.has("step-9") and table.retired().isEmpty()
    corrupt_files(
        [
            *tmp_path.glob(f"{table.parts()[0].folder}/*.parquet"),
            *tmp_path.glob("commit=step-[0-5]/**/*.parquet"),
        ]
    )
    assert ids(table.read(65, 81)) == list(range(65, 82))


def test_input_path_count_stays_bounded_as_table_grows(strained, tmp_path, monkeypatch):
    table = numbers(fork_session(strained, {tables.MAX_NAMED_FOLDERS: "3"}), tmp_path)
    requested_folders = []
    for label, bounds in (
        ("large", (0, 300)),
        ("inside", (300, 600)),
        ("small", (600, 640)),
    ):
        add(table, label, *bounds)
    table.drop(
        "gap", lambda index_df: index_df.selectExpr("*", "tens = 20 AS is_wanted")
    )
    add(table, "refill", 200, 202)
    original_read_folders = tables._read_folders
    monkeypatch.setattr(
        tables,
        "_read_folders",
        lambda *args: requested_folders.extend(args[-1])
        or original_read_folders(*args),
    )
    assert ids(table.read(55, 615)) == [*range(55, 202), *range(210, 616)]
    commit_folders = ["commit=inside", "commit=large", "commit=refill"]
    assert sorted(requested_folders) == [
        *commit_folders,
        "commit=small/tens=60",
        "commit=small/tens=61",
    ]


@pytest.mark.parametrize("target", ["/_compacted/commit=", "/versions/"])
def test_interrupted_compaction_leaves_table_unchanged(spark, tmp_path, target):
    table = numbers(spark, tmp_path)
    for start in range(2):
        add(table, f"step-{start}", start, 20, 2)
    with stopped_at(target):
        table.compact(lambda df: df)
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == list(range(20))
    assert table.retired().isEmpty()
    table.compact(lambda df: df)
    assert ids(table.read()) == list(range(20)) and table.retired().count() == 4


def test_compaction_preserves_concurrent_appends(strained, tmp_path):
    table = numbers(strained, tmp_path)
    for start in range(3):
        add(table, f"step-{start}", start, 20, 4)

    def append_during_compaction(df):
        add(table, "step-3", 3, 20, 4)
        table.tidy()
        return df

    table.compact(append_during_compaction, 0, 9)
    assert ids(table.read()) == list(range(20))
    assert to_sorted_rows(table.retired().select("folder")) == [
        (f"commit=step-{start}/tens=0",) for start in range(3)
    ]


def test_compacted_series_partition_is_read_from_one_commit(spark, tmp_path):
    monitor = Monitor(
        spark,
        str(tmp_path),
        "shop",
        MonitorSettings(sample_every=1, write_archive=False),
    )
    for seq in (0, 2):
        monitor.backfill(
            make_df(
                spark,
                "inference_events",
                [event(seq, seq), event(seq + 1, 86_400 + seq)],
            )
        )
    rows_before = to_sorted_rows(monitor.series.read())
    monitor.compact_series(date(2025, 3, 9), date(2025, 3, 10))
    assert spark.read.parquet(monitor.series.path).count() == len(rows_before)

    retired_folders = [Path(row.path) for row in monitor.retired_folders().collect()]
    assert [folder.name for folder in retired_folders] == ["event_date=2025-03-09"] * 4
    corrupt_files(
        file for folder in retired_folders for file in folder.glob("*.parquet")
    )
    assert to_sorted_rows(monitor.series.read()) == rows_before
    commits = {
        (file.parent.name[-2:], file.parents[2].name)
        for file in input_file_paths(monitor.series.read())
    }
    assert sorted(day for day, _ in commits) == ["09", "10", "10"]
    snapshot_before = snapshot(tmp_path)
    monitor.compact_series(end=date(2025, 3, 10))
    assert snapshot(tmp_path) == snapshot_before


def test_expire_series_is_metadata_only_and_idempotent_per_label(spark, tmp_path):
    monitor = Monitor(
        spark,
        str(tmp_path),
        "shop",
        MonitorSettings(sample_every=1, write_archive=False),
    )
    expire_args = [
        "expire-series",
        str(tmp_path),
        "shop",
        "monday",
        "--before",
        "2025-03-10",
    ]
    main(expire_args)
    monitor.backfill(
        make_df(spark, "inference_events", [event(1, 0), event(2, 86_400)])
    )
    corrupt_files(tmp_path.glob("shop/series/**/event_date=2025-03-09/*.parquet"))
    main(expire_args)
    assert {Path(row.path).name for row in monitor.retired_folders().collect()} == {
        "event_date=2025-03-09"
    }
    monitor.backfill(make_df(spark, "inference_events", [event(3, 0)]))
    main(expire_args)
    assert to_sorted_rows(monitor.series.read().select("seq").distinct()) == [
        (2,),
        (3,),
    ]


def test_window_state_reads_stay_bounded_across_steps(spark, tmp_path):
    """Consecutive steps overlap by one second, and every step includes late events for the earliest window."""
    state = WindowState(spark, f"{tmp_path}/windows", ONE_SECOND)
    journal = Journal(spark, str(tmp_path))
    schema = (
        "endpoint_id string, event_time timestamp, prediction_count int, latency bigint"
    )
    read_stats = {}
    for step in range(1, 51):
        times = [
            at(second) for second in (0, 900 * step, 900 * step + 450, 900 * step + 900)
        ]
        rows = [
            {"endpoint_id": endpoint, "event_time": time, "prediction_count": 1}
            for endpoint in "abc"
            for time in times
        ]
        requests_df = make_df(spark, schema, rows).coalesce(1)
        if step in (5, 50):
            prior_state_df = state.earlier(requests_df)
            assert (
                sorted(row.window_count for row in prior_state_df.collect())
                == [1] * 3 + [step - 1] * 3
            )
            state_files = [
                file
                for file in input_file_paths(prior_state_df)
                if file.parent.name.startswith("slot=")
            ]
            read_stats[step] = sum(
                pq.read_metadata(file).num_rows for file in state_files
            ), len(input_file_paths(state.table.index()))
        journal.run("step", lambda label: [state.stage(requests_df, label)])
        state.tidy()
    assert read_stats[50][0] <= 2 * read_stats[5][0] and read_stats[50][1] <= 4


def test_endpoint_lookup_prunes_buckets(spark, tmp_path):
    table = EndpointTable(fork_session(spark, {ENDPOINT_BUCKETS: "24"}), str(tmp_path))
    table.seed(
        make_df(
            spark,
            "endpoint_records",
            [{"endpoint_id": f"e{n}", "error_count": n} for n in range(500)],
        )
    )
    table = EndpointTable(spark, str(tmp_path))
    table.update(
        spark.range(5, 200).selectExpr(
            "concat('e', id) AS endpoint_id", "-id AS error_count"
        ),
        "later",
    )
    keys_df = spark.range(10).selectExpr("concat('e', id) AS endpoint_id")
    result_df = table.read_keys(keys_df)
    assert_same_rows(
        result_df.select("endpoint_id", "error_count"),
        [(f"e{n}", n if n < 5 else -n) for n in range(10)],
    )
    assert len({file.parent.name for file in input_file_paths(result_df)}) <= 10
    assert len({file.parent.name for file in input_file_paths(table.read())}) == 24
    assert table.read_keys(keys_df.limit(0)).isEmpty()


def test_buckets_split_as_table_grows_and_all_writers_see_new_layout(spark, tmp_path):
    session = fork_session(spark, {tables.BYTES_PER_BUCKET: "40000"})
    max_bucket_bytes = 40_000
    writers = [
        tables.KeyedTable(
            session, str(tmp_path), "id bigint, mark bigint", ["id"], 2, buckets=2
        )
        for _ in range(2)
    ]
    for step, (start, stop) in enumerate(
        [(0, 100), (50, 20_000), (0, 1), (1, 2), (2, 3), (3, 4)]
    ):
        updates_df = session.range(start, stop).selectExpr(
            "id", f"IF(id < 60, {step}L, xxhash64(id)) AS mark"
        )
        writers[step % 2].upsert(updates_df, f"step-{step}")
    keys_df = session.range(60).filter("id IN (0, 2, 3, 4, 50)")
    for writer in writers:
        assert to_sorted_rows(writer.read_keys(keys_df)) == [
            (0, 2),
            (2, 4),
            (3, 5),
            (4, 0),
            (50, 1),
        ]
        assert (
            sum(
                file.stat().st_size
                for file in input_file_paths(writer.read_keys(keys_df.filter("id = 4")))
            )
            <= max_bucket_bytes
        )
    assert ids(writers[0].read()) == list(range(20_000))
    assert (
        sum(file.stat().st_size for file in input_file_paths(writers[0].read()))
        > 4 * max_bucket_bytes
    )
