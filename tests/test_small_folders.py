"""Tests for archives with many small batches, whose files are read and written directly by tasks."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from servewatch.plans import archive as archive_jobs
from servewatch.plans import monitoring
from servewatch.runtime.session import fork_session
from servewatch.schemas import BATCH_KEY, MIXED_VALUES, PREDICTION_ARCHIVE
from servewatch.sources import tables
from servewatch.sources.archive import (
    append_to_archive,
    read_archive,
    read_latest_batches,
    write_archive,
)
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.task_reads import FolderReader
from servewatch.sources.task_writes import write_folders
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.runner import run_available_now, for_each_commit
from tests.compare import assert_same_rows, physical_plan
from tests.faults import corrupt_files
from tests.samples import (
    make_archive_row,
    at,
    event,
    make_df,
    make_endpoint_id,
    make_message,
    to_wire_format,
    write_folder,
)

IDS = ["00123", "a/b=c %", "{x},*?é:", "\t[^]\\'\"#😀", "E", "e"]
ROWS = [
    make_archive_row(
        seq, {"x": 1.0, "y": None}, second, endpoint_id=endpoint, labels={"k": None}
    )
    | {"features": [1.0, None]}
    for seq, (endpoint, second) in enumerate(
        (endpoint, second) for endpoint in IDS for second in (0, 0, 0, 0.00012, 7)
    )
]
EVENTS = [event(seq, 3600 * seq) for seq in range(3)]


@pytest.fixture(scope="module")
def crowded(strained):
    """Return a session where two batches exceed the listing limit and a batch can span several Arrow record batches."""
    settings = {
        tables.MAX_LISTED_SMALL_FOLDERS: "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    return fork_session(strained, settings)


def has_no_batch_input_files(df) -> bool:
    return not any("batch_timestamp=" in file for file in df.inputFiles())


def columns_read_by_tasks(df) -> set[str]:
    """Return the non-partition columns read by the plan's single folder reader."""
    (output,) = set(re.findall(r"MapInArrow .*, \[(.*)\]", physical_plan(df)))
    return set(re.findall(r"(\w+)#", output)).difference(BATCH_KEY)


def batch_folders(root: Path) -> list[Path]:
    return sorted(
        file.parent.relative_to(root) for file in root.glob("endpoint_id=*/*/*")
    )


def test_writes_one_file_per_batch_in_spark_partition_layout(spark, crowded, tmp_path):
    df = make_df(
        crowded,
        "prediction_archive",
        ROWS
        + [make_archive_row(99, {}, endpoint_id=blank_id) for blank_id in ("", None)],
    )
    write_archive(df.filter("seq < 99"), f"{tmp_path}/own")
    tables.publish(df.filter("seq < 99"), f"{tmp_path}/plain", BATCH_KEY)
    assert batch_folders(tmp_path / "own") == sorted(
        set(batch_folders(tmp_path / "plain"))
    )
    assert_same_rows(
        read_archive(spark, f"{tmp_path}/own"),
        make_df(spark, "prediction_archive", ROWS),
    )
    tables.publish(df.coalesce(1), f"{tmp_path}/blank", BATCH_KEY, small_folders=True)
    assert (
        read_archive(spark, f"{tmp_path}/blank").filter("endpoint_id IS NULL").count()
        == 2
    )


def test_task_retry_does_not_duplicate_rows(tmp_path):
    batch = pa.record_batch({"key": ["a", "a", "b"], "id": [1, 2, 3]})

    def yield_batch_then_fail():
        yield batch
        raise OSError("made-up failure")

    write_args = (tmp_path.as_uri(), ["key"], batch.select(["id"]).schema, "snappy", 0)
    with pytest.raises(OSError, match="made-up failure"):
        write_folders(yield_batch_then_fail(), *write_args, attempt=0)
    write_folders(iter([batch]), *write_args, attempt=1)
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == [1, 2, 3]


def test_unsupported_filesystem_falls_back_to_spark_io(crowded, tmp_path):
    crowded._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.batches.link./root", tmp_path.as_uri()
    )
    df = make_df(crowded, "prediction_archive", ROWS[:5])
    path = "viewfs://batches/root/archive"
    write_archive(df, path)
    assert_same_rows(read_archive(crowded, path, at(0)), df)


def test_small_files_are_combined_into_one_record_batch(spark, tmp_path):
    write_archive(
        make_df(spark, "prediction_archive", ROWS), path := f"{tmp_path}/archive"
    )
    entries = (
        tables.read_index(spark, path, PREDICTION_ARCHIVE, BATCH_KEY)
        .toArrow()
        .to_pylist()
    )
    (batch,) = FolderReader(
        spark, path, tables.to_struct_type(PREDICTION_ARCHIVE), BATCH_KEY
    ).read(entries)
    actual = sorted(
        (row["seq"], row["endpoint_id"], row["batch_timestamp"])
        for row in batch.to_pylist()
    )
    assert actual == [
        (row["seq"], row["endpoint_id"], row["batch_timestamp"]) for row in ROWS
    ]


def test_range_scan_summarizes_batches_without_file_listing(crowded, tmp_path):
    data_dir = write_folder(tmp_path, prediction_archive=ROWS)
    summary_df = archive_jobs.archive_range_scan(
        crowded, data_dir, str(tmp_path), at(0), at(7)
    )
    corrupt_files(tmp_path.glob("archive/endpoint_id=*/*07/part-*"))
    in_range_df = read_archive(crowded, f"{tmp_path}/archive", at(0), at(7), ["seq"])
    assert (
        has_no_batch_input_files(in_range_df)
        and in_range_df.columns == ["seq", *BATCH_KEY]
        and in_range_df.count() == 4 * len(IDS)
    )
    batch_sizes = {at(0): 3, at(0.00012): 1}
    assert_same_rows(
        summary_df,
        [
            (endpoint_id, time, n, n, n, time, time, 2)
            for endpoint_id in IDS
            for time, n in batch_sizes.items()
        ],
    )


def test_streamed_archive_is_read_without_file_listing(crowded, tmp_path):
    archive_df = monitoring.stream_prediction_archive(
        crowded, write_folder(tmp_path, inference_events=EVENTS)
    )
    assert has_no_batch_input_files(archive_df)
    expected = [(seq, make_endpoint_id(), at(3600 * seq), 2, None) for seq in range(3)]
    assert_same_rows(
        archive_df.select("seq", *BATCH_KEY, "named_count", "label_count"), expected
    )


def test_latest_batches_are_read_without_file_listing(crowded, tmp_path):
    for label, rows in (("a", ROWS[::2]), ("nothing", []), ("b", ROWS[1::2])):
        append_to_archive(
            make_df(crowded, "prediction_archive", rows), str(tmp_path), label
        )
    corrupt_files(tmp_path.glob("commit=*/endpoint_id=*/*[02]/part-*"))
    latest_df = read_latest_batches(crowded, str(tmp_path))
    assert has_no_batch_input_files(latest_df)
    assert_same_rows(latest_df, make_df(crowded, "prediction_archive", ROWS[4::5]))


def test_summary_counts_rows_across_commits_without_reading_columns(crowded, tmp_path):
    monitor = Monitor(crowded, str(tmp_path), "shop")
    monitor.endpoints.seed(
        make_df(
            crowded,
            "endpoint_records",
            [{"endpoint_id": endpoint_id} for endpoint_id in IDS],
        )
    )
    for label, rows in (("a", ROWS[::2]), ("b", ROWS[1::2])):
        monitor.archive.append(make_df(crowded, "prediction_archive", rows), label)
    summary_df = monitor.summary()
    assert (
        has_no_batch_input_files(summary_df)
        and columns_read_by_tasks(summary_df) == set()
    )
    assert_same_rows(
        summary_df.select("endpoint_id", "archived_rows"),
        [(endpoint_id, 5) for endpoint_id in IDS],
    )


def test_spark_and_task_readers_return_same_typed_values(spark, crowded, tmp_path):
    values = [
        {"text": "007"},
        {"number": 7.0},
        {"list": [{"number": 0.5}, None, {"text": ""}]},
        None,
    ]
    rows = [
        make_archive_row(seq, {"x": value}, seq, prediction=value)
        for seq, value in enumerate(values)
    ]
    source_df = make_df(crowded, MIXED_VALUES.archive, rows)
    columns = ["seq", "named_features", "prediction"]
    BatchCatalog(crowded, str(tmp_path), MIXED_VALUES.archive).table.append(
        source_df, "a"
    )
    for session in (spark, crowded):
        result_df = read_archive(session, str(tmp_path), columns=columns)
        assert has_no_batch_input_files(result_df) == (session is crowded)
        assert (
            result_df.select(*columns).orderBy("seq").collect()
            == source_df.select(*columns).orderBy("seq").collect()
        )


def test_backfill_summarizes_batches_without_file_listing(crowded, tmp_path):
    batches_df = monitoring.monitor_backfill(
        crowded, write_folder(tmp_path, inference_events=EVENTS)
    )
    assert columns_read_by_tasks(batches_df) == {
        "seq",
        "item",
        "pos",
        "named_features",
        "error_count",
    }
    assert_same_rows(
        batches_df,
        [
            (make_endpoint_id(), at(3600 * seq), 1, 1, 2, 0 if seq else 5, 0)
            for seq in range(3)
        ],
    )


def assert_lines_are_traced_without_listing(
    session, folder: Path, expected_file_name: str, **backfill_options: bool
) -> None:
    (folder / "logs").mkdir()
    (folder / "logs/a.jsonl").write_text(
        "".join(f"{json.dumps(to_wire_format(record))}\n" for record in EVENTS)
    )
    monitor = Monitor(session, str(folder), "shop")
    monitor.backfill_logs(f"{folder}/logs", **backfill_options)
    lines_df = monitor.trace_lines()
    assert columns_read_by_tasks(lines_df) == {
        "file_name",
        "line_no",
        "item",
        "error_count",
    }
    assert_same_rows(
        lines_df.select("file_name", "line_no", "archived_rows"),
        [(expected_file_name, n, 1) for n in (1, 2, 3)],
    )


def test_log_lines_are_traced_without_listing_archive(crowded, tmp_path):
    assert_lines_are_traced_without_listing(crowded, tmp_path, "a.jsonl")


def test_rotating_log_lines_are_traced_without_listing_archive(crowded, tmp_path):
    assert_lines_are_traced_without_listing(
        crowded, tmp_path, "a.jsonl#1", rotating=True
    )


def test_latest_batches_support_column_pruning_with_or_without_index(crowded, tmp_path):
    write_folder(tmp_path, prediction_archive=ROWS)
    write_archive(make_df(crowded, "prediction_archive", ROWS), f"{tmp_path}/archive")
    for name in ("archive", "prediction_archive.parquet"):
        latest_df = read_latest_batches(
            crowded, f"{tmp_path}/{name}", columns=["latency"]
        )
        assert has_no_batch_input_files(latest_df)
        assert_same_rows(latest_df, [(endpoint_id, at(7), 10) for endpoint_id in IDS])


def test_commit_consumer_prunes_columns_and_skips_file_listing(crowded, tmp_path):
    append_to_archive(
        make_df(crowded, "prediction_archive", ROWS), f"{tmp_path}/archive", "a"
    )
    sink = tables.AppendTable(crowded, f"{tmp_path}/seen", "seq bigint")

    def process_commit(df, label):
        assert columns_read_by_tasks(df) == {"seq"}
        sink.append(df, label)

    run_available_now(
        for_each_commit(
            BatchCatalog(crowded, f"{tmp_path}/archive").table,
            str(tmp_path),
            process_commit,
            sink,
            ["seq"],
        )
    )
    assert_same_rows(sink.read(), [(row["seq"],) for row in ROWS])


def test_restarted_stream_is_summarized_without_listing_archive(crowded, tmp_path):
    messages = [
        make_message(record["seq"], to_wire_format(record)) for record in EVENTS
    ]
    summary_df = monitoring.monitor_stream(
        crowded, write_folder(tmp_path, raw_messages=messages)
    )
    assert has_no_batch_input_files(summary_df)
    assert_same_rows(summary_df, [(make_endpoint_id(), at(0), at(7200), 0, 3, 2, 3, 0)])
