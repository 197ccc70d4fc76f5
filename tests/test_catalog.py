"""Tests for catalog-backed archives: appends, expiry and interrupted commits."""

import pytest

from servewatch.plans import streams
from servewatch.runtime import filesystem
from servewatch.runtime.session import fork_session
from servewatch.sources.archive import (
    append_to_archive,
    read_archive,
    read_latest_batches,
    stream_archive,
    write_archive,
)
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.inputs import read_input
from servewatch.sources.tables import MAX_LISTED_FOLDERS, MAX_NAMED_FOLDERS
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.runner import run_available_now
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import corrupt_files, stopped_at
from tests.samples import (
    make_archive_row,
    at,
    event,
    make_df,
    make_endpoint_id,
    write_folder,
)

SPECIAL_CHARS_ID = "E/ 1%*"


def row(seq: int, batch_second: int, second: int, endpoint_id: str = "e") -> dict:
    return make_archive_row(
        seq,
        {"x": float(seq)},
        second,
        batch_timestamp=at(batch_second),
        endpoint_id=endpoint_id,
    )


FIRST_COMMIT_ROWS = [
    row(1, 10, 9),
    row(1, 10, 9),
    row(2, 30, 30),
    row(3, 5, 5, SPECIAL_CHARS_ID),
]
SECOND_COMMIT_ROWS = [row(4, 10, 7), row(5, 20, 20), row(6, 30, 25)]


def append(spark, path, rows: list[dict], label: str) -> None:
    append_to_archive(make_df(spark, "prediction_archive", rows), str(path), label)


def test_catalog_tracks_appends_and_late_batches_and_expires_whole_batches(
    strained, tmp_path
):
    catalog = BatchCatalog(strained, str(tmp_path))
    append(strained, tmp_path, FIRST_COMMIT_ROWS, "b")
    append(strained, tmp_path, SECOND_COMMIT_ROWS, "a")
    catalog.expire(at(20), "c")
    entries_before_expiry = [
        ("e", at(10), 3, 1, at(7), at(9), False),
        ("e", at(20), 1, 1, at(20), at(20), False),
        ("e", at(30), 2, 1, at(25), at(30), True),
        (SPECIAL_CHARS_ID, at(5), 1, 0, at(5), at(5), True),
    ]
    assert_same_rows(catalog.read(as_of="a"), entries_before_expiry)
    assert_same_rows(
        catalog.read(),
        [(*entry[:3], 0, *entry[4:]) for entry in entries_before_expiry[1:]],
    )
    retained_df = make_df(
        strained, "prediction_archive", FIRST_COMMIT_ROWS[2:] + SECOND_COMMIT_ROWS[1:]
    )
    assert_same_rows(read_archive(strained, catalog.path), retained_df)

    append(strained, tmp_path, [row(7, 10, 8)], "d")
    assert_same_rows(
        read_archive(strained, catalog.path, at(10), at(11)).select("seq"), [(7,)]
    )
    assert_same_rows(
        catalog.retired_folders(), [("e", at(10), "a"), ("e", at(10), "b")]
    )


def test_catalog_update_and_latest_batch_read_skip_older_batches(spark, tmp_path):
    append(spark, tmp_path, FIRST_COMMIT_ROWS, "a")
    (old_batch_file,) = tmp_path.glob("commit=a/endpoint_id=e/*10/part-*")
    # Corrupt the file so that any attempt to read it as Parquet fails.
    old_batch_file.write_bytes(b"broken")
    append(spark, tmp_path, SECOND_COMMIT_ROWS, "b")
    assert_same_rows(
        read_latest_batches(spark, str(tmp_path)).select("seq"), [(2,), (3,), (6,)]
    )
    assert_same_rows(
        BatchCatalog(spark, str(tmp_path)).read().selectExpr("sum(row_count)"), [(7,)]
    )


@pytest.mark.parametrize("step", ["commit=a", "0000000001.json"])
def test_interrupted_commit_is_invisible_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch, step
):
    original_rename = filesystem.rename

    def failing_rename(session, source, target):
        if target.endswith(step):
            raise OSError("stopped")
        original_rename(session, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(filesystem, "rename", failing_rename)
        append(spark, tmp_path, FIRST_COMMIT_ROWS, "a")
    assert read_archive(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        append(spark, tmp_path, FIRST_COMMIT_ROWS, "a")
    assert_same_rows(
        read_archive(spark, str(tmp_path)).select("seq"), [(1,), (1,), (2,), (3,)]
    )
    assert_same_rows(
        BatchCatalog(spark, str(tmp_path)).read().selectExpr("sum(row_count)"), [(4,)]
    )


def test_append_and_expire_cannot_share_commit_label(spark, tmp_path):
    catalog = BatchCatalog(spark, str(tmp_path))
    append(spark, tmp_path, [], "a")
    catalog.expire(at(20), "b")
    with pytest.raises(ValueError, match="label"):
        append(spark, tmp_path, FIRST_COMMIT_ROWS, "b")
    with pytest.raises(ValueError, match="label"):
        catalog.expire(at(20), "a")


def test_missing_archive_has_empty_catalog(spark, tmp_path):
    catalog = BatchCatalog(spark, f"{tmp_path}/missing")
    assert catalog.read().isEmpty() and catalog.retired_folders().isEmpty()


def test_append_and_expire_reject_archive_without_catalog(spark, tmp_path):
    path = f"{tmp_path}/archive"
    write_archive(make_df(spark, "prediction_archive", FIRST_COMMIT_ROWS), path)
    with pytest.raises(FileExistsError):
        append(spark, path, SECOND_COMMIT_ROWS, "a")
    with pytest.raises(FileNotFoundError):
        BatchCatalog(spark, path).expire(at(20), "b")
    assert read_archive(spark, path).count() == len(FIRST_COMMIT_ROWS)


def collect_new_stream_rows(spark, path, checkpoint) -> list[tuple]:
    rows = []
    writer = stream_archive(spark, str(path)).writeStream.option(
        "checkpointLocation", str(checkpoint)
    )
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: rows.extend(to_sorted_rows(batch_df)))
    )
    return rows


def test_archive_stream_excludes_expired_and_uncommitted_rows(strained, tmp_path):
    path = tmp_path / "an archive"
    checkpoint = tmp_path / "checkpoint"
    append(strained, path, FIRST_COMMIT_ROWS, "a")
    BatchCatalog(strained, str(path)).expire(at(20), "b")
    corrupt_files(path.glob("commit=a/endpoint_id=e/*10/part-*"))
    with stopped_at("/versions/"):
        append(strained, path, SECOND_COMMIT_ROWS, "c")
    assert_same_rows(
        collect_new_stream_rows(strained, path, checkpoint),
        make_df(strained, "prediction_archive", FIRST_COMMIT_ROWS[2:]),
    )
    append(strained, path, SECOND_COMMIT_ROWS, "c")
    assert_same_rows(
        collect_new_stream_rows(strained, path, checkpoint),
        make_df(strained, "prediction_archive", SECOND_COMMIT_ROWS),
    )
    assert collect_new_stream_rows(strained, path, checkpoint) == []


def test_readers_are_consistent_after_append_and_expire(spark, awkward_dir, tmp_path):
    session = fork_session(spark, {MAX_NAMED_FOLDERS: "5"})
    path = f"{tmp_path}/prediction_archive.parquet"
    df = read_input(session, awkward_dir, "prediction_archive")
    batch_keys = ["endpoint_id", "batch_timestamp"]
    for part in range(4):
        append_to_archive(df.filter(f"pmod(seq, 4) = {part}"), path, f"part-{part}")
    BatchCatalog(session, path).expire(at(0), "expiry")
    is_newest = "batch_timestamp = max(batch_timestamp) OVER (PARTITION BY endpoint_id) AS is_newest"
    retained_df = (
        df.selectExpr("*", is_newest)
        .filter(f"is_newest OR batch_timestamp >= '{at(0)}'")
        .drop("is_newest")
    )
    assert 0 < retained_df.count() < df.count()
    assert_same_rows(read_archive(session, path), retained_df)
    assert_same_rows(
        collect_new_stream_rows(session, path, tmp_path / "checkpoint"), retained_df
    )
    history = streams.stream_batch_drift(
        session, write_folder(tmp_path, baseline_profiles=[])
    )
    for counts_df in (BatchCatalog(session, path).read(), history):
        assert_same_rows(
            counts_df.select(*batch_keys, "row_count"),
            retained_df.groupBy(*batch_keys).count(),
        )


def test_range_read_prunes_partitions_above_max_named_folders(spark, tmp_path):
    write_archive(
        make_df(spark, "prediction_archive", FIRST_COMMIT_ROWS + SECOND_COMMIT_ROWS),
        f"{tmp_path}/archive",
    )
    corrupt_files(tmp_path.glob("archive/endpoint_id=e/*30/part-*"))
    in_range_df = read_archive(
        fork_session(spark, {MAX_NAMED_FOLDERS: "1"}), f"{tmp_path}/archive", end=at(30)
    )
    assert to_sorted_rows(in_range_df.select("seq")) == [(1,), (1,), (3,), (4,), (5,)]


def test_executors_list_files_above_max_listed_folders(strained, tmp_path):
    session = fork_session(strained, {MAX_LISTED_FOLDERS: "1"})
    path = str(tmp_path)
    append(session, path, FIRST_COMMIT_ROWS, "a")
    append(session, path, SECOND_COMMIT_ROWS, "b")
    cases = {
        read_archive(session, path): FIRST_COMMIT_ROWS + SECOND_COMMIT_ROWS,
        read_archive(session, path, at(10), at(30)): FIRST_COMMIT_ROWS[:2]
        + SECOND_COMMIT_ROWS[:2],
        read_latest_batches(session, path): FIRST_COMMIT_ROWS[2:]
        + SECOND_COMMIT_ROWS[2:],
    }
    for actual_df, expected in cases.items():
        assert all("/_index/" in file for file in actual_df.inputFiles())
        assert_same_rows(actual_df, make_df(session, "prediction_archive", expected))


def test_monitor_archive_can_be_expired_between_backfills(spark, tmp_path):
    monitor = Monitor(spark, str(tmp_path), "shop")
    monitor.backfill(make_df(spark, "inference_events", [event(1, 0), event(2, 7200)]))
    BatchCatalog(spark, monitor.archive.path).expire(at(9000), "expiry")
    monitor.backfill(make_df(spark, "inference_events", [event(1, 0), event(3, 9000)]))
    assert [
        row[0]
        for row in collect_new_stream_rows(
            spark, monitor.archive.path, tmp_path / "checkpoint"
        )
    ] == [2, 3]
    assert to_sorted_rows(monitor.summary().select("archived_rows")) == [(2,)]
    assert_same_rows(
        monitor.catalog.retired_folders(),
        [(make_endpoint_id(), at(0), "backfill-0000000000")],
    )
