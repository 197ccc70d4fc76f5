"""Tests for adoption: creating a catalog in place for an archive that was written without one."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from servewatch.cli import main
from servewatch.runtime.session import fork_session
from servewatch.sources.archive import (
    append_to_archive,
    read_archive,
    read_latest_batches,
    write_archive,
)
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.inputs import read_input
from servewatch.sources.tables import MAX_LISTED_FOLDERS, MAX_NAMED_FOLDERS
from servewatch.streaming.monitor import Monitor
from tests.compare import assert_same_rows, to_sorted_rows
from tests.faults import snapshot, corrupt_files, stopped_at
from tests.samples import at, baseline, event, make_df, make_endpoint_id, write_folder
from tests.test_catalog import (
    FIRST_COMMIT_ROWS,
    SECOND_COMMIT_ROWS,
    append,
    collect_new_stream_rows,
    row,
)


def write_plain_archive(spark, path: Path, rows: list[dict]) -> BatchCatalog:
    make_df(spark, "prediction_archive", rows).write.parquet(
        str(path), partitionBy=["endpoint_id", "batch_timestamp"]
    )
    return BatchCatalog(spark, str(path))


def write_with_pyarrow(path: Path, *seconds: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    timestamps = pa.array(map(at, seconds), pa.timestamp("us", "UTC"))
    pq.write_table(
        pa.table({"seq": pa.array(seconds, pa.int64()), "event_time": timestamps}), path
    )


def test_adopt_and_append_produce_same_catalog(strained, awkward_dir, tmp_path):
    input_df = read_input(strained, awkward_dir, "prediction_archive")
    adopted, appended = (
        BatchCatalog(strained, f"{tmp_path}/{name}") for name in ("adopted", "appended")
    )
    write_archive(input_df, adopted.path)
    append_to_archive(input_df, appended.path, "all")
    files_before = snapshot(adopted.path)
    adopted.adopt()
    assert files_before.items() <= snapshot(adopted.path).items()
    assert_same_rows(adopted.read(), appended.read())
    assert_same_rows(read_archive(strained, adopted.path), input_df)


def test_readers_are_consistent_after_adopt_append_and_expire(spark, tmp_path):
    path = tmp_path / "an archive"
    catalog = write_plain_archive(spark, path, FIRST_COMMIT_ROWS)
    catalog.adopt()
    append(spark, path, SECOND_COMMIT_ROWS, "later")
    assert_same_rows(
        read_archive(spark, catalog.path),
        make_df(spark, "prediction_archive", FIRST_COMMIT_ROWS + SECOND_COMMIT_ROWS),
    )

    catalog.expire(at(20), "expiry")
    assert_same_rows(
        catalog.retired_folders(), [("e", at(10), "adopted"), ("e", at(10), "later")]
    )
    corrupt_files(path.glob("**/endpoint_id=e/*10/part-*"))
    catalog.adopt()
    retained_df = make_df(
        spark, "prediction_archive", FIRST_COMMIT_ROWS[2:] + SECOND_COMMIT_ROWS[1:]
    )
    for limits in ({}, {MAX_NAMED_FOLDERS: "1"}, {MAX_LISTED_FOLDERS: "1"}):
        assert_same_rows(
            read_archive(fork_session(spark, limits), catalog.path, at(20)),
            retained_df.filter("seq != 3"),
        )
    assert_same_rows(read_archive(spark, catalog.path), retained_df)
    assert_same_rows(
        collect_new_stream_rows(spark, path, tmp_path / "checkpoint"), retained_df
    )
    assert to_sorted_rows(read_latest_batches(spark, catalog.path).select("seq")) == [
        (2,),
        (3,),
        (6,),
    ]


def test_adopt_preserves_partition_paths_from_external_writers(strained, tmp_path):
    write_with_pyarrow(
        tmp_path
        / "endpoint_id=a+b 100%/batch_timestamp=2025-03-09 05:00:10.000000/0.parquet",
        1,
        2,
    )
    write_with_pyarrow(
        tmp_path
        / "endpoint_id=a%2Bb 100%25/batch_timestamp=2025-03-09 05%3A00%3A10/0.parquet",
        9,
    )
    write_with_pyarrow(
        tmp_path / "endpoint_id=empty/batch_timestamp=2025-03-09 05:00:11/0.parquet"
    )
    write_with_pyarrow(tmp_path / "_temporary/0.parquet", 5)
    catalog = BatchCatalog(strained, str(tmp_path))
    catalog.adopt()
    assert_same_rows(catalog.read(), [("a+b 100%", at(10), 3, 3, at(1), at(9), True)])
    actual_df = read_archive(strained, catalog.path).select(
        "seq", "endpoint_id", "batch_timestamp"
    )
    assert_same_rows(actual_df, [(seq, "a+b 100%", at(10)) for seq in (1, 2, 9)])


@pytest.mark.parametrize(
    "stray",
    [
        "rows.parquet",
        "endpoint_id=e/day=3/0.parquet",
        "endpoint_id=e/batch_timestamp=noon/0.parquet",
        "endpoint_id=e/batch_timestamp=__HIVE_DEFAULT_PARTITION__/0.parquet",
        "endpoint_id=__HIVE_DEFAULT_PARTITION__/batch_timestamp=2025-03-09 05:00:10/0.parquet",
    ],
)
def test_adopt_rejects_files_outside_valid_partitions(spark, tmp_path, stray):
    write_with_pyarrow(
        tmp_path / "endpoint_id=e/batch_timestamp=2025-03-09 05:00:10/0.parquet", 1
    )
    write_with_pyarrow(tmp_path / stray, 2)
    files_before = snapshot(tmp_path)
    with pytest.raises(
        ValueError,
        match=stray.removesuffix("/0.parquet").split("/batch_timestamp=2")[0],
    ):
        BatchCatalog(spark, str(tmp_path)).adopt()
    assert snapshot(tmp_path) == files_before


def test_interrupted_adoption_leaves_rows_readable_and_can_be_retried(spark, tmp_path):
    catalog = write_plain_archive(spark, tmp_path / "archive", FIRST_COMMIT_ROWS)
    with stopped_at("/versions/"):
        catalog.adopt()
    assert not catalog.exists() and read_archive(spark, catalog.path).count() == len(
        FIRST_COMMIT_ROWS
    )
    main(["adopt", catalog.path])
    assert to_sorted_rows(catalog.read().selectExpr("sum(row_count)")) == [
        (len(FIRST_COMMIT_ROWS),)
    ]
    with pytest.raises(FileNotFoundError):
        BatchCatalog(spark, f"{tmp_path}/missing").adopt()


def test_monitor_appends_to_adopted_archive(spark, tmp_path):
    write_plain_archive(
        spark, tmp_path / "shop/archive", [row(1, 10, 9, make_endpoint_id())]
    )
    data_dir = write_folder(
        tmp_path / "data",
        inference_events=[event(2, 60)],
        baseline_profiles=[baseline("x", [1, 0])],
    )
    project_args = [str(tmp_path), "shop"]
    with pytest.raises(FileExistsError):
        main(["backfill", f"{data_dir}/inference_events.parquet", *project_args])
    main(
        [
            "backfill",
            f"{data_dir}/inference_events.parquet",
            *project_args,
            "--adopt-archive",
        ]
    )
    main(
        [
            "follow-drift",
            *project_args,
            f"{data_dir}/baseline_profiles.parquet",
            f"{tmp_path}/measured",
        ]
    )
    assert to_sorted_rows(
        Monitor(spark, *project_args).summary().select("archived_rows")
    ) == [(2,)]
    history = spark.read.parquet(f"{tmp_path}/measured/history")
    assert_same_rows(
        history.select("batch_timestamp", "row_count"), [(at(10), 1), (at(60), 1)]
    )


def test_monitor_rejects_catalog_missing_required_columns(spark, tmp_path):
    append(spark, tmp_path / "shop/archive", [], "first")
    with pytest.raises(ValueError, match="batch_no"):
        Monitor(spark, str(tmp_path), "shop").backfill(
            make_df(spark, "inference_events", [event(1)])
        )
