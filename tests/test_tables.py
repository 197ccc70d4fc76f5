"""Tests for table storage: atomic writes, upserts, label columns and the archive's partition layout."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from servewatch.operators.archive import get_latest_batches
from servewatch.plans import archive as archive_jobs
from servewatch.plans import drift, profiles
from servewatch.runtime.session import fork_session
from servewatch.runtime.workspace import materialize, scratch_space
from servewatch.schemas import BASELINE_PROFILES, BATCH_KEY, PREDICTION_ARCHIVE
from servewatch.sources.archive import compact_archive, read_archive, write_archive
from servewatch.sources.endpoint_table import EndpointTable
from servewatch.sources.tables import AppendTable, KeyedTable, publish
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import make_archive_row, at, baseline, make_df, write_folder


def with_injected_failure(df):
    """Return ``df`` with a filter that raises an error when evaluated."""
    return df.filter(
        "assert_true(hash(*) IS NULL OR rand() < 0, 'made-up failure') IS NULL"
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(with_injected_failure(spark.range(3)), "first")
    assert table.read().count() == 0
    for label in ("first", "first", "second"):
        table.append(spark.range(3), label)
    assert spark.read.parquet(table.path).count() == table.read().count() == 6


def test_rejects_overwrites_and_path_traversal_in_labels(spark, tmp_path):
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )


def test_upsert_keeps_latest_row_per_key_across_full_versions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, step int", ["id"], full_every=3
    )
    expected = {}
    for step in range(5):
        snapshot_df = table.read()
        expected_snapshot = list(expected.items())
        table.upsert(
            spark.range(step, step + 2).selectExpr("id", f"{step} AS step"),
            f"step{step}",
        )
        expected |= {step: step, step + 1: step}
        assert_same_rows(snapshot_df, expected_snapshot)
    table.upsert(spark.range(9).selectExpr("id", "-1 AS step"), "step0")
    assert_same_rows(table.read(), expected.items())
    assert {Path(file).parent.name[-5:] for file in table.read().inputFiles()} == {
        "step3",
        "step4",
    }


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], full_every=1)
    table.upsert(spark.range(100_000), "large")
    table.upsert(spark.range(1), "small")
    table.upsert(spark.range(1), "another")
    assert [
        folder.name.split(".")[1] for folder in sorted(tmp_path.glob("version=*"))
    ] == ["full", "delta", "delta"]


def test_every_label_key_gets_a_column(spark, tmp_path):
    labels = {f"key{i}": i for i in range(1005)}
    table = EndpointTable(spark, str(tmp_path))
    table.seed(
        make_df(
            spark,
            "endpoint_records",
            [{"endpoint_id": "e", "labels": json.dumps(labels)}],
        )
    )
    assert table.label_columns() == sorted(f"_{key}" for key in labels)
    assert_same_rows(
        table.read_attributes(),
        [("e", f"_{key}", str(value)) for key, value in labels.items()],
    )


def test_label_columns_are_append_only_and_preserve_exact_names(spark, tmp_path):
    table = EndpointTable(spark, str(tmp_path), full_every=2)
    record = {
        "endpoint_id": "e",
        "model": "m",
        "labels": '{"tier": 1, "gone": "x"}',
        "feature_names": '["a"]',
    }
    table.seed(make_df(spark, "endpoint_records", [record]))
    schema = "endpoint_id string, model string, label_cells map<string, string>"
    table.update(
        make_df(
            spark,
            schema,
            [{"endpoint_id": "e", "label_cells": {"Tier": "", "gone": None}}],
        ),
        "one",
    )
    table.update(
        make_df(
            spark,
            schema,
            [{"endpoint_id": "new", "label_cells": {"a.b `c` ${d}": "2"}}],
        ),
        "two",
    )
    assert table.label_columns() == ["_gone", "_tier", "_Tier", "_a.b `c` ${d}"]
    assert to_sorted_rows(
        table.read_wide().select("endpoint_id", "_tier", "_Tier")
    ) == [("e", "1", ""), ("new", None, None)]
    assert to_sorted_rows(table.read_attributes()) == [
        ("e", "_Tier", ""),
        ("e", "_tier", "1"),
        ("new", "_a.b `c` ${d}", "2"),
    ]
    assert table.read().filter("endpoint_id = 'e'").select(
        "model", "feature_names"
    ).first() == (None, '["a"]')
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    session = fork_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_df = materialize(session.range(3))
    with scratch_space(session):
        scratch_file = Path(
            urlparse(materialize(session.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(tmp_path) and scratch_file.exists()
    assert not scratch_file.exists()
    assert retained_df.count() == 3


def test_partition_paths_preserve_ids_and_microseconds_across_time_zones(
    spark, strained, tmp_path
):
    dst_overlap_time = datetime(2025, 11, 2, 4, 0, 0, 120, tzinfo=UTC)
    rows = [
        make_archive_row(
            seq,
            {"x": 1.0},
            endpoint_id=endpoint,
            batch_timestamp=dst_overlap_time.replace(hour=4 + seq % 2),
        )
        for seq, endpoint in enumerate(["00123", "00123", "1e5", "a/b=c %", "{x},*?é:"])
    ]
    write_archive(make_df(strained, "prediction_archive", rows), f"{tmp_path}/archive")
    for session, start in ((spark, None), (strained, at(0))):
        assert_same_rows(
            read_archive(session, f"{tmp_path}/archive", start),
            make_df(spark, "prediction_archive", rows),
        )


def test_partitions_outside_time_range_are_pruned(spark, tmp_path):
    rows = [make_archive_row(seq, {}, seq * 3600) for seq in range(3)]
    write_archive(make_df(spark, "prediction_archive", rows), f"{tmp_path}/archive")
    first_file, _, last_file = sorted(
        tmp_path.glob("archive/endpoint_id=*/*/*.parquet")
    )
    for file in (first_file, last_file):
        file.write_text("corrupted on purpose")
    in_range_df = read_archive(spark, f"{tmp_path}/archive", at(3600), at(7200))
    assert to_sorted_rows(in_range_df.select("seq")) == [(1,)]
    assert len(in_range_df.inputFiles()) == 1


def test_latest_batch_drift_succeeds_when_older_batches_are_corrupt(strained, tmp_path):
    rows = [
        make_archive_row(seq, {"x": 0.5}, min(seq, 2), endpoint_id=endpoint)
        for seq in range(4)
        for endpoint in "ef"
    ]
    table = AppendTable(
        strained, f"{tmp_path}/archive", PREDICTION_ARCHIVE, BATCH_KEY, indexed=True
    )
    for label, commit_rows in (("first", rows[:6]), ("second", rows[6:7])):
        table.append(make_df(strained, "prediction_archive", commit_rows), label)
    for file in tmp_path.glob("archive/*/endpoint_id=*/*[01]/*.parquet"):
        file.write_text("corrupted on purpose")
    data_dir = write_folder(tmp_path, baseline_profiles=[baseline("x", [1, 1])])
    result_df = drift.latest_batch_drift(
        strained, data_dir, f"{tmp_path}/output", table.path
    )
    summary_df = result_df.select(
        "endpoint_id", "batch_timestamp", "row_count", "status", "tvd_sum"
    )
    assert_same_rows(
        summary_df, [("e", at(2), 2, "ok", 0.5), ("f", at(2), 1, "no_baseline", None)]
    )
    feature_drift_df = strained.read.parquet(f"{tmp_path}/output/feature_drift")
    assert to_sorted_rows(
        feature_drift_df.select("endpoint_id", "feature", "value_count", "tvd")
    ) == [("e", "x", 2, 0.5)]


def test_latest_batch_drift_rerun_appends_to_same_output(spark, tmp_path):
    for value in (0.5, 1.5):
        tables = {
            "prediction_archive": [make_archive_row(1, {"x": value})],
            "baseline_profiles": [baseline("x", [1, 0])],
        }
        drift.latest_batch_drift(
            spark, write_folder(tmp_path, **tables), f"{tmp_path}/output"
        )
    feature_drift_df = spark.read.parquet(f"{tmp_path}/output/feature_drift").select(
        "commit", "tvd"
    )
    assert to_sorted_rows(feature_drift_df) == [
        ("run-0000000000", 0),
        ("run-0000000001", 1),
    ]


@pytest.mark.parametrize(
    ("by", "newest"), [("batch_timestamp", 2), ("_metadata.file_modification_time", 1)]
)
def test_latest_batch_is_selected_by_batch_timestamp_or_file_mtime(
    spark, tmp_path, by, newest
):
    write_archive(
        make_df(
            spark,
            "prediction_archive",
            [make_archive_row(seq, {}, seq) for seq in range(3)],
        ),
        f"{tmp_path}/a",
    )
    for seq, file in enumerate(sorted(tmp_path.glob("a/endpoint_id=*/*/*.parquet"))):
        os.utime(file, (0, 2000 if seq == 1 else 1000))
    assert to_sorted_rows(
        get_latest_batches(read_archive(spark, f"{tmp_path}/a"), by).select("seq")
    ) == [(newest,)]


def test_reads_all_files_of_large_latest_batch(strained, tmp_path):
    rows = [
        make_archive_row(seq, {}, batch_timestamp=at(seq > 0)) for seq in range(300)
    ]
    write_archive(make_df(strained, "prediction_archive", rows), f"{tmp_path}/archive")
    assert len(list(tmp_path.glob("archive/endpoint_id=*/*/*.parquet"))) > 2
    assert (
        get_latest_batches(read_archive(strained, f"{tmp_path}/archive")).count() == 299
    )


def test_missing_archive_returns_empty_results(spark, tmp_path):
    data_dir = write_folder(tmp_path, baseline_profiles=[baseline("x", [1])])
    assert archive_jobs.latest_batch(spark, data_dir).count() == 0
    assert drift.latest_batch_drift(spark, data_dir).count() == 0
    assert (
        drift.latest_batch_drift(
            spark, data_dir, archive_path=f"{tmp_path}/nowhere"
        ).count()
        == 0
    )


def test_compaction_drops_only_duplicates_and_is_idempotent(spark, tmp_path):
    rows = [
        make_archive_row(1, {"x": None}),
        make_archive_row(2, {"x": None}, request_id="r1"),
        make_archive_row(2, {}, 90_000, item=1),
    ]
    source_df = make_df(spark, "prediction_archive", rows + rows[:1])
    with pytest.raises(PySparkException, match="made-up failure"):
        compact_archive(
            with_injected_failure(
                source_df.drop("named_features", "labels", "metrics", "entities")
            ),
            f"{tmp_path}/once",
        )
    compact_archive(source_df, f"{tmp_path}/once")
    compacted_df = compact_archive(source_df, f"{tmp_path}/once").drop("batch_date")
    assert_same_rows(compacted_df, make_df(spark, "prediction_archive", rows))
    assert_same_rows(
        compact_archive(compacted_df, f"{tmp_path}/twice").drop("batch_date"),
        compacted_df,
    )
    assert [
        file.parent.name[-2:] for file in sorted(tmp_path.glob("once/*/*.parquet"))
    ] == ["09", "10"]


def test_compaction_includes_newly_archived_rows(spark, tmp_path):
    rows = [
        make_archive_row(5, {}),
        make_archive_row(5, {}),
        make_archive_row(3, {}),
        make_archive_row(7, {}, 90_000),
    ]
    for archive_rows in (rows[:1], rows, rows):
        result_df = archive_jobs.archive_compaction(
            spark, write_folder(tmp_path, prediction_archive=archive_rows), tmp_path
        )
    assert to_sorted_rows(
        result_df.selectExpr("day(batch_date)", "rows_before", "rows_after")
    ) == [(10, 1, 1), (9, 3, 2)]


def test_baseline_refresh_includes_out_of_order_offsets_and_late_duplicates(
    spark, tmp_path
):
    for offsets in ([1, 5], [1, 2, 2, 5, 5, 6], [1, 2, 2, 5, 5, 6]):
        rows = [make_archive_row(seq, {"x": 0.5}) for seq in offsets]
        data_dir = write_folder(
            tmp_path, prediction_archive=rows, baseline_profiles=[baseline("x", [0, 0])]
        )
        assert profiles.baseline_refresh(
            spark, data_dir, output=str(tmp_path)
        ).first().counts == [len(offsets), 0]


def test_incremental_baseline_refresh_counts_each_row_once_and_pools_statistics(
    spark, tmp_path
):
    initial_baseline = baseline(
        "x", [1, 1], mean=1.0, std=0.5**0.5, min_value=0.5, max_value=1.5
    )
    rows = [make_archive_row(1, {"x": 2.5}), make_archive_row(2, {"x": 3.5})]
    for archive_rows, expected_counts in [
        (rows[:1], [1, 2]),
        (rows[:1], [1, 2]),
        (rows, [1, 3]),
    ]:
        data_dir = write_folder(
            tmp_path,
            prediction_archive=archive_rows,
            baseline_profiles=[initial_baseline],
        )
        refreshed_df = profiles.baseline_refresh(spark, data_dir, output=str(tmp_path))
        assert to_sorted_rows(refreshed_df) == [
            ("e", "feature", "x", "updated", 1, expected_counts, [0, 1, 2])
        ]
    stored_df = KeyedTable(
        spark,
        f"{tmp_path}/baselines",
        BASELINE_PROFILES,
        ["endpoint_id", "kind", "feature"],
    ).read()
    assert_same_rows(
        stored_df.select("row_count", "mean", "std", "max_value"),
        [(4, 2.0, (5 / 3) ** 0.5, 3.5)],
    )
