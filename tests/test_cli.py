"""End-to-end CLI tests, from raw message ingestion to drift results."""

import json

import pytest

from servewatch.cli import main, get_builtin_jobs
from tests.compare import to_sorted_rows
from tests.samples import (
    make_archive_row,
    baseline,
    event,
    make_endpoint_id,
    to_wire_format,
    write_folder,
)


def test_backfill_monitor_batch_drift_and_compact(spark, tmp_path):
    record = {"endpoint_id": make_endpoint_id(), "feature_names": '["x"]'}
    data_dir = write_folder(
        tmp_path / "data",
        inference_events=[event(1, 0, [[0.5]])],
        endpoint_records=[record],
        baseline_profiles=[baseline("x", [1, 0], endpoint_id=make_endpoint_id())],
    )
    (tmp_path / "inbox").mkdir()
    message = {
        "seq": 2,
        "received_at": "2025-03-09T05:01:00Z",
        "payload": json.dumps(to_wire_format(event(2, 60, [[1.5]]))),
    }
    (tmp_path / "inbox" / "0.json").write_text(json.dumps(message))
    root = str(tmp_path)
    archive_path = f"{tmp_path}/shop/archive"
    events_path, records_path, baselines_path = (
        f"{data_dir}/{name}.parquet"
        for name in ("inference_events", "endpoint_records", "baseline_profiles")
    )

    main(["backfill", events_path, root, "shop", "--records", records_path])
    main(["monitor", f"{root}/inbox", root, "shop", "--format", "json"])
    main(["batch-drift", archive_path, baselines_path, f"{root}/now"])
    main(
        [
            "batch-drift",
            archive_path,
            baselines_path,
            f"{root}/before",
            "--end",
            "2025-03-09T05:00:30",
        ]
    )
    main(["compact", archive_path, f"{root}/daily"])

    assert to_sorted_rows(
        spark.read.parquet(f"{root}/now/endpoints").select("status", "tvd_sum")
    ) == [("ok", 1)]
    assert to_sorted_rows(
        spark.read.parquet(f"{root}/before/features").select("feature", "tvd")
    ) == [("x", 0)]
    assert spark.read.parquet(f"{root}/daily").count() == 2


def test_computes_drift_and_profile_from_mixed_type_logs_with_open_batches(
    spark, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data",
        baseline_profiles=[baseline("f1", [1, 0], endpoint_id=make_endpoint_id())],
    )
    (tmp_path / "logs").mkdir()
    for seq, value in enumerate([0.5, 1.5]):
        (tmp_path / "logs" / f"{seq}.jsonl").write_text(
            json.dumps(to_wire_format(event(seq, seq, [["eu", value]])))
        )
    ingest_args = [f"{tmp_path}/logs", str(tmp_path), "shop", "--format", "jsonl"]
    project_args = [str(tmp_path), "shop"]

    def run_and_read(*command: str):
        main([*command, "--result", f"{tmp_path}/{command[0]}"])
        return spark.read.parquet(f"{tmp_path}/{command[0]}")

    main(
        [
            "backfill",
            *ingest_args,
            "--before",
            "1",
            "--mixed-values",
            "--keep-batches-open",
            "--sample-every",
            "1",
        ]
    )
    with pytest.raises(ValueError, match="other settings"):
        main(["monitor", *ingest_args, "--batch-rows", "5"])
    main(["monitor", *ingest_args])
    main(["close-batches", *project_args, "--at", "2999-01-01"])
    main(
        [
            "follow-drift",
            *project_args,
            f"{data_dir}/baseline_profiles.parquet",
            f"{tmp_path}/measured",
        ]
    )
    main(["compact-series", *project_args])

    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/measured/drift").select("row_count", "tvd_mean")
    ) == [(2, 0.5)]
    assert to_sorted_rows(
        run_and_read("trace", *project_args).select("file_name", "archived_rows")
    ) == [("0.jsonl", 1), ("1.jsonl", 1)]
    assert (
        run_and_read("profile-values", f"{tmp_path}/shop/archive")
        .filter("name = 'f0'")
        .first()
        .top_text
        == "eu"
    )
    assert (
        run_and_read("retired", *project_args).filter("path LIKE '%/series/%'").count()
        == 4
    )


def test_append_expire_and_list_archive(spark, tmp_path):
    data_dir = write_folder(
        tmp_path / "data",
        prediction_archive=[make_archive_row(seq, {}, seq) for seq in (1, 2, 3)],
    )
    main(
        [
            "append",
            f"{data_dir}/prediction_archive.parquet",
            f"{tmp_path}/archive",
            "monday",
        ]
    )
    main(["expire", f"{tmp_path}/archive", "tuesday", "--before", "2025-04-01"])
    main(["catalog", f"{tmp_path}/archive", "--result", f"{tmp_path}/held"])
    main(
        [
            "catalog",
            f"{tmp_path}/archive",
            "--result",
            f"{tmp_path}/retired",
            "--retired",
        ]
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("held", "retired")
    ] == [1, 2]


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_builtin_jobs())
    data_dir = write_folder(tmp_path, inference_events=[event(1)])
    main(["run", "endpoint_identity", data_dir, "--result", f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().endpoint_key == "shop_score_m_v1"
    )
