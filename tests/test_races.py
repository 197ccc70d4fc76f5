"""Test for race conditions by running jobs concurrently in separate threads."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from servewatch.runtime import filesystem
from servewatch.sources.journal import Journal
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import AppendTable, StagedWrite
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.settings import MonitorSettings
from tests.compare import to_sorted_rows
from tests.samples import event, make_df


def run_concurrently(n_jobs: int, job: Callable[[int], object]) -> list:
    start_barrier = Barrier(n_jobs)

    def run_job(job_id: int) -> object:
        start_barrier.wait()
        return job(job_id)

    with ThreadPoolExecutor(n_jobs) as pool:
        return list(pool.map(run_job, range(n_jobs)))


def test_only_one_concurrent_rename_succeeds_and_other_sources_remain(spark, tmp_path):
    def try_rename(source: str, target: str) -> bool:
        try:
            filesystem.rename(spark, source, target)
        except FileExistsError:
            return False
        return True

    for attempt in range(10):
        target = tmp_path / f"target-{attempt}"
        for job_id in range(6):
            filesystem.write_text(spark, f"{target}-of-{job_id}/owner", str(job_id))
        succeeded = run_concurrently(
            6, lambda job_id: try_rename(f"{target}-of-{job_id}", str(target))
        )
        assert succeeded == [
            (target / "owner").read_text() == str(job_id) for job_id in range(6)
        ]
        assert len(list(tmp_path.glob(f"{target.name}-of-*/owner"))) == 5


def test_concurrent_commits_of_same_staged_write_are_idempotent(spark, tmp_path):
    for attempt in range(10):
        staged = StagedWrite(
            spark, f"{tmp_path}/_staging-{attempt}", f"{tmp_path}/commit={attempt}"
        )
        filesystem.write_text(spark, f"{staged.staging}/rows", "some")
        run_concurrently(6, lambda _: staged.commit())
        assert filesystem.read_text(spark, f"{staged.target}/rows") == "some"


@pytest.mark.parametrize("kinds", [["same"] * 3, ["first", "second", "third"]])
def test_concurrent_journal_steps_are_serializable(spark, tmp_path, kinds):
    append_table = AppendTable(spark, f"{tmp_path}/log", "id bigint")
    manifest_table = ManifestTable(spark, f"{tmp_path}/numbers", "id bigint", "id")

    def stage_next_id(label: str) -> list[StagedWrite]:
        next_id = manifest_table.read().count()
        return [
            table.stage(spark.range(next_id, next_id + 1), label)
            for table in (manifest_table, append_table)
        ]

    assert all(
        run_concurrently(
            3,
            lambda job_id: Journal(spark, str(tmp_path)).run(
                kinds[job_id], stage_next_id
            ),
        )
    )
    assert (
        to_sorted_rows(manifest_table.read())
        == to_sorted_rows(append_table.read())
        == [(0,), (1,), (2,)]
    )


def test_concurrent_overlapping_backfills_ingest_events_exactly_once(spark, tmp_path):
    def backfill(job_id: int) -> Monitor:
        monitor = Monitor(spark, str(tmp_path), "shop", MonitorSettings(sample_every=1))
        monitor.backfill(
            make_df(
                spark,
                "inference_events",
                [event(seq) for seq in range(3 * job_id, 3 * job_id + 6)],
            )
        )
        return monitor

    monitor, _ = run_concurrently(2, backfill)
    assert to_sorted_rows(monitor.archive.read().select("seq")) == [
        (seq,) for seq in range(9)
    ]
    assert to_sorted_rows(monitor.endpoints.read().select("prediction_total")) == [(9,)]
    counts_df = monitor.series.read().filter("name = 'predictions_per_second_count_1s'")
    assert to_sorted_rows(counts_df.select("value")) == [
        (count,) for count in range(1, 10)
    ]
