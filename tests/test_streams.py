"""Tests that streaming results are independent of micro-batch boundaries and exactly-once across failures."""

import os
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from servewatch.operators.activity import ONE_SECOND, SlidingWindow
from servewatch.operators.batching import BatchLimits
from servewatch.plans import monitoring, monitoring_sql, streams
from servewatch.runtime import filesystem
from servewatch.runtime.session import fork_session
from servewatch.schemas import INPUT_TABLES
from servewatch.sources.archive import stream_archive
from servewatch.sources.inputs import BYTES_PER_MICRO_BATCH, read_input
from servewatch.streaming.feedback import FeedbackMatches
from servewatch.streaming.live_drift import BatchDriftHistory
from servewatch.streaming.monitor import Monitor
from servewatch.streaming.replay import replay
from servewatch.streaming.runner import run_available_now, stream_session
from servewatch.streaming.settings import MonitorSettings
from servewatch.streaming.windows import FailureBursts, FirstRequests, TrafficWindows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    get_reference_sql,
)
from tests.samples import (
    make_archive_row,
    at,
    baseline,
    event,
    make_df,
    make_endpoint_id,
    load,
    make_message,
    to_wire_format,
    write_file,
    write_folder,
)


class StreamSourceFolder:
    """A directory of Parquet files used as a streaming source."""

    def __init__(self, session, folder, table="inference_events"):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.stream = session.readStream.schema(INPUT_TABLES[table]).parquet(
            str(folder)
        )

    def deliver(self, *rows):
        write_file(
            self.folder / f"{next(self.numbers)}.parquet", self.table, list(rows)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSourceFolder(stream_session(spark), tmp_path / "events")


@pytest.fixture(scope="module")
def failing_commit():
    """Inject a failure just before or after a commit to the ``table`` directory (default: the second micro-batch)."""
    original_rename, failures = filesystem.rename, {}

    def failing_rename(spark, source, target):
        label, after = failures.get(Path(target).parent, (None, None))
        should_fail = label is not None and target.endswith(label)
        if after or not should_fail:
            original_rename(spark, source, target)
        if should_fail:
            raise OSError("made-up failure")

    @contextmanager
    def inject_failure(table, after, label="0001"):
        failures[table] = label, after
        with pytest.raises((StreamingQueryException, OSError), match="made-up failure"):
            yield
        del failures[table]

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(filesystem, "rename", failing_rename)
        yield inject_failure


def split_table_into_two_files(spark, data_dir, table, folder):
    """Return a session that reads one file per micro-batch and a copy of ``data_dir`` with ``table`` split in two."""
    shutil.copytree(data_dir, folder, ignore=shutil.ignore_patterns(f"{table}.parquet"))
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by("seq")
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir()
    # The older file has the later offsets.
    pq.write_table(rows[len(rows) // 2 :], table_dir / "a.parquet")
    pq.write_table(rows[: len(rows) // 2], table_dir / "b [1], c.parquet")
    max_file_size = max(file.stat().st_size for file in table_dir.iterdir())
    return fork_session(spark, {BYTES_PER_MICRO_BATCH: str(max_file_size)}), str(folder)


# (job, input table, output table whose commit fails, whether it fails just after the commit rather than just before)
FAILURE_CASES = [
    (monitoring.monitor_stream, "raw_messages", "default/series", False),
    (monitoring.stream_metric_series, "inference_events", "default/endpoints", True),
    (monitoring.stream_metric_series, "inference_events", "default/series", False),
    (monitoring.stream_resume_state, "inference_events", "counters", False),
    (streams.stream_dedup_requests, "inference_events", "requests", False),
    (streams.stream_dedup_requests, "inference_events", "requests", True),
    (streams.stream_sliding_latency, "inference_events", "windows", True),
    (streams.stream_timeout_batches, "raw_messages", "open", False),
    (streams.stream_hourly_drift, "inference_events", "drift", False),
    (streams.stream_batch_drift, "prediction_archive", "history", True),
]


@pytest.fixture(scope="module")
def recoveries(spark, awkward_dir, tmp_path_factory, failing_commit):
    """Map each failure case to a future holding the result of rerunning the job after the failure."""

    def fail_and_rerun(folder, job, source, table, after):
        job_args = split_table_into_two_files(
            spark, awkward_dir, source, folder / "data"
        )
        output = folder / "output"
        with failing_commit(output / table, after):
            job(*job_args, output=str(output))
        return job(*job_args, output=str(output)).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(
                fail_and_rerun, tmp_path_factory.mktemp("recovery"), *case
            )
            for case in FAILURE_CASES
        }


@pytest.mark.parametrize(("job", "source", "table", "after"), FAILURE_CASES)
def test_job_recovers_from_micro_batch_failure(
    recoveries, awkward_dir, job, source, table, after
):
    assert_matches_sql(
        recoveries[job, source, table, after].result(),
        awkward_dir,
        get_reference_sql(job),
    )


def test_late_offsets_are_processed_last_and_idle_run_writes_nothing(spark, tmp_path):
    monitor = Monitor(spark, str(tmp_path), "shop", MonitorSettings(sample_every=2))
    input_batches = [
        [event(5, 0.5, [[1.0]] * 2)],
        [event(2, 0.25, [[1.0, 2.0]]), event(1, 9, error="down")],
    ]
    # The late request is third in its one-second window, is sampled, and keeps the one feature name generated earlier.
    expected_summaries = [
        (make_endpoint_id(), at(0.5), at(0.5), 0, 2, 4, 1),
        (make_endpoint_id(), at(0.5), at(0.25), 1, 3, 8, 4),
    ]
    for batch_index, (events, expected) in enumerate(
        zip(input_batches, expected_summaries)
    ):
        messages = [
            make_message(record["seq"], to_wire_format(record)) for record in events
        ]
        write_file(
            tmp_path / "raw_messages.parquet" / f"{batch_index}.parquet",
            "raw_messages",
            messages,
        )
        monitor.catch_up(str(tmp_path))
        assert_same_rows(monitor.summary(), [expected])
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    monitor.catch_up(str(tmp_path))
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before
    assert_same_rows(
        monitor.rejects.read().select("seq", "reject_reason"), [(1, "error")]
    )


def test_file_added_between_runs_is_read_once_in_place(spark, tmp_path):
    output, counts = f"{tmp_path}/output", []
    for seq in (1, 2, None):
        if seq:
            for table, row in (
                ("inference_events", event(seq)),
                ("prediction_archive", make_archive_row(seq, {})),
            ):
                write_file(
                    tmp_path / f"{table}.parquet" / f"{seq}.parquet", table, [row]
                )
                # Backdate the second file to a month before the first.
                os.utime(
                    tmp_path / f"{table}.parquet" / f"{seq}.parquet",
                    (0, 10**9 - seq * 30 * 86_400),
                )
        data_dir = write_folder(tmp_path, baseline_profiles=[])
        history_df = streams.stream_batch_drift(spark, data_dir, f"{output}/drift")
        requests_df = streams.stream_dedup_requests(
            spark, data_dir, f"{output}/requests"
        )
        counts.append((history_df.first().row_count, requests_df.count()))
    assert counts == [(1, 1), (2, 2), (2, 2)]
    assert not list(Path(output).glob("*/recut"))

    write_file(
        tmp_path / "inference_events.parquet" / "1.parquet",
        "inference_events",
        [event(1), event(3)],
    )
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_dedup_requests(spark, data_dir, f"{output}/requests")


def test_resent_request_is_deduplicated_after_clock_moves_backward(
    spark, inbox, tmp_path, failing_commit
):
    job = FirstRequests(spark, f"{tmp_path}/job")
    inbox.deliver(event(1))
    run_available_now(job.stream(inbox.stream))
    inbox.deliver(event(1) | {"seq": 2}, event(3))
    with failing_commit(Path(job.table.path), after=False):
        run_available_now(job.stream(inbox.stream))
    offset_log = tmp_path / "job" / "checkpoint" / "offsets" / "1"
    offset_log.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offset_log.read_text())
    )
    for checksum in offset_log.parent.glob("*1.crc*"):
        checksum.unlink()
    run_available_now(job.stream(inbox.stream))
    assert to_sorted_rows(job.table.read().select("seq")) == [(1,), (3,)]


def test_backfills_fill_offset_gaps_and_resume_window_counts(spark, inbox, tmp_path):
    monitor = Monitor(spark, str(tmp_path), "project", MonitorSettings(sample_every=1))
    for offsets in ([1, 5], range(1, 7), range(1, 7)):
        monitor.backfill(make_df(spark, "inference_events", list(map(event, offsets))))
    inbox.deliver(event(7))
    run_available_now(monitor.stream(inbox.stream))
    assert to_sorted_rows(monitor.archive.read().select("seq")) == [
        (seq,) for seq in range(1, 8)
    ]
    counts_df = (
        monitor.series.read()
        .filter("name = 'predictions_per_second_count_1s'")
        .select("seq", "value")
    )
    assert dict(to_sorted_rows(counts_df)) == {1: 1, 5: 2, 2: 3, 3: 4, 4: 5, 6: 6, 7: 7}


def test_failed_backfill_completes_before_new_events_are_processed(
    spark, tmp_path, failing_commit
):
    monitor = Monitor(
        spark, str(tmp_path), "project", MonitorSettings(write_series=False)
    )
    events = [event(2), event(3, error="down"), event(1), event(4)]
    with failing_commit(
        Path(monitor.endpoints.path), after=False, label="backfill-0000000000"
    ):
        monitor.backfill(make_df(spark, "inference_events", events[:2]))
    monitor.backfill(make_df(spark, "inference_events", events))
    assert to_sorted_rows(monitor.archive.read().select("seq")) == [(1,), (2,), (4,)]
    assert to_sorted_rows(
        monitor.endpoints.read().select("error_count", "prediction_total")
    ) == [(1, 3)]


def assert_batches_are_stamped_by_their_last_row(archive_df):
    batches_df = archive_df.groupBy("endpoint_id", "batch_timestamp").agg(
        {"seq": "max"}
    )
    last_rows_df = archive_df.join(
        batches_df.withColumnRenamed("max(seq)", "seq"),
        ["endpoint_id", "batch_timestamp", "seq"],
    )
    assert last_rows_df.filter("event_time != batch_timestamp").isEmpty()


def test_every_prediction_is_archived_exactly_once(setting):
    archive_df = monitoring.stream_prediction_archive(*setting)
    assert_matches_sql(
        archive_df.drop("batch_timestamp"),
        setting.data_dir,
        monitoring_sql.ARCHIVED_PREDICTIONS,
    )
    assert_batches_are_stamped_by_their_last_row(archive_df)


def test_four_part_replay_matches_backfill_with_custom_settings(
    spark, strained, awkward_dir, tmp_path
):
    settings = MonitorSettings(
        window=SlidingWindow(600, 200), sample_every=3, batches=BatchLimits(25, 7200)
    )
    events_df = read_input(spark, awkward_dir, "inference_events")
    stream_monitor = Monitor(strained, str(tmp_path), "streamed", settings)
    backfill_monitor = Monitor(spark, str(tmp_path), "backfilled", settings)
    replay(
        strained,
        awkward_dir,
        "inference_events",
        stream_monitor.folder,
        stream_monitor.stream,
        parts=4,
    )
    backfill_monitor.backfill(events_df)
    backfill_monitor.backfill(events_df)
    for table in ("endpoints", "series", "archive", "rejects"):
        streamed_df, backfilled_df = (
            getattr(monitor, table).read()
            for monitor in (stream_monitor, backfill_monitor)
        )
        assert_same_rows(
            streamed_df.drop("batch_timestamp"), backfilled_df.drop("batch_timestamp")
        )
    assert_batches_are_stamped_by_their_last_row(backfill_monitor.archive.read())


def test_stream_resumes_from_backfill_and_adds_endpoint_label_columns(
    spark, inbox, tmp_path
):
    monitor = Monitor(
        spark, str(tmp_path), "project", MonitorSettings(batches=BatchLimits(4, 3600))
    )
    monitor.endpoints.seed(
        make_df(
            spark,
            "endpoint_records",
            [{"endpoint_id": make_endpoint_id(), "error_count": 5}],
        )
    )
    monitor.backfill(
        make_df(
            spark,
            "inference_events",
            [event(seq, seq, labels={"stage": "a"}) for seq in range(1, 8)],
        )
    )
    inbox.deliver(
        *(event(seq, seq, [[1, 2, 3]], labels={"Stage": "b"}) for seq in range(8, 26)),
        event(26, error=""),
    )
    run_available_now(monitor.stream(inbox.stream))
    status_df = monitor.endpoints.read_wide().select(
        "first_request", "error_count", "feature_names", "_stage", "_Stage"
    )
    assert_same_rows(status_df, [(at(1), 6, '["f0","f1"]', "a", "b")])
    assert to_sorted_rows(monitor.series.read().select("seq").distinct()) == [
        (1,),
        (11,),
        (21,),
    ]
    batch_sizes = {
        at(4): 4,
        at(7): 3,
        at(11): 4,
        at(15): 4,
        at(19): 4,
        at(23): 4,
        at(25): 2,
    }
    assert_same_rows(
        monitor.archive.read().groupBy("batch_timestamp").count(), batch_sizes.items()
    )


def test_arbitrarily_late_event_increments_its_window_count(spark, inbox, tmp_path):
    settings = MonitorSettings(sample_every=1, write_archive=False)
    monitor = Monitor(spark, str(tmp_path), "project", settings)
    for rows in (
        [event(1, 0), event(2, 10**7)],
        [event(3, 10**7)],
        [event(4, 0), event(5, 10**7)],
    ):
        inbox.deliver(*rows)
        run_available_now(monitor.stream(inbox.stream))
    counts_df = (
        monitor.series.read()
        .filter("name = 'predictions_per_second_count_1s'")
        .select("seq", "value")
    )
    assert to_sorted_rows(counts_df) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)]


def test_status_job_lists_error_only_endpoints_without_endpoint_table(spark, tmp_path):
    status_df = monitoring.stream_endpoint_status(
        spark, write_folder(tmp_path, inference_events=[event(1, error="down")])
    )
    assert to_sorted_rows(status_df) == [(make_endpoint_id(), *[None] * 8, 1, None, 0)]


def test_missing_event_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_throughput(spark, str(tmp_path))


def test_input_table_can_be_directory_of_files(spark, tmp_path):
    for seq in (1, 2):
        write_file(
            tmp_path / "inference_events.parquet" / f"{seq}.parquet",
            "inference_events",
            [event(seq)],
        )
    assert_same_rows(
        streams.stream_throughput(spark, f"{tmp_path}/"),
        [(make_endpoint_id(), at(0), 2, 10.0)],
    )


def test_late_events_update_their_event_time_window(spark, inbox, tmp_path):
    job = TrafficWindows(spark, f"{tmp_path}/job", ONE_SECOND)
    for rows in (
        [event(1, 0), event(2, 200_000)],
        [event(3, 0.5, [[1]] * 3, microsec=50)],
    ):
        inbox.deliver(*rows)
        run_available_now(job.stream(inbox.stream))
    assert_same_rows(
        job.read(),
        [
            (make_endpoint_id(), at(0), 4, 2, 40.0, 50),
            (make_endpoint_id(), at(200_000), 1, 1, 10.0, 10),
        ],
    )


def test_late_failure_event_merges_two_bursts(spark, inbox, tmp_path):
    job = FailureBursts(spark, f"{tmp_path}/job")
    inbox.deliver(
        *(
            event(seq, second, error="")
            for seq, second in enumerate([0, 0, 1, 121, 130, 140, 200.000001])
        )
    )
    run_available_now(job.stream(inbox.stream))
    assert job.bursts().count() == 2
    inbox.deliver(event(9, 61, microsec=None))
    run_available_now(job.stream(inbox.stream))
    assert_same_rows(job.bursts(), [(make_endpoint_id(), at(0), at(140), 7, 6)])


def test_feedback_join_matches_when_either_side_arrives_first(spark, tmp_path):
    session = stream_session(spark)
    prediction_source = StreamSourceFolder(
        session, tmp_path / "predictions", "prediction_archive"
    )
    feedback_source = StreamSourceFolder(session, tmp_path / "feedback", "ground_truth")
    job = FeedbackMatches(spark, f"{tmp_path}/job")

    def make_feedback_row(seq):
        join_key = {"endpoint_id": "e", "request_id": f"r{seq}", "pos": 0}
        return join_key | {"feedback_id": seq, "label": 1.0, "labeled_at": at(60)}

    for prediction_seqs, feedback_seqs in (([1], [2]), ([1, 2], [1, 2])):
        prediction_source.deliver(
            *(make_archive_row(seq, {}) for seq in prediction_seqs)
        )
        feedback_source.deliver(*map(make_feedback_row, feedback_seqs))
        run_available_now(job.stream(prediction_source.stream, feedback_source.stream))
    assert to_sorted_rows(job.table.read().select("seq", "feedback_id")) == [
        (1, 1),
        (2, 2),
    ]


def test_no_feedback_is_lost_when_rows_arrive_out_of_order(
    strained, awkward_dir, tmp_path
):
    session = stream_session(strained)
    sources = [
        StreamSourceFolder(session, tmp_path / table, table)
        for table in ("prediction_archive", "ground_truth")
    ]
    predictions = sorted(
        load(awkward_dir, "prediction_archive"),
        key=lambda row: row["event_time"],
        reverse=True,
    )
    feedback = sorted(
        load(awkward_dir, "ground_truth"), key=lambda row: row["labeled_at"]
    )
    job = FeedbackMatches(strained, f"{tmp_path}/job")
    for batch_index in range(3):
        for source, rows in zip(sources, (predictions, feedback)):
            source.deliver(
                *rows[
                    batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3
                ],
                *rows[::50],
            )
        run_available_now(job.stream(*(source.stream for source in sources)))
    assert_matches_sql(
        job.table.read().drop("item"),
        awkward_dir,
        get_reference_sql(streams.stream_feedback_join),
    )


def test_drift_history_streams_from_monitor_archive(spark, tmp_path):
    monitor = Monitor(
        spark, str(tmp_path), "project", MonitorSettings(write_series=False)
    )
    baselines_df = make_df(
        spark,
        "baseline_profiles",
        [baseline("f0", [1, 1], endpoint_id=make_endpoint_id())],
    )
    job = BatchDriftHistory(spark, f"{tmp_path}/job", baselines_df)
    for seq, value in enumerate([0.5, 1.5]):
        monitor.backfill(
            make_df(spark, "inference_events", [event(seq, 7.25, [[value]])])
        )
        run_available_now(
            job.stream(stream_archive(stream_session(spark), monitor.archive.path))
        )
        history_df = job.table.read().select("batch_timestamp", "row_count", "tvd_mean")
        assert_same_rows(history_df, [(at(7.25), seq + 1, 0.0 if seq else 0.5)])
