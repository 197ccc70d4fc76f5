"""Test monitor steps that have too many requests to process in a few tasks."""

import gzip
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from servewatch import schemas
from servewatch.functions.json_values import (
    OBJECT,
    cast_parsed,
    parse_document,
    parse_objects,
    strict_cast,
)
from servewatch.operators.activity import plan_arrival_scan
from servewatch.operators.batching import (
    BatchLimits,
    to_archive_timestamps,
    to_archive_rows,
    with_buckets,
)
from servewatch.operators.events import valid_requests
from servewatch.runtime.session import fork_session
from servewatch.runtime.workspace import materialize
from servewatch.scaling.sizing import REQUESTS_PER_TASK
from servewatch.sources import event_logs, rotated_logs, task_writes
from servewatch.sources.messages import decode_messages
from servewatch.streaming import monitor
from tests.compare import assert_same_rows, physical_plan
from tests.samples import at, event, make_df, make_message, to_wire_format, write_folder


def test_large_step_uses_more_tasks_and_produces_same_series(
    spark, tmp_path, monkeypatch
):
    max_rows_per_task = []

    def materialize_spy(df, session=None):
        result_df = materialize(df, session)
        if "window_count" in df.columns:
            max_rows_per_task.append(
                max(
                    row["count"]
                    for row in result_df.groupBy("_metadata.file_path")
                    .count()
                    .collect()
                )
            )
        return result_df

    monkeypatch.setattr(monitor, "materialize", materialize_spy)
    events = [event(seq, seq, model=f"m{seq % 100}") for seq in range(200)]
    default_monitor = monitor.Monitor(spark, str(tmp_path), "plain")
    split_monitor = monitor.Monitor(
        fork_session(spark, {REQUESTS_PER_TASK: "10"}), str(tmp_path), "split"
    )
    for job in (default_monitor, split_monitor):
        job.backfill(make_df(job.spark, "inference_events", events))
    assert max_rows_per_task[0] == 200 and max_rows_per_task[1] <= 30
    assert_same_rows(split_monitor.series.read(), default_monitor.series.read())


def test_requests_are_exploded_into_archive_rows_after_final_sort(spark):
    events = [
        event(seq, seq, [[float(pos)] for pos in range(size)])
        for seq, size in enumerate([1, 0, 4, 1])
    ]
    requests_df = valid_requests(make_df(spark, "inference_events", events))
    limits = BatchLimits(rows=2, seconds=60)
    scan = plan_arrival_scan(requests_df)
    bucketed_df = with_buckets(scan.sliced(requests_df), scan, limits).selectExpr(
        "*", "array('x') AS feature_names"
    )
    archive_df = to_archive_rows(bucketed_df, limits, scan)
    plan_after_explode = physical_plan(archive_df).split("posexplode")[0]
    assert "Exchange" not in plan_after_explode and "Sort" not in plan_after_explode
    actual = (
        archive_df.select("seq", "pos", "named_features.x", "batch_timestamp")
        .toArrow()
        .to_pylist()
    )
    batch_ends = {(0, 0): 2, (2, 0): 2, (2, 1): 2, (2, 2): 2, (2, 3): 3, (3, 0): 3}
    assert sorted(tuple(row.values()) for row in actual) == [
        (*key, key[1], at(end)) for key, end in batch_ends.items()
    ]
    assert_same_rows(
        to_archive_timestamps(bucketed_df, limits),
        archive_df.select("endpoint_id", "batch_timestamp", "event_time"),
    )


@pytest.mark.parametrize(
    "values", [schemas.NUMBERS, schemas.MIXED_VALUES], ids=["numbers", "mixed"]
)
def test_nested_objects_are_parsed_in_one_pass_except_on_schema_mismatch(spark, values):
    # The schema mismatches are synthetic.
    valid = [
        json.dumps(
            to_wire_format(
                event(
                    1,
                    inputs=[[1, None, -0.0], None, []],
                    labels={"a": 1},
                    metrics={"m": 2.5},
                )
            )
        ),
        '{"request": {"id": 1, "id": 2.5, "inputs": [[1e999]]}, "labels": {"a": "x", "a": []}, "metrics": {"m": "1"}}',
        '{"request": "{}", "resp": [{"outputs": [1]}], "labels": 3}',
    ]
    mixed = [
        '{"request": {"inputs": [["NaN", true, {}]]}, "resp": {"outputs": [[1e-9, -2], [], ["1,2", null], [[1]]]}}'
    ]
    invalid = [
        '{"request": {"id": "r", "inputs": [[1], 2], "entities": {"a": "b"}}, "resp": {"outputs": [1]}}',
        '{"request": {"id": "r", "inputs": [[1]], "entities": [1]}, "resp": {"outputs": {"a": 1}}}',
    ]
    messages_df = make_df(
        spark,
        "raw_messages",
        [make_message(*args) for args in enumerate(valid + mixed + invalid)],
    )
    fields = [
        StructType.fromDDL(values.event_fields)[name]
        for name in ("request", "resp", "labels", "metrics")
    ]
    body_expr = parse_document("payload", OBJECT)
    raw_fields_df = messages_df.selectExpr(
        "seq", *(f"{body_expr}['~{f.name}'] AS {f.name}" for f in fields)
    )
    parsed_df = raw_fields_df.selectExpr(
        "seq", f"{parse_objects(fields)} AS objects"
    ).filter("objects.misfit IS NULL")
    single_pass_df = parsed_df.selectExpr(
        "seq", *(cast_parsed(f"objects.{f.name}", f.dataType) for f in fields)
    )
    expected = sorted(
        raw_fields_df.selectExpr(
            "seq", *(strict_cast(f.name, f.dataType) for f in fields)
        ).collect()
    )
    assert (
        sorted(single_pass_df.collect())
        == expected[: len(valid) + (values is schemas.MIXED_VALUES)]
    )
    decoded_df = decode_messages(messages_df, values.event_fields).select(
        "seq", *(f.name for f in fields)
    )
    assert sorted(decoded_df.collect()) == expected


def test_write_task_combines_small_batches_into_one_row_group(
    spark, tmp_path, monkeypatch
):
    original_write_folders = task_writes.write_folders

    def write_folders_spy(batches, *args):
        batches = list(batches)
        if max(batch.num_rows for batch in batches) > 500:
            raise ValueError("a batch is too large")
        original_write_folders(iter(batches), *args)

    monkeypatch.setattr(task_writes, "write_folders", write_folders_spy)
    df = spark.range(3_000, numPartitions=1).selectExpr("id", "'a' AS key")
    task_writes.write_in_tasks(df, str(tmp_path), {"key": "key"})
    (file,) = map(pq.ParquetFile, (tmp_path / "key=a").iterdir())
    assert file.num_row_groups == 1 and sorted(file.read()["id"].to_pylist()) == list(
        range(3_000)
    )


def test_compressed_logs_are_distributed_evenly_across_tasks(
    spark, tmp_path, monkeypatch
):
    logs_per_task = []

    def materialize_spy(df):
        result_df = materialize(df)
        if "line" in df.columns:
            logs_per_task.extend(
                row["count"]
                for row in result_df.groupBy("_metadata.file_path").count().collect()
            )
        return result_df

    monkeypatch.setattr(rotated_logs, "materialize", materialize_spy)
    (tmp_path / "logs").mkdir()
    for i in range(8):
        (tmp_path / "logs" / f"log.{i}.gz").write_bytes(gzip.compress(b"line %d\n" % i))
    session = fork_session(spark, {"spark.sql.shuffle.partitions": "8"})
    ledger = rotated_logs.RotatedLogLedger(session, f"{tmp_path}/ledger")
    rotated_logs.next_lines(event_logs.list_logs(session, f"{tmp_path}/logs"), ledger)
    assert logs_per_task == [1] * 8


def test_stream_decodes_single_file_on_all_cores(spark, tmp_path, monkeypatch):
    task_counts = []

    def materialize_spy(df, session=None):
        result_df = materialize(df, session)
        if "payload" in df.columns:
            task_counts.append(len(result_df.inputFiles()))
        return result_df

    monkeypatch.setattr(monitor, "materialize", materialize_spy)
    cores = spark.sparkContext.defaultParallelism
    folder = write_folder(
        tmp_path,
        raw_messages=[
            make_message(seq, to_wire_format(event(seq))) for seq in range(20 * cores)
        ],
    )
    job = monitor.Monitor(spark, str(tmp_path), "project")
    job.catch_up(folder)
    assert task_counts == [cores]
    assert job.archive.read().count() == 20 * cores
