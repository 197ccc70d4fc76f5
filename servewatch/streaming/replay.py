"""Replays a stored table as a stream, in offset order.

A file stream orders files by modification time, which is unrelated to the ``seq`` of their rows. New files are
therefore grouped into *deliveries* of bounded size and ascending offsets, and the stream reads one delivery at a time.
Files are read in place. Only overlapping files that together exceed the size limit are repartitioned into a copy.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch.functions import exprs
from servewatch.runtime import filesystem
from servewatch.runtime.session import shuffle_partitions
from servewatch.schemas import INPUT_TABLES
from servewatch.sources.inputs import bytes_per_micro_batch, file_stream
from servewatch.sources.intake import FileLedger, list_files
from servewatch.sources.manifest import NumberedLog
from servewatch.sources.tables import publish
from servewatch.streaming.runner import run_available_now, stream_session

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    job: StreamingJob,
    parts: int = 1,
) -> None:
    """Run ``job``, checkpointed in ``folder``, on the files of an input table that are not yet in its ledger.

    There are at least ``parts`` deliveries, and the job stops and restarts from its checkpoint after each. Work left by
    a failed call is completed first. Files may be added between calls, but a modified file raises an error.
    """
    schema = INPUT_TABLES[table]
    session = stream_session(spark)
    plans = NumberedLog(spark, f"{folder}/deliveries")
    ledger = FileLedger(spark, folder)

    def run_plan(plan_id: int) -> None:
        # The checkpoint tracks which files were read, so rerunning a delivery is idempotent.
        if not ledger.table.has(label := f"delivery-{plan_id:010d}"):
            plan = plans.read(plan_id)
            for files in plan["deliveries"]:
                run_available_now(
                    job(file_stream(session, schema).parquet(_build_glob(files)))
                )
            ledger.record(plan["files"], label)

    if n_plans := len(plans):
        run_plan(n_plans - 1)
    if new_files := ledger.unseen(list_files(spark, f"{data_dir}/{table}.parquet")):
        file_sizes = {unquote(file.uri): file.size for file in new_files}
        max_bytes = min(
            bytes_per_micro_batch(spark), math.ceil(sum(file_sizes.values()) / parts)
        )
        plans.add(
            n_plans,
            {
                "files": new_files,
                "deliveries": list(
                    _plan_deliveries(spark, file_sizes, schema, max_bytes, folder)
                ),
            },
        )
        run_plan(n_plans)


def _plan_deliveries(
    spark: SparkSession,
    file_sizes: dict[str, int],
    schema: str,
    max_bytes: int,
    folder: str,
) -> Iterator[list]:
    def read_files(files: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*map(filesystem.escape_glob, files))

    if sum(file_sizes.values()) <= max_bytes:
        yield list(file_sizes)
        return
    offset_ranges = (
        read_files(list(file_sizes))
        .groupBy("_metadata.file_path")
        .agg(*exprs("min(seq) AS first", "max(seq) AS last"))
    )
    delivery, remaining_bytes = [], max_bytes
    for files in _group_overlapping_files(offset_ranges.collect()):
        group_bytes = sum(map(file_sizes.get, files))
        if delivery and group_bytes > remaining_bytes:
            yield delivery
            delivery, remaining_bytes = [], max_bytes
        if group_bytes > max_bytes:
            yield from _repartition_by_offset(
                read_files(files),
                math.ceil(group_bytes / max_bytes),
                f"{folder}/recut/{uuid.uuid4().hex}",
            )
        else:
            delivery += files
            remaining_bytes -= group_bytes
    if delivery:
        yield delivery


def _group_overlapping_files(offset_ranges: list[Row]) -> list[list[str]]:
    """Group files whose offset ranges overlap, returning disjoint groups in ascending offset order."""
    groups, max_offset = [], -math.inf
    for offset_range in sorted(
        offset_ranges, key=lambda offset_range: offset_range.first
    ):
        if offset_range.first > max_offset:
            groups.append([])
        groups[-1].append(unquote(offset_range.file_path))
        max_offset = max(max_offset, offset_range.last)
    return groups


def _repartition_by_offset(
    df: DataFrame, n_deliveries: int, path: str
) -> Iterator[list[str]]:
    """Copy rows into files range-partitioned by offset and group them into deliveries. Names sort in offset order."""
    spark = df.sparkSession
    publish(
        df.repartitionByRange(n_deliveries * shuffle_partitions(spark), "seq"), path
    )
    files = sorted(unquote(file.uri) for file in list_files(spark, path).collect())
    files_per_delivery = max(1, math.ceil(len(files) / n_deliveries))
    return (
        files[start : start + files_per_delivery]
        for start in range(0, len(files), files_per_delivery)
    )


def _build_glob(files: list[str]) -> str:
    root = posixpath.dirname(posixpath.commonprefix(files))
    names = (filesystem.escape_glob(file.removeprefix(f"{root}/")) for file in files)
    return f"{filesystem.escape_glob(root)}/{{{','.join(names)}}}"
