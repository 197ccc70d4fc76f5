"""Write partition directories inside Spark tasks, for tables with many small partitions.

For small files, Spark's built-in writer spends far longer opening and committing than writing rows, and the driver moves
the directories into place sequentially. Here Spark distributes and sorts the rows, and each task writes with PyArrow.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from servewatch.functions import named
from servewatch.runtime import filesystem
from servewatch.runtime.session import fork_session, rebind_to_session
from servewatch.sources.task_reads import locate

# Hive-style partition paths: the characters to percent-encode, and the placeholder for null or empty values.
ESCAPED = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Maps Spark's Parquet codec names to PyArrow's. Unlisted codecs fall back to Snappy.
_CODECS = {
    "none": "none",
    "uncompressed": "none",
    "gzip": "gzip",
    "zstd": "zstd",
    "lz4_raw": "lz4",
}

_BUFFER_BYTES = 2**16
_ROW_GROUP_BYTES = 32 * 2**20

# Spark recomputes an Arrow batch's size after every row, scanning all trailing null lists each time. Most lists of
# typed values are null, so the time per batch is quadratic in its row count.
ROWS_PER_HANDOVER = 256

# Below this row count, dictionary encoding only slows down the write.
_ROWS_FOR_DICTIONARIES = 64


def write_in_tasks(
    rows: DataFrame,
    path: str,
    partition_exprs: Mapping[str, str],
    is_grouped: bool = False,
) -> None:
    """Write ``rows`` to Hive-style partitions, given a SQL expression for each partition column's string value.

    ``path`` must not be read until this returns. A retried task overwrites the files from its previous attempt, so
    partitioning must be deterministic, such as a shuffle on column values. Set ``is_grouped`` to skip the sort when the
    input is already grouped by partition directory in an order that is stable across attempts.
    """
    spark = rows.sparkSession
    keys = list(partition_exprs)
    uri = filesystem.to_uri(spark, path)
    schema = to_arrow_schema(rows.drop(*keys).schema.toNullable())
    codec = _CODECS.get(
        spark.conf.get("spark.sql.parquet.compression.codec").lower(), "snappy"
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        write_folders(
            batches,
            uri,
            keys,
            schema,
            codec,
            context.partitionId(),
            context.taskAttemptId(),
        )
        yield from ()

    value_exprs = {
        key: f"coalesce(nullif({expr}, ''), '{NO_VALUE}')"
        for key, expr in partition_exprs.items()
    }
    formatted = rows.withColumns(named(**value_exprs))
    grouped = formatted if is_grouped else formatted.sortWithinPartitions(*keys)
    session = fork_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(ROWS_PER_HANDOVER)}
    )
    rebind_to_session(grouped, session).mapInArrow(
        write_batches, "nothing int"
    ).collect()


def write_folders(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    keys: list[str],
    schema: pa.Schema,
    codec: str,
    task: int,
    attempt: int,
) -> None:
    """Write a task attempt's output, one file per run of rows with equal ``keys``. Files stay hidden until complete."""
    arrow_fs, root = locate(uri)
    chunks = (
        chunk
        for batch in batches
        if batch.num_rows
        for chunk in _split_by_partition(batch, keys, schema)
    )
    for file_no, (folder, partition_chunks) in enumerate(
        groupby(chunks, itemgetter(0))
    ):
        partition_dir = f"{root}/{folder}"
        filename = f"part-{task:05d}-{file_no:06d}.parquet"
        row_groups = _iter_row_groups(batch for _, batch in partition_chunks)
        is_large = (first_group := next(row_groups)).num_rows >= _ROWS_FOR_DICTIONARIES
        arrow_fs.create_dir(partition_dir)
        with (
            arrow_fs.open_output_stream(
                f"{partition_dir}/.{filename}.{attempt}", None, _BUFFER_BYTES
            ) as file,
            pq.ParquetWriter(
                file,
                schema,
                compression=codec,
                use_dictionary=is_large,
                store_schema=False,
            ) as writer,
        ):
            for row_group in chain([first_group], row_groups):
                writer.write_table(row_group)
        arrow_fs.move(
            f"{partition_dir}/.{filename}.{attempt}", f"{partition_dir}/{filename}"
        )


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [next(batches)], 0
    for batch in batches:
        n_bytes += buffer[-1].nbytes
        if n_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _split_by_partition(
    batch: pa.RecordBatch, keys: list[str], schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatch]]:
    run_ends = {
        end
        for key in keys
        for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
    }
    data = batch.select(schema.names).cast(schema)
    for start, end in pairwise([0, *sorted(run_ends)]):
        yield "/".join(
            f"{key}={_escape_partition_value(batch[key][start].as_py())}"
            for key in keys
        ), data[start:end]


def _escape_partition_value(text: str) -> str:
    return re.sub(ESCAPED, lambda match: f"%{ord(match[0]):02X}", text)
