"""Stream a table's commits by watching its manifest versions.

A file stream over the table would list every data file on each trigger and would pick up files from interrupted or
expired commits. These streams watch only the small versions directory. Each append is delivered atomically once it is
committed, excluding any data removed from the table by then. Compacted files are not emitted as new rows, so only
commits that all consumers have already processed may be compacted.
"""

import json
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from servewatch.runtime.session import shuffle_partitions
from servewatch.sources.inputs import file_stream
from servewatch.sources.manifest import VERSIONS, Part, count_numbered, numbered_file
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.task_reads import (
    PARQUET_TIMESTAMP_OPTIONS,
    ROWS_PER_ARROW_BATCH,
    FolderReader,
)

VERSIONS_PER_MICRO_BATCH = 16


def stream_commits(spark: SparkSession, table: ManifestTable) -> DataFrame:
    """Stream one row per non-empty append, with its ``commit`` label and its ``low`` and ``high`` positions."""
    reader = file_stream(
        spark, "label string, appended array<struct<low: bigint, high: bigint>>"
    )
    versions = reader.option("maxFilesPerTrigger", VERSIONS_PER_MICRO_BATCH).json(
        f"{table.path}/{VERSIONS}"
    )
    return versions.selectExpr("label AS commit", "inline(appended)")


def stream_rows(
    spark: SparkSession, table: ManifestTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stream the rows of each commit in ``stream_commits``, optionally projected to ``columns``.

    The result can be used in any streaming query. Each task looks up its shard of a commit's folders and reads them
    directly (see ``task_reads``).
    """
    schema = StructType([table.schema[name] for name in columns or table.schema.names])
    reader = FolderReader(spark, table.path, schema, table.partition_by)
    n_shards = shuffle_partitions(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            yield from reader.read(
                _iter_shard_folders(*reader.connect(), n_shards, **task)
            )

    shards = stream_commits(spark, table).selectExpr(
        "*", f"explode(sequence(0, {n_shards - 1})) AS share"
    )
    return shards.repartition(n_shards, "commit", "share").mapInArrow(
        read_shards, schema
    )


def _iter_shard_folders(
    storage: fs.FileSystem,
    root: str,
    n_shards: int,
    commit: str,
    low: int,
    high: int,
    share: int,
) -> Iterator[dict]:
    """Yield one shard of a commit's index rows. Hashing by folder name keeps shards stable when data expires."""
    versions_dir = f"{root}/{VERSIONS}"
    n_versions = count_numbered(
        versions_dir, lambda path: storage.get_file_info(path).is_file
    )
    with storage.open_input_stream(
        numbered_file(versions_dir, n_versions - 1)
    ) as latest_manifest:
        parts = [Part(**part) for part in json.loads(latest_manifest.read())["parts"]]
    options = {
        "filesystem": storage,
        "partitioning": None,
        "filters": [("commit", "=", commit)],
        **PARQUET_TIMESTAMP_OPTIONS,
    }
    for part in (part for part in parts if part.overlaps(low, high)):
        for batch in pq.read_table(f"{root}/{part.folder}", **options).to_batches(
            ROWS_PER_ARROW_BATCH
        ):
            in_shard = [
                zlib.crc32(folder.encode()) % n_shards == share
                for folder in batch["folder"].to_pylist()
            ]
            yield from batch.filter(pa.array(in_shard, pa.bool_())).to_pylist()
