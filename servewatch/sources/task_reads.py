"""Read partition directories inside Spark tasks, without building a central file listing.

Spark's built-in reader lists every file up front. This reader takes partition index rows and lists each directory lazily.
It uses PyArrow, which must have access to the table's file system, and does not support predicate pushdown.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servewatch.runtime import filesystem
from servewatch.runtime.session import shuffle_partitions

ROWS_PER_ARROW_BATCH = 10_000
FILES_PER_ARROW_BATCH = 256

# By default, PyArrow reads Spark's INT96 timestamps as nanoseconds, which limits their range to a few centuries.
PARQUET_TIMESTAMP_OPTIONS = {"coerce_int96_timestamp_unit": "us"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_reachable(spark: SparkSession, folder: str) -> bool:
    """Return whether PyArrow can access a directory that is visible to Spark."""
    try:
        arrow_fs, path = locate(filesystem.to_uri(spark, folder))
        return arrow_fs.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


class FolderReader:
    """A serializable reader that tasks use to load the columns in ``schema`` from partitions of the table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self._uri = filesystem.to_uri(spark, path)
        self._schema = to_arrow_schema(schema)
        self._partition_by = partition_by

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and the table's root path."""
        return locate(self._uri)

    def read(self, entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        """Read each entry's ``folder``, adding its partition values and filling missing columns with nulls.

        Small files are coalesced into larger batches to amortize the fixed per-batch overhead.
        """
        batch_entries, batches, n_rows = [], [], 0
        for entry, batch in self._stored(entries):
            is_full = (
                n_rows + batch.num_rows > ROWS_PER_ARROW_BATCH
                or len(batches) == FILES_PER_ARROW_BATCH
            )
            if batches and (is_full or batch.schema != batches[0].schema):
                yield self._completed(batch_entries, batches)
                batch_entries, batches, n_rows = [], [], 0
            batch_entries.append(entry)
            batches.append(batch)
            n_rows += batch.num_rows
        if batches:
            yield self._completed(batch_entries, batches)

    def _stored(self, entries: Iterable[dict]) -> Iterator[tuple[dict, pa.RecordBatch]]:
        (arrow_fs, root), columns = self.connect(), self._schema.names
        for entry in entries:
            for file in arrow_fs.get_file_info(
                fs.FileSelector(f"{root}/{entry['folder']}")
            ):
                if not file.base_name.startswith((".", "_")):
                    with arrow_fs.open_input_file(file.path) as source:
                        parquet = pq.ParquetFile(source, **PARQUET_TIMESTAMP_OPTIONS)
                        for batch in parquet.iter_batches(
                            ROWS_PER_ARROW_BATCH, columns=columns, use_threads=False
                        ):
                            yield entry, batch

    def _completed(
        self, entries: list[dict], batches: list[pa.RecordBatch]
    ) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        entry_indices = np.repeat(
            np.arange(len(entries)), [batch.num_rows for batch in batches]
        )

        def build_column(field: pa.Field) -> pa.Array:
            if field.name in combined.schema.names:
                return combined[field.name].cast(field.type)
            if field.name in self._partition_by:
                return pa.array(
                    [entry[field.name] for entry in entries], field.type
                ).take(entry_indices)
            return pa.nulls(len(entry_indices), field.type)

        return pa.record_batch(list(map(build_column, self._schema)), self._schema)


def read_in_tasks(
    path: str, schema: StructType, partitions: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Read the partitions for any number of index rows. Include ``folder`` in ``schema`` to get each row's directory."""
    reader = FolderReader(
        partitions.sparkSession, path, schema, ["folder", *partition_by]
    )
    shuffled = partitions.select("folder", *partition_by).repartition(
        shuffle_partitions(partitions.sparkSession), "folder"
    )
    deduplicated = shuffled.dropDuplicates(["folder"])
    return deduplicated.mapInArrow(
        lambda batches: reader.read(
            row for batch in batches for row in batch.to_pylist()
        ),
        schema,
    )
