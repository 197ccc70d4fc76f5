"""Partition discovery for Parquet datasets without an index, such as an archive written by another program.

Tasks list one directory level at a time, and the results are repartitioned for the next level. This spreads the folders
of a skewed key across tasks and avoids collecting a full file listing anywhere. PyArrow must support the file system.
"""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from servewatch.functions import literal
from servewatch.runtime.session import fork_session, shuffle_partitions
from servewatch.runtime.workspace import materialize
from servewatch.sources.task_reads import FolderReader
from servewatch.sources.task_writes import NO_VALUE


def discover_partitions(
    spark: SparkSession, path: str, columns: Sequence[StructField]
) -> DataFrame:
    """Return one row per partition ``folder`` under ``path``, with ``columns`` parsed from its name as Spark would.

    Timestamps without a time zone are UTC. Names starting with a dot or an underscore are skipped. Any other entry that
    does not match the partition layout raises an error, as does a null partition.
    """
    utc_session = fork_session(spark, {"spark.sql.session.timeZone": "UTC"})
    reader = FolderReader(spark, path, StructType(), [])
    folders = utc_session.range(1).selectExpr("'' AS folder")
    for depth, column in enumerate(columns, 1):
        folders = materialize(_list_folder_entries(folders, reader))
        has_prefix_sql = f"startswith(split_part(folder, '/', {depth}), {literal(f'{column.name}=')})"
        if invalid_entry := folders.filter(
            f"NOT is_folder OR NOT {has_prefix_sql} OR {_partition_value_sql(column, depth)} IS NULL"
        ).first():
            raise ValueError(
                f"{path}/{invalid_entry.folder} is not a folder for one {column.name}"
            )
    value_exprs = (
        f"{_partition_value_sql(column, depth)} AS {column.name}"
        for depth, column in enumerate(columns, 1)
    )
    return materialize(folders.selectExpr("folder", *value_exprs), spark)


def _list_folder_entries(folders: DataFrame, reader: FolderReader) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = reader.connect()
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            entries = storage.get_file_info(
                fs.FileSelector(posixpath.join(root, folder))
            )
            if visible := [
                entry for entry in entries if not entry.base_name.startswith((".", "_"))
            ]:
                paths = [posixpath.join(folder, entry.base_name) for entry in visible]
                yield pa.record_batch(
                    {
                        "folder": paths,
                        "is_folder": [not entry.is_file for entry in visible],
                    }
                )

    repartitioned = folders.select("folder").repartition(
        shuffle_partitions(folders.sparkSession), "folder"
    )
    return repartitioned.mapInArrow(list_entries, "folder string, is_folder boolean")


def _partition_value_sql(column: StructField, depth: int) -> str:
    """Build SQL that parses the partition value at this path depth, decoding each %XX escape as one character."""
    raw_sql = f"regexp_replace(split_part(folder, '/', {depth}), '^[^=]*=', '')"
    escape_pattern = "%[0-9A-Fa-f]{2}"
    decode_sql = f"IF(p RLIKE '^{escape_pattern}', concat(chr(int(conv(substr(p, 2, 2), 16, 10))), substr(p, 4)), p)"
    unescaped_sql = f"array_join(transform(split(nullif({raw_sql}, '{NO_VALUE}'), '(?={escape_pattern})'), p -> {decode_sql}), '')"
    return f"try_cast(nullif({unescaped_sql}, '') AS {column.dataType.simpleString()})"
