"""Read plain JSON Lines logs as messages. Logs have no offsets, so each line gets one that is stable across retries.

Files are numbered in ingestion order, with new files sorted by name. An offset holds the file number in its high bits
and the line number in its low bits. Large files are read in splits as usual, and lines are numbered without a sort:
they are counted per split, and a lookup table with one row per split gives each split's starting line.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from servewatch.functions import exprs
from servewatch.runtime import filesystem
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.sources.inputs import bytes_per_micro_batch, file_stream
from servewatch.sources.intake import IntakeLedger, SourceFile, describe_files
from servewatch.sources.tables import local_table

# Number of low bits in an offset reserved for the line number.
LINE_BITS = 32

# Maximum number of files per batch. Any remaining files are deferred to the next batch.
FILES_PER_STEP = 10_000

_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def list_logs(spark: SparkSession, folder: str, may_vanish: bool = False) -> DataFrame:
    """Recursively list the files in ``folder`` as ``SourceFile`` rows, named by their relative path.

    Names starting with a dot or an underscore are skipped, so a writer can hide a file until it is complete. If
    ``may_vanish`` is set, files that are moved during the listing are ignored instead of raising an error.
    """
    reader = spark.read.option("ignoreMissingFiles", True) if may_vanish else spark.read
    return _load_file_listing(spark, reader, folder)


def stream_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``list_logs`` listing. Each micro-batch lists all new files without opening them."""
    return _load_file_listing(spark, file_stream(spark, _BINARY_FILES), folder)


def next_lines(
    listing: DataFrame, ledger: IntakeLedger
) -> tuple[list[SourceFile], DataFrame | None]:
    """Return the next listed files that are not in the ledger, up to the batch limits, along with their lines."""
    spark, files = listing.sparkSession, ledger.files.unseen(listing, FILES_PER_STEP)
    if not files:
        return [], None
    max_bytes = bytes_per_micro_batch(spark)
    files = files[
        : max(
            1,
            sum(
                total <= max_bytes for total in accumulate(file.size for file in files)
            ),
        )
    ]
    return files, read_lines(
        spark, files, first_number=((ledger.last_offset() or 0) >> LINE_BITS) + 1
    )


def read_lines(
    spark: SparkSession, files: Sequence[SourceFile], first_number: int = 1
) -> DataFrame:
    """Read each line of ``files`` as a message with ``seq``, ``file_name``, a 1-based ``line_no`` and ``payload``.

    Empty lines are included. Line feed is the only line terminator and is optional on the last line. Compression is
    detected from the file extension.
    """
    # A task assigns consecutive row IDs and reads each split sequentially, so the differences between IDs within a
    # split are the same on every attempt, regardless of how splits are assigned to tasks.
    lines = materialize(
        spark.read.text(
            [file.path for file in files], lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "value AS payload",
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS read_no",
        )
    )
    file_rows = [
        (file.uri, file.name, file_no)
        for file_no, file in enumerate(files, first_number)
    ]
    splits = (
        lines.groupBy("uri", "split")
        .agg(*exprs("count(*) AS n_lines", "max(read_no) AS last_read"))
        .selectExpr(
            "uri",
            "split",
            "sum(n_lines) OVER (PARTITION BY uri ORDER BY split) - last_read AS shift",
        )
        .join(
            local_table(
                spark, file_rows, "uri string, file_name string, file_no bigint"
            ),
            "uri",
            "left",
        )
    )
    return (
        lookup_join(lines, materialize(splits), ["uri", "split"])
        .selectExpr("*", "read_no + shift AS line_no")
        .selectExpr(
            f"shiftleft(file_no, {LINE_BITS}) + line_no AS seq",
            "file_name",
            "line_no",
            "payload",
        )
    )


def _load_file_listing(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    if filesystem.is_file(spark, folder):
        raise NotADirectoryError(folder)
    listing = (
        reader.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(filesystem.escape_glob(folder))
    )
    return describe_files(
        listing,
        f"substr(path, {len(filesystem.qualify_path(spark, folder).rstrip('/')) + 2})",
    )
