"""Tail JSON Lines logs that are still being written. Each batch ingests the lines completed since the previous one.

The ledger tracks the byte offset reached in each file. A line belongs to the byte range that contains its line feed, so
partial lines are deferred and any range can be read independently. Large files are split across tasks and batches,
and ingested lines are not reprocessed. Files are opened with PyArrow, which must support their file system.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from servewatch.functions import exprs
from servewatch.runtime.session import shuffle_partitions
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.sources.event_logs import FILES_PER_STEP, LINE_BITS
from servewatch.sources.inputs import bytes_per_micro_batch
from servewatch.sources.intake import IntakeLedger
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import StagedWrite, local_table
from servewatch.sources.task_reads import locate

# Split size: the bytes a task buffers at a time, plus the start of any line that begins before the split.
PIECE_BYTES = 32 * 2**20

# Number of leading bytes used as a file's fingerprint. If they change, the file has been replaced.
_HEAD_BYTES = 1024

# Schema of the lines read from the splits of numbered files. ``place`` is the 1-based line number within the split.
LINES = "file_no bigint, start bigint, place bigint, line binary"

_COMPRESSED = re.compile(r"\.(bz2|deflate|gz|lz4|snappy|zst)$")
_STRETCHES = (
    "name string, uri string, start bigint, stop bigint, n_lines bigint, head binary"
)


class LogSegment(NamedTuple):
    """The byte range ``[start, stop)`` of a file, with the file's cumulative line count and leading bytes."""

    name: str
    uri: str
    start: int
    stop: int
    n_lines: int
    head: bytes


class SegmentLedger:
    """Tracks the read position of each file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = ManifestTable(
            spark, f"{folder}/stretches", _STRETCHES, position="stop"
        )

    def unread(self, listing: DataFrame) -> list[LogSegment]:
        """Return the next unread segments, up to the batch limits, each with the number of lines that precede it.

        Raises ``ValueError`` if a file is compressed or has been truncated or replaced.
        """
        positions = _latest_segments(self.table.read()).select(
            "name", "stop", "n_lines", "head"
        )
        joined = lookup_join(listing, positions, ["name"], "left").fillna(
            0, ["stop", "n_lines"]
        )
        changed = materialize(
            joined.filter("size != stop").orderBy("name").limit(FILES_PER_STEP)
        )
        shards = changed.repartition(shuffle_partitions(self.spark), "name")
        files = shards.withColumn(
            "now",
            udf(_read_size_and_head, "size bigint, head binary", useArrow=False)("uri"),
        ).collect()
        segments = []
        remaining_bytes = bytes_per_micro_batch(self.spark)
        for file in sorted(files, key=lambda file: file.name):
            if _COMPRESSED.search(file.name):
                raise ValueError(
                    f"{file.name} is compressed, so it can only be taken whole"
                )
            # The listing may predate another job's read, so use the file's current size to detect truncation.
            if file.now.size < file.stop or not file.now.head.startswith(
                file.head or b""
            ):
                raise ValueError(
                    f"{file.name} has been replaced since it was read; a log may only grow"
                )
            if (n_bytes := min(file.size - file.stop, remaining_bytes)) > 0:
                head = bytes(file.now.head)
                segments.append(
                    LogSegment(
                        file.name,
                        file.uri,
                        file.stop,
                        file.stop + n_bytes,
                        file.n_lines,
                        head,
                    )
                )
                remaining_bytes -= n_bytes
        return segments

    def stage(self, stretches: Sequence[LogSegment], label: str) -> StagedWrite:
        """Stage ledger entries for the given segments as part of a transaction."""
        return self.table.stage(local_table(self.spark, stretches, _STRETCHES), label)

    def tidy(self) -> None:
        """Compact the accumulated commits, keeping the latest segment for each file."""
        self.table.tidy(_latest_segments)


class GrowingLogLedger(IntakeLedger):
    """Ledger for a source whose ``files`` are ingested incrementally, in segments."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.files = SegmentLedger(spark, folder)


def next_lines(
    listing: DataFrame, ledger: GrowingLogLedger
) -> tuple[list[LogSegment], DataFrame | None]:
    """Return the next batch of segments and the lines that end in them, in the ``event_logs`` message format.

    Each segment gets a new file number, so offsets increase across batches, while ``line_no`` continues from the
    file's previous segment.
    """
    spark = listing.sparkSession
    segments = ledger.files.unread(listing)
    if not segments:
        return [], None
    by_file_no = dict(
        enumerate(segments, ((ledger.last_offset() or 0) >> LINE_BITS) + 1)
    )
    rows = [(file_no, *seg) for file_no, seg in by_file_no.items()]
    files = local_table(spark, rows, f"file_no bigint, {_STRETCHES}")
    splits = (
        files.selectExpr(
            "file_no",
            "uri",
            "stop",
            f"explode(sequence(start, stop - 1, {PIECE_BYTES})) AS start",
        )
        .selectExpr(
            "file_no", "uri", "start", f"least(stop, start + {PIECE_BYTES}) AS stop"
        )
        .repartition(shuffle_partitions(spark), "file_no", "start")
    )
    n_lines, messages = lines_to_messages(
        materialize(splits.mapInArrow(_read_splits, LINES)), files
    )
    return [
        seg._replace(n_lines=n_lines.get(file_no, seg.n_lines))
        for file_no, seg in by_file_no.items()
    ], messages


def lines_to_messages(
    lines: DataFrame, files: DataFrame
) -> tuple[dict[int, int], DataFrame]:
    """Return the updated line count of each file that has new lines, and the ``LINES`` rows converted to messages.

    ``files`` provides the ``name`` and the previous ``n_lines`` for each ``file_no``.
    """
    counts = lines.groupBy("file_no", "start").agg(*exprs("count(*) AS own"))
    cumsum = "n_lines + sum(own) OVER (PARTITION BY file_no ORDER BY start) AS so_far"
    totals = materialize(
        counts.join(files.select("file_no", "name", "n_lines"), "file_no").selectExpr(
            "*", cumsum
        )
    )
    n_lines = dict(totals.groupBy("file_no").max("so_far").collect())
    numbered = lookup_join(lines, totals, ["file_no", "start"]).selectExpr(
        "*", "so_far - own + place AS line_no"
    )
    offset_expr = f"shiftleft(file_no, {LINE_BITS}) + line_no AS seq"
    return n_lines, numbered.selectExpr(
        offset_expr, "name AS file_name", "line_no", "string(line) AS payload"
    )


def read_lines_in_range(file: pa.NativeFile, start: int, stop: int) -> pa.Array:
    """Read the complete lines whose line feed is in the byte range ``[start, stop)``, stripping the line feed."""
    data = file.read_at(stop - start, start)
    if len(data) < stop - start:
        raise EOFError("a log has shrunk while it was read")
    if b"\n" not in data:
        return pa.array([], pa.binary())
    lookback = b""
    while start and b"\n" not in lookback:
        read_size = min(start, max(len(lookback), 4096))
        start -= read_size
        lookback = file.read_at(read_size, start) + lookback
    _, has_earlier_line, line_prefix = lookback.rpartition(b"\n")
    data = (
        line_prefix + data
        if has_earlier_line
        else (line_prefix + data).removeprefix(BOM_UTF8)
    )
    return pc.split_pattern(pa.array([data], pa.binary()), "\n").values[:-1]


def lines_to_record_batch(file_no: int, start: int, lines: pa.Array) -> pa.RecordBatch:
    """Convert the lines of one split to a record batch with the ``LINES`` schema."""
    keys = {
        "file_no": np.full(len(lines), file_no, np.int64),
        "start": np.full(len(lines), start, np.int64),
    }
    return pa.record_batch(
        {**keys, "place": np.arange(1, len(lines) + 1), "line": lines}
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        storage, path = locate(split["uri"])
        with storage.open_input_file(path) as file:
            lines = read_lines_in_range(file, split["start"], split["stop"])
        yield lines_to_record_batch(split["file_no"], split["start"], lines)


def _read_size_and_head(uri: str) -> tuple[int, bytes]:
    storage, path = locate(uri)
    with storage.open_input_file(path) as file:
        return file.size(), file.read(_HEAD_BYTES)


def _latest_segments(stretches: DataFrame) -> DataFrame:
    return (
        stretches.groupBy("name")
        .agg(*exprs("max_by(struct(*), stop) AS last"))
        .select("last.*")
    )
