"""Incremental reads of JSON Lines logs that are rotated: renamed, copied and truncated, compressed, and later deleted.

File names are unreliable under rotation, so logs are identified by content. The ledger stores each log's first bytes
(head), its read offset, and the bytes just before that offset (tail). A file that matches both fingerprints continues
the log, regardless of its name or compression. A file with the same head that ends before the offset is a stale copy.
Any other file starts a new log.

Files with identical content are therefore one log, and distinct logs must differ within their first ``MARK_BYTES``, as
those with request IDs and timestamps do. A log's ID is ``<name>#<n>``: the n-th log first seen under that file name.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, struct, udf

from servewatch.functions import exprs
from servewatch.runtime.session import shuffle_partitions
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.sources.event_logs import FILES_PER_STEP, LINE_BITS
from servewatch.sources.growing_logs import (
    LINES,
    PIECE_BYTES,
    lines_to_messages,
    read_lines_in_range,
    lines_to_record_batch,
)
from servewatch.sources.inputs import bytes_per_micro_batch
from servewatch.sources.intake import IntakeLedger
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import StagedWrite, local_table
from servewatch.sources.task_reads import locate

# Size of the head and tail fingerprints that identify a log.
MARK_BYTES = 4096

# Extensions of the compression formats that PyArrow can and cannot decompress, respectively.
_PACKED = (".bz2", ".gz", ".lz4", ".zst")
_UNREADABLE = (".deflate", ".snappy", ".xz", ".zip")

_SIGHTINGS = """
    turn bigint, name string, uri string, size bigint, modified bigint, n_begun bigint,
    log string, head binary, start bigint, stop bigint, tail binary, n_lines bigint
"""
_FIRST_LINE = r"sha2(substring_index(decode(nullif(head, X''), 'ISO-8859-1'), '\n', 1), 256) AS first_line"


class FileObservation(NamedTuple):
    """A file's state at step number ``turn``, and the byte range ``start`` to ``stop`` that it added to its ``log``.

    ``size`` is None while unread data remains, and ``log`` is None until the file has a first line. ``n_begun`` counts
    the logs first seen under this file name. ``head``, ``tail`` and ``n_lines`` describe the log up to ``stop``.
    """

    turn: int
    name: str
    uri: str
    size: int | None
    modified: int
    n_begun: int
    log: str | None = None
    head: bytes = b""
    start: int = 0
    stop: int = 0
    tail: bytes = b""
    n_lines: int = 0


class ObservationLedger:
    """Tracks the observed files and the read offset of each log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = ManifestTable(
            spark, f"{folder}/sightings", _SIGHTINGS, position="turn"
        )

    def unread(self, listing: DataFrame) -> list[FileObservation]:
        """Return the changed files in ``listing``, oldest modification time first, up to the limits for one step.

        This order puts the remainder of a rotated log before its successor. A file that may duplicate another in the
        same step is deferred to the next, where it is compared with the data already read.
        """
        step_no = max((part.high for part in self.table.parts()), default=0) + 1
        observations = []
        pending_by_first_line = defaultdict(list)
        remaining_bytes = bytes_per_micro_batch(self.spark)
        for file in sorted(
            self._recognised(listing, remaining_bytes).collect(),
            key=lambda file: (file.modified, file.name),
        ):
            observation, candidates = (
                _build_observation(file, step_no),
                pending_by_first_line[file.first_line],
            )
            remaining_bytes -= observation.stop - observation.start
            if remaining_bytes < 0 or any(
                _may_be_same_log(observation, other) for other in candidates
            ):
                break
            if observation.stop > observation.start:
                candidates.append(observation)
            observations.append(observation)
        return observations

    def stage(self, observations: Sequence[FileObservation], label: str) -> StagedWrite:
        """Stage the observations to be committed as part of a step."""
        return self.table.stage(
            local_table(self.spark, observations, _SIGHTINGS), label
        )

    def tidy(self) -> None:
        """Compact the accumulated commits, keeping the latest observation per file name and log."""
        self.table.tidy(
            lambda observations: _latest_observations(observations, "name", "log")
        )

    def _recognised(self, listing: DataFrame, room: int) -> DataFrame:
        """Return the oldest changed files, each with its matching ``known`` log, if any, and probe result ``ahead``."""
        observations = self.table.read()
        latest_by_name = _latest_observations(observations, "name").selectExpr(
            "name", "n_begun", "struct(size, modified) AS was"
        )
        changed = lookup_join(listing, latest_by_name, ["name"], "left").filter(
            "NOT was <=> struct(size, modified)"
        )
        oldest_changed = materialize(
            changed.fillna(0, ["n_begun"])
            .orderBy("modified", "name")
            .limit(FILES_PER_STEP)
        )
        repartitioned = oldest_changed.repartition(
            shuffle_partitions(self.spark), "name"
        )
        with_heads = materialize(
            repartitioned.withColumn(
                "head", udf(_read_head, "binary", useArrow=False)("uri")
            )
        )
        files = with_heads.filter("head IS NOT NULL").selectExpr("*", _FIRST_LINE)
        logs = _latest_observations(
            observations.filter("log IS NOT NULL"), "log"
        ).selectExpr(_FIRST_LINE, "struct(*) AS known")
        first_line_matches = lookup_join(
            logs,
            files.select("first_line", "name", "head"),
            ["first_line"],
            spread_by=["known.log"],
        )
        candidates = first_line_matches.filter(
            "startswith(head, known.head) OR startswith(known.head, head)"
        ).select("name", "known")
        pairs = files.join(candidates, "name", "left").repartition(
            shuffle_partitions(self.spark), "name", "known.log"
        )
        probe_udf = udf(
            _probe,
            "fits boolean, stop bigint, tail binary, is_all boolean",
            useArrow=False,
        )
        probed = materialize(
            pairs.withColumn("ahead", probe_udf(struct("*"), lit(room)))
        )
        # Prefer the log that a file continues, even if the file could also be a stale copy of another, longer log.
        best_match_sql = "max_by(struct(*), struct(ahead.fits, ahead.stop > known.stop, known.stop, known.log)) AS file"
        return (
            probed.filter("ahead IS NOT NULL")
            .groupBy("name")
            .agg(*exprs(best_match_sql))
            .select("file.*")
        )


class RotatedLogLedger(IntakeLedger):
    """Ingestion ledger for a source whose ``files`` are identified by content."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.files = ObservationLedger(spark, folder)


def next_lines(
    listing: DataFrame, ledger: RotatedLogLedger
) -> tuple[list[FileObservation], DataFrame | None]:
    """Return the observations for one step, and their new lines as messages in the ``growing_logs`` format.

    If a file is rotated just before it is read, nothing is ingested, and the next listing picks it up again.
    """
    spark = listing.sparkSession
    observations = ledger.files.unread(listing)
    idle = [
        observation
        for observation in observations
        if observation.stop == observation.start
    ]
    pending = [
        observation
        for observation in observations
        if observation.stop > observation.start
    ]
    if not pending:
        return idle, None
    by_file_no = dict(
        enumerate(pending, ((ledger.last_offset() or 0) >> LINE_BITS) + 1)
    )
    files = local_table(
        spark,
        [(file_no, *obs) for file_no, obs in by_file_no.items()],
        f"file_no bigint, {_SIGHTINGS}",
    )
    # Compressed files are not splittable, so a single task streams each one in chunks.
    split_size_sql = f"IF(concat('.', substring_index(uri, '.', -1)) IN {_PACKED}, stop, {PIECE_BYTES})"
    splits = (
        files.selectExpr(
            "file_no",
            "uri",
            "head",
            "stop",
            f"explode(sequence(start, stop - 1, {split_size_sql})) AS start",
        ).withColumn("stop", expr(f"least(stop, start + {split_size_sql})"))
        # Use round-robin: hash partitioning would give some tasks several large files to decompress and others none.
        .repartition(shuffle_partitions(spark))
    )
    lines = materialize(splits.mapInArrow(_read_splits, LINES))
    if not lines.filter("line IS NULL").isEmpty():
        return [], None
    n_lines, messages = lines_to_messages(
        lines, files.selectExpr("file_no", "log AS name", "n_lines")
    )
    return [
        *idle,
        *(
            obs._replace(n_lines=n_lines.get(file_no, obs.n_lines))
            for file_no, obs in by_file_no.items()
        ),
    ], messages


def _build_observation(file: Row, step_no: int) -> FileObservation:
    observation = FileObservation(
        step_no, file.name, file.uri, file.size, file.modified, file.n_begun
    )
    probe = file.ahead
    if probe.fits:
        previous_state = {
            field: file.known[field]
            for field in ("log", "head", "stop", "tail", "n_lines")
        }
        observation = observation._replace(start=file.known.stop, **previous_state)
    elif probe.stop:
        observation = observation._replace(
            n_begun=file.n_begun + 1, log=f"{file.name}#{file.n_begun + 1}"
        )
    if probe.stop <= observation.stop:
        return observation
    return observation._replace(
        head=file.head,
        stop=probe.stop,
        tail=probe.tail,
        size=file.size if probe.is_all else None,
    )


def _may_be_same_log(observation: FileObservation, other: FileObservation) -> bool:
    heads_match = observation.head.startswith(other.head) or other.head.startswith(
        observation.head
    )
    return observation.log is not None and (observation.log == other.log or heads_match)


def _latest_observations(observations: DataFrame, *keys: str) -> DataFrame:
    latest_sql = "max_by(struct(*), struct(turn, stop, modified, name)) AS last"
    return observations.groupBy(*keys).agg(*exprs(latest_sql)).select("last.*")


@contextmanager
def _open_log(uri: str) -> Iterator[pa.NativeFile]:
    storage, path = locate(uri)
    with (
        storage.open_input_stream(path)
        if uri.endswith(_PACKED)
        else storage.open_input_file(path)
    ) as file:
        yield file


def _is_truncated_stream_error(error: OSError) -> bool:
    return "Truncated compressed stream" in str(error)


def _read_head(uri: str) -> bytes | None:
    """Read a file's head: empty until the first line is complete or fills ``MARK_BYTES``, None if the file is gone."""
    if uri.endswith(_UNREADABLE):
        raise ValueError(
            f"{uri} cannot be unpacked; compress rotated logs as {', '.join(_PACKED)}"
        )
    try:
        with _open_log(uri) as file:
            head = file.read(MARK_BYTES)
    except FileNotFoundError:
        return None
    except OSError as error:
        if not _is_truncated_stream_error(error):
            raise
        return b""
    return head if b"\n" in head or len(head) == MARK_BYTES else b""


def _probe(file: Row, room: int) -> tuple[bool, int, bytes, bool] | None:
    """Compare a file with its ``known`` log and find where a read of at most ``room`` new bytes would stop.

    Return whether it matches, the stop offset, the tail fingerprint there and whether EOF was reached, or None if the
    file is missing. A file that was only renamed is not opened, and one still being compressed reports no data yet.
    """
    known = file.known
    if (
        not file.head
        or known
        and (file.size, file.modified, file.head)
        == (known.size, known.modified, known.head)
    ):
        return known is not None, 0, b"", True
    read_offset = known.stop if known else 0
    try:
        fingerprints = _read_fingerprints(
            file.uri, sorted({read_offset, room, read_offset + room})
        )
    except FileNotFoundError:
        return None
    except OSError as error:
        if not _is_truncated_stream_error(error):
            raise
        return False, 0, b"", True
    is_match = known is not None and (
        fingerprints[read_offset][0] < read_offset
        or fingerprints[read_offset][1] == known.tail
    )
    limit = read_offset + room if is_match else room
    return is_match, *fingerprints[limit], fingerprints[limit][0] < limit


def _read_fingerprints(
    uri: str, offsets: Sequence[int]
) -> dict[int, tuple[int, bytes]]:
    """Map ascending uncompressed offsets to the position reached (capped at EOF) and the tail fingerprint there."""
    fingerprints, position, tail = {}, 0, b""
    with _open_log(uri) as file:
        for offset in offsets:
            end = min(offset, file.size()) if file.seekable() else offset
            if file.seekable() and end - MARK_BYTES > position:
                position = file.seek(end - MARK_BYTES)
            while position < end and (
                chunk := file.read(min(PIECE_BYTES, end - position))
            ):
                position, tail = (
                    position + len(chunk),
                    (tail + chunk[-MARK_BYTES:])[-MARK_BYTES:],
                )
            fingerprints[offset] = position, tail
    return fingerprints


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines of each split, emitting a null line if its file has been deleted, truncated or replaced."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        try:
            for start, lines in _iter_line_chunks(
                split["uri"], split["head"], split["start"], split["stop"]
            ):
                yield lines_to_record_batch(split["file_no"], start, lines)
        except (FileNotFoundError, EOFError):
            yield lines_to_record_batch(
                split["file_no"], split["start"], pa.nulls(1, pa.binary())
            )


def _iter_line_chunks(
    uri: str, head: bytes, start: int, stop: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the lines that end in the byte range ``[start, stop)`` in chunks, each with its start offset."""
    with _open_log(uri) as file:
        if file.seekable():
            yield start, read_lines_in_range(file, start, stop)
            # Check the head last, since the file can be truncated and rewritten while it is open.
            actual_head = file.read_at(len(head), 0)
        else:
            actual_head = file.read(len(head))
            yield from _iter_decompressed_line_chunks(file, actual_head, start, stop)
    if actual_head != head:
        raise FileNotFoundError(uri)


def _iter_decompressed_line_chunks(
    file: pa.NativeFile, text: bytes, start: int, stop: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield line chunks, carrying over only the trailing partial line. ``text`` holds the bytes already read."""
    buffer_offset = 0
    while True:
        if (chunk_end := min(buffer_offset + len(text), stop)) > start:
            yield start, read_lines_in_range(
                pa.BufferReader(text), start - buffer_offset, chunk_end - buffer_offset
            )
            start = chunk_end
        if chunk_end == stop:
            return
        if not (chunk := file.read(PIECE_BYTES)):
            raise EOFError("a log has shrunk while it was read")
        consumed_bytes = max(text.rfind(b"\n"), 0)
        buffer_offset = buffer_offset + consumed_bytes
        text = text[consumed_bytes:] + chunk
