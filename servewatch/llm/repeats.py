"""Exact substring deduplication: remove long byte sequences that repeat in a corpus, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine. Texts are split into segments, keyed so that identical
windows share a key (see ``segments``). Each shard holds complete key groups and gets its own suffix array.

The job finds the *unique* windows and removes the bytes covered by all others. A unique window has a single position,
so results are never joined back to every copy of a frequent passage, and those copies aggregate to one row per task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
)

from servewatch.llm.batches import (
    byte_view,
    lengths_to_offsets,
    iter_slices,
    rebatch_by_key,
)
from servewatch.llm.columns import (
    bind,
    select_before_explode,
    covered_length,
    replace_spans,
    gaps_between,
    merge_spans,
    row_key,
    text_or_empty,
    with_lookup_columns,
)
from servewatch.llm.segments import MIN_WINDOW, anchor_length, split_segments
from servewatch.llm.staging import run_with_cleanup
from servewatch.llm.suffix_array import lcp_array, suffix_array
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join

_POSITION_COLUMNS = ("id_hash", "text_hash", "start")
_WINDOWS_SCHEMA = "id_hash long, text_hash long, start int, end int"

# Number of buckets that the windows of an oversized key are split into per iteration.
_SPLIT_FANOUT = 8


def remove_repeats(
    docs: DataFrame, window: int = 400, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere, even in the same text.

    All occurrences are removed. Matches may overlap, never cross document boundaries, and are computed on the original
    input. Adds ``removed_spans`` (maximal removed ranges of UTF-8 bytes), ``n_removed``, ``kept_bytes``, and
    ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    Nothing is removed from texts that are null, empty or shorter than the window. Duplicate rows count as separate
    occurrences. ``shard_bytes`` is the approximate size of one suffix array and does not affect the result.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"window must be at least {MIN_WINDOW} bytes")
    unique_windows = run_with_cleanup(
        docs, partial(_find_unique_windows, window=window, shard_bytes=shard_bytes)
    )

    def to_byte_spans(repeated_windows: Column) -> Column:
        return merge_spans(
            repeated_windows["start"],
            transform(repeated_windows["end"], lambda end: end + window - 1),
        )

    annotated = with_lookup_columns(
        docs,
        row_key(),
        unique_windows,
        lambda match: {
            "removed_spans": bind(
                _complement_windows(match["spans"], window), to_byte_spans
            )
        },
    )
    spans = col("removed_spans")
    return annotated.withColumns(
        {
            "n_removed": covered_length(spans),
            "kept_bytes": replace_spans(text_or_empty(), spans).cast("binary"),
        }
    ).withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


def _complement_windows(spans: Column, window: int) -> Column:
    """Return the ranges of a text's window start positions that are not in ``spans``."""
    gaps = gaps_between(
        coalesce(spans, array()), octet_length(text_or_empty()) - window + 1
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _find_unique_windows(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return, per row key, the ``spans`` of start positions of windows that occur exactly once."""
    docs = docs.select("doc_id", "text").filter(octet_length(text_or_empty()) >= window)
    texts = docs.select(
        row_key().alias("row"),
        lit(0).alias("start"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    # Most segments have a unique key, so they can be resolved from the key alone, without a suffix array.
    by_key = _build_segments(texts, window, with_bytes=False).groupBy("key")
    key_stats = by_key.agg(
        count("*").alias("copies"),
        *(F.min(name).alias(name) for name in (*_POSITION_COLUMNS, "end")),
    )
    resolved = materialize(_spans_per_row(key_stats.filter("copies = 1")))

    unique_windows = resolved.select("row.*", inline("spans"))
    segments = _build_segments(
        _unresolved_spans(docs, resolved, window), window, with_bytes=True
    )
    bucket_width = window - anchor_length(window) + 1
    while True:
        segments = materialize(_deduplicate_segments(segments))
        key_sizes = segments.groupBy("key").agg(F.sum("size").alias("size"))
        # At a bucket width of 1, keys hash the entire window, so each key has only one distinct segment.
        oversized = materialize(
            key_sizes.filter(f"size > {shard_bytes} AND {bucket_width} > 1").select(
                "key"
            )
        )
        within_limit = lookup_join(
            segments, oversized, ["key"], "left_anti", spread_by=_POSITION_COLUMNS
        )
        unique_windows = unique_windows.unionByName(
            _search_shards(within_limit, window, shard_bytes)
        )
        if oversized.isEmpty():
            return _spans_per_row(unique_windows)
        bucket_width = math.ceil(bucket_width / _SPLIT_FANOUT)
        segments = _split_by_anchor_offset(
            lookup_join(
                segments, oversized, ["key"], "left_semi", spread_by=_POSITION_COLUMNS
            ),
            window,
            bucket_width,
        )


def _spans_per_row(windows: DataFrame) -> DataFrame:
    by_row = windows.groupBy(struct("id_hash", "text_hash").alias("row"))
    return by_row.agg(
        merge_spans(collect_list("start"), collect_list("end")).alias("spans")
    )


def _unresolved_spans(docs: DataFrame, resolved: DataFrame, window: int) -> DataFrame:
    annotated = with_lookup_columns(
        docs,
        row_key(),
        resolved,
        lambda match: {"runs": _complement_windows(match["spans"], window)},
    )
    texts = select_before_explode(
        annotated, row=row_key(), runs=col("runs"), data=text_or_empty().cast("binary")
    )
    chunk_expr = f"substring(data, start + 1, end - start + {window - 1}) AS bytes"
    return texts.select("row", "data", inline("runs")).selectExpr(
        "row", "start", chunk_expr
    )


def _build_segments(chunks: DataFrame, window: int, with_bytes: bool) -> DataFrame:
    """Segment chunks of ``bytes``, each at offset ``start`` of a ``row``. ``lead`` is a segment's anchor offset."""

    def segment_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = byte_view(batch["bytes"])
        segments = split_segments(data, offsets, window)
        shifts = (batch["start"].to_numpy() - offsets[:-1])[segments.text]
        columns = {
            "id_hash": batch["id_hash"].take(segments.text),
            "text_hash": batch["text_hash"].take(segments.text),
            "start": (segments.start + shifts).astype(np.int32),
            "end": (segments.end + shifts).astype(np.int32),
            "key": segments.key,
            "lead": (segments.anchor - segments.start).astype(np.int32),
        }
        if not with_bytes:
            yield pa.record_batch(columns)
            return
        raw = data.tobytes()
        stops = segments.end + window - 1
        for rows in iter_slices(lengths_to_offsets(stops - segments.start)):
            payloads = [
                raw[start:stop]
                for start, stop in zip(
                    segments.start[rows].tolist(), stops[rows].tolist()
                )
            ]
            yield _collapse_adjacent_segments(
                pa.record_batch(columns)[rows].append_column(
                    "bytes", pa.array(payloads, pa.binary())
                )
            )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(byte_view(batch["bytes"])[1]):
                yield from segment_batch(batch[rows])

    schema = f"{_WINDOWS_SCHEMA}, key long, lead int" + (
        ", bytes binary, copies long" if with_bytes else ""
    )
    return chunks.select("row.*", "start", "bytes").mapInArrow(
        segment_partition, schema
    )


def _collapse_adjacent_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse consecutive identical segments, as in a long periodic run, into one row with a ``copies`` count."""
    changed = [
        pc.not_equal(segments[name][1:], segments[name][:-1])
        for name in ("lead", "bytes")
    ]
    run_starts = np.flatnonzero(
        np.append(True, pc.or_(*changed).to_numpy(zero_copy_only=False))
    )
    return segments.take(run_starts).append_column(
        "copies", pa.array(np.diff(run_starts, append=segments.num_rows))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and sum their ``copies``. The position is only valid, and only used, for a single copy."""
    position_aggs = [F.min(name).alias(name) for name in _POSITION_COLUMNS]
    distinct = segments.groupBy("key", "lead", "bytes").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )
    return distinct.withColumn("size", length("bytes"))


def _split_by_anchor_offset(
    segments: DataFrame, window: int, bucket_width: int
) -> DataFrame:
    """Split segments into buckets of ``bucket_width`` adjacent anchor offsets, keyed by the bytes their windows share.

    Identical windows have the same anchor offset, so they still share a key. Windows that only share a common phrase
    or the boundary of a common passage are separated.
    """
    last_start_expr = f"length(bytes) - {window}"
    bucket_expr = f"explode(sequence((lead - ({last_start_expr})) DIV {bucket_width}, lead DIV {bucket_width})) AS class"
    return (
        segments.selectExpr("*", bucket_expr)
        .selectExpr("*", f"int(lead - class * {bucket_width}) AS core")
        .selectExpr(
            "*",
            f"greatest(core - {bucket_width - 1}, 0) AS first",
            f"least(core, {last_start_expr}) AS last",
        )
        .selectExpr(
            f"xxhash64(class, substring(bytes, core + 1, {window - bucket_width + 1})) AS key",
            "lead - first AS lead",
            f"substring(bytes, first + 1, last - first + {window}) AS bytes",
            "copies",
            "id_hash",
            "text_hash",
            "start + first AS start",
        )
    )


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find the ranges of unique windows in deduplicated segments. Each key group must fit in a shard."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "key"):
            # Skip keys whose segments are all duplicated, since they cannot contain a unique window.
            keys = batch["key"].to_numpy()
            candidates = batch.filter(
                np.isin(keys, keys[batch["copies"].to_numpy() == 1])
            )
            key_starts = lengths_to_offsets(
                np.unique(candidates["key"].to_numpy(), return_counts=True)[1]
            )
            for key_slice in iter_slices(
                byte_view(candidates["bytes"])[1][key_starts], shard_bytes
            ):
                yield _find_unique_in_shard(
                    candidates[
                        key_starts[key_slice.start] : key_starts[key_slice.stop]
                    ],
                    window,
                )

    sorted_segments = (
        segments.select("key", "bytes", "copies", *_POSITION_COLUMNS)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return sorted_segments.mapInArrow(search_partition, _WINDOWS_SCHEMA)


def _find_unique_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    text, offsets = byte_view(shard["bytes"])
    segment_ids = np.repeat(np.arange(shard.num_rows), np.diff(offsets))
    # A window that extends past the end of its segment is not a real occurrence in any document.
    occurrences = shard["copies"].to_numpy()[segment_ids] * (
        np.arange(len(text)) + window <= offsets[1:][segment_ids]
    )

    suffixes = suffix_array(text)
    window_ids = np.cumsum(lcp_array(text, suffixes) < window)
    totals = np.empty(len(text))
    totals[suffixes] = np.bincount(window_ids, occurrences[suffixes])[window_ids]

    boundaries = np.flatnonzero(
        np.diff((occurrences == 1) & (totals == 1), prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    positions = shard.select(_POSITION_COLUMNS).take(segment_ids[starts])
    shifts = positions["start"].to_numpy() - offsets[segment_ids[starts]]
    span_columns = [
        (starts + shifts).astype(np.int32),
        (ends + shifts).astype(np.int32),
    ]
    return pa.record_batch(
        [positions["id_hash"], positions["text_hash"], *span_columns],
        [*_POSITION_COLUMNS, "end"],
    )
