"""Build batches that close when full or after a fixed timeout from opening, measured in arrival time.

Each batch boundary depends on the previous one, so batching is inherently sequential. However, count-based boundaries
can be computed arithmetically, and only timeouts shift them. Each endpoint's predictions are therefore split into
blocks the size of a full batch. A batch ends in the block where it opens or in the next, so it can time out only if
those two span the timeout. Only these blocks are scanned sequentially: a few per timeout period, regardless of traffic.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from servewatch.functions import exprs, named
from servewatch.functions.times import MICROS_PER_SECOND
from servewatch.operators.activity import plan_arrival_scan
from servewatch.operators.batching import BatchLimits, split_at_batch_boundaries
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.running import (
    OrderedScan,
    running_max_exclusive,
    running_last,
    running_sum,
)
from servewatch.schemas import ARRIVAL

_TIMEOUTS_SCHEMA = pa.schema(
    {"endpoint_id": pa.string(), "place": pa.int64(), "skipped": pa.int64()}
)

# Number of requests initially searched for the next batch start. The lookahead grows until one is found.
_INITIAL_LOOKAHEAD = 256


def with_monotonic_received_at(messages: DataFrame, start_micros: int = 0) -> DataFrame:
    """Replace ``received_at`` with its running maximum, bounded below by ``start_micros`` (Unix epoch microseconds)."""
    # A constant key makes all rows one sequence, which the scan splits into slices like any other hot key.
    keyed = messages.selectExpr("*", "0 AS feed")
    scanned = OrderedScan.plan(keyed, "feed", ARRIVAL).running(
        keyed, {"latest": running_max_exclusive("received_at")}
    )
    updated_cols = named(
        received_at=f"greatest(received_at, latest, timestamp_micros({start_micros}))"
    )
    return scanned.withColumns(updated_cols).select(*messages.columns)


def build_batches(
    requests: DataFrame, open_batches: DataFrame, limits: BatchLimits
) -> DataFrame:
    """Return the open or closed batches that ``requests`` extend or start, resuming from each endpoint's open batch."""
    return summarize_batches(
        assign_request_positions(requests, open_batches, limits), limits
    )


def assign_request_positions(
    requests: DataFrame, open_batches: DataFrame, limits: BatchLimits
) -> DataFrame:
    """Assign each request the position (``place``) of its first prediction.

    An open batch is treated as a request with a null ``seq``. Batch n starts at n times the row limit. A timeout skips
    its batch's unused positions, so later batches stay aligned to multiples of the limit.
    """
    positions = materialize(
        _with_positions(requests.where("prediction_count > 0"), open_batches, limits)
    )
    joined = lookup_join(
        positions,
        materialize(_find_timeouts(positions, limits)),
        ["endpoint_id", "place"],
        "left",
    )
    shifted = OrderedScan.plan(positions, "endpoint_id", ["place"]).running(
        joined, {"shift": running_last("skipped")}
    )
    return shifted.withColumns(named(place="place + coalesce(shift, 0)")).select(
        *positions.columns
    )


def summarize_batches(positions: DataFrame, limits: BatchLimits) -> DataFrame:
    """Aggregate the output of ``assign_request_positions`` into one row per batch."""
    segments = split_at_batch_boundaries(positions, limits.rows)
    return segments.groupBy("endpoint_id", "batch_no").agg(
        *exprs(
            "min_by(received_at, place) AS opened_at",
            "sum(piece_rows) AS row_count",
            "max_by(event_time, place) AS batch_timestamp",
        )
    )


def _with_positions(
    requests: DataFrame, open_batches: DataFrame, limits: BatchLimits
) -> DataFrame:
    """Add the position (``place``) of each request's first prediction, treating the open batch as the first request."""
    active = lookup_join(
        open_batches,
        requests.select("endpoint_id").distinct(),
        ["endpoint_id"],
        "left_semi",
    )
    resumed = active.selectExpr(
        "endpoint_id",
        f"batch_no * {limits.rows} AS place",
        "row_count AS prediction_count",
        "opened_at AS received_at",
        "batch_timestamp AS event_time",
    )
    start_offsets = open_batches.selectExpr(
        "endpoint_id", f"batch_no * {limits.rows} + row_count AS taken"
    )
    running_counts = plan_arrival_scan(requests).running(
        requests, {"so_far": running_sum("prediction_count")}
    )
    return (
        lookup_join(running_counts, start_offsets, ["endpoint_id"], "left", ARRIVAL)
        .selectExpr("*", "coalesce(taken, 0) + so_far - prediction_count AS place")
        .selectExpr(*resumed.columns, *ARRIVAL)
        .unionByName(resumed, allowMissingColumns=True)
    )


def _find_timeouts(positions: DataFrame, limits: BatchLimits) -> DataFrame:
    """Find requests that open a batch after a timeout, with the cumulative number of ``skipped`` positions."""
    timeout = limits.seconds * MICROS_PER_SECOND
    segments = split_at_batch_boundaries(positions, limits.rows).selectExpr(
        "endpoint_id",
        "batch_no AS block",
        "place",
        "prediction_count",
        "unix_micros(received_at) AS time",
    )
    window_spec = "PARTITION BY endpoint_id ORDER BY block"
    span_expr = f"max(latest) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) - earliest"
    candidate_blocks = (
        segments.groupBy("endpoint_id", "block")
        .agg(*exprs("min(time) AS earliest", "max(time) AS latest"))
        .selectExpr("*", f"{span_expr} >= {timeout} AS is_slow")
        .selectExpr(
            "*", f"max(is_slow) OVER ({window_spec} ROWS 1 PRECEDING) AS is_needed"
        )
        .where("is_needed")
    )
    return (
        lookup_join(segments, candidate_blocks, ["endpoint_id", "block"], "left_semi")
        .drop("block")
        .repartition("endpoint_id")
        .sortWithinPartitions("endpoint_id", "place")
        .mapInArrow(
            partial(_scan_for_timeouts, size=limits.rows, timeout=timeout),
            from_arrow_schema(_TIMEOUTS_SCHEMA),
        )
    )


def _scan_for_timeouts(
    batches: Iterator[pa.RecordBatch], size: int, timeout: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted requests for timeouts, jumping from one batch start to the next.

    The input has gaps where blocks were filtered out; a batch that opens in a gap cannot time out. A request that spans
    two blocks appears twice, and its second occurrence is a no-op.
    """
    current_endpoint = None
    for batch in batches:
        positions, counts, times = (
            batch[name].to_numpy() for name in ("place", "prediction_count", "time")
        )
        runs = pc.run_end_encode(batch["endpoint_id"])
        timeouts = []
        row = 0
        for endpoint, run_end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist()
        ):
            if endpoint != current_endpoint:
                current_endpoint = endpoint
                skipped = 0
                open_batch = -1
                opened_at = 0
            lookahead = _INITIAL_LOOKAHEAD
            while row < run_end:
                window = slice(row, min(row + lookahead, run_end))
                starts = positions[window] + skipped
                timed_out = (starts // size == open_batch) & (
                    times[window] - opened_at >= timeout
                )
                opens_batch = timed_out | (
                    (starts + counts[window] - 1) // size * size >= starts
                )
                if not opens_batch.any():
                    row, lookahead = window.stop, 4 * lookahead
                    continue
                row = row + opens_batch.argmax()
                lookahead = _INITIAL_LOOKAHEAD
                if timed_out[row - window.start]:
                    skipped = (open_batch + 1) * size - positions[row]
                    timeouts.append((endpoint, positions[row], skipped))
                open_batch = (positions[row] + skipped + counts[row] - 1) // size
                opened_at = times[row]
                row += 1
        yield pa.RecordBatch.from_struct_array(
            pa.array(timeouts, pa.struct(_TIMEOUTS_SCHEMA))
        )
