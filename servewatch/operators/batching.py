"""Deterministic batching of each endpoint's predictions, bounded by row count and event time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import when, xxhash64

from servewatch.functions import exprs, named
from servewatch.functions.maps import null_if_empty
from servewatch.functions.times import floor_time
from servewatch.operators.naming import to_named_predictions
from servewatch.runtime.session import shuffle_partitions
from servewatch.scaling.running import OrderedScan, running_sum

_BATCH_KEYS = ("endpoint_id", "bucket_start", "batch_no")


@dataclass(frozen=True)
class BatchLimits:
    """A batch holds at most ``rows`` predictions and spans at most ``seconds``."""

    rows: int
    seconds: int

    def __post_init__(self):
        if self.rows < 1 or self.seconds < 1:
            raise ValueError("batch limits must be positive")


# Default limits for the archive and time series sinks.
ARCHIVE_BATCHES = BatchLimits(rows=10_000, seconds=3_600)
SERIES_BATCHES = BatchLimits(rows=10, seconds=300)


def with_buckets(
    requests: DataFrame, scan: OrderedScan, limits: BatchLimits
) -> DataFrame:
    """Add ``bucket_start``, the request's time bucket, and ``place``, its first prediction's offset in that bucket."""
    bucketed = requests.selectExpr(
        "*", f"{floor_time('event_time', limits.seconds)} AS bucket_start"
    )
    with_counts = scan.running(
        bucketed,
        {"in_bucket": running_sum("prediction_count")},
        within=["bucket_start"],
    )
    return with_counts.selectExpr(
        "* EXCEPT (in_bucket)", "in_bucket - prediction_count AS place"
    )


def split_at_batch_boundaries(requests: DataFrame, size: int) -> DataFrame:
    """Split each request's predictions, starting at offset ``place``, into chunks at multiples of ``size``.

    Each chunk gets its ``batch_no`` and its prediction count, ``piece_rows``.
    """
    end = "(place + prediction_count)"
    batch_numbers = (
        f"explode(sequence(place DIV {size}, ({end} - 1) DIV {size})) AS batch_no"
    )
    chunk_size = f"least({end}, (batch_no + 1) * {size}) - greatest(place, batch_no * {size}) AS piece_rows"
    return requests.selectExpr("*", batch_numbers).selectExpr("*", chunk_size)


def list_batches(bucketed: DataFrame, limits: BatchLimits) -> DataFrame:
    """Return one row per batch, computed from the requests without exploding them into predictions."""
    chunks = split_at_batch_boundaries(
        bucketed.filter("prediction_count > 0"), limits.rows
    )
    return chunks.groupBy(*_BATCH_KEYS).agg(
        *exprs(
            "sum(piece_rows) AS row_count",
            "min(seq) AS first_seq",
            "max(seq) AS last_seq",
            "max_by(event_time, place) AS batch_timestamp",
        )
    )


def to_archive_rows(
    bucketed: DataFrame, limits: BatchLimits, scan: OrderedScan
) -> DataFrame:
    """Return predictions in the archive schema, with the event time of each batch's last row as ``batch_timestamp``.

    Batches are bounded, so each fits safely in one task. A batch's rows are contiguous, so the result can be written
    as is. Requests are shuffled and sorted before being exploded into the much larger prediction rows.
    """
    chunks = split_at_batch_boundaries(
        bucketed.filter("prediction_count > 0"), limits.rows
    )
    slice_to_chunk = "IF(piece_rows = prediction_count, {0}, slice({0}, first_pos + 1, int(piece_rows)))".format
    chunks = chunks.selectExpr(
        "*", f"int(greatest(batch_no * {limits.rows} - place, 0)) AS first_pos"
    )
    chunks = chunks.withColumns(
        named(inputs=slice_to_chunk("inputs"), outputs=slice_to_chunk("outputs"))
    )
    # Partition by endpoint, except for skewed endpoints, which are spread across tasks by batch.
    partition_key = when(scan.is_busy(), xxhash64(*_BATCH_KEYS)).otherwise(
        xxhash64("endpoint_id")
    )
    keyed = chunks.withColumn("writer", partition_key)
    timestamp_col = named(
        batch_timestamp=f"max_by(event_time, place) OVER (PARTITION BY {', '.join(_BATCH_KEYS)}, writer)"
    )
    timestamped = keyed.repartition(
        shuffle_partitions(bucketed.sparkSession), "writer"
    ).withColumns(timestamp_col)
    predictions = to_named_predictions(nullify_empty_maps(timestamped)).withColumns(
        named(pos="first_pos + pos")
    )
    return predictions.drop("batch_no", "piece_rows", "first_pos")


def to_archive_timestamps(bucketed: DataFrame, limits: BatchLimits) -> DataFrame:
    """Return the endpoint, ``batch_timestamp`` and ``event_time`` of ``to_archive_rows`` without reading vectors."""
    chunks = split_at_batch_boundaries(
        bucketed.filter("prediction_count > 0"), limits.rows
    )
    batch_timestamp = f"max_by(event_time, place) OVER (PARTITION BY {', '.join(_BATCH_KEYS)}) AS batch_timestamp"
    event_times = "explode(array_repeat(event_time, int(piece_rows))) AS event_time"
    return chunks.selectExpr("*", batch_timestamp).selectExpr(
        "endpoint_id", "batch_timestamp", event_times
    )


def nullify_empty_maps(predictions: DataFrame) -> DataFrame:
    """Replace empty ``labels``, ``metrics`` and ``entities`` maps with null, as the archive stores them."""
    return predictions.withColumns(
        named(
            **{name: null_if_empty(name) for name in ("labels", "metrics", "entities")}
        )
    )
