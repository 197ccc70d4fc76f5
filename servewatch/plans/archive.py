"""Jobs that read, export and maintain the prediction archive."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from servewatch.functions import exprs
from servewatch.functions.maps import map_size
from servewatch.functions.times import utc_date
from servewatch.operators import archive
from servewatch.runtime.workspace import materialize, unique_folder_path
from servewatch.schemas import BATCH_KEY, PREDICTION_KEY
from servewatch.sources.archive import (
    compact_archive,
    read_archive,
    read_latest_batches,
    write_archive,
)
from servewatch.sources.inputs import read_input

SCAN_START = datetime(2025, 3, 8, tzinfo=UTC)
SCAN_END = datetime(2025, 3, 11, tzinfo=UTC)


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each endpoint's latest batch, or an empty DataFrame if the archive does not exist yet."""
    batches = read_latest_batches(spark, f"{data_dir}/prediction_archive.parquet")
    named_count = f"{map_size('named_features')} AS named_count"
    return batches.selectExpr(
        *BATCH_KEY, "seq", "pos", "event_time", "request_id", "prediction", named_count
    )


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Write predictions to ``archive``, partitioned by batch, and summarize the batches in a time range."""
    path = f"{output or unique_folder_path(spark, 'archive')}/archive"
    write_archive(read_input(spark, data_dir, "prediction_archive"), path)
    columns = [*PREDICTION_KEY, "request_id", "event_time", "named_features"]
    return archive.describe_batches(
        materialize(read_archive(spark, path, start, end, columns))
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archive into deduplicated daily files under ``compacted`` and compare row counts before and after."""
    output = output or unique_folder_path(spark, "archive")
    source = read_input(spark, data_dir, "prediction_archive")
    keys = ["endpoint_id", "batch_date"]
    batch_dates = source.selectExpr(
        "endpoint_id", f"{utc_date('batch_timestamp')} AS batch_date"
    )
    counts_before = batch_dates.groupBy(*keys).agg(*exprs("count(*) AS rows_before"))
    aggs = exprs(
        "count(*) AS rows_after",
        "count(DISTINCT batch_timestamp) AS batch_count",
        f"sum({map_size('named_features')}) AS named_values",
    )
    return counts_before.join(
        compact_archive(source, f"{output}/compacted").groupBy(*keys).agg(*aggs), keys
    )


def expand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each row's feature values to a common column order per endpoint."""
    aligned = archive.align_features(read_input(spark, data_dir, "prediction_archive"))
    return aligned.select("seq", "pos", *BATCH_KEY, "column_names", "column_values")


def select_and_unpack_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (
        "latency",
        "prediction",
        "metrics",
        "named_features",
        "outcome",
    ),
    unpack: Sequence[str] = ("metrics", "named_features"),
) -> DataFrame:
    """Export the selected ``fields`` of each prediction as name-value pairs, flattening the maps in ``unpack``."""
    predictions = archive.deduplicate_predictions(
        read_input(spark, data_dir, "prediction_archive")
    )
    return archive.to_name_value_records(
        predictions, ["seq", "pos", "endpoint_id"], fields, unpack
    )
