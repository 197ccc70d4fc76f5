"""Prediction archive storage: Parquet partitioned by endpoint and batch, with a batch index.

Archives built by ``append_to_archive`` or by a monitor have a catalog, and contain only the batches listed in it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DateType, StructField, StructType

from servewatch.functions.times import to_micros, utc_date
from servewatch.operators.archive import deduplicate_predictions, get_latest_batches
from servewatch.runtime import filesystem
from servewatch.runtime.session import shuffle_partitions
from servewatch.scaling.joins import with_salt
from servewatch.schemas import BATCH_KEY, PREDICTION_ARCHIVE, PREDICTION_KEY
from servewatch.sources.catalog import BatchCatalog
from servewatch.sources.commit_stream import stream_rows
from servewatch.sources.inputs import stream_table
from servewatch.sources.tables import (
    prune_schema,
    publish,
    read_index,
    read_parquet,
    read_partitions,
    read_selected_partitions,
)


def write_archive(predictions: DataFrame, path: str) -> None:
    """Write predictions to a new archive, with one file per batch or several for a very large batch."""
    publish(
        repartition_for_write(predictions),
        path,
        partition_by=BATCH_KEY,
        indexed=True,
        small_folders=True,
    )


def append_to_archive(predictions: DataFrame, path: str, label: str) -> None:
    """Append to the catalog-backed archive at ``path``, creating it if needed. Batches may grow or arrive late.

    Rows become visible once committed to the catalog. Retry an interrupted commit with the same ``label``.
    """
    table = BatchCatalog(predictions.sparkSession, path).table
    table.append(repartition_for_write(predictions), label)
    table.tidy()


def read_archive(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the batches with a timestamp in [``start``, ``end``), pruning all other partitions.

    With an index or a catalog, file listing is also skipped for commits that have no matching batch. A missing archive
    reads as empty. If ``columns`` is given, only those columns and the batch key are read.
    """
    catalog = BatchCatalog(spark, path)
    if catalog.exists():
        return catalog.table.read(*_to_inclusive_micros(start, end), columns=columns)
    schema = prune_schema(PREDICTION_ARCHIVE, columns, BATCH_KEY)
    index = (
        read_index(spark, path, PREDICTION_ARCHIVE, BATCH_KEY) if start or end else None
    )
    if index is None:
        return read_parquet(spark, path, schema).filter(_batch_time_filter(start, end))
    flagged_index = index.withColumn("is_wanted", _batch_time_filter(start, end))
    return read_selected_partitions(
        path, schema, flagged_index, BATCH_KEY, small_folders=True
    ).filter(_batch_time_filter(start, end))


def read_latest_batches(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read each endpoint's latest batch in [``start``, ``end``). With an index, no other batches are scanned."""
    catalog = BatchCatalog(spark, path)
    schema = prune_schema(catalog.table.schema, columns, BATCH_KEY)
    if catalog.exists():
        index = catalog.table.index(
            catalog.table.parts(*_to_inclusive_micros(start, end))
        )
    elif (index := read_index(spark, path, PREDICTION_ARCHIVE, BATCH_KEY)) is None:
        cols_to_drop = set(catalog.table.schema.names).difference(schema.names)
        return get_latest_batches(read_archive(spark, path, start, end)).drop(
            *cols_to_drop
        )
    rank_expr = (
        "rank() OVER (PARTITION BY endpoint_id ORDER BY batch_timestamp DESC) AS age"
    )
    latest_batches = (
        index.filter(_batch_time_filter(start, end))
        .selectExpr("*", rank_expr)
        .filter("age = 1")
    )
    return read_partitions(path, schema, latest_batches, BATCH_KEY, small_folders=True)


def stream_archive(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stream new rows from the archive at ``path``, optionally selecting only ``columns``.

    A catalog-backed archive is read commit by commit, so the stream excludes incomplete commits and batches that
    expired before it reached them. Any other archive is read with a file stream source.
    """
    catalog = BatchCatalog(spark, path)
    if catalog.exists():
        return stream_rows(spark, catalog.table, columns)
    stream_df = stream_table(spark, path, f"{PREDICTION_ARCHIVE}, commit string")
    return stream_df.select(*columns) if columns else stream_df.drop("commit")


def compact_archive(archive: DataFrame, path: str) -> DataFrame:
    """Compact an archive into deduplicated daily partitions at ``path`` and read back the result.

    The source is not modified. Later runs append complete files containing only the predictions missing from ``path``,
    so it is safe to rerun after an interruption or after the source has grown.
    """
    spark = archive.sparkSession
    schema = StructType([*archive.schema, StructField("batch_date", DateType())])
    if not filesystem.exists(spark, path):
        _write_daily(archive, path)
    else:
        existing_keys = read_parquet(spark, path, schema).select(
            struct(*PREDICTION_KEY).alias("held")
        )
        staging_dir = filesystem.staging_path(path)
        _write_daily(
            archive.join(
                existing_keys, struct(*PREDICTION_KEY) == col("held"), "left_anti"
            ),
            staging_dir,
        )
        for partition in filesystem.list_names_descending(
            spark, staging_dir, "batch_date=*"
        ):
            for file_name in filesystem.list_names_descending(
                spark, f"{staging_dir}/{partition}", "part-*"
            ):
                filesystem.rename(
                    spark,
                    f"{staging_dir}/{partition}/{file_name}",
                    f"{path}/{partition}/{file_name}",
                )
    return read_parquet(spark, path, schema)


def repartition_for_write(predictions: DataFrame) -> DataFrame:
    """Repartition by endpoint so the job commit has few directories to merge. Only hot endpoints span several tasks."""
    file_salted_df = with_salt(
        predictions, BATCH_KEY, spread_by=PREDICTION_KEY, name="file"
    )
    writer_salted_df = with_salt(
        file_salted_df,
        ["endpoint_id"],
        spread_by=["batch_timestamp", "file"],
        name="writer",
    )
    repartitioned_df = writer_salted_df.repartition(
        shuffle_partitions(predictions.sparkSession), "endpoint_id", "writer"
    )
    return repartitioned_df.select(*predictions.columns)


def _to_inclusive_micros(
    start: datetime | None, end: datetime | None
) -> tuple[int | None, int | None]:
    """Convert a half-open time range to inclusive bounds in microseconds."""
    return start and to_micros(start), end and to_micros(end) - 1


def _write_daily(archive: DataFrame, path: str) -> None:
    daily_df = deduplicate_predictions(archive).selectExpr(
        "*", f"{utc_date('batch_timestamp')} AS batch_date"
    )
    # Range partitioning balances tasks regardless of daily volume, and lets file statistics prune by endpoint.
    publish(
        daily_df.orderBy("batch_date", *BATCH_KEY, *PREDICTION_KEY),
        path,
        partition_by=["batch_date"],
    )


def _batch_time_filter(start: datetime | None, end: datetime | None) -> Column:
    batch_ts = col("batch_timestamp")
    return (lit(True) if start is None else batch_ts >= start) & (
        lit(True) if end is None else batch_ts < end
    )
