"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from servewatch.runtime import filesystem
from servewatch.schemas import INPUT_TABLES
from servewatch.sources.tables import FOLDER_TIME_ZONE, read_parquet

# Session config: the maximum total size of the input files in one micro-batch, in bytes.
BYTES_PER_MICRO_BATCH = "spark.servewatch.bytesPerMicroBatch"
DEFAULT_BYTES_PER_MICRO_BATCH = 64 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Fails if the table is missing."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table that a new installation may not have yet, returning an empty DataFrame if it is missing."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the files of an input table in no particular order. Fails if the table is missing."""
    return stream_table(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or directory in size-limited micro-batches. Files may be added but must be immutable."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    reader = file_stream(spark, schema).option(
        "maxBytesPerTrigger", bytes_per_micro_batch(spark)
    )
    folder, name = posixpath.split(filesystem.escape_glob(path.rstrip("/")))
    # A file stream only accepts a single file if its path is written as a glob pattern.
    return reader.parquet(
        f"{folder or '.'}/{{{name}}}" if filesystem.is_file(spark, path) else path
    )


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFileAge="36500d", **FOLDER_TIME_ZONE
    )


def bytes_per_micro_batch(spark: SparkSession) -> int:
    """Return the session's maximum input size per micro-batch, in bytes."""
    return int(
        spark.conf.get(BYTES_PER_MICRO_BATCH, str(DEFAULT_BYTES_PER_MICRO_BATCH))
    )
