"""Size checks used to choose join and window strategies."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from servewatch.runtime.session import fork_session, shuffle_partitions

# Session config: the maximum number of rows for one key that a single task should process.
ROWS_PER_TASK = "spark.servewatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Session config: the equivalent limit for full request rows in a monitor step, which are wide and sorted several times.
REQUESTS_PER_TASK = "spark.servewatch.requestsPerTask"
DEFAULT_REQUESTS_PER_TASK = 50_000

# Spark measures partitions by compressed size. Rows with long, repeated IDs take ten times that space in a sort.
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_ADVISORY_SIZE_FOR_SORTS = "16m"

# Using more splits than this per shuffle partition does not improve load balancing.
SPLITS_PER_PARTITION = 8

# Compressed on-disk sizes of a narrow row and of the largest hash table that one task may build.
_STORED_BYTES_PER_ROW = 32
_STORED_BYTES_PER_HASH_TABLE = 8 * 2**20


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured maximum number of rows for one key in one task."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def requests_per_task(spark: SparkSession) -> int:
    """Return the configured maximum number of full request rows per task."""
    return int(spark.conf.get(REQUESTS_PER_TASK, str(DEFAULT_REQUESTS_PER_TASK)))


def session_for_requests(spark: SparkSession, n_requests: int) -> SparkSession:
    """Return a session that shuffles ``n_requests`` into partitions of roughly ``requests_per_task`` or fewer."""
    n_tasks = math.ceil(n_requests / requests_per_task(spark))
    if n_tasks <= 1:
        return spark
    overrides = {
        "spark.sql.shuffle.partitions": str(max(n_tasks, shuffle_partitions(spark))),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        _ADVISORY_SIZE: spark.conf.get(_ADVISORY_SIZE, None)
        or _ADVISORY_SIZE_FOR_SORTS,
    }
    return fork_session(spark, overrides)


def rows_per_split(spark: SparkSession) -> int:
    """Return the target size of a hot key split: well below the task limit, as several may hash to the same task."""
    return max(1, rows_per_task(spark) // 16)


def max_splits(spark: SparkSession) -> int:
    """Return the maximum number of hot keys or slices to track. Any beyond it are small relative to an average task."""
    return max(20_000, SPLITS_PER_PARTITION * shuffle_partitions(spark))


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``. Sources of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether everything ``rows`` is computed from is within ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes are used in place of the optimizer's estimate, which ignores how much ``explode`` adds.
    """
    return source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` is small enough for a hash table, which cannot spill to disk."""
    return (
        source_bytes(df)
        <= shuffle_partitions(df.sparkSession) * _STORED_BYTES_PER_HASH_TABLE
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are small enough that no key needs splitting."""
    return source_bytes(df) <= rows_per_task(df.sparkSession) * _STORED_BYTES_PER_ROW


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> pa.Table | None:
    """Return the most frequent keys over the per-task row limit with their counts (``key_rows``), or None if none.

    This costs one partially aggregated pass over the key columns, and returns at most ``max_splits`` rows.
    ``max_rows`` overrides ``rows_per_task``.
    """
    if fits_one_task(df):
        return None
    hot_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") > (max_rows or rows_per_task(df.sparkSession)))
        .orderBy(desc("key_rows"))
        .limit(max_splits(df.sparkSession))
        .toArrow()
    )
    return hot_keys if hot_keys.num_rows else None


def repartition_small_input(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition a small input to parallelize expensive parsing. Large inputs already have enough splits."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if source_bytes(df) >= parallelism * spark._jconf.filesMaxPartitionBytes():
        return df
    return df.repartition(parallelism, *by)
