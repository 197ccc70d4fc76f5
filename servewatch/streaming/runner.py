"""Helpers for running streams whose micro-batches write to tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from servewatch.runtime.session import fork_session, shuffle_partitions
from servewatch.runtime.workspace import scratch_space
from servewatch.sources.commit_stream import stream_commits
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import AppendTable, KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"

# Applied unless the caller overrides them: keep state on local disk instead of the heap, and upload only changelogs.
STREAM_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def stream_session(spark: SparkSession) -> SparkSession:
    """Fork a session for streaming, applying ``STREAM_DEFAULTS`` to any config the caller left unset."""
    defaults = {
        key: value
        for key, value in STREAM_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    return fork_session(
        spark,
        {**defaults, "spark.sql.shuffle.partitions": str(shuffle_partitions(spark))},
    )


def trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits a micro-batch on every trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    process: Callable[[DataFrame, str], None],
    last_table: AppendTable | KeyedTable | None = None,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer, checkpointed in ``folder``, that calls ``process`` with each micro-batch and its commit label.

    A micro-batch retried after a failure keeps its label and is skipped if it was already committed to ``last_table``,
    the table that ``process`` writes last. Without ``last_table``, ``process`` must detect previously processed rows
    itself. Any data it materializes is cleaned up when it finishes.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id[:13]}-{batch_id:010d}"
        if last_table is not None and last_table.has(label):
            # The rows are not needed, but the batch must still be evaluated to advance the state store.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_space(batch.sparkSession):
                process(batch, label)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(handle_batch)


def for_each_commit(
    table: ManifestTable,
    folder: str,
    process: Callable[[DataFrame, str], None],
    last_table: AppendTable | KeyedTable,
    columns: Sequence[str] | None = None,
) -> DataStreamWriter:
    """Apply ``for_each_batch`` to a table's appends. ``process`` receives the ``columns`` of a few complete commits."""

    def read_and_process(batch: DataFrame, label: str) -> None:
        if commits := batch.collect():
            labels, lower_bounds, upper_bounds = zip(*commits)
            is_in_batch = col("commit").isin(*labels)
            rows = table.read(
                min(lower_bounds),
                max(upper_bounds),
                lambda index: index.withColumn("is_wanted", is_in_batch),
                columns,
            )
            process(rows, label)

    return for_each_batch(
        stream_commits(stream_session(table.spark), table),
        folder,
        read_and_process,
        last_table,
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
