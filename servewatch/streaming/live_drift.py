"""Drift tables that are updated incrementally as data arrives.

Each row stores the histogram used to compute its distance metrics. A micro-batch's histograms are merged with the
matching stored histograms, and only the affected rows are recomputed and upserted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch.functions import exprs
from servewatch.functions.distances import STANDARD_METRICS
from servewatch.functions.numeric import sum_histograms
from servewatch.functions.times import SECONDS_PER_HOUR, floor_time
from servewatch.operators import naming
from servewatch.operators.drift import (
    baseline_drift,
    compare_with_baselines,
    non_empty_baselines,
)
from servewatch.operators.events import valid_requests
from servewatch.operators.histograms import count_histograms
from servewatch.operators.values import with_plain_numbers
from servewatch.runtime.session import run_concurrently
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import ARRIVAL, BATCH_KEY, NUMBERED_BATCH_KEY, PREDICTION_KEY
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import AppendTable, KeyedTable
from servewatch.streaming.runner import for_each_batch, for_each_commit

_MEANS = [f"avg({metric}) AS {metric}_mean" for metric in STANDARD_METRICS]


class HourlyDrift:
    """Maintains feature drift per endpoint and UTC hour in ``table``, computed directly from events."""

    SCHEMA = """
        endpoint_id string, hour_start timestamp, feature string, value_count bigint,
        tvd double, hellinger double, kld double, counts array<bigint>
    """

    def __init__(
        self, spark: SparkSession, folder: str, records: DataFrame, baselines: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self.baselines = baselines
        self.table = KeyedTable(
            spark,
            f"{folder}/drift",
            self.SCHEMA,
            ["endpoint_id", "hour_start", "feature"],
        )
        self._registered = records.select("endpoint_id", "feature_names")
        self._generated = KeyedTable(
            spark, f"{folder}/names", self._registered.schema, ["endpoint_id"]
        )

    def stream(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Micro-batches must arrive in ``seq`` order, as generated feature names depend on it."""
        hour_sql = f"{floor_time('event_time', SECONDS_PER_HOUR)} AS hour_start"
        columns = [
            *ARRIVAL,
            "endpoint_id",
            hour_sql,
            "inputs",
            "outputs",
            "prediction_count",
        ]
        return for_each_batch(
            valid_requests(events).selectExpr(*columns),
            self.folder,
            self._process,
            self.table,
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        requests = materialize(batch, self.spark)
        generated_names = self._generated.read()
        known_names = generated_names.unionByName(
            self._registered.join(generated_names, "endpoint_id", "left_anti")
        )
        feature_names = naming.resolve_feature_names(requests, known_names)
        predictions = naming.to_named_predictions(
            naming.attach_feature_names(requests, feature_names)
        )
        new_histograms, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                count_histograms(
                    predictions, self.baselines, ["endpoint_id"], by=["hour_start"]
                )
            ),
            lambda: self._generated.upsert(
                naming.generated_name_updates(feature_names), label
            ),
        )
        stored = self.table.read_for(new_histograms, "hour_start").selectExpr(
            *new_histograms.columns
        )
        merged = _add_histograms(new_histograms.unionByName(stored), self.table.key)
        self.table.upsert(compare_with_baselines(merged, self.baselines), label)


class BatchDriftHistory:
    """Maintains the mean drift per archive batch in ``table``. A batch's files may arrive at different times."""

    INPUT_COLUMNS = (*BATCH_KEY, *PREDICTION_KEY, "named_features")
    SCHEMA = """
        endpoint_id string, batch_timestamp timestamp, row_count bigint, measured_features int,
        tvd_mean double, hellinger_mean double, kld_mean double,
        histograms array<struct<feature: string, value_count: bigint, counts: array<bigint>>>
    """

    def __init__(self, spark: SparkSession, folder: str, baselines: DataFrame):
        self.spark = spark
        self.folder = folder
        self.baselines = non_empty_baselines(baselines)
        self.table = KeyedTable(spark, f"{folder}/history", self.SCHEMA, BATCH_KEY)

    def stream(self, archive: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Its checkpoint tracks processed files so they are not read again."""
        return for_each_batch(
            archive.select(*self.INPUT_COLUMNS), self.folder, self._process, self.table
        )

    def follow(self, archive: ManifestTable) -> DataStreamWriter:
        """Build the stream writer for a catalog-backed archive, consuming commits instead of files."""
        return for_each_commit(
            archive, self.folder, self._process, self.table, self.INPUT_COLUMNS
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        rows = materialize(
            with_plain_numbers(batch.select(*self.INPUT_COLUMNS)), self.spark
        )
        stored = self.table.read_for(
            rows.select(*BATCH_KEY).distinct(), "batch_timestamp"
        )
        new_histograms = count_histograms(
            rows, self.baselines, ["endpoint_id"], by=["batch_timestamp"]
        )
        histograms = new_histograms.unionByName(
            stored.selectExpr(*BATCH_KEY, "inline(histograms)")
        )
        merged = materialize(_add_histograms(histograms, [*BATCH_KEY, "feature"]))
        aggregates = exprs(
            *_MEANS, "collect_list(struct(feature, value_count, counts)) AS histograms"
        )
        feature_drift = compare_with_baselines(
            merged, self.baselines, spread_by=["batch_timestamp"]
        )
        partial_counts = rows.selectExpr(*BATCH_KEY, "1L AS row_count").unionByName(
            stored.select(*BATCH_KEY, "row_count")
        )
        row_counts = partial_counts.groupBy(*BATCH_KEY).agg(
            *exprs("sum(row_count) AS row_count")
        )
        history = lookup_join(
            row_counts,
            feature_drift.groupBy(*BATCH_KEY).agg(*aggregates),
            BATCH_KEY,
            "left",
        )
        self.table.upsert(
            history.selectExpr(
                "*", "coalesce(array_size(histograms), 0) AS measured_features"
            ),
            label,
        )


class ClosedBatchDrift:
    """Appends to ``table`` the mean drift of each batch that a monitor closes.

    A closed batch arrives in a single commit, so its drift is computed once from its rows and no histograms are stored.
    """

    SCHEMA = """
        endpoint_id string, batch_no bigint, batch_timestamp timestamp, row_count bigint, measured_features int,
        tvd_mean double, hellinger_mean double, kld_mean double
    """

    def __init__(self, spark: SparkSession, folder: str, baselines: DataFrame):
        self.folder = folder
        self.baselines = non_empty_baselines(baselines)
        self.table = AppendTable(spark, f"{folder}/drift", self.SCHEMA)

    def follow(self, archive: ManifestTable) -> DataStreamWriter:
        """Build the stream writer for the archive of a monitor that keeps its batches open."""
        columns = ["batch_no", *PREDICTION_KEY, "named_features"]
        return for_each_commit(archive, self.folder, self._process, self.table, columns)

    def _process(self, committed_rows: DataFrame, label: str) -> None:
        batch_cols = [*NUMBERED_BATCH_KEY, "batch_timestamp"]
        rows = materialize(
            with_plain_numbers(
                committed_rows.select(*batch_cols, *PREDICTION_KEY, "named_features")
            )
        )
        feature_drift = baseline_drift(rows, self.baselines, by=["batch_no"])
        means = feature_drift.groupBy(*NUMBERED_BATCH_KEY).agg(
            *exprs("int(count(*)) AS measured_features", *_MEANS)
        )
        row_counts = rows.groupBy(*batch_cols).agg(*exprs("count(*) AS row_count"))
        self.table.append(
            lookup_join(row_counts, means, NUMBERED_BATCH_KEY, "left").fillna(
                0, ["measured_features"]
            ),
            label,
        )


def _add_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum histograms by key. Each key has at most two: one stored and one new."""
    sums = exprs(
        "sum(value_count) AS value_count",
        f"{sum_histograms('collect_list(counts)')} AS counts",
    )
    return histograms.groupBy(*keys).agg(*sums)
