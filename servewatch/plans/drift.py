"""Jobs that measure drift in inference traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from servewatch.operators import (
    alerts,
    comparisons,
    drift,
    naming,
    report,
    significance,
)
from servewatch.operators.events import to_requests, rejected_events
from servewatch.operators.histograms import as_single_feature
from servewatch.operators.outcomes import final_labels
from servewatch.operators.positions import match_positions
from servewatch.operators.profiles import filter_baselines_by_kind
from servewatch.runtime.workspace import materialize, unique_folder_path
from servewatch.schemas import OUTCOME_KEY, PREDICTION_KEY
from servewatch.sources.archive import read_latest_batches, write_archive
from servewatch.sources.inputs import read_input, read_optional_input
from servewatch.sources.messages import decode_messages
from servewatch.sources.tables import AppendTable, publish_all

# Default cutoff between the reference and current periods in period comparison jobs.
PERIOD_SPLIT = datetime(2025, 3, 8, tzinfo=UTC)


def events_to_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-feature drift against the training baseline, end to end from raw messages.

    Also writes ``rejects`` and ``unmatched_features`` (features present only in the traffic or only in the baseline).
    """
    output = output or unique_folder_path(spark, "drift")
    baselines = _read_baselines(spark, data_dir)
    requests = materialize(
        to_requests(decode_messages(read_input(spark, data_dir, "raw_messages")))
    )
    valid_requests = requests.filter("reject_reason IS NULL")
    feature_names = naming.resolve_feature_names(
        valid_requests, read_optional_input(spark, data_dir, "endpoint_records")
    )
    predictions = naming.to_named_predictions(
        naming.attach_feature_names(valid_requests, feature_names)
    )
    unmatched = drift.feature_coverage(predictions, baselines).filter(
        "only_in IS NOT NULL"
    )
    publish_all(output, rejects=rejected_events(requests), unmatched_features=unmatched)
    return drift.baseline_drift(predictions, baselines)


def latest_batch_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Compute total drift for each endpoint's latest batch. Each scheduled run appends details to ``feature_drift``.

    Reads the partitioned archive at ``archive_path``. If omitted, builds one from the predictions in ``data_dir``.
    """
    if archive_path is None:
        archive_path = unique_folder_path(spark, "archive")
        write_archive(
            read_optional_input(spark, data_dir, "prediction_archive"), archive_path
        )
    latest_batches = read_latest_batches(
        spark, archive_path, columns=[*PREDICTION_KEY, "named_features"]
    )
    result = drift.batch_drift(latest_batches, _read_baselines(spark, data_dir))
    drift_table = AppendTable(
        spark,
        f"{output or unique_folder_path(spark, 'drift')}/feature_drift",
        result.features.schema,
    )
    drift_table.append(result.features, drift_table.next_label("run"))
    return result.endpoints


def feature_position_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a name for each input vector position by matching its distribution to a training feature."""
    records = read_optional_input(spark, data_dir, "endpoint_records")
    return match_positions(
        _read_archive(spark, data_dir), _read_baselines(spark, data_dir), records
    )


def latest_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature, prediction and label drift for each endpoint's latest batch, with weighted totals."""
    batches = materialize(
        read_latest_batches(spark, f"{data_dir}/prediction_archive.parquet")
    )
    baselines, ground_truth, weights = (
        read_input(spark, data_dir, name)
        for name in ("baseline_profiles", "ground_truth", "feature_weights")
    )
    return report.build_batch_report(batches, baselines, ground_truth, weights)


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for each feature against its training baseline."""
    return drift.daily_baseline_drift(
        _read_archive(spark, data_dir), _read_baselines(spark, data_dir)
    )


def drift_significance(
    spark: SparkSession, data_dir: str, draws: int = significance.DEFAULT_DRAWS
) -> DataFrame:
    """Estimate the p-value of the observed baseline drift for each feature and day."""
    baselines = _read_baselines(spark, data_dir)
    daily_histograms = drift.daily_histograms(_read_archive(spark, data_dir), baselines)
    return significance.baseline_significance(daily_histograms, baselines, draws)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction drift for each model against its training baseline."""
    predictions = as_single_feature(_read_archive(spark, data_dir), "prediction")
    return drift.daily_baseline_drift(
        predictions, _read_baselines(spark, data_dir, "prediction")
    ).drop("feature")


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground-truth label drift for each endpoint against its training baseline."""
    labels = as_single_feature(
        final_labels(read_input(spark, data_dir, "ground_truth")), "label"
    )
    drift_metrics = drift.baseline_drift(
        labels, _read_baselines(spark, data_dir, "label"), spread_by=OUTCOME_KEY
    )
    return drift_metrics.drop("feature").withColumnRenamed("value_count", "label_count")


def weighted_drift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank endpoints by drift using owner-defined feature weights, to prioritize retraining."""
    weights = read_input(spark, data_dir, "feature_weights")
    return drift.rank_by_weighted_drift(
        _read_archive(spark, data_dir), _read_baselines(spark, data_dir), weights
    )


def top_drifted_features(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the features with the highest drift in each endpoint's last 24 hours of traffic."""
    return drift.most_drifted_features(
        _read_archive(spark, data_dir), _read_baselines(spark, data_dir), top
    )


def period_drift(
    spark: SparkSession, data_dir: str, split: datetime = PERIOD_SPLIT
) -> DataFrame:
    """Compute drift between traffic before ``split`` and traffic at or after it. No stored baseline is required."""
    return comparisons.compare_periods(_read_archive(spark, data_dir), split)


def rolling_drift(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compare each day with a rolling window of preceding days to detect sudden shifts masked by a stale baseline."""
    daily_histograms = drift.daily_histograms(
        _read_archive(spark, data_dir), _read_baselines(spark, data_dir)
    )
    return comparisons.compare_with_recent_days(daily_histograms, days)


def batch_to_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived batch with the endpoint's previous batch. No stored baseline is required."""
    return comparisons.compare_with_previous_batch(_read_archive(spark, data_dir))


def segment_drift(
    spark: SparkSession, data_dir: str, label: str = "region"
) -> DataFrame:
    """Segment each endpoint's traffic by ``label`` and compare each segment with the remaining traffic."""
    return comparisons.compare_segments(_read_archive(spark, data_dir), label)


def sibling_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise prediction drift between models and versions served by the same function."""
    return comparisons.compare_siblings(_read_archive(spark, data_dir))


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each run of consecutive days on which a feature drifted."""
    return alerts.find_episodes(daily_drift(spark, data_dir))


def drift_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts that overlap in time and share an endpoint or upstream feature, to avoid duplicate tickets."""
    records = read_optional_input(spark, data_dir, "endpoint_records")
    return alerts.group_into_incidents(drift_episodes(spark, data_dir), records)


def drift_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each feature's daily distribution."""
    return alerts.find_change_points(
        drift.daily_histograms(
            _read_archive(spark, data_dir), _read_baselines(spark, data_dir)
        )
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_archive")


def _read_baselines(
    spark: SparkSession, data_dir: str, kind: str = "feature"
) -> DataFrame:
    return filter_baselines_by_kind(
        read_input(spark, data_dir, "baseline_profiles"), kind
    )
