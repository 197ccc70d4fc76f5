"""Jobs that measure drift between exported profile documents."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from servewatch.functions import distances
from servewatch.operators import report
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.inputs import read_input
from servewatch.sources.profile_documents import import_documents
from servewatch.sources.tables import publish, publish_all

EXTRA_METRICS = {"jsd": distances.jensen_shannon, "ks": distances.kolmogorov_smirnov}


def profile_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load YAML and JSON profiles as one histogram per row, writing parse failures and reasons to ``unreadable``."""
    output = output or unique_folder_path(spark, "documents")
    documents = _read_parsed_documents(spark, data_dir)
    publish(report.unreadable_documents(documents), f"{output}/unreadable")
    return report.document_histograms(documents)


def align_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each current histogram with its baseline for a bin-by-bin comparison."""
    return report.align_bins(_read_document_pairs(spark, data_dir))


def feature_set_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return feature mismatches between each profile and its baseline. With ``strict``, any mismatch fails the job."""
    return report.feature_mismatches(_read_document_pairs(spark, data_dir), strict)


def drift_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three standard distance metrics per feature between each current profile and its baseline."""
    return report.feature_distances(_read_document_pairs(spark, data_dir))


def drift_kld_settings(
    spark: SparkSession,
    data_dir: str,
    zero_substitute: float = 0.001,
    cap: float = 10.0,
) -> DataFrame:
    """Compute symmetric KL divergence with both empty-bin strategies: zero substitution and capping infinite values."""
    metrics = {
        "one_sided_bins": distances.one_sided_bins,
        "kld_scaled": partial(distances.symmetric_kl, zero_substitute=zero_substitute),
        "kld_capped": partial(distances.symmetric_kl, zero_substitute=0, cap=cap),
    }
    return report.feature_distances(_read_document_pairs(spark, data_dir), metrics)


def custom_drift_metric(
    spark: SparkSession,
    data_dir: str,
    metrics: Mapping[str, distances.Metric] = EXTRA_METRICS,
) -> DataFrame:
    """Compute per-feature values and totals of custom ``metrics`` for each current profile."""
    feature_drift = report.feature_distances(
        _read_document_pairs(spark, data_dir), metrics
    )
    scoped_drift = report.with_scopes(
        feature_drift, label_column=None, prediction_column=None
    )
    return report.to_report_rows(scoped_drift, ["doc_id", "endpoint_id"], list(metrics))


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label_column: str | None = "label",
    prediction_column: str | None = "prediction",
    weights: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report feature, label and prediction drift per endpoint, with sums, means and weighted totals.

    ``weights`` defaults to the feature weights in ``data_dir``. Inputs that cannot be compared are written to
    ``mismatches`` and ``unreadable``. With ``strict``, any mismatch fails the job.
    """
    output = output or unique_folder_path(spark, "report")
    weights = (
        read_input(spark, data_dir, "feature_weights") if weights is None else weights
    )
    result = report.build_report(
        _read_parsed_documents(spark, data_dir),
        weights,
        label_column,
        prediction_column,
        strict=strict,
    )
    publish_all(output, mismatches=result.mismatches, unreadable=result.unreadable)
    return result.rows


def _read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return import_documents(read_input(spark, data_dir, "profile_documents"))


def _read_document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.pair_documents(_read_parsed_documents(spark, data_dir))
