"""Jobs that fit lightweight models to each endpoint's traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from servewatch.learning import classifiers, clustering, linear
from servewatch.operators.outcomes import compute_auc_and_brier, count_labels_by_score
from servewatch.plans.drift import PERIOD_SPLIT
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.inputs import read_input
from servewatch.sources.tables import publish, publish_all, save


def feature_correlation_shift(
    spark: SparkSession, data_dir: str, split: datetime = PERIOD_SPLIT
) -> DataFrame:
    """Compare feature correlations before and after ``split`` to detect drift that univariate histograms miss."""
    return linear.correlation_shift(_read_archive(spark, data_dir), split)


def learned_feature_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate feature importance with ridge regression and write ``feature_weights`` for weighted drift."""
    output = output or unique_folder_path(spark, "weights")
    coefficients = save(
        linear.ridge_weights(_read_archive(spark, data_dir)), f"{output}/coefficients"
    )
    publish(
        coefficients.select("endpoint_id", "feature", "weight"),
        f"{output}/feature_weights",
    )
    return coefficients


def input_outlier_scores(
    spark: SparkSession, data_dir: str, split: datetime = PERIOD_SPLIT
) -> DataFrame:
    """Compute outlier scores for inputs at or after ``split``, relative to the endpoint's earlier inputs."""
    return linear.outlier_scores(_read_archive(spark, data_dir), split).drop("item")


def kmeans_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adaptive bins for each feature using one-dimensional k-means."""
    return clustering.kmeans_bins(_read_archive(spark, data_dir))


def input_cluster_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = PERIOD_SPLIT,
) -> DataFrame:
    """Cluster each endpoint's inputs, writing centroids to ``centres`` and per-period proportions to ``shares``."""
    output = output or unique_folder_path(spark, "clusters")
    result = clustering.cluster_inputs(_read_archive(spark, data_dir), split)
    publish_all(output, centres=result.centres, shares=result.shares)
    return result.assignments.drop("item")


def drift_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = PERIOD_SPLIT,
) -> DataFrame:
    """Score held-out inputs with a domain classifier that separates the current period from the reference period.

    Writes each endpoint's ``held_out_auc`` as its drift metric.
    """
    output = output or unique_folder_path(spark, "classifier")
    scores = save(
        classifiers.score_recency(_read_archive(spark, data_dir), split),
        f"{output}/scores",
    )
    publish(
        compute_auc_and_brier(count_labels_by_score(scores, "score", "is_current")),
        f"{output}/held_out_auc",
    )
    return scores.drop("item")


def label_shift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's current positive class rate before ground-truth labels are available."""
    baselines = read_input(spark, data_dir, "baseline_profiles")
    rates = classifiers.estimate_positive_rates(
        _read_archive(spark, data_dir), baselines
    )
    return rates.withColumnRenamed("iterations", "rounds")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_archive")
