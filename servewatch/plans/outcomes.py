"""Jobs that evaluate models against delayed ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from servewatch.learning.classifiers import calibrate
from servewatch.operators import outcomes
from servewatch.plans.drift import daily_drift
from servewatch.sources.inputs import read_input


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily error and, for classifiers, accuracy."""
    return outcomes.daily_performance(_read_labeled_predictions(spark, data_dir))


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score for each classifier."""
    return outcomes.compute_auc_and_brier(_classifier_label_counts(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the slope and intercept that map each classifier's scores to calibrated probabilities."""
    return calibrate(_classifier_label_counts(spark, data_dir))


def drift_versus_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature's daily drift with its model's daily error."""
    return outcomes.correlate_drift_with_error(
        daily_drift(spark, data_dir), model_performance(spark, data_dir)
    )


def _read_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.labeled_predictions(
        read_input(spark, data_dir, "prediction_archive"),
        read_input(spark, data_dir, "ground_truth"),
    )


def _classifier_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.count_labels_by_score(
        _read_labeled_predictions(spark, data_dir).filter("is_binary"),
        "prediction",
        "label = 1",
    )
