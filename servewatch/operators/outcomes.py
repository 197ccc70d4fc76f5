"""Evaluate predictions against delayed ground-truth labels."""

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.numeric import clamp, is_finite
from servewatch.functions.times import utc_date
from servewatch.operators.drift import round_for_comparison
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.running import OrderedScan, running_sum
from servewatch.schemas import FEATURE_KEY, OUTCOME_KEY


def valid_feedback(feedback: DataFrame) -> DataFrame:
    """Return the feedback rows with non-null key columns and a finite label."""
    return feedback.filter(
        " AND ".join(
            [is_finite("label"), *(f"{key} IS NOT NULL" for key in OUTCOME_KEY)]
        )
    )


def final_labels(feedback: DataFrame) -> DataFrame:
    """Return the latest valid ``label`` per prediction, so corrections supersede earlier labels."""
    latest_label = exprs("max_by(label, struct(labeled_at, feedback_id)) AS label")
    return valid_feedback(feedback).groupBy(*OUTCOME_KEY).agg(*latest_label)


def labeled_predictions(archive: DataFrame, feedback: DataFrame) -> DataFrame:
    """Join finite predictions to their final labels, deduplicating resent requests by keeping the first.

    ``is_binary`` marks classifier predictions whose label is 0 or 1. Both sides are deduplicated by key before
    the join, so duplicates and corrections cannot cause skew.
    """
    prediction_struct = (
        "struct(prediction, event_time, model_class <=> 'classifier' AS is_classifier)"
    )
    deduplicated = archive.groupBy(*OUTCOME_KEY).agg(
        *exprs(f"min_by({prediction_struct}, struct(seq, item)) AS first")
    )
    # Both aggregations output rows sorted by the join key, so a sort-merge join needs no extra shuffle or sort.
    joined = deduplicated.filter(is_finite("first.prediction")).join(
        final_labels(feedback).hint("merge"), list(OUTCOME_KEY)
    )
    is_binary = "first.is_classifier AND label IN (0, 1) AS is_binary"
    return joined.selectExpr(
        *OUTCOME_KEY, "first.prediction", "first.event_time", "label", is_binary
    )


def daily_performance(labeled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute MAE, RMSE and binary accuracy per endpoint and UTC day; scores >= ``threshold`` predict class 1."""
    return labeled.groupBy(
        *exprs("endpoint_id", f"{utc_date('event_time')} AS event_date")
    ).agg(
        *exprs(
            "count(*) AS labeled_count",
            "avg(abs(prediction - label)) AS mae",
            "sqrt(avg(pow(prediction - label, 2))) AS rmse",
            "count_if(is_binary) AS binary_count",
            f"avg(double((prediction >= {threshold}D) = (label = 1))) FILTER (WHERE is_binary) AS accuracy",
        )
    )


def count_labels_by_score(
    df: DataFrame, score_expr: str, is_positive: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per endpoint and distinct ``score``."""
    count_aggs = exprs(
        f"count_if({is_positive}) AS positives",
        f"count_if(NOT ({is_positive})) AS negatives",
    )
    return materialize(
        df.groupBy(*exprs("endpoint_id", f"{score_expr} AS score")).agg(*count_aggs)
    )


def compute_auc_and_brier(label_counts: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and Brier score per endpoint from the output of ``count_labels_by_score``.

    A cumulative count of negatives below each score avoids pairwise comparison. Ties count as 0.5.
    """
    scan = OrderedScan.plan(label_counts, "endpoint_id", ["score"])
    cumulative_counts = scan.running(label_counts, {"so_far": running_sum("negatives")})
    return cumulative_counts.groupBy("endpoint_id").agg(
        *exprs(
            "sum(positives) AS positive_count",
            "sum(negatives) AS negative_count",
            "try_divide(sum(positives * (so_far - negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc",
            "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)) / sum(positives + negatives) AS brier",
        )
    )


def correlate_drift_with_error(
    daily_drift: DataFrame, performance: DataFrame, min_days: int = 5
) -> DataFrame:
    """Compute the Pearson correlation between each feature's daily total variation distance and its model's MAE."""
    daily_metrics = lookup_join(
        daily_drift.filter("tvd IS NOT NULL"),
        performance,
        ["endpoint_id", "event_date"],
    )
    correlation = clamp(
        "try_divide(covar_pop(tvd, mae), stddev_pop(tvd) * stddev_pop(mae))", -1, 1
    )
    summary_aggs = exprs(
        "int(count(*)) AS day_count",
        "avg(tvd) AS mean_tvd",
        "avg(mae) AS mean_mae",
        f"IF(min(tvd) < max(tvd) AND min(mae) < max(mae), {correlation}, NULL) AS correlation",
    )
    rounded = daily_metrics.selectExpr(
        *FEATURE_KEY,
        f"{round_for_comparison('tvd')} AS tvd",
        f"{round_for_comparison('mae')} AS mae",
    )
    return (
        rounded.groupBy(*FEATURE_KEY)
        .agg(*summary_aggs)
        .filter(f"day_count >= {min_days}")
    )
