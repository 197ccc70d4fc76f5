"""Binary classification models for score calibration, prior shift estimation and input drift detection."""

from datetime import datetime

from pyspark.sql import DataFrame

from servewatch.functions import exprs, named
from servewatch.functions.numeric import clamp, dot, is_finite
from servewatch.learning.estimators import Logistic, PriorShift
from servewatch.learning.fitting import fit
from servewatch.learning.standardizing import STANDARDIZED_FEATURES, robust_scales
from servewatch.operators.archive import deduplicate_predictions, with_is_current
from servewatch.operators.profiles import filter_baselines_by_kind
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import PREDICTION_KEY

# Scores are clipped to [SCORE_MARGIN, 1 - SCORE_MARGIN] before computing the logit.
SCORE_MARGIN = 0.001

# Rows whose event time in epoch seconds is a multiple of this value are held out from training.
HOLDOUT_INTERVAL = 4

# Expressions that extract the loss and coefficients from the ``Logistic`` model vector.
_LOGISTIC_LOSS = "model[1]"
_LOGISTIC_COEFFICIENTS = "slice(model, 3, width - 2)"

_ENDPOINT_KEYS = ["endpoint_id"]


def calibrate(label_counts_df: DataFrame, min_rows: int = 20) -> DataFrame:
    """Fit Platt scaling per endpoint on ``count_labels_by_score`` output, regularized toward the identity mapping."""
    score = clamp("score", f"{SCORE_MARGIN}D", f"{1 - SCORE_MARGIN}D")
    logit = f"ln({score} / (1 - {score})) AS logit"
    points_df = label_counts_df.selectExpr(
        "*", logit, "array(positives, negatives, logit, 1) AS point"
    )
    agg_exprs = exprs(
        "count(*) AS point_count",
        "sum(positives + negatives) AS labeled_count",
        "sum(positives * log1p(exp(-logit)) + negatives * log1p(exp(logit))) AS loss",
    )
    endpoints_df = materialize(
        points_df.groupBy("endpoint_id")
        .agg(*agg_exprs)
        .filter(f"labeled_count >= {min_rows}")
    )
    initial_models_df = endpoints_df.selectExpr(
        "*", *_logistic_init_exprs(prior="array(1D, 0D)")
    )
    return fit(
        points_df,
        initial_models_df,
        _ENDPOINT_KEYS,
        Logistic(penalty=1.0),
        spread_by=["score"],
    ).selectExpr(
        "endpoint_id",
        "labeled_count",
        f"{_LOGISTIC_COEFFICIENTS}[0] AS slope",
        f"{_LOGISTIC_COEFFICIENTS}[1] AS intercept",
        "loss / labeled_count AS loss_before",
        f"least(loss, {_LOGISTIC_LOSS}) / labeled_count AS loss_after",
    )


def estimate_positive_rates(
    archive_df: DataFrame,
    baselines_df: DataFrame,
    tolerance: float = 0.0001,
    max_iterations: int = 30,
) -> DataFrame:
    """Estimate each classifier's current positive rate from its scores and its training class prior."""
    scores_df = archive_df.filter(
        "model_class = 'classifier' AND prediction > 0 AND prediction < 1"
    )
    score_counts_df = materialize(
        scores_df.groupBy("endpoint_id", "prediction").count()
    )
    agg_exprs = exprs(
        "count(*) AS point_count",
        "sum(count) AS score_count",
        "sum(prediction * count) AS score_sum",
    )
    priors_df = (
        filter_baselines_by_kind(baselines_df, "label")
        .filter("mean > 0 AND mean < 1")
        .selectExpr("endpoint_id", "mean")
    )
    endpoints_df = materialize(
        lookup_join(
            score_counts_df.groupBy("endpoint_id").agg(*agg_exprs),
            priors_df,
            _ENDPOINT_KEYS,
        )
    )
    initial_models_df = endpoints_df.selectExpr(
        "*", "2 AS width", "array(mean, mean) AS model"
    )
    points_df = score_counts_df.selectExpr(
        "*", "array(prediction, double(count)) AS point"
    )
    return fit(
        points_df,
        initial_models_df,
        _ENDPOINT_KEYS,
        PriorShift(max_iterations, tolerance),
        spread_by=["prediction"],
    ).selectExpr(
        "endpoint_id",
        "score_count",
        "score_sum / score_count AS mean_score",
        "mean AS training_rate",
        "model[0] AS estimated_rate",
        "iterations",
    )


def score_recency(
    archive_df: DataFrame,
    split_time: datetime,
    min_rows: int = 20,
    penalty: float = 2.0,
) -> DataFrame:
    """Train a domain classifier per endpoint and score the holdout rows.

    The classifier distinguishes inputs at or after ``split_time`` from earlier ones; better separation indicates more
    multivariate drift. Each feature is encoded as its standardized value, its distance from the center and a
    missing-value indicator, so changes in variance are also detected. The last two are scaled down so that
    regularization favors the standardized value.
    """
    id_cols = [*PREDICTION_KEY, "endpoint_id", "is_current"]
    holdout_expr = f"unix_seconds(event_time) % {HOLDOUT_INTERVAL} = 0 AS held_out"
    predictions_df = with_is_current(deduplicate_predictions(archive_df), split_time)
    predictions_df = materialize(
        predictions_df.selectExpr(*id_cols, "named_features", holdout_expr)
    )
    train_df = predictions_df.filter("NOT held_out")
    counts_df = predictions_df.groupBy("endpoint_id").agg(
        *exprs(
            "count_if(NOT held_out) AS point_count",
            "least(count_if(is_current), count_if(NOT is_current)) fewest",
        )
    )
    endpoints_df = lookup_join(
        counts_df.filter(f"fewest >= {min_rows}"),
        robust_scales(train_df),
        _ENDPOINT_KEYS,
        "left",
    )
    endpoints_df = materialize(
        endpoints_df.withColumns(named(scales="coalesce(scales, array())"))
    )
    bounded_z = "z / sqrt(1 + z * z / 4)"
    encoded_feature = f"IF({is_finite('z * z')}, array({bounded_z}, abs({bounded_z}) / 2, 0D), array(0D, 0D, 0.5D))"
    feature_vector = f"array_append(flatten(transform({STANDARDIZED_FEATURES}, z -> {encoded_feature})), 1D)"
    points_df = lookup_join(
        train_df, endpoints_df, _ENDPOINT_KEYS, spread_by=PREDICTION_KEY
    ).selectExpr(
        *id_cols,
        f"concat(array(double(is_current), double(NOT is_current)), {feature_vector}) AS point",
    )
    init_exprs = _logistic_init_exprs(
        prior="array_repeat(0D, 3 * array_size(scales) + 1)"
    )
    initial_models_df = endpoints_df.selectExpr(
        "endpoint_id", "point_count", *init_exprs
    )
    fitted_df = fit(
        points_df,
        initial_models_df,
        _ENDPOINT_KEYS,
        Logistic(penalty, tolerance=1e-4),
        spread_by=PREDICTION_KEY,
    )
    coefficients_df = fitted_df.selectExpr(
        "endpoint_id", f"{_LOGISTIC_COEFFICIENTS} AS coefficients"
    )
    models_df = materialize(
        lookup_join(endpoints_df, coefficients_df, _ENDPOINT_KEYS, "left")
    )
    return lookup_join(
        predictions_df.filter("held_out"),
        models_df,
        _ENDPOINT_KEYS,
        spread_by=PREDICTION_KEY,
    ).selectExpr(
        *id_cols,
        f"1 / (1 + exp(-coalesce({dot('coefficients', feature_vector)}, 0))) AS score",
    )


def _logistic_init_exprs(prior: str) -> list[str]:
    """Return the ``width`` and ``model`` expressions that initialize ``Logistic`` at its prior."""
    initial_losses = "array_repeat(double('Infinity'), 2)"
    return [
        f"array_size({prior}) + 2 AS width",
        f"concat({initial_losses}, {prior}, {prior}, {prior}) AS model",
    ]
