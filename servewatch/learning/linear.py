"""Correlations, ridge weights and Mahalanobis distances computed from second moments.

Features are standardised by the mean and population standard deviation of their finite values. Missing values
are imputed with the mean.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.numeric import array_sum, dot, is_finite
from servewatch.learning.moments import MOMENTS, feature_moments
from servewatch.learning.standardizing import STANDARDIZED_FEATURES
from servewatch.operators.archive import deduplicate_predictions, with_is_current
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import PREDICTION_KEY

# Correlations with an absolute value below this threshold are reported as 0.
NEGLIGIBLE_CORRELATION = 1e-6


def correlation_shift(
    archive: DataFrame, split: datetime, min_rows: int = 10
) -> DataFrame:
    """Compute baseline (before ``split``) and current correlations, with one row per endpoint and feature pair."""
    correlation = f"CASE WHEN abs(r) < {NEGLIGIBLE_CORRELATION} THEN 0 WHEN abs(r) > 1 THEN sign(r) ELSE r END"
    period_aggs = exprs(
        "max(n) FILTER (WHERE NOT is_current) AS base_count",
        "max(n) FILTER (WHERE is_current) AS current_count",
        f"max({correlation}) FILTER (WHERE NOT is_current) AS base_corr",
        f"max({correlation}) FILTER (WHERE is_current) AS current_corr",
    )
    return (
        feature_moments(with_is_current(archive, split), by=["is_current"])
        .filter("feature_a < feature_b")
        .selectExpr("*", "try_divide(products, sqrt(squares_a) * sqrt(squares_b)) AS r")
        .groupBy("endpoint_id", "feature_a", "feature_b")
        .agg(*period_aggs)
        .filter(f"base_count >= {min_rows} AND current_count >= {min_rows}")
    )


def ridge_weights(
    archive: DataFrame, penalty: float = 0.1, min_rows: int = 50
) -> DataFrame:
    """Regress each model's output on its standardised inputs; ``weight`` is the L1-normalised absolute coefficient."""
    valid_df = archive.filter(is_finite("prediction"))
    row_counts = (
        valid_df.groupBy("endpoint_id")
        .agg(
            *exprs(
                "count(*) AS row_count", "min(prediction) < max(prediction) AS varies"
            )
        )
        .filter(f"row_count >= {min_rows} AND varies")
    )
    return (
        _solve_ridge(
            feature_moments(valid_df, target="prediction"), row_counts, penalty
        )
        .selectExpr(
            "*", f"{array_sum('transform(coefficients, c -> abs(c))')} AS total"
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(scales.feature, coefficients)) AS (feature, coefficient)",
        )
        .selectExpr(
            "endpoint_id",
            "feature",
            "row_count",
            "coefficient",
            "try_divide(abs(coefficient), total) weight",
        )
    )


def outlier_scores(
    archive: DataFrame, split: datetime, shrinkage: float = 0.1, min_rows: int = 20
) -> DataFrame:
    """Score each input at or after ``split`` by its Mahalanobis ``distance`` from the endpoint's earlier inputs."""
    archive = with_is_current(archive, split)
    baseline = deduplicate_predictions(archive.filter("NOT is_current"))
    training = materialize(baseline.select("endpoint_id", "named_features"))
    row_counts = (
        training.groupBy("endpoint_id")
        .agg(*exprs("count(*) AS row_count"))
        .filter(f"row_count >= {min_rows}")
    )
    models = materialize(
        _solve_ridge(feature_moments(training), row_counts, shrinkage).drop(
            "coefficients"
        )
    )
    current = deduplicate_predictions(archive.filter("is_current"))
    # The whitening matrix is lower triangular and stored without its zeros. The outer lambda binds the point once.
    whitened = (
        f"transform(whitening, row -> {dot('row', 'slice(point, 1, array_size(row))')})"
    )
    point_expr = f"transform(z, value -> IF({is_finite('value')}, value, 0D))"
    squared_distance = f"transform(array({point_expr}), point -> aggregate({whitened}, 0D, (sum, w) -> sum + w * w))[0]"
    missing_count = (
        f"array_size(z) - array_size(filter(z, value -> {is_finite('value')}))"
    )
    return (
        lookup_join(current, models, ["endpoint_id"], spread_by=PREDICTION_KEY)
        .selectExpr("*", f"{STANDARDIZED_FEATURES} AS z")
        .selectExpr(
            *PREDICTION_KEY,
            "endpoint_id",
            f"sqrt({squared_distance}) AS distance",
            f"{missing_count} AS missing_count",
        )
    )


def _solve_ridge(
    moments: DataFrame, row_counts: DataFrame, penalty: float
) -> DataFrame:
    """Compute ``scales``, ridge ``coefficients`` and the ``whitening`` matrix for each endpoint in ``row_counts``.

    Endpoints with no non-constant feature are dropped.
    """
    scale_expr = (
        "struct(feature_a AS feature, mean_a AS centre, sqrt(squares_a / n) AS spread)"
    )
    matrix_aggs = exprs(
        f"sort_array(collect_list({scale_expr}) FILTER (WHERE feature_a = feature_b AND squares_a > 0)) AS scales",
        f"collect_list(struct(feature_a, feature_b, {', '.join(MOMENTS)})) AS cells",
    )
    matrices = (
        moments.groupBy("endpoint_id")
        .agg(*matrix_aggs)
        .filter("array_size(scales) > 0")
    )
    eligible = lookup_join(
        matrices, row_counts.select("endpoint_id", "row_count"), ["endpoint_id"]
    )
    schema = (
        eligible.drop("cells").schema.toDDL()
        + ", coefficients array<double>, whitening array<array<double>>"
    )
    return eligible.mapInArrow(partial(_solve_batches, penalty=penalty), schema)


def _solve_batches(
    batches: Iterator[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = zip(batch["scales"], batch["cells"], batch["row_count"].to_pylist())
        solutions = [
            _solve_endpoint(scales.values, cells.values, row_count, penalty)
            for scales, cells, row_count in endpoints
        ]
        vector_type = pa.list_(pa.float64())
        yield (
            batch.drop_columns("cells")
            .append_column(
                "coefficients",
                pa.array([coefficients for coefficients, _ in solutions], vector_type),
            )
            .append_column(
                "whitening",
                pa.array(
                    [whitening for _, whitening in solutions], pa.list_(vector_type)
                ),
            )
        )


def _solve_endpoint(
    scales: pa.StructArray, cells: pa.StructArray, row_count: int, penalty: float
) -> tuple:
    """Return the ridge coefficients and the rows of the regularised covariance matrix's inverse Cholesky factor."""
    covariance = _gram_matrix(scales, cells) / row_count
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    whitening = np.linalg.inv(
        np.linalg.cholesky(feature_cov + penalty * np.eye(len(feature_cov)))
    )
    return whitening.T @ whitening @ target_cov, [
        row[: index + 1] for index, row in enumerate(whitening)
    ]


def _gram_matrix(scales: pa.StructArray, cells: pa.StructArray) -> np.ndarray:
    """Build the Gram matrix of the standardised features, with the target as the last row and column."""
    target_index = len(scales)
    unused_index = len(scales) + 1
    index_by_name = {
        name: index
        for index, name in enumerate([*scales.field("feature").to_pylist(), None])
    }
    a = [
        index_by_name.get(name, unused_index)
        for name in cells.field("feature_a").to_pylist()
    ]
    b = [
        index_by_name.get(name, unused_index)
        for name in cells.field("feature_b").to_pylist()
    ]
    centre = np.append(scales.field("centre").to_numpy(), [0, 0])
    spread = np.append(scales.field("spread").to_numpy(), [1, 1])
    n, mean_a, mean_b, products = (
        cells.field(name).to_numpy() for name in ("n", "mean_a", "mean_b", "products")
    )
    # Products are centred on pairwise means. Target pairs cover all of a feature's rows, so they need no correction.
    mean_correction = np.where(
        np.less(b, target_index), n * (mean_a - centre[a]) * (mean_b - centre[b]), 0
    )
    gram = np.zeros((unused_index + 1, unused_index + 1))
    gram[a, b] = gram[b, a] = (products + mean_correction) / (spread[a] * spread[b])
    return gram[:unused_index, :unused_index]
