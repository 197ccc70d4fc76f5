"""K-means for per-feature bin edges and for segmenting each endpoint's traffic by input vector."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.binning import DEFAULT_BINS
from servewatch.functions.numeric import clamp, dot, is_finite
from servewatch.learning.estimators import KMeans1D, SplittingKMeans
from servewatch.learning.fitting import fit
from servewatch.learning.standardizing import STANDARDIZED_FEATURES, standard_scales
from servewatch.operators.archive import (
    deduplicate_predictions,
    finite_feature_values,
    with_is_current,
)
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import FEATURE_KEY, PREDICTION_KEY

# Clip standardised values to this many standard deviations so that an outlier cannot form its own cluster.
MAX_DEVIATIONS = 4

_ENDPOINT_KEYS = ["endpoint_id"]


def kmeans_bins(
    archive: DataFrame, bins: int = DEFAULT_BINS, iterations: int = 10
) -> DataFrame:
    """Fit k-means bins to each non-constant feature, starting from evenly spaced centres. Return one row per bin."""
    value_counts = materialize(
        finite_feature_values(archive, _ENDPOINT_KEYS)
        .groupBy(*FEATURE_KEY, "value")
        .count()
    )
    range_aggs = exprs(
        "count(*) AS point_count", "min(value) AS low", "max(value) AS high"
    )
    ranges = value_counts.groupBy(*FEATURE_KEY).agg(*range_aggs)
    initial_centres = f"transform(sequence(0, {bins - 1}), i -> low + (i + 0.5D) * (high - low) / {bins})"
    groups = materialize(ranges.filter("low < high")).selectExpr(
        "*",
        "2 AS width",
        f"concat({initial_centres}, array_repeat(0D, {bins})) AS model",
    )
    points = value_counts.selectExpr("*", "array(value, double(count)) AS point")
    return (
        fit(points, groups, FEATURE_KEY, KMeans1D(iterations), spread_by=["value"])
        .selectExpr("*", f"posexplode(slice(model, 1, {bins})) AS (bin, centre)")
        .selectExpr(
            *FEATURE_KEY,
            "bin",
            "IF(bin = 0, low, (get(model, bin - 1) + centre) / 2) AS lower_edge",
            "centre",
            f"bigint(model[{bins} + bin]) AS value_count",
        )
    )


class InputClusters(NamedTuple):
    """Cluster assignments per prediction, centres per feature, and each cluster's share of traffic per period."""

    assignments: DataFrame
    centres: DataFrame
    shares: DataFrame


def cluster_inputs(
    archive: DataFrame, split: datetime, clusters: int = 8, min_rows: int = 50
) -> InputClusters:
    """Cluster each endpoint's standardised inputs across the baseline (before ``split``) and current periods."""
    id_cols = [*PREDICTION_KEY, "endpoint_id", "is_current"]
    df = materialize(
        with_is_current(deduplicate_predictions(archive), split).selectExpr(
            *id_cols, "named_features"
        )
    )
    row_counts = (
        df.groupBy("endpoint_id")
        .agg(*exprs("count(*) AS point_count"))
        .filter(f"point_count >= {min_rows}")
    )
    endpoints = materialize(
        lookup_join(row_counts, standard_scales(df), _ENDPOINT_KEYS, "left")
    )
    point_expr = f"transform({STANDARDIZED_FEATURES}, z -> IF({is_finite('z')}, {clamp('z', -MAX_DEVIATIONS, MAX_DEVIATIONS)}, 0D))"
    with_scales = lookup_join(df, endpoints, _ENDPOINT_KEYS, spread_by=PREDICTION_KEY)
    points = materialize(with_scales.selectExpr(*id_cols, f"{point_expr} AS point"))
    groups = endpoints.filter("scales IS NOT NULL").selectExpr(
        "*",
        "array_size(scales) AS width",
        "array_prepend(array_repeat(0D, width), double(width)) AS model",
    )
    models = materialize(
        fit(
            points,
            groups,
            _ENDPOINT_KEYS,
            SplittingKMeans(clusters),
            spread_by=PREDICTION_KEY,
        ).selectExpr(
            "endpoint_id",
            "scales",
            "transform(sequence(2, array_size(model), width), first -> slice(model, first, width)) AS centres",
            f"transform(centres, centre -> {dot('centre', 'centre')} / 2) AS biases",
        )
    )
    # The nearest centre minimises bias minus dot product. Endpoints with no non-constant feature get one cluster.
    costs_expr = f"transform(centres, (centre, cluster) -> struct(biases[cluster] - {dot('centre', 'point')}, cluster))"
    joined = lookup_join(
        points, models.drop("scales"), _ENDPOINT_KEYS, "left", PREDICTION_KEY
    )
    assignments = materialize(
        joined.selectExpr(
            *id_cols, f"coalesce(array_min({costs_expr}).cluster, 0) AS cluster"
        )
    )
    return InputClusters(
        assignments, _centres_by_feature(models), _cluster_shares(assignments)
    )


def _centres_by_feature(models: DataFrame) -> DataFrame:
    unscaled_value = "scale.centre + coordinate * scale.spread AS value"
    return (
        models.selectExpr(
            "endpoint_id", "scales", "posexplode(centres) AS (cluster, centre)"
        )
        .selectExpr(
            "endpoint_id",
            "cluster",
            "inline(arrays_zip(scales, centre)) AS (scale, coordinate)",
        )
        .selectExpr(
            "endpoint_id", "cluster", "scale.feature", "coordinate", unscaled_value
        )
    )


def _cluster_shares(assignments: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY endpoint_id)"
    shares = (
        f"try_divide({period}_count, sum({period}_count) {window}) AS {period}_share"
        for period in ("base", "current")
    )
    return (
        assignments.groupBy("endpoint_id", "cluster")
        .agg(
            *exprs(
                "count_if(NOT is_current) AS base_count",
                "count_if(is_current) AS current_count",
            )
        )
        .selectExpr("*", *shares)
        .selectExpr("*", f"sum(abs(base_share - current_share) / 2) {window} AS tvd")
    )
