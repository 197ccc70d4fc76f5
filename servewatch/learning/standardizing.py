"""Convert feature maps to standardised vectors.

An endpoint's ``scales`` is an array of (``feature``, ``centre``, ``spread``) structs sorted by feature name. It has
one entry for each feature with at least two distinct finite values.
"""

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.maps import values_at
from servewatch.operators.archive import finite_feature_values

# A row's ``named_features``, ordered and standardised by ``scales``. Missing and invalid values are non-finite.
_ORDERED_FEATURE_VALUES = values_at("named_features", "scales.feature")
STANDARDIZED_FEATURES = f"zip_with(scales, {_ORDERED_FEATURE_VALUES}, (s, value) -> try_divide(value - s.centre, s.spread))"


def standard_scales(df: DataFrame) -> DataFrame:
    """Compute each endpoint's ``scales`` from the mean and population standard deviation."""
    return _compute_scales(df, "avg(value)", "stddev_pop(value)")


def robust_scales(df: DataFrame) -> DataFrame:
    """Compute each endpoint's outlier-robust ``scales`` from the median and half the central 68% range.

    A feature that is constant over that range falls back to its standard deviation.
    """
    quantiles = "percentile_approx(value, array(0.16, 0.5, 0.84), 200)"
    spread_expr = (
        f"coalesce(nullif(({quantiles}[2] - {quantiles}[0]) / 2, 0), stddev_pop(value))"
    )
    return _compute_scales(df, f"{quantiles}[1]", spread_expr)


def _compute_scales(df: DataFrame, centre_expr: str, spread_expr: str) -> DataFrame:
    return (
        finite_feature_values(df, ["endpoint_id"])
        .groupBy("endpoint_id", "feature")
        .agg(
            *exprs(
                f"{centre_expr} AS centre",
                f"{spread_expr} AS spread",
                "min(value) < max(value) AS varies",
            )
        )
        .filter("varies")
        .groupBy("endpoint_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(feature, centre, spread))) AS scales"
            )
        )
    )
