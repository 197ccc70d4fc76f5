"""Feature profiles: summary statistics, histograms and data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from servewatch.functions import exprs, literal, named
from servewatch.functions.binning import DEFAULT_BINS, equal_width_edges
from servewatch.functions.numeric import add_counts, count_total, is_finite
from servewatch.operators.archive import feature_values
from servewatch.operators.histograms import count_histograms
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import FEATURE_KEY, PREDICTION_KEY


def filter_baselines_by_kind(baselines: DataFrame, kind: str = "feature") -> DataFrame:
    """Return the baselines for inputs (``feature``), outputs (``prediction``) or ground truth (``label``)."""
    return baselines.filter(f"kind = {literal(kind)} AND kind IN ('feature', feature)")


def summarize_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of finite values per key and feature."""
    summary_aggs = exprs(
        "count(value) AS value_count",
        "avg(value) AS mean",
        "IF(count(value) > 1 AND min(value) = max(value), 0D, stddev_samp(value)) AS std",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    values = feature_values(df, keys).selectExpr(
        *keys, "feature", f"IF({is_finite('value')}, value, NULL) AS value"
    )
    return values.groupBy(*keys, "feature").agg(*summary_aggs)


def profile_features(
    df: DataFrame, keys: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute statistics and an equal-width histogram (``counts``, ``edges``) per key and non-empty feature."""
    summaries = materialize(_summaries_with_edges(df, keys, bins))
    counts = count_histograms(df, summaries, keys, max_bins=bins).drop("value_count")
    return lookup_join(counts, summaries, [*keys, "feature"]).selectExpr(
        "* EXCEPT (counts, edges)", "counts", "edges"
    )


def histogram_bins(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each profile into one row per bin, with its edges, count and share of the feature's values."""
    return profiles.selectExpr(
        "*", "posexplode(counts) AS (bin, bin_count)"
    ).selectExpr(
        *keys,
        "feature",
        "bin",
        "edges[bin] AS lower_edge",
        "edges[bin + 1] AS upper_edge",
        "bin_count AS value_count",
        "bin_count / value_count AS share",
    )


def merge_into_baselines(
    df: DataFrame, baselines: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the baseline rows to upsert for the values in ``df``, with their ``action`` and ``added_count``.

    Existing baselines keep their bin edges; new features get equal-width edges fitted to their values. Summary
    statistics are pooled, weighting existing ones by their histogram total because ``row_count`` may be stale.
    """
    existing = filter_baselines_by_kind(baselines).selectExpr(
        *FEATURE_KEY,
        f"struct({count_total('counts')} AS n, mean, std, min_value, max_value, counts, edges) AS old",
    )
    joined = lookup_join(
        _summaries_with_edges(df, ["endpoint_id"], bins), existing, FEATURE_KEY, "left"
    )
    targets = materialize(joined.withColumns(named(edges="coalesce(old.edges, edges)")))
    new_counts = count_histograms(df, targets, ["endpoint_id"]).drop("value_count")
    pooled_mean = "(old.n * old.mean + value_count * mean) / (old.n + value_count)"
    pooled_std = """sqrt((
        (old.n - 1) * pow(old.std, 2) + (value_count - 1) * pow(coalesce(std, 0), 2)
        + pow(mean - old.mean, 2) * old.n * value_count / (old.n + value_count)
    ) / (old.n + value_count - 1))"""
    return lookup_join(new_counts, targets, FEATURE_KEY).selectExpr(
        "endpoint_id",
        "'feature' AS kind",
        "feature",
        "coalesce(old.n, 0) + value_count AS row_count",
        f"IF(old.n > 0, {pooled_mean}, mean) AS mean",
        f"IF(old.n > 0, {pooled_std}, std) AS std",
        "least(old.min_value, min_value) AS min_value",
        "greatest(old.max_value, max_value) AS max_value",
        f"coalesce({add_counts('old.counts', 'counts')}, counts) AS counts",
        "edges",
        "IF(old IS NULL, 'inserted', 'updated') AS action",
        "value_count AS added_count",
    )


def assess_quality(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Count absent, null, NaN, infinite and out-of-range values for each served or expected feature."""
    value_checks = {
        "null_count": "value IS NULL",
        "nan_count": "isnan(value)",
        "infinite_count": "abs(value) = double('Infinity')",
        "finite_count": is_finite("value"),
    }
    range_checks = {
        "below_count": f"{is_finite('value')} AND value < bounds.low",
        "above_count": f"{is_finite('value')} AND value > bounds.high",
    }
    expected = filter_baselines_by_kind(baselines).selectExpr(
        *FEATURE_KEY, "struct(edges[0] AS low, element_at(edges, -1) AS high) AS bounds"
    )
    endpoint_bounds = expected.groupBy("endpoint_id").agg(
        *exprs("map_from_entries(collect_list((feature, bounds))) AS bounds")
    )
    served = (
        feature_values(
            lookup_join(df, endpoint_bounds, ["endpoint_id"], "left", PREDICTION_KEY),
            ["endpoint_id", "bounds"],
        )
        .selectExpr(*FEATURE_KEY, "value", "try_element_at(bounds, feature) AS bounds")
        .groupBy(*FEATURE_KEY)
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in (value_checks | range_checks).items()
                )
            )
        )
    )
    features = served.join(expected, list(FEATURE_KEY), "full").fillna(
        0, [*value_checks, *range_checks]
    )
    row_counts = df.groupBy("endpoint_id").agg(*exprs("count(*) AS row_count"))
    return lookup_join(features, row_counts, ["endpoint_id"]).selectExpr(
        *FEATURE_KEY,
        "row_count",
        f"{' - '.join(['row_count', *value_checks])} AS absent_count",
        *value_checks,
        *(f"IF(bounds IS NULL, NULL, {name}) AS {name}" for name in range_checks),
    )


def _summaries_with_edges(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    edges = equal_width_edges("min_value", "max_value", bins)
    return (
        summarize_features(df, keys)
        .filter("value_count > 0")
        .selectExpr("*", f"{edges} AS edges")
    )
