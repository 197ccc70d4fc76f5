"""Per-feature and aggregate drift of serving traffic from its training baseline."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, expr, when

from servewatch.functions import exprs, quoted
from servewatch.functions.distances import STANDARD_METRICS, Metric, hellinger, shares
from servewatch.functions.numeric import is_finite
from servewatch.functions.times import SECONDS_PER_DAY, add_seconds, utc_date
from servewatch.operators.archive import feature_values
from servewatch.operators.histograms import count_histograms
from servewatch.operators.values import with_plain_numbers
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.running import with_global_row_number
from servewatch.schemas import BATCH_KEY, FEATURE_KEY, PREDICTION_KEY

# Round distances to this many decimals before ranking or comparing, so floating-point error does not break ties.
COMPARISON_DECIMALS = 9

_TOTAL_AGGREGATES = {"sum": "sum", "mean": "avg"}


def round_for_comparison(value: str) -> str:
    """Return a SQL expression that rounds ``value`` for ranking and threshold checks."""
    return f"round({value}, {COMPARISON_DECIMALS})"


def with_distances(
    pairs: DataFrame,
    base_col: str,
    current_col: str,
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Add one column per metric, comparing the histograms in ``base_col`` and ``current_col``.

    Bins are aligned by index and missing bins count as zero. All metrics are null if either histogram is empty.
    """
    num_bins = f"greatest(array_size({base_col}), array_size({current_col}))"
    both_non_empty = expr("_p IS NOT NULL AND _q IS NOT NULL")
    return (
        pairs.selectExpr(
            "*",
            f"{shares(base_col, num_bins)} AS _p",
            f"{shares(current_col, num_bins)} AS _q",
        )
        .withColumns(
            {
                name: when(both_non_empty, _as_column(metric("_p", "_q")))
                for name, metric in metrics.items()
            }
        )
        .drop("_p", "_q")
    )


def non_empty_baselines(baselines: DataFrame) -> DataFrame:
    """Return the baselines with a non-empty histogram, which is required to measure drift."""
    return baselines.filter("array_max(counts) > 0")


def compare_with_baselines(
    histograms: DataFrame,
    baselines: DataFrame,
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the distances between each histogram's ``counts`` and the baseline for its endpoint and feature."""
    baseline_counts = baselines.selectExpr(*FEATURE_KEY, "counts AS base")
    pairs = lookup_join(histograms, baseline_counts, FEATURE_KEY, spread_by=spread_by)
    return with_distances(pairs, "base", "counts", metrics).selectExpr(
        *histograms.columns, *map(quoted, metrics)
    )


def baseline_drift(
    df: DataFrame,
    baselines: DataFrame,
    by: Sequence[str] = (),
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
    spread_by: Sequence[str] = PREDICTION_KEY,
) -> DataFrame:
    """Compute distances from the baseline and ``value_count`` per endpoint, ``by`` columns and feature.

    Values are binned using the baseline's edges, so a location shift is detected as drift.
    """
    histograms = count_histograms(df, baselines, ["endpoint_id"], by, spread_by)
    return compare_with_baselines(histograms, baselines, metrics).drop("counts")


def daily_histograms(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute histogram ``counts`` per endpoint, feature and UTC ``event_date``, using the baseline's bin edges."""
    with_date = df.selectExpr("*", f"{utc_date('event_time')} AS event_date")
    return count_histograms(with_date, baselines, ["endpoint_id"], by=["event_date"])


def daily_baseline_drift(
    df: DataFrame,
    baselines: DataFrame,
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Compute ``baseline_drift`` per UTC ``event_date``."""
    return compare_with_baselines(
        daily_histograms(df, baselines), baselines, metrics
    ).drop("counts")


def with_weights(
    distances: DataFrame, weights: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add each feature's ``weight``, or null if the weight is missing or not finite."""
    valid_weights = weights.filter(is_finite("weight")).selectExpr(
        *FEATURE_KEY, "weight"
    )
    return lookup_join(distances, valid_weights, FEATURE_KEY, "left", spread_by)


def feature_coverage(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """List served and baseline features for endpoints in ``df``; ``only_in`` is the source of unmatched features."""
    served = feature_values(df, ["endpoint_id"]).selectExpr(
        *FEATURE_KEY, "true AS is_served"
    )
    expected = lookup_join(
        baselines, df.select("endpoint_id").distinct(), ["endpoint_id"], "left_semi"
    )
    only_in = "CASE WHEN every(is_served) THEN 'traffic' WHEN NOT any(is_served) THEN 'baseline' END AS only_in"
    all_features = served.unionByName(
        expected.selectExpr(*FEATURE_KEY, "false AS is_served")
    )
    return all_features.groupBy(*FEATURE_KEY).agg(*exprs(only_in))


class BatchDrift(NamedTuple):
    """Endpoint-level and feature-level drift results for one batch per endpoint."""

    endpoints: DataFrame
    features: DataFrame


def batch_drift(batch_df: DataFrame, baselines: DataFrame) -> BatchDrift:
    """Compute drift for one archived batch per endpoint, if its feature set exactly matches the baseline's.

    ``status`` is ``ok``, ``mismatch`` or ``no_baseline``; only ``ok`` endpoints have distances.
    """
    df = materialize(
        with_plain_numbers(
            batch_df.selectExpr(*BATCH_KEY, *PREDICTION_KEY, "named_features")
        )
    )
    coverage_aggs = exprs(
        "count_if(only_in IS DISTINCT FROM 'baseline') AS served",
        "count_if(only_in IS DISTINCT FROM 'traffic') AS expected",
        "count(only_in) AS unmatched",
    )
    coverage = (
        feature_coverage(df, baselines).groupBy("endpoint_id").agg(*coverage_aggs)
    )
    batches = materialize(
        lookup_join(
            df.groupBy(*BATCH_KEY).count(), coverage, ["endpoint_id"], "left"
        ).selectExpr(
            *BATCH_KEY,
            "count AS row_count",
            "int(coalesce(served, 0)) AS feature_count",
            "IF(expected > 0, IF(unmatched > 0, 'mismatch', 'ok'), 'no_baseline') AS status",
        )
    )
    matched_baselines = lookup_join(
        baselines, batches.filter("status = 'ok'"), ["endpoint_id"], "left_semi"
    )
    feature_drift = materialize(
        baseline_drift(df, matched_baselines, by=["batch_timestamp"])
    )
    drift_aggs = (
        f"{func}({name}) AS {name}_{suffix}"
        for name in STANDARD_METRICS
        for suffix, func in _TOTAL_AGGREGATES.items()
    )
    endpoint_drift = feature_drift.groupBy("endpoint_id").agg(*exprs(*drift_aggs))
    return BatchDrift(
        lookup_join(batches, endpoint_drift, ["endpoint_id"], "left"), feature_drift
    )


def rank_by_weighted_drift(
    df: DataFrame, baselines: DataFrame, weights: DataFrame
) -> DataFrame:
    """Rank endpoints by their weighted sum of distances, excluding those missing a weight for a measured feature."""
    weighted_sums = (
        f"sum({metric} * weight) AS {metric}_weighted" for metric in STANDARD_METRICS
    )
    weighted = materialize(
        with_weights(baseline_drift(df, non_empty_baselines(baselines)), weights)
        .groupBy("endpoint_id")
        .agg(
            *exprs(
                "int(count(*)) AS feature_count",
                *weighted_sums,
                "count(weight) AS weight_count",
            )
        )
        .filter("weight_count = feature_count")
        .drop("weight_count")
    )
    return with_global_row_number(
        weighted,
        [expr(round_for_comparison("tvd_weighted")).desc(), asc("endpoint_id")],
        "drift_rank",
    )


def most_drifted_features(
    df: DataFrame,
    baselines: DataFrame,
    top: int = 3,
    lookback_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return each endpoint's ``top`` features by recent Hellinger distance, with the bin whose share grew most."""
    cutoff_aggs = exprs(
        f"{add_seconds('max(event_time)', -lookback_seconds)} AS cutoff"
    )
    cutoffs = materialize(df.groupBy("endpoint_id").agg(*cutoff_aggs))
    recent = lookup_join(df, cutoffs, ["endpoint_id"], spread_by=PREDICTION_KEY).filter(
        "event_time > cutoff"
    )
    drift = baseline_drift(
        recent,
        non_empty_baselines(baselines),
        metrics={"hellinger": hellinger, "gaining_bin": _max_gain_bin_expr},
    )
    rank_expr = f"row_number() OVER (PARTITION BY endpoint_id ORDER BY {round_for_comparison('hellinger')} DESC, feature)"
    ranked = drift.selectExpr(
        "endpoint_id", f"{rank_expr} AS drift_rank", "* EXCEPT (endpoint_id)"
    )
    return ranked.filter(f"drift_rank <= {top}")


def _max_gain_bin_expr(p: str, q: str) -> str:
    return f"array_min(transform({p}, (share, bin) -> struct({round_for_comparison(f'share - {q}[bin]')} AS loss, bin))).bin"


def _as_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value
