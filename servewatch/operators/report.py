"""Build drift reports with per-feature, label and prediction distances and their aggregates.

``parsed`` is the output of ``import_documents``. Each document stays in a single row until the last step, so pairing
histograms and validating features need no additional shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from servewatch.functions import exprs, literal, quoted
from servewatch.functions.distances import STANDARD_METRICS, Metric
from servewatch.functions.numeric import count_total
from servewatch.operators.drift import feature_coverage, with_distances, with_weights
from servewatch.operators.histograms import as_single_feature, count_histograms
from servewatch.operators.outcomes import final_labels
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import BATCH_KEY, OUTCOME_KEY, PREDICTION_KEY

_PAIR_KEYS = ("doc_id", "base_doc_id", "endpoint_id")


class FeatureMismatchError(ValueError):
    """Raised in strict mode when a profile and its baseline have different features."""


def unreadable_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that could not be parsed into histograms, with the reason in ``problem``."""
    return parsed.filter("problem IS NOT NULL").selectExpr(
        "doc_id", "endpoint_id", "side", "problem"
    )


def document_histograms(parsed: DataFrame) -> DataFrame:
    """Return one row per readable document and feature. ``total`` sums the bin counts; ``stated_count`` may differ."""
    histograms = parsed.selectExpr(
        "doc_id", "endpoint_id", "side", "inline(histograms)"
    )
    return histograms.selectExpr(
        "* EXCEPT (stated_count)", f"{count_total('counts')} AS total", "stated_count"
    )


def pair_documents(parsed: DataFrame, newest_only: bool = False) -> DataFrame:
    """Join readable current documents to their endpoint's latest readable baseline, as ``current`` and ``base``."""
    readable = parsed.filter("problem IS NULL")
    current = readable.filter("side = 'current'")
    base = _get_latest_documents(readable.filter("side = 'baseline'"))
    return lookup_join(
        (_get_latest_documents(current) if newest_only else current).selectExpr(
            "doc_id", "endpoint_id", "histograms AS current"
        ),
        base.selectExpr("endpoint_id", "doc_id AS base_doc_id", "histograms AS base"),
        ["endpoint_id"],
        spread_by=() if newest_only else ["doc_id"],
    )


def feature_mismatches(pairs: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per document pair and feature found ``only_in`` one side. Strict mode raises on any mismatch."""
    differences_expr = """map(
        'baseline', array_except(base.feature, current.feature), 'current', array_except(current.feature, base.feature)
    )"""
    differences = pairs.selectExpr(
        *_PAIR_KEYS, f"explode({differences_expr}) AS (only_in, features)"
    )
    mismatches = differences.selectExpr(
        *_PAIR_KEYS, "explode(features) AS feature", "only_in"
    )
    if strict and (mismatch := mismatches.first()):
        raise FeatureMismatchError(
            f"endpoint {mismatch.endpoint_id}: feature {mismatch.feature!r} is only in the {mismatch.only_in} profile"
            f" (documents {mismatch.base_doc_id} and {mismatch.doc_id})"
        )
    return mismatches


def align_bins(pairs: DataFrame) -> DataFrame:
    """Return baseline and current counts and proportions by bin index, for features present in both documents."""
    shared = pairs.selectExpr(
        *_PAIR_KEYS,
        "filter(base, entry -> array_contains(current.feature, entry.feature)) AS base",
        "filter(current, entry -> array_contains(base.feature, entry.feature)) AS current",
    )
    features = _explode_feature_pairs(shared).selectExpr(
        "*",
        f"{count_total('base.counts')} AS base_total",
        f"{count_total('current.counts')} AS current_total",
        "base.edges = current.edges AS edges_match",
    )
    bins_expr = "explode(sequence(0, greatest(array_size(base.counts), array_size(current.counts)) - 1)) AS bin"
    return features.selectExpr("*", bins_expr).selectExpr(
        *_PAIR_KEYS,
        "feature",
        "bin",
        "coalesce(get(base.counts, bin), 0) AS base_count",
        "coalesce(get(current.counts, bin), 0) AS current_count",
        "try_divide(base_count, base_total) AS base_share",
        "try_divide(current_count, current_total) AS current_share",
        "edges_match",
    )


def feature_distances(
    pairs: DataFrame, metrics: Mapping[str, Metric] = STANDARD_METRICS
) -> DataFrame:
    """Compute each distance metric per feature for document pairs with identical feature sets."""
    features = _explode_feature_pairs(pairs.filter("base.feature = current.feature"))
    distances = with_distances(features, "base.counts", "current.counts", metrics)
    return distances.selectExpr(
        "doc_id", "endpoint_id", "feature", *map(quoted, metrics)
    )


def with_scopes(
    distances: DataFrame, label_column: str | None, prediction_column: str | None
) -> DataFrame:
    """Add a ``scope`` column: ``label`` or ``prediction`` for the feature with that role, otherwise ``feature``."""
    label, prediction = (
        "NULL" if name is None else literal(name)
        for name in (label_column, prediction_column)
    )
    scope_expr = f"CASE feature WHEN {label} THEN 'label' WHEN {prediction} THEN 'prediction' ELSE 'feature' END"
    return distances.selectExpr("*", f"{scope_expr} AS scope")


def to_report_rows(
    scoped: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    weights: DataFrame | None = None,
) -> DataFrame:
    """Return feature distances and per-key totals in long format: ``scope``, ``name``, ``metric`` and ``value``.

    The scope distinguishes a feature that happens to be named ``sum`` from the totals. Totals include the label and
    prediction. ``weighted_mean`` is the unnormalized sum of distance times weight and requires a weight for every
    feature.
    """
    weighted = (
        scoped.selectExpr("*", "double(NULL) AS weight")
        if weights is None
        else with_weights(scoped, weights)
    )
    map_args = ", ".join(
        f"{literal(metric)}, double({quoted(metric)})" for metric in metrics
    )
    # Group size is bounded by the model's feature count, so it is safe to collect the rows alongside their totals.
    entries_expr = """concat(
        collect_list(struct(scope, feature AS name, value)),
        CAST(array_compact(array(
            struct('total', 'sum', sum(value)),
            struct('total', 'mean', avg(value)),
            IF(count(weight) = count(*), struct('total', 'weighted_mean', sum(value * weight)), NULL)
        )) AS array<struct<scope string, name string, value double>>)
    )"""
    return (
        weighted.selectExpr(
            *keys,
            "scope",
            "feature",
            "weight",
            f"explode(map({map_args})) AS (metric, value)",
        )
        .groupBy(*keys, "metric")
        .agg(*exprs(f"{entries_expr} AS entries"))
        .selectExpr(*keys, "metric", "inline(entries)")
        .selectExpr(*keys, "scope", "name", "metric", "value")
    )


class DriftReport(NamedTuple):
    """Report rows, plus the feature mismatches and unreadable documents that explain missing endpoints or documents."""

    rows: DataFrame
    mismatches: DataFrame
    unreadable: DataFrame


def build_report(
    parsed: DataFrame,
    weights: DataFrame | None = None,
    label_column: str | None = "label",
    prediction_column: str | None = "prediction",
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
    strict: bool = False,
) -> DriftReport:
    """Compare each endpoint's latest readable current document with its latest readable baseline."""
    pairs = pair_documents(parsed, newest_only=True)
    mismatches = feature_mismatches(pairs, strict)
    scoped = with_scopes(
        feature_distances(pairs, metrics), label_column, prediction_column
    )
    rows = to_report_rows(scoped, ["endpoint_id"], list(metrics), weights)
    return DriftReport(rows, mismatches, unreadable_documents(parsed))


def build_batch_report(
    batches: DataFrame,
    baselines: DataFrame,
    feedback: DataFrame,
    weights: DataFrame | None = None,
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Build report rows for one archived batch per endpoint, using its rows rather than exported profiles.

    The scopes are the batch's inputs, its outputs and the ground-truth labels received so far, each binned using its
    baseline's edges. A label counts once even if its prediction is duplicated in the archive. Anything without values
    or a baseline is omitted. If a batch's inputs differ from its baseline's, no distances are computed. It instead gets
    rows with scope ``mismatch``, a null value and the metric ``only_in_traffic`` or ``only_in_baseline``.
    """
    batch_keys = batches.select(*BATCH_KEY).distinct()
    coverage = feature_coverage(batches, baselines.filter("kind = 'feature'"))
    coverage = materialize(lookup_join(coverage, batch_keys, ["endpoint_id"]))
    mismatches = coverage.filter("only_in IS NOT NULL").selectExpr(
        *BATCH_KEY,
        "'mismatch' AS scope",
        "feature AS name",
        "'only_in_' || only_in AS metric",
        "double(NULL) AS value",
    )
    matching = (
        coverage.groupBy("endpoint_id")
        .agg(*exprs("count(only_in) AS unmatched"))
        .filter("unmatched = 0")
    )
    baselines = lookup_join(baselines, matching, ["endpoint_id"], "left_semi")

    predictions = batches.groupBy(*OUTCOME_KEY, "batch_timestamp").agg(
        *exprs("min(seq) AS seq", "min(item) AS item")
    )
    by_scope = {
        "feature": batches,
        "prediction": as_single_feature(batches, "prediction"),
        "label": as_single_feature(
            lookup_join(final_labels(feedback), predictions, OUTCOME_KEY), "label"
        ),
    }
    columns = [*BATCH_KEY, *PREDICTION_KEY, "named_features"]
    values = reduce(
        DataFrame.union,
        (
            df.selectExpr(*columns, f"'{scope}' AS scope")
            for scope, df in by_scope.items()
        ),
    )
    base = baselines.selectExpr(
        "endpoint_id", "kind AS scope", "feature", "edges", "counts AS base"
    )
    histograms = count_histograms(
        values, base, ["endpoint_id", "scope"], by=["batch_timestamp"]
    )
    paired = lookup_join(histograms, base, ["endpoint_id", "scope", "feature"])
    distances = with_distances(paired, "base", "counts", metrics)
    return to_report_rows(distances, BATCH_KEY, list(metrics), weights).unionByName(
        mismatches
    )


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    # Spark applies the row_number limit in each task before the shuffle, so even a hot endpoint shuffles few rows.
    rank_expr = "row_number() OVER (PARTITION BY endpoint_id ORDER BY created_at DESC, doc_id DESC) AS age"
    return documents.selectExpr("*", rank_expr).filter("age = 1").drop("age")


def _explode_feature_pairs(pairs: DataFrame) -> DataFrame:
    """Explode pairs with identical features to one row per feature. Both arrays are sorted by name, so they align."""
    return pairs.selectExpr(
        *_PAIR_KEYS, "inline(arrays_zip(base, current))"
    ).selectExpr("*", "base.feature AS feature")
