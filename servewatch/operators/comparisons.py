"""Drift between subsets of serving traffic: periods, days, batches, segments and sibling models."""

from datetime import datetime

from pyspark.sql import DataFrame

from servewatch.functions import exprs, literal
from servewatch.functions.binning import DEFAULT_BINS
from servewatch.functions.distances import STANDARD_METRICS
from servewatch.functions.numeric import is_finite, sum_histograms
from servewatch.operators.archive import with_is_current
from servewatch.operators.drift import with_distances
from servewatch.operators.histograms import (
    as_single_feature,
    count_histograms,
    fit_edges,
)
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.running import OrderedScan, running_max_exclusive
from servewatch.schemas import BATCH_KEY, FEATURE_KEY

# Approximate number of endpoints per self-join tile. Tiling distributes a large serving function across tasks.
SIBLINGS_PER_TILE = 256


def compare_periods(
    df: DataFrame, split_time: datetime, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compare each feature before and from ``split_time``, using bin edges fitted to the earlier period."""
    df = with_is_current(df, split_time)
    edges = fit_edges(df.filter("NOT is_current"), ["endpoint_id"], bins)
    period_aggs = exprs(
        "max(value_count) FILTER (WHERE NOT is_current) AS base_count",
        "max(value_count) FILTER (WHERE is_current) AS current_count",
        "first(counts) FILTER (WHERE NOT is_current) AS base",
        "first(counts) FILTER (WHERE is_current) AS current",
    )
    histograms = count_histograms(
        df, edges, ["endpoint_id"], by=["is_current"], max_bins=bins
    )
    pairs = (
        histograms.groupBy(*FEATURE_KEY)
        .agg(*period_aggs)
        .filter("current_count IS NOT NULL")
    )
    return with_distances(pairs, "base", "current").drop("base", "current")


def compare_with_recent_days(daily_histograms: DataFrame, days: int = 7) -> DataFrame:
    """Compare each daily histogram with the summed histograms of the preceding ``days`` calendar days."""
    trailing_window = f"""OVER (
        PARTITION BY endpoint_id, feature ORDER BY unix_date(event_date) RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING
    )"""
    pairs = (
        daily_histograms.selectExpr(
            "*",
            f"sum(value_count) {trailing_window} AS reference_count",
            f"int(count(*) {trailing_window}) AS reference_days",
            f"collect_list(counts) {trailing_window} AS recent_days",
        )
        .filter("reference_days > 0")
        .selectExpr(
            "* EXCEPT (recent_days)", f"{sum_histograms('recent_days')} AS recent"
        )
    )
    return with_distances(pairs, "recent", "counts").drop("recent", "counts")


def compare_with_previous_batch(
    archive: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compare each batch with its endpoint's previous batch, using bin edges fitted to the previous batch."""
    batches = archive.selectExpr(
        *BATCH_KEY, "unix_micros(batch_timestamp) AS micros"
    ).distinct()
    scan = OrderedScan.plan(batches, "endpoint_id", ["micros"])
    lagged_batches = scan.running(
        batches, {"previous_timestamp": running_max_exclusive("batch_timestamp")}
    )
    edges = fit_edges(archive, BATCH_KEY, bins)
    histogram_key = [*BATCH_KEY, "feature"]
    histograms = lookup_join(
        count_histograms(archive, edges, BATCH_KEY, max_bins=bins), edges, histogram_key
    )
    column_mapping = {
        "batch_timestamp": "previous_timestamp",
        "value_count": "previous_count",
        "counts": "base",
    }
    previous = histograms.withColumnsRenamed(column_mapping)
    previous = materialize(
        lookup_join(previous, lagged_batches, ["endpoint_id", "previous_timestamp"])
    )
    pairs = lookup_join(
        count_histograms(archive, previous, BATCH_KEY, max_bins=bins),
        previous,
        histogram_key,
    )
    return with_distances(pairs, "base", "counts").selectExpr(
        *histogram_key,
        "previous_timestamp",
        "previous_count",
        "value_count",
        *STANDARD_METRICS,
    )


def compare_segments(
    df: DataFrame, label_key: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Segment rows by a label and compare each segment with the rest of its endpoint, including unlabeled rows."""
    segmented = df.selectExpr(
        "*", f"try_element_at(labels, {literal(label_key)}) AS segment"
    )
    edges = fit_edges(df, ["endpoint_id"], bins)
    segments = materialize(
        count_histograms(
            segmented, edges, ["endpoint_id"], by=["segment"], max_bins=bins
        )
    )
    bin_sums = ", ".join(f"sum(counts[{index}])" for index in range(bins))
    totals = segments.groupBy(*FEATURE_KEY).agg(
        *exprs("sum(value_count) AS total", f"array({bin_sums}) AS overall")
    )
    pairs = lookup_join(
        segments.filter("segment IS NOT NULL"),
        totals,
        FEATURE_KEY,
        spread_by=["segment"],
    ).selectExpr(
        "endpoint_id",
        "segment",
        "feature",
        "value_count AS segment_count",
        "total - value_count AS rest_count",
        "counts",
        "zip_with(overall, counts, (everything, own) -> everything - own) AS rest",
    )
    return with_distances(pairs.filter("rest_count > 0"), "counts", "rest").drop(
        "counts", "rest"
    )


def compare_siblings(
    df: DataFrame, bins: int = DEFAULT_BINS, tile_size: int = SIBLINGS_PER_TILE
) -> DataFrame:
    """Compare the output distributions of each pair of endpoints in a serving function, using shared bin edges.

    Each endpoint is aggregated to one histogram before the self-join, so the join scales with the number of pairs.
    """
    endpoint_keys = ["function_uri", "endpoint_id"]
    outputs = as_single_feature(df.filter(is_finite("prediction")), "prediction")
    edges = fit_edges(outputs, ["function_uri"], bins)
    histograms = count_histograms(
        outputs, edges, ["function_uri"], by=["endpoint_id"], max_bins=bins
    )
    means = outputs.groupBy(*endpoint_keys).agg(*exprs("avg(prediction) AS mean"))
    siblings = materialize(lookup_join(histograms, means, endpoint_keys))
    tile_counts = siblings.groupBy("function_uri").agg(
        *exprs(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    tiled = lookup_join(
        siblings, tile_counts, ["function_uri"], spread_by=["endpoint_id"]
    )

    def build_join_side(suffix: str, tile_expr: str) -> DataFrame:
        column_mapping = {
            "endpoint_id": "endpoint",
            "value_count": "count",
            "mean": "mean",
            "counts": "counts",
        }
        aliased_columns = (
            f"{old} AS {new}_{suffix}" for old, new in column_mapping.items()
        )
        return tiled.selectExpr(
            "function_uri", f"{tile_expr} AS tile", *aliased_columns
        )

    pairs = (
        build_join_side("a", "explode(sequence(0, tiles - 1))")
        .join(
            build_join_side("b", "pmod(xxhash64(endpoint_id), tiles)").hint("merge"),
            ["function_uri", "tile"],
        )
        .filter("endpoint_a < endpoint_b")
    )
    return with_distances(pairs, "counts_a", "counts_b").selectExpr(
        "function_uri",
        "endpoint_a",
        "endpoint_b",
        "count_a",
        "count_b",
        "mean_a",
        "mean_b",
        *STANDARD_METRICS,
    )
