"""Counting values into histograms.

The input has a map ``named_features``. Edges are joined to its rows before the map is exploded, so the join moves
one row per prediction and not one per value. Each task then keeps one row of counters per histogram, and only
those rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from servewatch.functions import exprs, literal, named, quoted
from servewatch.functions.binning import DEFAULT_BINS, bin_index, equal_width_edges
from servewatch.operators.archive import (
    feature_values_with_lookup,
    finite_feature_values,
)
from servewatch.runtime.workspace import materialize
from servewatch.schemas import PREDICTION_KEY

# The most counters in one aggregation row. Longer histograms are counted in several pages and put together after.
_MAX_PAGE_BINS = 32


def as_single_feature(rows: DataFrame, column: str) -> DataFrame:
    """Presents one numeric column as the only feature, so that outputs and labels are counted like inputs."""
    return rows.withColumns(
        named(named_features=f"map({literal(column)}, {quoted(column)})")
    )


def fit_edges(
    rows: DataFrame, keys: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Equal-width ``edges`` over the range of the finite values of each key and feature."""
    edges = exprs(f"{equal_width_edges('min(value)', 'max(value)', bins)} AS edges")
    return materialize(
        finite_feature_values(rows, keys).groupBy(*keys, "feature").agg(*edges)
    )


def count_histograms(
    rows: DataFrame,
    edges: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = (),
    spread_by: Sequence[str] = PREDICTION_KEY,
    max_bins: int | None = None,
) -> DataFrame:
    """The ``value_count`` and the ``counts`` of all bins per ``on`` and ``by`` columns and feature.

    ``edges`` has one row per ``on`` columns and feature; ``max_bins`` saves looking up how long they get. Values
    that are not finite or have no edges are skipped.
    """
    max_bins = (
        max_bins or edges.selectExpr("max(array_size(edges)) - 1").first()[0] or 1
    )
    page = min(max_bins, _MAX_PAGE_BINS)
    keys = [*on, *by, "feature"]
    counters = ", ".join(
        f"count(*) FILTER (WHERE slot = {slot})" for slot in range(page)
    )
    pages = (
        feature_values_with_lookup(rows, edges, "edges", on, by, spread_by)
        .selectExpr(
            *keys,
            "array_size(edges) - 1 AS bins",
            f"{bin_index('value', 'edges')} AS bin",
        )
        .selectExpr(*keys, "bins", f"bin DIV {page} AS page", f"bin % {page} AS slot")
        .groupBy(*keys, "bins", "page")
        .agg(*exprs("count(*) AS value_count", f"array({counters}) AS counts"))
    )
    if page == max_bins:
        return pages.selectExpr(
            *keys, "value_count", "slice(counts, 1, bins) AS counts"
        )
    count = f"coalesce(try_element_at(pages, bin DIV {page})[bin % {page}], 0)"
    return (
        pages.groupBy(*keys, "bins")
        .agg(
            *exprs(
                "sum(value_count) AS value_count",
                "map_from_entries(collect_list(struct(page, counts))) AS pages",
            )
        )
        .selectExpr(
            *keys,
            "value_count",
            f"transform(sequence(0, bins - 1), bin -> {count}) AS counts",
        )
    )
