"""Approximate statistics from fixed-size sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.binning import DEFAULT_BINS
from servewatch.functions.times import utc_date
from servewatch.operators.archive import (
    feature_values_with_lookup,
    explode_entities,
    finite_feature_values,
)
from servewatch.operators.traffic import LATENCY_PERCENTILE_RANKS
from servewatch.runtime.workspace import materialize
from servewatch.schemas import FEATURE_KEY, PREDICTION_KEY

# Sketch sizes. Their respective errors are about 0.2% in rank, 0.8% of the distinct count and 0.2% of total mentions.
KLL_SIZE = 1_600
HLL_LOG_BUCKETS = 14
MAX_TRACKED_ENTITIES = 1_000

# Period expression that assigns each daily row to both its own date and "all".
DAILY_AND_OVERALL_PERIODS = "explode(array(string(event_date), 'all'))"

_EVENT_DATE = f"{utc_date('event_time')} AS event_date"
_ENTITY_GROUP_KEYS = ("endpoint_id", "entity_key")


def daily_latency_sketches(archive: DataFrame) -> DataFrame:
    """Build a KLL latency ``sketch`` and an exact ``row_count`` per endpoint and UTC day."""
    aggs = exprs(
        "count(*) AS row_count", f"kll_sketch_agg_bigint(latency, {KLL_SIZE}) AS sketch"
    )
    return archive.groupBy(*exprs("endpoint_id", _EVENT_DATE)).agg(*aggs)


def latency_quantiles(
    sketches: DataFrame,
    period: str = DAILY_AND_OVERALL_PERIODS,
    percents: Sequence[int] = LATENCY_PERCENTILE_RANKS,
) -> DataFrame:
    """Merge ``daily_latency_sketches`` to estimate percentiles per ``period``, e.g. ``trunc(event_date, 'week')``."""
    merged_sketch = f"kll_merge_agg_bigint(sketch, {KLL_SIZE})"
    quantiles = (
        f"kll_sketch_get_quantile_bigint({merged_sketch}, {k / 100}D) AS p{k}"
        for k in percents
    )
    by_period = sketches.selectExpr("*", f"{period} AS period").groupBy(
        "endpoint_id", "period"
    )
    return by_period.agg(*exprs("sum(row_count) AS row_count", *quantiles))


def estimate_distinct_entities(archive: DataFrame) -> DataFrame:
    """Estimate the distinct entity count per endpoint and entity key, daily and overall."""
    # Hash the values first because the sketch would skip empty strings.
    daily_aggs = exprs(
        "count(*) AS mentions",
        f"hll_sketch_agg(xxhash64(entity_value), {HLL_LOG_BUCKETS}) AS sketch",
    )
    period_aggs = exprs(
        "sum(mentions) AS mention_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate",
    )
    return (
        explode_entities(archive, ["endpoint_id", _EVENT_DATE])
        .groupBy(*_ENTITY_GROUP_KEYS, "event_date")
        .agg(*daily_aggs)
        .selectExpr("*", f"{DAILY_AND_OVERALL_PERIODS} AS period")
        .groupBy(*_ENTITY_GROUP_KEYS, "period")
        .agg(*period_aggs)
    )


def find_heavy_hitters(archive: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find entities estimated to account for at least ``min_share`` of the mentions per endpoint and entity key."""
    top_k = int(1 / min_share) + 1
    top_k_expr = (
        f"approx_top_k(entity_value, {top_k}, {max(MAX_TRACKED_ENTITIES, 10 * top_k)})"
    )
    return (
        explode_entities(archive, ["endpoint_id"])
        .groupBy(*_ENTITY_GROUP_KEYS)
        .agg(*exprs("count(*) AS mention_count", f"{top_k_expr} AS frequent"))
        .selectExpr("*", "inline(frequent) AS (entity_value, estimated_count)")
        .filter(f"estimated_count >= mention_count * {min_share}D")
        .selectExpr(
            *_ENTITY_GROUP_KEYS, "entity_value", "mention_count", "estimated_count"
        )
    )


def quantile_edges(archive: DataFrame, num_bins: int = DEFAULT_BINS) -> DataFrame:
    """Estimate the interior edges of equal-frequency bins for each feature, numbered from 1."""
    fractions = ", ".join(f"{edge / num_bins}D" for edge in range(1, num_bins))
    edges_expr = f"kll_sketch_get_quantile_double(sketch, array({fractions}))"
    return (
        finite_feature_values(archive, ["endpoint_id"])
        .groupBy(*FEATURE_KEY)
        .agg(
            *exprs(
                "count(*) AS value_count",
                f"kll_sketch_agg_double(value, {KLL_SIZE}) AS sketch",
            )
        )
        .selectExpr(
            *FEATURE_KEY, "value_count", f"posexplode({edges_expr}) AS (place, edge)"
        )
        .selectExpr(*FEATURE_KEY, "place + 1 AS edge_no", "value_count", "edge")
    )


def count_values(archive: DataFrame) -> DataFrame:
    """Count finite values per endpoint and feature as ``value_count``, and materialize the result."""
    values = finite_feature_values(archive, ["endpoint_id"])
    return materialize(
        values.groupBy(*FEATURE_KEY).agg(*exprs("count(*) AS value_count"))
    )


def sample_values(
    archive: DataFrame,
    size: int = 500,
    seed: int = 0,
    id_cols: Sequence[str] = PREDICTION_KEY,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Uniformly sample ``size`` finite values per endpoint and feature without replacement, or keep all if fewer.

    Uses bottom-k sampling on a hash of the seed, the feature and ``id_cols``. Duplicate rows are sampled independently
    if ``id_cols`` distinguishes them. The ``counts`` from ``count_values`` let the scan filter out hashes that are too
    high to be selected, so only about ``size`` values per feature are shuffled.
    """
    # Oversample by ten standard deviations: the probability that fewer than ``size`` values pass is below 1e-17.
    oversample_size = size + 10 * math.sqrt(size) + 30
    hashed = archive.selectExpr(
        "*", f"xxhash64({seed}, {', '.join(id_cols)}) AS row_hash"
    )
    counts = count_values(archive) if counts is None else counts
    return (
        feature_values_with_lookup(
            hashed, counts, "value_count", ["endpoint_id"], ["row_hash"]
        )
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64(row_hash, feature), 11) / {2**53} AS lot"
        )
        .filter(f"lot * value_count < {oversample_size}D")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY endpoint_id, feature ORDER BY lot, value) AS place",
        )
        .filter(f"place <= {size}")
        .selectExpr(*FEATURE_KEY, "value")
    )
