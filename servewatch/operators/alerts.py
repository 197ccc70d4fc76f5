"""Derive actionable alerts from daily drift: episodes, incidents and change points.

All operators start from one row per endpoint, feature and day, so the size of a series is bounded by the number of
days regardless of traffic volume.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from servewatch.functions import exprs, named
from servewatch.functions.identity import project_name
from servewatch.operators.drift import COMPARISON_DECIMALS, round_for_comparison
from servewatch.runtime.workspace import materialize
from servewatch.scaling.components import connected_components
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import FEATURE_KEY

_CHANGE_POINTS_SCHEMA = pa.schema(
    {
        "endpoint_id": pa.string(),
        "feature": pa.string(),
        "change_date": pa.date32(),
        "depth": pa.int32(),
        "left_count": pa.int64(),
        "right_count": pa.int64(),
        "tvd": pa.float64(),
        "score": pa.float64(),
    }
)


def find_episodes(
    daily_drift: DataFrame, min_tvd: float = 0.4, min_values: int = 20
) -> DataFrame:
    """Return one row per run of consecutive days on which a feature met both ``min_values`` and ``min_tvd``.

    An episode ``is_open`` if it includes the last day on which the feature was seen.
    """
    partition_by = "PARTITION BY endpoint_id, feature"
    episode_aggs = exprs(
        "min(event_date) AS start_date",
        "max(event_date) AS end_date",
        "int(count(*)) AS day_count",
        "max(tvd) AS peak_tvd",
        "max(event_date) = max(last_seen) AS is_open",
    )
    return (
        daily_drift.selectExpr(
            "*", f"max(event_date) OVER ({partition_by}) AS last_seen"
        )
        .where(
            f"value_count >= {min_values} AND {round_for_comparison('tvd')} >= {min_tvd}D"
        )
        .selectExpr(
            "*",
            f"unix_date(event_date) - row_number() OVER ({partition_by} ORDER BY event_date) AS run",
        )
        .groupBy(*FEATURE_KEY, "run")
        .agg(*episode_aggs)
        .drop("run")
    )


def group_into_incidents(episodes: DataFrame, endpoint_records: DataFrame) -> DataFrame:
    """Label each episode with the root (earliest episode) and size of its incident.

    Episodes that share a day are linked if they have the same endpoint, or the same feature in the same project.
    Linking only to each group's minimum node per day gives the same connected components without generating all pairs.
    """
    with_project = endpoint_records.where("contains(function_uri, '/')")
    projects = with_project.selectExpr(
        "endpoint_id", f"{project_name('function_uri')} AS project"
    )
    episodes = lookup_join(episodes, projects, ["endpoint_id"], "left")
    episodes = materialize(
        episodes.selectExpr("*", "struct(start_date, endpoint_id, feature) AS node")
    )
    causes = "IF(project IS NULL, array(array(endpoint_id)), array(array(endpoint_id), array(project, feature)))"
    episode_days = episodes.selectExpr("*", f"explode({causes}) AS cause").selectExpr(
        "node",
        "cause",
        "explode(sequence(unix_date(start_date), unix_date(end_date))) AS day",
    )
    min_nodes = episode_days.groupBy("cause", "day").agg(*exprs("min(node) AS other"))
    roots = connected_components(
        lookup_join(episode_days, min_nodes, ["cause", "day"], spread_by=["node"])
    )
    with_roots = lookup_join(episodes, roots, ["node"], "left").withColumns(
        named(root="coalesce(root, node)")
    )
    size_aggs = exprs(
        "count(*) AS episode_count", "count(DISTINCT endpoint_id) AS endpoint_count"
    )
    return lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(*size_aggs),
        ["root"],
        spread_by=["node"],
    ).selectExpr(
        *FEATURE_KEY,
        "start_date",
        *(f"root.{name} AS root_{name}" for name in ("start_date", *FEATURE_KEY)),
        "episode_count",
        "endpoint_count",
    )


def find_change_points(
    daily_histograms: DataFrame, min_score: float = 2.5
) -> DataFrame:
    """Find each feature's change points by binary segmentation: split at the best score, then recurse on both sides.

    A split's ``score`` is the total variation distance between the sides, scaled by their effective sample size.
    """
    histories = (
        daily_histograms.groupBy(*FEATURE_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(event_date, counts))) AS days",
                "sum(value_count) AS n",
            )
        )
        # No split of n values can score above sqrt(n) / 2.
        .where(
            f"array_size(days) > 1 AND {round_for_comparison('sqrt(n) / 2')} >= {min_score}D"
        )
        .selectExpr(
            *FEATURE_KEY, "days.event_date AS dates", "flatten(days.counts) AS counts"
        )
    )
    return histories.mapInArrow(
        partial(_segment_histories, min_score=min_score),
        from_arrow_schema(_CHANGE_POINTS_SCHEMA),
    )


def _segment_histories(
    batches: Iterator[pa.RecordBatch], min_score: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        change_points = [
            (endpoint.as_py(), feature.as_py(), dates[day_index].as_py(), *stats)
            for endpoint, feature, dates, counts in zip(*batch.columns)
            for day_index, *stats in _binary_segmentation(
                counts.values.to_numpy().reshape(len(dates), -1), min_score
            )
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(change_points, pa.struct(_CHANGE_POINTS_SCHEMA))
        )


def _binary_segmentation(counts: np.ndarray, min_score: float) -> Iterator[tuple]:
    """Yield the right side's start index, depth, both sizes, TVD and score for each split of a days-by-bins matrix."""
    segments = [(0, len(counts), 1)]
    while segments:
        start, end, depth = segments.pop()
        if end - start < 2:
            continue
        cumulative = counts[start:end].cumsum(axis=0)
        left = cumulative[:-1]
        right = cumulative[-1] - cumulative[:-1]
        left_size = left.sum(axis=1)
        right_size = right.sum(axis=1)
        tvd = (
            np.abs(left / left_size[:, None] - right / right_size[:, None]).sum(axis=1)
            / 2
        )
        score = tvd * np.sqrt(
            left_size.astype(float) * right_size / (left_size + right_size)
        )
        rounded = score.round(COMPARISON_DECIMALS)
        best = int(rounded.argmax())
        if rounded[best] >= min_score:
            split_index = start + best + 1
            yield split_index, depth, left_size[best], right_size[best], tvd[
                best
            ], score[best]
            segments += [(start, split_index, depth + 1), (split_index, end, depth + 1)]
