"""Fit one iterative model per group, for groups of any size.

Points are packed into blocks of bounded size. A group that fits in one block runs all its iterations inside that
block's task. A larger group takes one Spark job per iteration: each block is summarised under the current model,
Spark sums the summaries, and the model is updated from the total. Both paths use the same estimator.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, posexplode_outer
from pyspark.sql.pandas.types import from_arrow_type

from servewatch.functions import exprs
from servewatch.runtime.session import shuffle_partitions
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.sizing import rows_per_task

# A block holds ``rows_per_task`` times this many values, so higher-dimensional points mean fewer rows per block.
_VALUES_PER_ROW = 8

_VECTOR = pa.list_(pa.float64())
_STATE = pa.struct({"model": _VECTOR, "iterations": pa.int32(), "done": pa.bool_()})


class Estimator(Protocol):
    """One step of an iterative algorithm whose model is a vector and whose statistics are additive over points."""

    max_iterations: int

    def summarize(self, model: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute statistics for ``points`` (one per row). The result's length must depend only on the model."""

    def update(self, model: np.ndarray, summary: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return the updated model and whether it has converged, given the statistics of all points."""


def fit(
    points: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    estimator: Estimator,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return the rows of ``groups`` that have points, with the fitted ``model`` and the number of ``iterations``.

    ``points`` has the keys and an array ``point``; ``spread_by`` must uniquely identify a point within its group.
    ``groups`` has the keys, ``point_count``, point dimension ``width`` and initial ``model``. It is read several times.
    """
    block_count = f"ceil(point_count * width / {rows_per_task(points.sparkSession) * _VALUES_PER_ROW})"
    large_groups = groups.where(f"{block_count} > 1")
    if large_groups.isEmpty():
        return _fit_locally(
            _pack_points(points.selectExpr("*", "0 AS block"), keys),
            groups,
            keys,
            estimator,
        )
    large_groups = materialize(large_groups)
    joined = lookup_join(
        points,
        large_groups.selectExpr(*keys, f"{block_count} AS blocks"),
        keys,
        "left",
        spread_by,
    )
    block_expr = (
        f"coalesce(pmod(xxhash64({', '.join(spread_by)}), blocks), -1) AS block"
    )
    with_block_ids = joined.selectExpr("*", block_expr)
    small_models = _fit_locally(
        _pack_points(with_block_ids.where("block < 0"), keys), groups, keys, estimator
    )
    large_blocks = materialize(_pack_points(with_block_ids.where("block >= 0"), keys))
    return small_models.unionByName(
        _fit_distributed(large_blocks, large_groups, keys, estimator)
    )


def _pack_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Use an explicit partition count because blocks are compute-heavy for their size. Repartition before
    # aggregating because a map-side collect_list would not reduce the shuffle size.
    return (
        points.selectExpr(*keys, "block", "point")
        .repartition(shuffle_partitions(points.sparkSession), *keys, "block")
        .groupBy(*keys, "block")
        .agg(*exprs("flatten(collect_list(point)) AS points"))
    )


def _fit_locally(
    blocks: DataFrame, groups: DataFrame, keys: Sequence[str], estimator: Estimator
) -> DataFrame:
    @arrow_udf(from_arrow_type(_STATE))
    def fit_blocks(models: pa.Array, blocks: pa.Array, widths: pa.Array) -> pa.Array:
        states = []
        for model, points in zip(_iter_vectors(models), _iter_matrices(blocks, widths)):
            iterations, done = 0, False
            while not done:
                model, iterations, done = _run_iteration(
                    estimator, model, estimator.summarize(model, points), iterations
                )
            states.append((model, iterations, done))
        return pa.array(states, _STATE)

    return _with_state(
        lookup_join(blocks, groups, keys),
        groups,
        fit_blocks("model", "points", "width"),
    ).drop("done")


def _fit_distributed(
    blocks: DataFrame, groups: DataFrame, keys: Sequence[str], estimator: Estimator
) -> DataFrame:
    @arrow_udf(from_arrow_type(_VECTOR))
    def summarize(models: pa.Array, blocks: pa.Array, widths: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    estimator.summarize,
                    _iter_vectors(models),
                    _iter_matrices(blocks, widths),
                )
            ),
            _VECTOR,
        )

    @arrow_udf(from_arrow_type(_STATE))
    def update(models: pa.Array, summaries: pa.Array, iterations: pa.Array) -> pa.Array:
        iteration_args = zip(
            _iter_vectors(models), _iter_vectors(summaries), iterations.to_pylist()
        )
        return pa.array(
            [_run_iteration(estimator, *args) for args in iteration_args], _STATE
        )

    models = groups.selectExpr("*", "0 AS iterations", "false AS done")
    while not (active := models.where("NOT done")).isEmpty():
        summaries = (
            lookup_join(blocks, active, keys, spread_by=["block"])
            .select(
                *keys,
                posexplode_outer(summarize("model", "points", "width")).alias(
                    "place", "value"
                ),
            )
            .groupBy(*keys, "place")
            .agg(*exprs("sum(value) AS value"))
            .groupBy(*keys)
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(place, value))).value AS summary"
                )
            )
        )
        updated = _with_state(
            lookup_join(summaries, active, keys),
            groups,
            update("model", "summary", "iterations"),
        )
        models = materialize(models.where("done").unionByName(updated))
    return models.drop("done")


def _with_state(df: DataFrame, groups: DataFrame, state: Column) -> DataFrame:
    passthrough_cols = [name for name in groups.columns if name != "model"]
    return df.withColumn("state", state).selectExpr(*passthrough_cols, "state.*")


def _run_iteration(
    estimator: Estimator, model: np.ndarray, summary: np.ndarray, iterations: int
) -> tuple:
    model, converged = estimator.update(model, summary)
    return (
        model,
        iterations + 1,
        bool(converged) or iterations + 1 >= estimator.max_iterations,
    )


def _iter_vectors(column: pa.Array) -> Iterator[np.ndarray]:
    return (cell.values.to_numpy() for cell in column)


def _iter_matrices(blocks: pa.Array, widths: pa.Array) -> Iterator[np.ndarray]:
    return (
        flat.reshape(-1, width)
        for flat, width in zip(_iter_vectors(blocks), widths.to_pylist())
    )
