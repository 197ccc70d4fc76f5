"""Compute second moments of each endpoint's feature matrix in one pass, without shuffling prediction rows.

Each task reduces its rows to partial covariance statistics; only those are shuffled and merged.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join

MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")

# Approximate chunk size (rows times feature pairs), chosen to keep the arrays in the CPU cache.
_VALUES_PER_CHUNK = 1 << 18


def feature_moments(
    df: DataFrame, by: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Return one row of moments per endpoint, ``by`` columns and feature pair ``feature_a`` <= ``feature_b``.

    Moments cover the rows where both features are finite: the count ``n``, both means, both sums of squared
    deviations and the sum of ``products`` of deviations. Sums of squares are exactly 0 for a constant feature,
    regardless of magnitude. If given, the ``target`` column is included as the last feature, with a null name.
    """
    keys = ["endpoint_id", *by]
    projected = df.selectExpr(
        *keys, "named_features", f"double({target or 'NULL'}) AS target"
    )
    moment_fields = [
        "feature_a string",
        "feature_b string",
        *(f"{name} double" for name in MOMENTS),
    ]
    schema = ", ".join([projected.select(*keys).schema.toDDL(), *moment_fields])
    partials = projected.sortWithinPartitions(*keys).mapInArrow(
        partial(_summarize_batches, keys=keys), schema
    )
    cell_keys = [*keys, "feature_a", "feature_b"]
    partials = materialize(
        partials.selectExpr("*", f"struct({', '.join(cell_keys)}) AS cell")
    )
    # Shift the partial means by their minimum so that a large common offset cancels exactly.
    origins = partials.groupBy("cell").agg(
        *exprs(*(f"min(mean_{side}) AS origin_{side}" for side in "ab"))
    )
    with_origins = lookup_join(partials, origins, ["cell"], spread_by=MOMENTS)
    shifted = with_origins.selectExpr(
        "*", "mean_a - origin_a AS a", "mean_b - origin_b AS b"
    )
    means = (
        f"min(origin_{side}) + sum(n * {side}) / sum(n) AS mean_{side}" for side in "ab"
    )
    pooled_sums = (
        f"sum({name}) + (sum(n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n)) AS {name}"
        for name, (x, y) in {
            "squares_a": "aa",
            "squares_b": "bb",
            "products": "ab",
        }.items()
    )
    return shifted.groupBy(*cell_keys).agg(
        *exprs("bigint(sum(n)) AS n", *means, *pooled_sums)
    )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, entry_rows, entry_codes, values = _finite_entries(batch)
        for start, end in _iter_key_ranges(batch, keys):
            low, high = entry_rows.searchsorted([start, end])
            if low == high:
                continue
            codes, feature_indices = np.unique(
                entry_codes[low:high], return_inverse=True
            )
            matrix = np.full((len(codes), end - start), np.nan)
            matrix[feature_indices, entry_rows[low:high] - start] = values[low:high]
            indices_a, indices_b, moments = _cell_moments(matrix)
            key_batch = batch.select(keys).take(np.full(len(indices_a), start))
            yield pa.record_batch(
                [
                    *key_batch.columns,
                    names.take(codes[indices_a]),
                    names.take(codes[indices_b]),
                    *moments,
                ],
                names=[*keys, "feature_a", "feature_b", *MOMENTS],
            )


def _finite_entries(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted feature names and the row index, name index and value of each finite entry."""
    maps = batch["named_features"].cast(
        pa.list_(pa.struct({"key": pa.string(), "value": pa.float64()}))
    )
    features, values = maps.flatten().flatten()
    features = pa.concat_arrays([features, pa.nulls(len(batch), pa.string())])
    values = pa.concat_arrays([values, batch["target"]]).to_numpy(zero_copy_only=False)
    rows = np.concatenate(
        [pc.list_parent_indices(maps).to_numpy(), np.arange(len(batch))]
    )
    names = features.unique().sort()
    finite_indices = np.flatnonzero(np.isfinite(values))
    finite_indices = finite_indices[rows[finite_indices].argsort(kind="stable")]
    return (
        names,
        rows[finite_indices],
        pc.index_in(features, names).to_numpy()[finite_indices],
        values[finite_indices],
    )


def _iter_key_ranges(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) indices of each run of rows with equal keys."""
    changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    bounds = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1), len(batch)]
    return zip(bounds, bounds[1:])


def _cell_moments(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and ``MOMENTS`` of each co-occurring pair in a features-by-rows matrix (NaN if missing)."""
    present = np.isfinite(matrix)
    indices_a, indices_b = np.nonzero(np.triu(present.astype(float) @ present.T))
    chunk_size = max(1, _VALUES_PER_CHUNK // matrix.shape[1])
    chunks = []
    for start in range(0, len(indices_a), chunk_size):
        pairs = np.array(
            [
                indices_a[start : start + chunk_size],
                indices_b[start : start + chunk_size],
            ]
        )
        both_present = present[pairs].all(axis=0)
        n = both_present.sum(axis=1)
        origins = matrix[pairs, both_present.argmax(axis=1)]
        shifted = np.where(both_present, matrix[pairs] - origins[..., None], 0)
        shifted_means = shifted.sum(axis=2) / n
        a, b = (shifted - shifted_means[..., None]) * both_present
        chunks.append(
            [
                n,
                *(origins + shifted_means),
                np.vecdot(a, a),
                np.vecdot(b, b),
                np.vecdot(a, b),
            ]
        )
    return indices_a, indices_b, np.hstack(chunks)
