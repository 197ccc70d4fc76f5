"""Match input vector positions to training features by comparing value distributions.

Feature names may be missing, or a client may send features out of order. Matching needs a histogram of every position
on every feature's bin edges. To avoid binning each value repeatedly, all of an endpoint's edges are merged into one
grid. Each value is assigned to one grid cell, and the histogram for any feature's edges is a sum of cell counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from servewatch.functions import exprs, named
from servewatch.functions.json_values import parse_string_array
from servewatch.functions.numeric import is_finite
from servewatch.operators.drift import non_empty_baselines
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import PREDICTION_KEY

_MATCHES_SCHEMA = pa.schema(
    {
        "endpoint_id": pa.string(),
        "position": pa.int32(),
        "value_count": pa.int64(),
        "stored_name": pa.string(),
        "feature": pa.string(),
        "tvd": pa.float64(),
        "stored_tvd": pa.float64(),
        "total_tvd": pa.float64(),
    }
)


def match_positions(
    predictions: DataFrame, baselines: DataFrame, records: DataFrame
) -> DataFrame:
    """Match positions that have finite values to features that have a non-empty baseline.

    The matching is one-to-one, covers the smaller side and minimizes ``total_tvd``. Unmatched positions have null
    ``feature`` and ``tvd``. ``stored_name`` is the position's name in the endpoint record, and ``stored_tvd`` is its
    distance from that feature's baseline. Endpoints without a non-empty baseline are excluded.
    """
    candidates = non_empty_baselines(baselines).select(
        "endpoint_id", "feature", "counts", "edges"
    )
    stored_names = records.selectExpr(
        "endpoint_id", f"{parse_string_array('feature_names')} AS names"
    )
    positions = lookup_join(
        _count_by_grid_cell(predictions, candidates),
        stored_names,
        ["endpoint_id"],
        "left",
    )
    named_positions = positions.selectExpr(
        "* EXCEPT (names)", "get(names, position) AS stored_name"
    )
    # Each group has one row per position and one per feature, regardless of traffic volume.
    cogrouped = named_positions.groupBy("endpoint_id").cogroup(
        candidates.groupBy("endpoint_id")
    )
    return cogrouped.applyInArrow(_match_endpoint, from_arrow_schema(_MATCHES_SCHEMA))


def solve_linear_assignment(costs: np.ndarray) -> dict[int, int]:
    """Return a minimum-cost row-to-column assignment using shortest augmenting paths (Jonker and Volgenant, 1987)."""
    n_rows, n_columns = costs.shape
    if n_rows > n_columns:
        return {row: column for column, row in solve_linear_assignment(costs.T).items()}
    potentials = np.zeros(n_columns)
    row_for_column = np.full(n_columns, -1)
    for row in range(n_rows):
        # Find the shortest augmenting path from this row to an unassigned column, then reassign rows along it.
        distances = costs[row] - potentials
        predecessors = np.full(n_columns, -1)
        is_visited = np.zeros(n_columns, bool)
        while (
            row_for_column[
                column := int(np.where(is_visited, np.inf, distances).argmin())
            ]
            >= 0
        ):
            is_visited[column] = True
            reduced_costs = costs[row_for_column[column]] - potentials
            new_distances = distances[column] + reduced_costs - reduced_costs[column]
            is_shorter = (new_distances < distances) & ~is_visited
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                column,
            )
        potentials[is_visited] -= distances[column] - distances[is_visited]
        while predecessors[column] >= 0:
            row_for_column[column] = row_for_column[predecessors[column]]
            column = predecessors[column]
        row_for_column[column] = row
    return {int(row): column for column, row in enumerate(row_for_column) if row >= 0}


def _count_by_grid_cell(predictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the non-empty grid ``cells`` per endpoint and position, with lower edge ``floor`` and count ``n``."""
    interior_edges = candidates.selectExpr(
        "endpoint_id", "explode_outer(slice(edges, 2, array_size(edges) - 2)) AS edge"
    )
    grid_expr = (
        "array_prepend(sort_array(collect_set(edge)), double('-Infinity')) AS grid"
    )
    grids = materialize(interior_edges.groupBy("endpoint_id").agg(*exprs(grid_expr)))
    max_grid_size = grids.selectExpr("max(array_size(grid))").first()[0] or 1
    values = (
        lookup_join(predictions, grids, ["endpoint_id"], spread_by=PREDICTION_KEY)
        .selectExpr(
            "endpoint_id",
            "grid",
            "posexplode(features) AS (position, value)",
            "0 AS cell",
        )
        .where(is_finite("value"))
    )
    # Unroll the binary search so it stays within whole-stage codegen.
    for step in (2**bit for bit in reversed(range((max_grid_size - 1).bit_length()))):
        values = values.withColumns(
            named(cell=f"IF(get(grid, cell + {step}) <= value, cell + {step}, cell)")
        )
    return (
        values.selectExpr("endpoint_id", "position", "grid[cell] AS floor")
        .groupBy("endpoint_id", "position", "floor")
        .agg(*exprs("count(*) AS n"))
        .groupBy("endpoint_id", "position")
        .agg(*exprs("sort_array(collect_list(struct(floor, n))) AS cells"))
    )


def _match_endpoint(positions: pa.Table, candidates: pa.Table) -> pa.Table:
    if not positions.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    # Sort so that ties between equal-cost assignments break deterministically, regardless of shuffle order.
    positions, candidates = (
        positions.sort_by("position"),
        candidates.sort_by("feature").to_pylist(),
    )
    feature_for_bin = np.repeat(
        np.arange(len(candidates)),
        [len(candidate["counts"]) for candidate in candidates],
    )
    expected_shares = np.concatenate(
        [
            np.divide(candidate["counts"], float(sum(candidate["counts"])))
            for candidate in candidates
        ]
    )
    lower_edges = np.concatenate(
        [[-np.inf, *candidate["edges"][1:-1]] for candidate in candidates]
    )
    upper_edges = np.concatenate(
        [[*candidate["edges"][1:-1], np.inf] for candidate in candidates]
    )

    rows = positions.drop_columns("cells").to_pylist()
    costs = []
    for row, cells in zip(rows, positions["cells"]):
        cell_edges = cells.values.field("floor").to_numpy()
        cum_counts = np.append(0, cells.values.field("n")).cumsum()
        counts = (
            cum_counts[np.searchsorted(cell_edges, upper_edges)]
            - cum_counts[np.searchsorted(cell_edges, lower_edges)]
        )
        costs.append(
            np.bincount(
                feature_for_bin, np.abs(counts / cum_counts[-1] - expected_shares)
            )
            / 2
        )
        row["value_count"] = cum_counts[-1]

    assignment = solve_linear_assignment(np.array(costs))
    names = [candidate["feature"] for candidate in candidates]
    total_tvd = sum(costs[index][column] for index, column in assignment.items())
    for index, row in enumerate(rows):
        tvds = dict(zip(names, costs[index]))
        feature = names[assignment[index]] if index in assignment else None
        row.update(
            feature=feature,
            tvd=tvds.get(feature),
            stored_tvd=tvds.get(row["stored_name"]),
            total_tvd=total_tvd,
        )
    return pa.Table.from_pylist(rows, _MATCHES_SCHEMA)
