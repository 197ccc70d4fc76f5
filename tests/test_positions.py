"""Validate the matching of vector positions to training features against brute-force costs and assignments."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from servewatch.operators.positions import solve_linear_assignment
from servewatch.plans import drift
from tests.compare import assert_same_rows
from tests.samples import make_archive_row, baseline, is_finite, load, write_folder


@pytest.mark.parametrize("shape", [(1, 1), (1, 4), (5, 2), (4, 6), (6, 6)])
def test_linear_assignment_minimizes_cost(shape):
    rng = np.random.default_rng(0)
    for levels in [2, 5, 1000] * 15:
        costs = rng.integers(levels, size=shape) / levels
        assignment, wide_costs = solve_linear_assignment(costs), (
            costs if shape[0] <= shape[1] else costs.T
        )
        min_cost = (
            wide_costs[
                range(min(shape)), list(permutations(range(max(shape)), min(shape)))
            ]
            .sum(axis=1)
            .min()
        )
        assert len(set(assignment.values())) == min(shape)
        assert sum(costs[pair] for pair in assignment.items()) == pytest.approx(
            min_cost
        )


def test_detects_swapped_inputs_and_leaves_extra_position_unmatched(spark, tmp_path):
    vectors = [
        [10.0, 0.0, None, 0.0],
        [10.0, 1.0, float("nan"), 0.0],
        [11.0, -7.0],
        [99.0, 1.0],
        None,
        [],
    ]
    data_dir = write_folder(
        tmp_path,
        prediction_archive=[
            make_archive_row(seq, {}) | {"features": vector}
            for seq, vector in enumerate(vectors)
        ],
        baseline_profiles=[
            baseline("a", [1, 1]),
            baseline("B", [0, 1, 3], [9, 10, 11, 12]),
            baseline("c", [0]),
        ],
        endpoint_records=[
            {"endpoint_id": "e", "feature_names": '["a", "B", "x", "c"]'}
        ],
    )
    expected = [
        (0, 4, "a", "B", 0.25, 0.5),
        (1, 4, "B", "a", 0.0, 1.0),
        (3, 2, "c", None, None, None),
    ]
    assert_same_rows(
        drift.feature_position_match(spark, data_dir),
        [("e", *row, 0.25) for row in expected],
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_costs_match_brute_force_pairwise_tvd(request, session, data_dir):
    values = defaultdict(lambda: defaultdict(list))
    candidates = defaultdict(dict)
    actual = defaultdict(dict)
    for row in load(data_dir, "prediction_archive"):
        for position, value in enumerate(row["features"] or []):
            if is_finite(value):
                values[row["endpoint_id"]][position].append(value)
    for profile in load(data_dir, "baseline_profiles"):
        if profile["kind"] == "feature" and any(profile["counts"]):
            candidates[profile["endpoint_id"]][profile["feature"]] = profile
    for row in drift.feature_position_match(
        request.getfixturevalue(session), data_dir
    ).collect():
        actual[row.endpoint_id][row.position] = row

    def compute_tvd(observed: list[float], profile: dict) -> float:
        counts = np.bincount(
            np.searchsorted(profile["edges"][1:-1], observed, "right"),
            minlength=len(profile["counts"]),
        )
        return (
            abs(
                counts / len(observed)
                - np.divide(profile["counts"], sum(profile["counts"]))
            ).sum()
            / 2
        )

    assert actual and actual.keys() == values.keys() & candidates.keys()
    for endpoint, rows in actual.items():
        assert {p: row.value_count for p, row in rows.items()} == {
            p: len(v) for p, v in values[endpoint].items()
        }
        costs = [
            {
                name: compute_tvd(values[endpoint][p], profile)
                for name, profile in candidates[endpoint].items()
            }
            for p in rows
        ]
        cost_matrix = np.array(
            [list(feature_costs.values()) for feature_costs in costs]
        )
        min_cost = sum(
            cost_matrix[pair] for pair in solve_linear_assignment(cost_matrix).items()
        )
        for row, feature_costs in zip(rows.values(), costs):
            assert row[-3:] == pytest.approx(
                (
                    feature_costs.get(row.feature),
                    feature_costs.get(row.stored_name),
                    min_cost,
                ),
                abs=1e-9,
            )
        matched_rows = [row for row in rows.values() if row.feature is not None]
        assert (
            len(matched_rows)
            == len({row.feature for row in matched_rows})
            == min(cost_matrix.shape)
        )
        assert sum(row.tvd for row in matched_rows) == pytest.approx(min_cost, abs=1e-9)
