"""Tests that compare permutation test estimates with exact p-values."""

import math
from fractions import Fraction
from itertools import product

import pytest

from servewatch.operators.significance import permutation_p_value
from servewatch.plans.drift import drift_significance
from servewatch.plans.drift_sql import DAILY_DRIFT
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.samples import make_archive_row, baseline, write_folder


def exact_p_value(base: list[int], current: list[int]) -> float:
    pooled = [base_n + current_n for base_n, current_n in zip(base, current)]
    current_size = sum(current)

    def l1_distance(counts) -> Fraction:
        return sum(
            abs(Fraction(n, current_size) - Fraction(total - n, sum(base)))
            for n, total in zip(counts, pooled)
        )

    splits = (
        counts
        for counts in product(range(current_size + 1), repeat=len(pooled))
        if sum(counts) == current_size
    )
    extreme_count = sum(
        math.prod(map(math.comb, pooled, counts))
        for counts in splits
        if l1_distance(counts) >= l1_distance(current)
    )
    return extreme_count / math.comb(sum(pooled), current_size)


@pytest.mark.parametrize(
    ("base", "current"),
    [
        ([1, 0], [0, 1]),
        ([3, 0], [0, 3]),
        ([5, 0, 2, 1], [0, 0, 3, 2]),
        ([10, 10, 10], [1, 0, 0]),
        ([700, 200, 100], [2, 3, 2]),
        ([7 * 10**11, 2 * 10**11, 10**11], [2, 3, 2]),
        ([10**18, 3 * 10**18, 1], [4, 3, 0]),
    ],
)
def test_estimate_converges_to_exact_p_value(base, current):
    exact = exact_p_value(base, current)
    assert permutation_p_value(base, current, seed=1, draws=40_000) == pytest.approx(
        exact, abs=0.01
    )
    assert permutation_p_value(current, base, seed=-1, draws=40_000) == pytest.approx(
        exact, abs=0.01
    )


@pytest.mark.parametrize("size", [10**8, 10**12])
def test_large_samples_match_normal_approximation(size):
    # In a 2x2 table with cell counts near `size`, this shift is two standard deviations of a cell count.
    shift = math.isqrt(size)
    estimate = permutation_p_value(
        [size - shift, size + shift], [size + shift, size - shift], seed=1, draws=40_000
    )
    assert estimate == pytest.approx(math.erfc(math.sqrt(2)), abs=0.005)


def test_equal_proportions_give_p_value_of_one():
    assert (
        permutation_p_value([30, 0, 60], [1, 0, 2], seed=1)
        == permutation_p_value([4], [9], seed=1)
        == 1
    )


def test_same_distance_is_more_significant_with_larger_sample(
    spark, strained, tmp_path
):
    rows = [
        make_archive_row(
            seq, {"many": 0.5, "empty": 0.5} | ({"few": 0.5} if seq < 2 else {})
        )
        for seq in range(40)
    ]
    baselines = [
        baseline("many", [50, 50]),
        baseline("few", [50, 50], row_count=7),
        baseline("empty", [0, 0]),
    ]
    data_dir = write_folder(
        tmp_path, prediction_archive=rows, baseline_profiles=baselines
    )
    small_sample, large_sample = results = to_sorted_rows(
        drift_significance(spark, data_dir)
    )
    assert small_sample[2:] == (
        "few",
        100,
        2,
        0.5,
        pytest.approx(exact_p_value([50, 50], [2, 0]), abs=0.06),
    )
    assert large_sample[2:] == ("many", 100, 40, 0.5, pytest.approx(0, abs=0.002))
    assert to_sorted_rows(drift_significance(strained, data_dir)) == results


def test_every_daily_drift_measurement_has_p_value(setting):
    result = drift_significance(*setting).toArrow()
    columns = ["endpoint_id", "event_date", "feature", "value_count"]
    expected_sql = (
        f"SELECT {', '.join(columns)}, tvd FROM ({DAILY_DRIFT}) WHERE tvd IS NOT NULL"
    )
    assert_matches_sql(result.select([*columns, "tvd"]), setting.data_dir, expected_sql)
    assert all(0 < p_value <= 1 for p_value in result["p_value"].to_pylist())
