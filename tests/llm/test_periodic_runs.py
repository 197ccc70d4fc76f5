"""Tests that periodic runs derived from maximal pairs match the formal definition."""

import random
from bisect import insort

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servewatch.llm import maximal_pairs
from servewatch.llm.maximal_pairs import find_runs
from tests.llm import brute_force


def find_run_tuples(symbols: list[int], min_length: int = 12) -> list[tuple]:
    return list(map(tuple, find_runs(np.array([*symbols, -1]), min_length).tolist()))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 5)),
        max_size=5,
    ),
    st.integers(1, 13),
)
def test_runs_match_definition(segments, min_length):
    symbols = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    expected = []

    def has_period(start: int, stop: int, period: int) -> bool:
        return (
            0 <= start
            and stop <= len(symbols)
            and symbols[start : stop - period] == symbols[start + period : stop]
        )

    for start in range(len(symbols)):
        for stop in range(start + min_length, len(symbols) + 1):
            period = next(
                period
                for period in range(1, stop - start + 1)
                if has_period(start, stop, period)
            )
            is_extendable = has_period(start - 1, stop, period) or has_period(
                start, stop + 1, period
            )
            if stop - start >= 2 * period and not is_extendable:
                expected.append((start, stop - start, period))
    assert (
        find_run_tuples(symbols, min_length)
        == brute_force.runs(symbols, min_length)
        == expected
    )


def test_finds_nested_runs_in_fibonacci_word():
    previous, symbols = [0], [0, 1]
    while len(symbols) < 1500:
        previous, symbols = symbols, symbols + previous
    assert find_run_tuples(symbols) == brute_force.runs(symbols)
    assert len(find_run_tuples(symbols)) > 200


def test_long_runs_and_common_phrases_avoid_pair_explosion():
    assert find_run_tuples([7] * 200_000) == [(0, 200_000, 1)]
    assert find_run_tuples([9, *[1, 2, 3] * 50_000, 1]) == [(1, 150_001, 3)]
    assert (
        find_run_tuples(
            [symbol for prefix in range(10, 30_000) for symbol in (prefix, *range(8))]
        )
        == []
    )


@pytest.mark.parametrize("page_places", [1, 2, 7])
def test_runs_are_independent_of_page_size(monkeypatch, page_places):
    monkeypatch.setattr(maximal_pairs, "_PAGE_PLACES", page_places)
    rng = random.Random(page_places)
    for n_symbols in (2, 3, 8) * 10:
        segments = (
            rng.choices(range(n_symbols), k=rng.randint(1, 4)) * rng.randint(1, 9)
            for _ in range(25)
        )
        symbols = [symbol for segment in segments for symbol in segment]
        min_length = rng.choice([2, 5, 12])
        assert find_run_tuples(symbols, min_length) == brute_force.runs(
            symbols, min_length
        )


def test_page_size_stays_bounded_when_merging_long_runs_of_same_symbol(monkeypatch):
    page_sizes = set()
    monkeypatch.setattr(
        maximal_pairs,
        "insort",
        lambda page, pos: page_sizes.add(len(page)) or insort(page, pos),
    )
    assert find_run_tuples([7] * 30_000 + [8] + [7] * 30_000) == [
        (0, 30_000, 1),
        (30_001, 30_000, 1),
    ]
    assert max(page_sizes) < 3000
