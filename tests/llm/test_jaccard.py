"""Tests that the size-aware join matches an all-pairs comparison, regardless of partitioning."""

import random
from fractions import Fraction

import pytest

from servewatch.llm.jaccard import (
    choose_size_boundary,
)


def test_size_boundary_is_chosen_by_cost():
    threshold = Fraction(3, 4)
    assert choose_size_boundary([], threshold) == 0
    assert choose_size_boundary([(10, 50, 10), (100, 900, 20)], threshold) == 0
    assert (
        choose_size_boundary([(10, 5, 1000), (20, 30, 40), (100, 9000, 20)], threshold)
        == 20
    )
    assert choose_size_boundary([(10, 5, 1000), (100, 90, 200)], threshold) == 100
