"""Tests for SimHash fingerprints, pivot distance tables and the resulting near-duplicate groups."""

import random
from itertools import accumulate

import numpy as np
import pytest

from servewatch.llm.pivots import (
    ALL_BITS,
    Pivots,
    choose_family_count,
    find_candidate_pairs,
)


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("n_families", [4, 5, 6, 7])
def test_near_duplicates_share_a_cell_and_members_differ_only_in_free_bits(n_families):
    rng = random.Random(n_families)
    pivots = Pivots(ALL_BITS, n_families)
    hashes = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(3000))]
    left, right = np.array(
        [hashes, [flip_random_bits(rng, value, 3) for value in hashes]], np.uint64
    )
    shares_cell = np.zeros(len(hashes), bool)
    for (left_cell, free_mask), (right_cell, _) in zip(
        pivots.cells(left, 3), pivots.cells(right, 3)
    ):
        assert (
            (left_cell == right_cell) == ((left ^ right) & ~np.uint64(free_mask) == 0)
        ).all()
        shares_cell |= left_cell == right_cell
    assert shares_cell.all()


def test_pivot_table_prunes_distant_pairs_without_false_negatives():
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) for _ in range(500)]
    hashes = sorted(
        hashes + [flip_random_bits(rng, value, 3) for value in hashes[:100]],
        key=int.bit_count,
    )
    pair_batches = find_candidate_pairs(
        np.zeros(600, int), np.array(hashes, np.uint64), 3
    )
    distances = [
        (hashes[a] ^ hashes[b]).bit_count()
        for left, right in pair_batches
        for a, b in zip(left, right)
    ]
    assert distances == [3] * 100


def test_family_count_increases_with_corpus_size():
    assert [choose_family_count(size, 3) for size in (10**5, 10**8, 10**11)] == [
        4,
        5,
        6,
    ]
