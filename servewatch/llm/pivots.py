"""Similarity search using tables of Hamming distances to reference fingerprints (*pivots*).

By the triangle inequality, the largest difference between two fingerprints' table rows is a lower bound on their
distance (Micó, Oncina and Vidal, "A New Version of the Nearest-Neighbour Approximating and Eliminating Search
Algorithm", 1994). This bound prunes pairs, but on its own still requires an all-pairs comparison.

To avoid that, pivots are grouped into *families*, each differing from the zero pivot in a disjoint block of bits.
Flipping a bit outside the block shifts the distances to the zero pivot and to the whole family equally, leaving their
differences (the family's *profile*) unchanged. Fingerprints within Hamming distance k therefore have the same profile
in all but at most k families, and share a *cell*: a hash bucket that can be found by key equality.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np

from servewatch.llm.batches import mix64

BITS = 64
ALL_BITS = 2**BITS - 1

# Cost of shuffling and sorting one row, relative to one pair comparison.
_ROW_COST = 50

# Number of table columns compared per pass. The first few columns prune most pairs.
_COLUMNS_PER_TEST = 16


class Pivots:
    """The zero pivot and ``n_families`` pivot families, whose blocks partition the bits of ``free_mask``.

    A family's pivots are the Walsh patterns over its block, so equal profiles imply equal bits in that block.
    """

    def __init__(self, free_mask: int, n_families: int):
        bits = [bit for bit in range(BITS) if free_mask >> bit & 1]
        families = [
            _walsh_patterns(bits[offset::n_families]) for offset in range(n_families)
        ]
        self.free = free_mask
        self.blocks = [family[0] for family in families]
        self.values = np.array(
            [0, *(pivot for family in families for pivot in family)], np.uint64
        )
        self._family_of = np.repeat(np.arange(-1, n_families), [1, *map(len, families)])

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances with one row per fingerprint and one column per pivot, zero pivot first."""
        return np.bitwise_count(fingerprints[:, None] ^ self.values).view(np.int8)

    def cells(
        self, fingerprints: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """For each combination of all but ``max_distance`` families, yield every fingerprint's cell key and a mask of
        the bits that may still differ within a cell.
        """
        distances = self.table(fingerprints)
        weights = mix64(np.arange(1, len(self.values) + 1, dtype=np.uint64))
        terms = (distances - distances[:, :1]).astype(np.uint64) * weights
        profiles = [
            terms[:, self._family_of == family].sum(axis=1)
            for family in range(len(self.blocks))
        ]
        for subset in combinations(
            range(len(self.blocks)), len(self.blocks) - max_distance
        ):
            fixed_mask = sum(self.blocks[family] for family in subset)
            yield mix64(
                mix64(sum(profiles[family] for family in subset))
                + np.uint64(fixed_mask)
            ), self.free & ~fixed_mask


def choose_family_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost family count. More families give smaller cells but replicate each fingerprint more."""

    def estimate_cost(n_families: int) -> float:
        comparisons_per_row = (
            n_fingerprints / 2 ** (BITS * (n_families - max_distance) / n_families) / 2
        )
        return math.comb(n_families, max_distance) * (_ROW_COST + comparisons_per_row)

    return min(range(max_distance + 1, 2 * max_distance + 3), key=estimate_cost)


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that share a cell and are within ``max_distance``, in batches no larger than the input."""
    for left, right in find_candidate_pairs(cells, fingerprints, max_distance):
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]


def find_candidate_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that share a cell and whose distances to every pivot differ by at most ``max_distance``.

    Rows must be sorted by cell and then by distance to the zero pivot, so each row's scan can stop once that difference
    is too large. The other pivots form a single family over all bits, and any two of them differ in half of the bits.
    """
    distances = Pivots(ALL_BITS, 1).table(fingerprints)
    popcounts = distances[:, 0].copy()
    column_groups = [
        columns.copy()
        for columns in np.hsplit(distances[:, 1:], BITS // _COLUMNS_PER_TEST)
    ]
    active_rows, offset = np.arange(len(cells) - 1), 1
    while len(active_rows):
        right = active_rows + offset
        in_range = (cells[right] == cells[active_rows]) & (
            popcounts[right] - popcounts[active_rows] <= max_distance
        )
        left = active_rows = active_rows[in_range]
        for columns in column_groups:
            differences = columns.take(left, axis=0) - columns.take(
                left + offset, axis=0
            )
            left = left[np.abs(differences).max(axis=1) <= max_distance]
        yield left, left + offset
        offset += 1
        active_rows = active_rows[active_rows + offset < len(cells)]


def _walsh_patterns(bits: list[int]) -> list[int]:
    """Return the rows of a Hadamard matrix as bitmasks over ``bits``, starting with the all-ones row."""
    order = 1 << max(len(bits) - 1, 0).bit_length()
    return [
        sum(
            1 << bit for col, bit in enumerate(bits) if (row & col).bit_count() % 2 == 0
        )
        for row in range(order)
    ]
