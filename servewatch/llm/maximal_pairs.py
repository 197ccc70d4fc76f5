"""Find periodic runs in a symbol sequence using maximal pairs.

A *maximal pair* is two occurrences of a substring whose preceding symbols differ and whose following symbols differ.
If their distance is at most the substring length, the occurrences are adjacent or overlapping, and together form a run
whose period is that distance. Because the pair is maximal, the run does not need to be extended.

Suffixes that diverge after a common prefix lie in different children of one LCP interval, so pairs are found by a
bottom-up traversal of the LCP interval tree, grouping each node's positions by preceding (left) symbol (Abouelhoda,
Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004). The position lists are sorted and
merged small-to-large, so pairs that are too far apart are never generated (Brodal, Lyngsø, Pedersen and
Stoye, "Finding Maximal Pairs with Bounded Gap", 1999).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np

# Maximum positions per page. Paging keeps inserts cheap even when a sorted list holds millions of positions.
_PAGE_PLACES = 1024

_Pages = list[list[int]]
_Leaf = tuple[int, int]
_last = itemgetter(-1)


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return (start, length, smallest period) rows, sorted by start and period, for runs that span at least two periods
    and ``min_length`` symbols.

    Symbols are integers, and the last must be a unique sentinel. Any other unique symbol also terminates runs.
    """
    suffixes = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffixes)
    left_symbols = symbols[suffixes - 1]
    # A pair's match covers at least half of its run, so nodes shallower than min_length / 2 can be skipped. So can
    # subtrees whose positions all have the same left symbol, since they contain no maximal pair.
    extends_subtree = 2 * lcp >= max(min_length, 1)
    bounds = np.append(np.flatnonzero(~extends_subtree), len(suffixes))
    left_diverse_ids = np.unique(
        np.cumsum(~extends_subtree)[
            extends_subtree & (left_symbols != np.roll(left_symbols, 1))
        ]
    )
    periods = {}
    for first, stop in zip(
        bounds[left_diverse_ids - 1].tolist(), bounds[left_diverse_ids].tolist()
    ):
        leaves = zip(suffixes[first:stop].tolist(), left_symbols[first:stop].tolist())
        for start, distance, match_len in _find_adjacent_or_overlapping_pairs(
            leaves, lcp[first + 1 : stop].tolist()
        ):
            # A long run also produces a pair at each multiple of its period, so keep the smallest distance.
            if distance + match_len >= min_length:
                run = start, distance + match_len
                periods[run] = min(distance, periods.get(run, distance))
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    suffixes = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_len = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        keys = ranks[suffixes[tied]] << 32 | ranks[suffixes[tied] + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes


def build_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in sorted order.

    Only neighbours with different left symbols are compared. Every other value is one less than the value at the
    previous text position.
    """
    positions = np.arange(len(symbols))
    lengths = np.zeros(len(symbols), np.int64)
    first_symbols = symbols[suffixes]
    left_symbols = symbols[suffixes - 1]
    pair_indices = np.flatnonzero(
        (first_symbols[1:] == first_symbols[:-1])
        & (left_symbols[1:] != left_symbols[:-1])
    )
    current = suffixes[pair_indices + 1]
    previous = suffixes[pair_indices]
    match_len = 1
    width = 1
    while len(current):
        offsets = np.arange(match_len, match_len + width)[:, None]
        is_mismatch = symbols.take(current + offsets, mode="clip") != symbols.take(
            previous + offsets, mode="clip"
        )
        lengths[current] = match_len + is_mismatch.argmax(axis=0)
        all_match = ~is_mismatch.any(axis=0)
        current = current[all_match]
        previous = previous[all_match]
        match_len = match_len + width
        width = min(2 * width, len(symbols) // max(len(current), 1))
    return (np.maximum.accumulate(lengths + positions) - positions)[suffixes]


def _insert_position(pages: _Pages, place: int) -> None:
    page_index = bisect_left(pages, place, hi=len(pages) - 1, key=_last)
    insort(page := pages[page_index], place)
    if len(page) > _PAGE_PLACES:
        pages[page_index : page_index + 1] = (
            page[: len(page) // 2],
            page[len(page) // 2 :],
        )


def _positions_in_range(pages: _Pages, low: int, high: int, limit: int) -> list[int]:
    """Return the first ``limit`` positions between ``low`` and ``high``, inclusive."""
    positions = []
    for page_index in range(bisect_left(pages, low, key=_last), len(pages)):
        page = pages[page_index]
        start = bisect_left(page, low)
        stop = min(bisect_right(page, high), start + limit - len(positions))
        positions += page[start:stop]
        if stop < len(page):
            break
    return positions


class _SubtreePositions:
    """The sorted positions in a subtree, stored both together (``all``) and grouped by left symbol (``by_left``)."""

    __slots__ = ("all", "by_left", "size")

    def __init__(self, place: int, left_symbol: int):
        self.all = [[place]]
        self.by_left = {left_symbol: [[place]]}
        self.size = 1

    def __iter__(self) -> Iterator[_Leaf]:
        return (
            (pos, left_symbol)
            for left_symbol, pages in self.by_left.items()
            for page in pages
            for pos in page
        )

    def __len__(self) -> int:
        return self.size

    def near(self, place: int, left_symbol: int, max_distance: int) -> list[int]:
        """Return the positions within ``max_distance`` of ``place`` that are not preceded by ``left_symbol``."""

        def query_range(pages: _Pages, limit: int = self.size) -> list[int]:
            return _positions_in_range(
                pages, place - max_distance, place + max_distance, limit
            )

        # Try the combined list first: a phrase may have thousands of left symbols, few of which occur in range.
        if len(nearby := query_range(self.all, len(self.by_left))) < len(self.by_left):
            return nearby and list(
                set(nearby).difference(query_range(self.by_left.get(left_symbol, [])))
            )
        return [
            pos
            for symbol, pages in self.by_left.items()
            if symbol != left_symbol
            for pos in query_range(pages)
        ]

    def add(self, place: int, left_symbol: int) -> None:
        """Insert a position from a sibling subtree."""
        self.size += 1
        _insert_position(self.all, place)
        if left_symbol in self.by_left:
            _insert_position(self.by_left[left_symbol], place)
        else:
            self.by_left[left_symbol] = [[place]]


def _find_adjacent_or_overlapping_pairs(
    leaves: Iterator[_Leaf], depths: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, match length) for each maximal pair in a subtree with distance <= match length.

    ``leaves`` holds (position, left symbol) tuples and ``depths`` the LCP lengths of adjacent leaves. The stack holds
    the open LCP intervals. A long run has one per leaf, so a leaf's position lists are allocated lazily, when another
    leaf is merged into it.
    """
    stack = []
    for leaf, next_depth in zip(leaves, [*depths, 0]):
        node = (leaf,)
        while stack and stack[-1][0] >= next_depth:
            depth, sibling = stack.pop()
            smaller, larger = (
                (node, sibling) if len(node) <= len(sibling) else (sibling, node)
            )
            node = larger if len(larger) > 1 else _SubtreePositions(*larger[0])
            for pos, left_symbol in smaller:
                for other_pos in node.near(pos, left_symbol, depth):
                    yield min(pos, other_pos), abs(pos - other_pos), depth
            for pos, left_symbol in smaller:
                node.add(pos, left_symbol)
        stack.append((next_depth, node))
