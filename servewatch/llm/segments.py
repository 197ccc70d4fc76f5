"""Split texts into overlapping segments so that identical byte windows always fall in segments with the same key.

A window's *anchor* (minimizer) is its short substring with the minimum hash, taking the leftmost on ties. It depends
only on the window's content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an
anchor. A segment is a run of windows with the same anchor, and its key is the anchor's hash.
"""

from typing import NamedTuple

import numpy as np

from servewatch.llm.batches import mix64
from servewatch.llm.suffix_array import eight_byte_words

MIN_WINDOW = 8

# Windows per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 15_000
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, window position range [start, end), anchor position and key."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def anchor_length(window: int) -> int:
    """Return a power-of-two length that makes chance matches rare while leaving many windows per segment."""
    return max(MIN_WINDOW, 2 ** ((window // 6).bit_length() - 1))


def split_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Split the texts concatenated in ``data`` into segments. Each text must be at least one window long."""
    chunks = [
        _find_anchor_changes(data, start, window)
        for start in range(0, len(data) - window + 1, _CHUNK_SIZE)
    ]
    changes, anchors, keys = map(np.concatenate, zip(*chunks))
    is_change = np.diff(anchors, prepend=-1) != 0
    starts = np.union1d(changes[is_change], offsets[:-1])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window + 1
    )
    in_bounds = starts < ends
    anchor_idx = np.searchsorted(changes, starts[in_bounds], "right") - 1
    return Segments(
        text_idx[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
        anchors[anchor_idx],
        keys[anchor_idx],
    )


def _find_anchor_changes(
    data: np.ndarray, start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions in a chunk where the anchor changes, with each new anchor's position and hash."""
    hashes = mix64(eight_byte_words(data[start : start + _CHUNK_SIZE + window - 1]))
    width = 8
    while width < anchor_length(window):
        hashes = mix64(hashes[:-width] * 3 + hashes[width:])
        width = 2 * width

    # Pack the position into the low bits so a sliding minimum finds both the minimum hash and its leftmost position.
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    n_candidates = window - width + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    changes = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
    anchors = (minima[changes] & _LOW_32_BITS_MASK).astype(np.int64)
    return start + changes, start + anchors, hashes[anchors].view(np.int64)
