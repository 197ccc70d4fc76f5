"""Build a shard's suffix array by two-stage sorting, and its longest common prefix (LCP) array.

Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the remaining L-type
suffixes is induced in one scan over the first-byte buckets (Itoh and Tanaka, "An Efficient Method for in Memory
Construction of Suffix Arrays", 1999; Ko and Aluru, "Space Efficient Linear Time Construction of Suffix Arrays", 2003).
"""

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-empty byte array, in lexicographic order."""
    return _induced_sort(text, _sort_marked_suffixes(text, _s_type_mask(text)))


def lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in bytes, of each sorted suffix and the one before it.

    If both are preceded by the same byte, the length is one less than at the previous text position, so only the
    remaining pairs are compared
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    size, positions = len(text), np.arange(len(text))
    prev_suffixes = np.empty(size, np.int64)
    prev_suffixes[suffixes] = np.append(size, suffixes[:-1])
    prev_bytes = np.concatenate([[-1], text[:-1], [-2]], dtype=np.int16)
    active = np.flatnonzero(prev_bytes[:-1] != prev_bytes[prev_suffixes])

    words = eight_byte_words(np.pad(text, (0, 8)))
    lengths = np.zeros(size, np.int64)
    while len(active):
        left = active + lengths[active]
        right = prev_suffixes[active] + lengths[active]
        diff_bits = words[left] ^ words[right]
        equal_bytes = np.minimum(
            np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3,
            size - np.maximum(left, right),
        )
        lengths[active] += equal_bytes
        active = active[equal_bytes == 8]
    return (np.maximum.accumulate(lengths + positions) - positions)[suffixes]


def eight_byte_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each offset with at least eight bytes remaining."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes by comparing each run of equal bytes with the next byte. End of text sorts first."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_marked_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes by their bytes up to the next S-type position, then by prefix doubling on those ranks."""
    starts = np.flatnonzero(is_s_type)
    distance_to_next = np.diff(starts, append=len(text))
    # Encode the suffix type in each symbol so that tied suffixes also agree on the offset of the next S-type position.
    symbols = np.pad(2 * text.astype(np.int64) + is_s_type + 1, (0, 3))
    triples = symbols[:-2] << 20 | symbols[1:-1] << 10 | symbols[2:]
    order = np.arange(len(starts))
    ranks = np.zeros(len(starts), np.int64)

    def refine_ranks(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort each tied group of ``order[indices]`` by ``keys`` and return the indices that are still tied."""
        keys = ranks[order[indices]] << 32 | keys
        key_order = np.argsort(keys)
        order[indices], keys = order[indices[key_order]], keys[key_order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[order[indices]] = np.maximum.accumulate(indices * is_first)
        return indices[~(is_first & np.append(is_first[1:], True))]

    tied = order.copy()
    reached_next = np.zeros(len(starts), bool)
    depth = 0
    while len(tied):
        tied = refine_ranks(tied, triples[starts[order[tied]] + depth])
        depth += 3
        reached_next[tied] = distance_to_next[order[tied]] < depth
        tied = tied[~reached_next[tied]]

    tied, step = np.flatnonzero(reached_next), 1
    while len(tied):
        tied = refine_ranks(tied, ranks[order[tied] + step])
        step *= 2
    return starts[order]


def _induced_sort(text: np.ndarray, sorted_s_suffixes: np.ndarray) -> np.ndarray:
    """Induce the full suffix array. In each bucket, L-type suffixes come first, ordered by their successors."""
    suffixes = np.empty(len(text), np.int64)
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)

    def append_to_buckets(positions: np.ndarray, write_offsets: np.ndarray) -> None:
        """Append ``positions``, already sorted by first byte, to their buckets and advance ``write_offsets``."""
        counts = np.bincount(text[positions], minlength=256)
        write_offsets += counts
        suffixes[
            np.arange(len(positions))
            + (write_offsets - np.cumsum(counts))[text[positions]]
        ] = positions

    def get_predecessors(start: int, stop: int) -> np.ndarray:
        scanned = suffixes[start:stop]
        return scanned[scanned > 0] - 1

    append_to_buckets(
        sorted_s_suffixes,
        bucket_ends - np.bincount(text[sorted_s_suffixes], minlength=256),
    )
    bucket_heads = bucket_ends - bucket_sizes
    append_to_buckets(np.array([len(text) - 1]), bucket_heads)
    for byte in np.flatnonzero(bucket_sizes):
        bucket_start = cursor = bucket_ends[byte] - bucket_sizes[byte]
        # Runs of this byte append more suffixes to the bucket being scanned.
        while cursor < bucket_heads[byte]:
            predecessors = get_predecessors(cursor, bucket_heads[byte])
            cursor = bucket_heads[byte]
            append_to_buckets(predecessors[text[predecessors] == byte], bucket_heads)
        predecessors = get_predecessors(bucket_start, bucket_ends[byte])
        predecessors = predecessors[text[predecessors] > byte]
        append_to_buckets(
            predecessors[np.argsort(text[predecessors], kind="stable")], bucket_heads
        )
    return suffixes
