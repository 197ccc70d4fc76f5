"""Inverted index for one document shard, with posting lists clustered into blocks of similar documents.

The layout follows Bruch, Nardini, Rulli and Venturini, "Efficient Inverted Indexes for Approximate Retrieval over
Learned Sparse Representations" (2024), but retrieval is exact: posting lists and summaries are never truncated, and a
block is skipped only if its summary proves that none of its documents can enter the top k.

Term IDs are assigned in descending order of frequency. A document only needs to be found in the posting list of the
rarest term it shares with the query, so a block's upper bound excludes terms rarer than the block's own. This allows
the long posting lists of common terms to be skipped.
"""

import numpy as np

from servewatch.llm.batches import lengths_to_offsets

# Memory budget for a shard's block summaries, at one byte per coordinate.
_SUMMARY_BYTES = 2**26
_MAX_COORDINATES = 2**12
_BLOCKS_AT_A_TIME = 128

# Dimensionality of the projection used to compare documents.
_SKETCH_SIZE = 32


class BlockedIndex:
    """An inverted index built from parallel arrays of ``docs`` (zero-based IDs), ``terms`` and integer ``impacts``.

    ``members`` holds each block's documents, padded by repeating the last one. ``summaries`` holds each block's maximum
    impact per coordinate, quantised by rounding up to a multiple of ``unit``. If memory does not allow one coordinate
    per term, rare terms share coordinates, which can only loosen the upper bounds.
    """

    def __init__(
        self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, block_size: int
    ):
        self.n_docs = int(docs.max()) + 1
        self.terms, list_ids = np.unique(terms, return_inverse=True)
        keys = list_ids * self.n_docs + docs
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = impacts[order]
        self.unit = int(impacts.max()) // 255 + 1

        max_blocks = len(self.terms) + 2 * len(docs) // block_size
        width = max(
            2, min(_SUMMARY_BYTES // max_blocks, _MAX_COORDINATES, len(self.terms))
        )
        ranks = np.arange(len(self.terms))
        n_dedicated = width // 2
        self._coordinates = np.where(
            ranks < n_dedicated,
            ranks,
            n_dedicated + (ranks - n_dedicated) % (width - n_dedicated),
        )
        vectors = np.zeros((self.n_docs, width), np.uint8)
        np.maximum.at(
            vectors.ravel(),
            docs * width + self._coordinates[list_ids],
            np.uint8(-(-impacts // self.unit)),
        )

        list_offsets = lengths_to_offsets(np.bincount(list_ids))
        self.members, self._first_block = _cluster_postings(
            docs[order], list_offsets, _sketch_vectors(vectors), block_size
        )
        self._list_of = np.repeat(ranks, np.diff(self._first_block))
        self.summaries = np.zeros((len(self.members), width), np.uint8)
        for start in range(0, len(self.members), _BLOCKS_AT_A_TIME):
            blocks = slice(start, start + _BLOCKS_AT_A_TIME)
            n_columns = self._list_of[blocks][-1] + 1
            self.summaries[blocks, :n_columns] = vectors[
                self.members[blocks].T, :n_columns
            ].max(axis=0)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the documents that qualify for the running top k, their scores, and the number of blocks scanned.

        A score is the sum of weight times impact over the distinct ``terms``. ``top_scores`` holds the k best scores so
        far in ascending order. Documents scoring 0 are excluded. Those tied with the k-th score are included, since
        they may win the tie-break. Within the shard, ties go to the lower document ID.
        """
        list_ids = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        is_indexed = self.terms[list_ids] == terms
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        blocks, upper_bounds = self.bounds(list_ids, weights)
        scores = np.full(self.n_docs, -1)
        n_scanned = 0
        threshold = max(top_scores[0], 1)
        while n_scanned < (
            n_candidate_blocks := np.count_nonzero(upper_bounds >= threshold)
        ):
            start = n_scanned
            n_scanned = min(2 * n_scanned + len(top_scores), n_candidate_blocks)
            docs = np.flatnonzero(
                np.bincount(self.members[blocks[start:n_scanned]].ravel())
            )
            docs = docs[scores[docs] < 0]
            scores[docs] = self._score(docs, list_ids, weights)
            top_scores = np.sort(np.append(top_scores, scores[docs]))[len(docs) :]
            threshold = max(top_scores[0], 1)
        hits = np.flatnonzero(scores >= threshold)
        hits = hits[np.argsort(-scores[hits], kind="stable")[: len(top_scores)]]
        return hits, scores[hits], n_scanned

    def bounds(
        self, list_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks of the given posting lists and their score upper bounds, highest bound first."""
        counts = self._first_block[list_ids + 1] - self._first_block[list_ids]
        blocks = np.arange(counts.sum()) + np.repeat(
            self._first_block[list_ids] - lengths_to_offsets(counts)[:-1], counts
        )
        max_impacts = self.summaries[blocks[:, None], self._coordinates[list_ids]] * (
            list_ids <= self._list_of[blocks, None]
        )
        upper_bounds = max_impacts @ weights * self.unit
        order = np.argsort(-upper_bounds)
        return blocks[order], upper_bounds[order]

    def _score(
        self, docs: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        lookup_keys = list_ids[:, None] * self.n_docs + docs
        positions = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        return weights @ (
            self._impacts[positions] * (self._keys[positions] == lookup_keys)
        )


def _sketch_vectors(vectors: np.ndarray) -> np.ndarray:
    """Project to low-dimensional unit vectors. A power iteration aligns random directions with co-occurring terms."""
    batches = np.array_split(vectors, len(vectors) // 512 + 1)
    random_matrix = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], _SKETCH_SIZE), np.float32
    )
    projection = (
        sum(batch.astype(np.float32).T @ (batch @ random_matrix) for batch in batches)
        / vectors.size
    )
    sketches = np.vstack([batch @ projection for batch in batches])
    return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)


def _cluster_postings(
    docs: np.ndarray, list_offsets: np.ndarray, sketches: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster postings into blocks, returning each block's documents and each posting list's first block index.

    Within a list, one in every ``block_size`` documents is a cluster center, and each document is assigned to the most
    similar center. Clusters larger than a block, such as clusters of duplicates, are split into multiple blocks.
    """
    cluster_ids = np.repeat(list_offsets[:-1], np.diff(list_offsets))
    for list_id in np.flatnonzero(np.diff(list_offsets) > block_size):
        postings = slice(list_offsets[list_id], list_offsets[list_id + 1])
        points = sketches[docs[postings]]
        cluster_ids[postings] += (points @ points[::block_size].T).argmax(axis=1)
    order = np.argsort(cluster_ids, kind="stable")
    cluster_ids = cluster_ids[order]
    starts = np.flatnonzero(
        (np.arange(len(docs)) - np.searchsorted(cluster_ids, cluster_ids)) % block_size
        == 0
    )
    positions = np.minimum(
        starts[:, None] + np.arange(block_size),
        np.append(starts[1:], len(docs))[:, None] - 1,
    )
    return docs[order][positions], np.searchsorted(starts, list_offsets)
