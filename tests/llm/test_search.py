"""Tests for blocked posting lists and ranked search, checked against brute-force scoring."""

import random

import numpy as np
import pytest

from servewatch.llm import posting_blocks
from servewatch.llm.posting_blocks import BlockedIndex
from servewatch.llm.search import search

ITEMS = "item_id long, text string"


def make_two_topic_impacts(n_docs: int = 1500, n_terms: int = 400) -> np.ndarray:
    """Build a document-term impact matrix. All documents contain term 0; other terms match the document's parity."""
    rng = np.random.default_rng(1)
    terms = np.arange(n_terms)
    has_term = (rng.random((n_docs, n_terms)) < 12 / (terms + 1)) & (
        np.arange(n_docs)[:, None] % 2 == terms % 2
    )
    return (has_term | (terms == 0)) * rng.integers(200_000, 10**6, (n_docs, n_terms))


def build_index(impacts: np.ndarray) -> BlockedIndex:
    docs, terms = np.nonzero(impacts)
    return BlockedIndex(docs, terms, impacts[docs, terms], 16)


def test_blocks_cluster_similar_documents():
    index = build_index(make_two_topic_impacts())
    blocks, _ = index.bounds(np.array([0]), np.array([1]))
    assert set(index.members[blocks].ravel()) == set(range(1500))
    assert np.mean(np.ptp(index.members[blocks] % 2, axis=1) == 0) > 0.9


@pytest.mark.parametrize("coordinates", [4096, 50])
def test_search_prunes_most_blocks_and_returns_exact_top_k(monkeypatch, coordinates):
    monkeypatch.setattr(posting_blocks, "_MAX_COORDINATES", coordinates)
    impacts = make_two_topic_impacts()
    rng = np.random.default_rng(2)
    index = build_index(impacts)
    total_scanned = 0
    total_blocks = 0
    for _ in range(60):
        terms = np.unique((400 ** rng.random(12)).astype(int) - 1)
        weights = (
            1000 * np.log(1501 / np.count_nonzero(impacts[:, terms], axis=0))
        ).astype(int)
        doc_ids, scores, n_scanned = index.search(terms, weights, np.zeros(10, int))
        exact = impacts[:, terms] @ weights
        assert (
            doc_ids.tolist() == np.argsort(-exact, kind="stable")[:10].tolist()
            and (scores == exact[doc_ids]).all()
        )
        total_scanned = total_scanned + n_scanned
        total_blocks = total_blocks + len(index.bounds(terms, weights)[0])
    assert total_scanned < total_blocks / 3
