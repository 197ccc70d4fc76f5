"""Tests for byte-level BPE and unigram token counts, checked against reference tokenizers."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servewatch.llm.batches import PieceCache
from servewatch.llm.byte_bpe import ByteBpe
from servewatch.llm.reports import BYTE_BPE_FILE, tokenizer_file
from servewatch.llm.token_counts import UnigramVocabulary
from tests.llm import brute_force

_PARTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u3000\0'.▁é中😀٣",
    "  ",
    "'s",
    "'LL",
    "the",
    "12",
    "<|endoftext|>",
]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices(_PARTS, k=rng.randint(0, 12))) for _ in range(2000)]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_rank_file(tokenizer_file(BYTE_BPE_FILE))


def test_character_classes_match_reference_encoder():
    """Expose regex split boundaries with a vocabulary of all byte pairs starting with ``a``, ``1`` or ``!``."""
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([first, byte]) for first in b"a1!" for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = (
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
        *range(0xE0000, 0xE0200),
    )
    text = "".join(
        f"a{character} 1{character} !{character} "
        for character in map(chr, code_points)
    )
    ids = ByteBpe(ranks).encode_pieces(pa.array([text]))[0].as_py()
    assert ids == brute_force.rank_encoder(ranks).encode_ordinary(text)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -14.0]),
        min_size=1,
    ),
    st.text("abé中", max_size=16),
    st.booleans(),
)
def test_unigram_counts_match_reference_for_ties_and_unknown_tokens(
    scores, text, byte_fallback
):
    expected = len(
        brute_force.unigram_tokenizer(scores, byte_fallback).encode(text).ids
    )
    assert UnigramVocabulary(scores, byte_fallback).new_counter()(text) == expected


def test_full_cache_recomputes_uncached_pieces():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(map(len, pieces.to_pylist()), pa.int64())

    cache = PieceCache(compute_lengths, capacity=3)
    assert cache(pa.array(["a", "bb", "a", "ccc"])).to_pylist() == [1, 2, 1, 3]
    assert cache(pa.array(["ccc", "bb", "ccc"])).to_pylist() == [3, 2, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
