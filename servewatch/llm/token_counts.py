"""Count tokens under a unigram vocabulary, using a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. For each position, the search tracks the best
score and the token count of that path, so no backtracking is needed.
"""

import math
from collections.abc import Callable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from servewatch.llm.batches import (
    PieceCache,
    TextWorker,
    split_texts,
    map_texts,
    lengths_to_offsets,
)

WORD_BOUNDARY_MARKER = "▁"

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def mark_words(text: str) -> str:
    """Apply minimal normalisation: replace each space with a word boundary marker and prepend one to the text."""
    return (
        WORD_BOUNDARY_MARKER + text.replace(" ", WORD_BOUNDARY_MARKER) if text else ""
    )


class UnigramVocabulary:
    """Vocabulary pieces, their scores, and the normaliser applied before tokenization.

    Follows the unigram model in the ``tokenizers`` library. Scores are summed in double precision. When two paths to a
    position tie, the one with the longer last piece wins. A character with no single-character piece may be treated as
    unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = mark_words,
    ):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.normalize = normalize
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # If no piece spans a word boundary, each word can be tokenized independently.
        self.words_are_separate = WORD_BOUNDARY_MARKER in scores and not any(
            WORD_BOUNDARY_MARKER in p.lstrip(WORD_BOUNDARY_MARKER) for p in scores
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces, scores and normaliser from a SentencePiece file of any model type."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )

    def new_counter(self) -> Callable[[str], int]:
        """Build a function that counts the tokens in the best segmentation of a normalised text."""
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        alphabet = frozenset(piece for piece in self.scores if len(piece) == 1)
        unknown = (1, self.unknown_score)

        def count(text: str) -> int:
            # Matches are ordered by end position, longest first, so only a strictly higher score replaces a match.
            matches = automaton.iter(text)
            if not alphabet.issuperset(text):
                unknown_matches = [
                    (i, unknown)
                    for i, character in enumerate(text)
                    if character not in alphabet
                ]
                matches = sorted(
                    [*matches, *unknown_matches], key=lambda match: match[0]
                )
            best_scores = [0.0] + [-math.inf] * len(text)
            token_counts = [0] * (len(text) + 1)
            unknown_ends = set()
            for last_index, match in matches:
                end = last_index + 1
                start = end - match[0]
                score = best_scores[start] + match[1]
                if score > best_scores[end]:
                    increment = 1
                    if match is unknown:
                        increment = (
                            len(text[last_index].encode())
                            if self.byte_fallback
                            else start not in unknown_ends
                        )
                        unknown_ends.add(end)
                    best_scores[end], token_counts[end] = (
                        score,
                        token_counts[start] + increment,
                    )
            return token_counts[-1]

        return count

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where splitting preserves the token count: the start of each run of word markers."""
        if not self.words_are_separate:
            return np.empty(0, np.int64)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens`` without a shuffle. Null or empty texts count as 0, and BOS/EOS tokens are excluded.

    Rows are counted independently, so duplicates get the same count. See ``UnigramVocabulary`` for tie-breaking.
    """

    def create_worker() -> TextWorker:
        count = vocabulary.new_counter()
        count_cache = PieceCache(
            lambda words: pa.array(
                map(count, words.to_numpy(zero_copy_only=False)), pa.int64()
            )
        )

        def count_batch(texts: pa.Array) -> dict:
            normalised = pa.array(
                map(vocabulary.normalize, texts.to_pylist()), pa.string()
            )
            words, text_offsets = split_texts(normalised, vocabulary.word_starts)
            return {
                "n_tokens": np.diff(
                    lengths_to_offsets(count_cache(words).to_numpy())[text_offsets]
                )
            }

        return count_batch

    return map_texts(docs, "n_tokens long", create_worker)
