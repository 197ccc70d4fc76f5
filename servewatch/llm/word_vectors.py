"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled into one vector per document.

Each word has a fixed sparse *index vector* with a few randomly placed +1 and -1 entries. Its *context vector* is the
sum of the index vectors of its adjacent words across the corpus. This requires a single pass and only additions.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    sha2,
    split,
    when,
)

from servewatch.llm.batches import byte_view, mix64, iter_slices, split_words
from servewatch.llm.columns import text_or_empty
from servewatch.runtime.workspace import materialize, scratch_space

_N_WORD_SHAPES = 2048
_INDEX_VECTOR_NONZEROS = 4

# Longer words are stored as a space followed by their SHA-256 digest, which bounds the lexicon's size without
# excluding any word.
_MAX_LITERAL_WORD_LENGTH = 64


class Lexicon:
    """Maps words to row indices: frequent words get their own row, and all others are hashed into buckets by shape.

    A word shape combines the approximate length with the character classes of the first two and last two bytes, so an
    out-of-vocabulary word in uppercase or with trailing symbols can still be distinguished from an ordinary one.
    """

    def __init__(self, words: pa.Array):
        self.words = words
        self.size = len(words) + _N_WORD_SHAPES
        self._kinds = np.arange(256, dtype=np.uint64)
        for first, last, char_class in (
            ("0", "9", "0"),
            ("A", "Z", "A"),
            ("a", "z", "a"),
            ("\x80", "\xff", "a"),
        ):
            self._kinds[ord(first) : ord(last) + 1] = ord(char_class)

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of every word in ``texts``, and each text's offset into that array."""
        words, offsets = split_words(texts)
        word_ids = (
            pc.index_in(_keys(words), self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        oov_indices = np.flatnonzero(word_ids < 0)
        data, byte_offsets = byte_view(words)
        first_pos = byte_offsets[oov_indices]
        last_pos = byte_offsets[oov_indices + 1] - 1
        shapes = np.log2(last_pos - first_pos + 1).astype(np.uint64)
        for pos in (
            first_pos,
            np.minimum(first_pos + 1, last_pos),
            np.maximum(last_pos - 1, first_pos),
            last_pos,
        ):
            shapes = shapes << 8 | self._kinds[data[pos]]
        word_ids[oov_indices] = len(self.words) + mix64(shapes) % _N_WORD_SHAPES
        return word_ids, offsets


@dataclass(frozen=True)
class WordVectors:
    """An embedding matrix with one vector per lexicon row. Its size is bounded by parameters, not by the corpus."""

    lexicon: Lexicon
    vectors: np.ndarray

    @property
    def n_features(self) -> int:
        """The length of a pooled vector."""
        return 3 * self.vectors.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text into the mean and standard deviation of its word vectors, the sum of its distinct vectors
        divided by the word count, the type-token ratio, and log1p of the word count. Texts with no words get zeros.
        """
        word_ids, offsets = self.lexicon.rows(texts)
        pooled = np.zeros((len(texts), self.n_features), np.float32)
        for i in np.flatnonzero(np.diff(offsets)):
            unique_ids, counts = np.unique(
                word_ids[offsets[i] : offsets[i + 1]], return_counts=True
            )
            vectors = self.vectors[unique_ids]
            n_words = counts.sum()
            weights = (counts / n_words).astype(np.float32)
            mean = weights @ vectors
            std = np.sqrt(weights @ np.square(vectors - mean))
            count_features = [len(unique_ids) / n_words, np.log1p(n_words)]
            pooled[i] = np.concatenate(
                [mean, std, vectors.sum(axis=0) / n_words, count_features]
            )
        return pooled


def fit_word_vectors(
    docs: DataFrame, n_words: int = 16_384, dimensions: int = 48, seed: int = 0
) -> WordVectors:
    """Fit vectors on all of ``docs`` for the ``n_words`` most frequent words and the shape buckets of the rest.

    A word's vector is its L2-normalised context vector plus its index vector scaled to norm 0.5, which separates words
    with identical neighbours. Sums use integer arithmetic, so the result does not depend on the partitioning.
    """
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    lexicon = Lexicon(_frequent_words(texts, n_words))
    rng = np.random.default_rng(seed)
    nonzero_dims = (
        rng.random((lexicon.size, dimensions))
        .argsort(axis=1)[:, :_INDEX_VECTOR_NONZEROS]
        .astype(np.int32)
    )
    signs = np.resize([1, -1], _INDEX_VECTOR_NONZEROS)

    contexts = _build_context_vectors(texts, lexicon, nonzero_dims, signs, dimensions)
    vectors = contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    vectors[np.arange(lexicon.size)[:, None], nonzero_dims] += signs / (
        2 * np.sqrt(_INDEX_VECTOR_NONZEROS)
    )
    return WordVectors(lexicon, vectors.astype(np.float32))


def _keys(words: pa.Array) -> pa.Array:
    """Return each word's lexicon key: the word itself, or its digest if it is too long."""
    is_long = pc.greater(pc.binary_length(words), _MAX_LITERAL_WORD_LENGTH)
    digests = [
        f" {hashlib.sha256(word.encode()).hexdigest()}"
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _frequent_words(texts: DataFrame, limit: int) -> pa.Array:
    """Return the ``_keys`` of the most frequent words that occur at least twice, breaking ties by ascending key."""
    words = texts.select(explode(split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    digest = concat(lit(" "), sha2("word", 256))
    key = when(octet_length("word") > _MAX_LITERAL_WORD_LENGTH, digest).otherwise(
        col("word")
    )
    counts = (
        words.filter("word != ''")
        .groupBy(key.alias("word"))
        .count()
        .filter("count > 1")
    )
    with scratch_space(texts.sparkSession):
        counts = materialize(counts.withColumn("magnitude", floor(log2("count"))))
        # Apply a frequency cutoff first; otherwise every task would send its local top words to a single merge.
        min_magnitude, n_candidates = 0, 0
        for magnitude, n_words in sorted(
            counts.groupBy("magnitude").count().collect(), reverse=True
        ):
            if n_candidates < limit:
                min_magnitude, n_candidates = magnitude, n_candidates + n_words
        top_words = (
            counts.filter(col("magnitude") >= min_magnitude)
            .orderBy(desc("count"), "word")
            .limit(limit)
        )
        return pa.array([row.word for row in top_words.collect()], pa.string())


def _build_context_vectors(
    texts: DataFrame,
    lexicon: Lexicon,
    nonzero_dims: np.ndarray,
    signs: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """Compute the context vectors. The right neighbour's index vector is rotated by one to encode word order."""
    sum_columns = [f"sum_{dimension}" for dimension in range(dimensions)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((lexicon.size, dimensions), np.int64)
        rotated_dims = (nonzero_dims + 1) % dimensions
        for batch in batches:
            for text_slice in iter_slices(byte_view(batch["text"])[1]):
                word_ids, offsets = lexicon.rows(batch["text"][text_slice])
                right_positions = np.delete(np.arange(len(word_ids) + 1), offsets)
                left = word_ids[right_positions - 1]
                right = word_ids[right_positions]
                for column, sign in enumerate(signs):
                    np.add.at(
                        sums.ravel(),
                        right * dimensions + nonzero_dims[left, column],
                        sign,
                    )
                    np.add.at(
                        sums.ravel(),
                        left * dimensions + rotated_dims[right, column],
                        sign,
                    )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T.copy()], ["row", *sum_columns]
        )

    partial_sums = texts.mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in ["row", *sum_columns])
    )
    totals = partial_sums.groupBy("row").sum(*sum_columns).toArrow()
    contexts = np.zeros((lexicon.size, dimensions))
    contexts[totals["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return contexts
