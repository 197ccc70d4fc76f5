"""Count the passages (word n-grams) that each document shares with others, regardless of their length in bytes.

Each word is hashed to one byte, and the suffix arrays in ``repeats`` find repeated spans in these abbreviated texts.
Identical passages have identical abbreviations, so there are no false negatives. Only passages within those spans are
then compared on their full words, which eliminates collisions and repeats within a single document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from servewatch.llm.batches import (
    to_list_array,
    byte_view,
    from_bytes,
    map_texts,
    mix64,
    split_words,
)
from servewatch.llm.columns import row_key
from servewatch.llm.repeats import remove_repeats
from servewatch.llm.segments import MIN_WINDOW
from servewatch.llm.staging import run_with_cleanup
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join


def count_shared_passages(
    docs: DataFrame, length: int = 51, shard_bytes: int = 2**19
) -> DataFrame:
    """Count each document's distinct passages that also occur in another document.

    A passage is a sliding window of ``length`` words, split on ASCII whitespace. Matching is case-sensitive, ignores
    differences in whitespace, and uses 64-bit hashes.

    Returns ``row`` (the document's ``row_key``) and ``n_shared_passages``. Documents with no shared passages are
    omitted. Duplicate rows share all of their passages and appear once. ``shard_bytes`` is the approximate size of one
    suffix array and does not affect the result.
    """
    if length < MIN_WINDOW:
        raise ValueError(f"length must be at least {MIN_WINDOW} words")
    return run_with_cleanup(
        docs,
        lambda df: _count_shared(
            materialize(_find_candidate_passages(df, length, shard_bytes))
        ),
    )


def _find_candidate_passages(
    docs: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return each document's distinct passage ``hashes`` within the repeated spans of its abbreviated text."""
    texts = docs.select(row_key().alias("row"), "text")
    abbreviated = map_texts(
        texts, "text string", lambda: _abbreviate
    ).withColumnRenamed("row", "doc_id")
    docs_with_repeats = remove_repeats(
        materialize(abbreviated), length, shard_bytes
    ).filter("n_removed > 0")
    repeated_spans = materialize(
        docs_with_repeats.selectExpr(
            "doc_id AS row", "removed_spans AS spans"
        ).distinct()
    )

    candidates = lookup_join(texts, repeated_spans, ["row"])
    hashed = map_texts(
        candidates, "hashes array<long>", lambda: partial(_hash_passages, length=length)
    )
    span_hashes_expr = f"transform(spans, span -> slice(hashes, span.start + 1, span.end - span.start - {length - 1}))"
    return hashed.selectExpr(
        "row", f"array_distinct(flatten({span_hashes_expr})) AS hashes"
    )


def _count_shared(passages: DataFrame) -> DataFrame:
    """Subtract the passages unique to each row from its total, which avoids a skewed join on common passages."""
    per_hash = passages.select("row.*", explode("hashes").alias("hash")).groupBy("hash")
    counts = per_hash.agg(
        count("*").alias("copies"),
        *(F.min(key).alias(key) for key in ("id_hash", "text_hash")),
    )
    unshared = counts.filter("copies = 1").selectExpr(
        "struct(id_hash, text_hash) AS row", "-1 AS n"
    )
    per_row = (
        passages.selectExpr("row", "size(hashes) AS n")
        .distinct()
        .unionByName(unshared)
        .groupBy("row")
    )
    return per_row.agg(F.sum("n").alias("n_shared_passages")).filter(
        "n_shared_passages > 0"
    )


def _abbreviate(texts: pa.Array) -> dict[str, pa.Array]:
    """Hash each word to one ASCII character, using the low seven bits of its byte sum."""
    words, offsets = split_words(texts)
    data, starts = byte_view(words)
    return {
        "text": from_bytes(
            np.add.reduceat(data, starts[:-1], dtype=np.uint8) & 127, offsets
        )
    }


def _hash_passages(texts: pa.Array, length: int) -> dict[str, pa.Array]:
    """Hash the passage starting at each word. Hashes of windows that extend past the end of a text are invalid."""
    word_hashes, offsets = _hash_words(texts)
    hashes = np.pad(word_hashes, (0, length - 1))
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] * 3 + hashes[step:])
        window_size = window_size + step
    return {"hashes": to_list_array(hashes.view(np.int64), offsets)}


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    words, offsets = split_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ],
        offsets,
    )
