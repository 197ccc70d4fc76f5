"""Exact BM25 search for a set of queries over a full corpus, with integer scores.

A single scan reduces each text to its length and query term frequencies, and corpus statistics are aggregated from
that table. Each task then indexes its documents one shard at a time (see ``posting_blocks``), carrying the top-k score
thresholds across shards. Texts and postings are never shuffled, only each task's top candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from servewatch.llm.batches import (
    TextWorker,
    to_list_array,
    byte_view,
    from_bytes,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    split_words,
)
from servewatch.llm.columns import (
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    with_lookup_columns,
)
from servewatch.llm.posting_blocks import BlockedIndex
from servewatch.llm.staging import run_with_cleanup
from servewatch.runtime.workspace import materialize

# Approximate number of postings per shard. Each document adds a fixed overhead, which bounds shards of short documents.
_SHARD_POSTINGS = 2**19
_POSTINGS_PER_DOCUMENT = 64

# Number of buckets per query in the first stage of merging results across tasks.
_MERGE_FAN_IN = 64

_BLOCK_SIZE = 16
_BATCH_BYTES = 16 * 2**20
_VOCABULARY_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 with k1 in tenths and b in hundredths, so that scores are integers and ties are exact.

    Given N documents with L terms in total, a document with n terms has the length norm m = 100 - b + b * n * N div L.
    A term with document frequency df has the IDF weight floor(1000 * ln((2 * N + 2) / (2 * df + 1))). Its impact on a
    document with term frequency tf is 10^9 * tf div (1000 * tf + k1 * m).
    """

    k1_tenths: int = 8
    b_hundredths: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 1")

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the IDF weight of a term that occurs in ``doc_freq`` documents."""
        return floor(1000 * ln(lit(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length: Column, n_docs: int, total_length: int) -> Column:
        """Return the length norm of a document with ``length`` terms."""
        scaled = length.cast("decimal(38, 0)") * (self.b_hundredths * n_docs)
        return 100 - self.b_hundredths + call_function("div", scaled, lit(total_length))

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute impact scores from term frequencies and document length norms."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


class _TermCounts(NamedTuple):
    """The distinct in-vocabulary ``terms`` and ``counts`` of several texts, flattened, with per-text ``offsets``."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class TermVectors(NamedTuple):
    """A ``table`` of ``doc_id``, ``length``, query term ids (``terms``) and their ``counts``, plus corpus-wide totals.
    Documents that contain none of the terms may be omitted from the table.
    """

    table: DataFrame
    n_docs: int
    total_length: int


class _Corpus(NamedTuple):
    """Document term ``vectors``, with the document frequency rank and IDF weight of each of the ``terms``.

    ``rarity`` holds the rank: 0 for the most common term, and -1 for a term that occurs in no document.
    """

    vectors: DataFrame
    terms: pa.Array
    rarity: np.ndarray
    weights: np.ndarray


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    block_size: int = _BLOCK_SIZE,
    batch_bytes: int = _BATCH_BYTES,
    vocabulary_bytes: int = _VOCABULARY_BYTES,
) -> DataFrame:
    """Find the ``top`` documents for each query's ``text``. Returns the query row once per hit, with ``rank``
    (1-based), ``doc_id`` and ``score`` added.

    Text is tokenized on ASCII punctuation and whitespace, and A-Z is lowercased. A score is the sum of weight times
    impact over the query's terms, including repeated terms, and only positive scores are returned. Ties are broken by
    ascending ``doc_id``, nulls last. A text that is null or has no terms returns no hits as a query and does not count
    as a document. Duplicate rows are treated as separate documents or queries. Queries are broadcast in batches of
    about ``batch_bytes`` of text. Batches share one corpus scan as long as their distinct terms fit in
    ``vocabulary_bytes`` (over two million terms by default); beyond that, a new scan starts. Neither these two limits
    nor ``block_size`` affect the result.
    """
    texts = docs.select("doc_id", "text")
    return run_queries(
        queries,
        texts,
        _scan_corpus,
        top,
        scoring,
        block_size,
        batch_bytes,
        vocabulary_bytes,
    )


def run_queries(
    queries: DataFrame,
    source: DataFrame,
    read_vectors: Callable[[DataFrame, pa.Array], TermVectors],
    top: int,
    scoring: Bm25,
    block_size: int = _BLOCK_SIZE,
    batch_bytes: int = _BATCH_BYTES,
    vocabulary_bytes: int = _VOCABULARY_BYTES,
) -> DataFrame:
    """Run ``search`` on any corpus format. ``read_vectors`` reads the vectors for distinct terms from ``source``."""
    if top < 1 or block_size < 1:
        raise ValueError("top and block_size must be positive")
    query_key = unhex(sha2(text_or_empty(), 256))
    distinct_queries = materialize(
        queries.select(
            query_key.alias("query"), make_valid_utf8(text_or_empty()).alias("text")
        ).distinct()
    )
    n_bytes = (
        distinct_queries.agg(F.sum(F.length("query") + octet_length("text"))).first()[0]
        or 1
    )
    n_batches = math.ceil(n_bytes / batch_bytes)

    def collect_batch(batch_id: int) -> pa.Table:
        return distinct_queries.where(
            pmod(xxhash64("query"), n_batches) == batch_id
        ).toArrow()

    def search_batches(
        batch_ids: range, terms: pa.Array, source_df: DataFrame
    ) -> DataFrame:
        corpus = _build_weighted_corpus(read_vectors(source_df, terms), terms, scoring)
        batch_results = (
            _retrieve_top_documents(
                corpus, collect_batch(batch_id), top, scoring, block_size
            )
            for batch_id in batch_ids
        )
        return reduce(DataFrame.unionByName, batch_results)

    scans = _iter_vocabularies(map(collect_batch, range(n_batches)), vocabulary_bytes)
    results = reduce(
        DataFrame.unionByName,
        (run_with_cleanup(source, partial(search_batches, *scan)) for scan in scans),
    )
    results_col = temp_column_name()
    joined = with_lookup_columns(
        queries, query_key, results, lambda row: {results_col: row["results"]}
    )
    return with_struct_fields(joined, explode(results_col)).drop(results_col)


def _iter_vocabularies(
    batches: Iterator[pa.Table], max_bytes: int
) -> Iterator[tuple[range, pa.Array]]:
    """Yield the batch ids and distinct terms of each maximal group of consecutive batches that can share a scan."""
    start = 0
    stop = 0
    vocabulary = pa.array([], pa.string())
    for queries in batches:
        batch_terms = split_terms(queries["text"].combine_chunks())[0].unique()
        merged = pa.concat_arrays([vocabulary, batch_terms]).unique()
        if stop > start and merged.nbytes > max_bytes:
            yield range(start, stop), vocabulary
            start, merged = stop, batch_terms
        stop, vocabulary = stop + 1, merged
    yield range(start, stop), vocabulary


def _scan_corpus(docs: DataFrame, terms: pa.Array) -> TermVectors:
    vocabulary = docs.sparkSession.sparkContext.broadcast(terms)
    vectors = materialize(_term_vectors(docs, vocabulary))
    vocabulary.unpersist()
    return TermVectors(
        vectors,
        *vectors.selectExpr("count_if(length > 0)", "greatest(sum(length), 1)").first(),
    )


def _build_weighted_corpus(
    term_vectors: TermVectors, terms: pa.Array, scoring: Bm25
) -> _Corpus:
    vectors, n_docs, total_length = term_vectors
    doc_freqs = vectors.select(explode("terms").alias("term")).groupBy("term").count()
    weighted = doc_freqs.withColumn(
        "weight", scoring.weight(col("count"), n_docs)
    ).toArrow()
    ranked_terms = weighted.sort_by([("count", "descending"), ("term", "ascending")])
    term_ranks = np.full(len(terms), -1, np.int32)
    weights = np.zeros(len(terms), np.int64)
    term_ranks[ranked_terms["term"].to_numpy()] = np.arange(len(ranked_terms))
    weights[ranked_terms["term"].to_numpy()] = ranked_terms["weight"].to_numpy()
    with_norms = vectors.withColumn(
        "norm", scoring.norm(col("length"), n_docs, total_length)
    ).where("size(terms) > 0")
    return _Corpus(with_norms, terms, term_ranks, weights)


def _retrieve_top_documents(
    corpus: _Corpus, queries: pa.Table, top: int, scoring: Bm25, block_size: int
) -> DataFrame:
    """Return the top ``results`` for each ``query`` in a batch, omitting queries with no hits."""
    words, word_offsets = split_terms(queries["text"].combine_chunks())
    term_counts = count_terms(pc.index_in(words, corpus.terms), word_offsets)
    term_ranks = np.full_like(corpus.rarity, -1)
    term_ranks[term_counts.terms] = corpus.rarity[term_counts.terms]
    query_vectors = _TermCounts(
        term_ranks[term_counts.terms],
        term_counts.counts * corpus.weights[term_counts.terms],
        term_counts.offsets,
    )
    shared = corpus.vectors.sparkSession.sparkContext.broadcast(
        (queries["query"].combine_chunks(), query_vectors, term_ranks)
    )
    candidates = corpus.vectors.mapInArrow(
        partial(
            _search_shards,
            shared=shared,
            top=top,
            scoring=scoring,
            block_size=block_size,
        ),
        f"query binary, doc_id {corpus.vectors.schema['doc_id'].dataType.simpleString()}, score long",
    )
    merged = _select_top_k(
        _select_top_k(candidates, top, pmod(xxhash64("doc_id"), _MERGE_FAN_IN)), top
    )
    results = collect_list(struct("rank", "doc_id", "score")).alias("results")
    top_docs = materialize(merged.groupBy("query").agg(results))
    shared.unpersist()
    return top_docs


def _select_top_k(
    candidates: DataFrame, top: int, *partition_cols: Column
) -> DataFrame:
    by_score = Window.partitionBy("query", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return candidates.withColumn("rank", row_number().over(by_score)).where(
        col("rank") <= top
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of terms and each text's offset into it."""
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower()
    data, offsets = byte_view(texts)
    return split_words(from_bytes(data.tobytes().translate(translation_table), offsets))


def count_terms(term_ids: pa.Array, offsets: np.ndarray) -> _TermCounts:
    """Compute each text's term frequencies from ``term_ids``, which are null for terms not in any query."""
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
        term_ids.is_valid().to_numpy(zero_copy_only=False)
    ]
    pairs, counts = np.unique(
        text_ids << 32 | term_ids.drop_null().to_numpy(), return_counts=True
    )
    return _TermCounts(
        pairs.astype(np.int32),
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(offsets))),
    )


def _term_vectors(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Compute each document's ``length`` in terms, and its in-vocabulary ``terms`` with their ``counts``."""

    def vectorize(vocabulary_index: pd.Index, texts: pa.Array) -> dict:
        words, offsets = split_terms(texts)
        encoded = words.dictionary_encode()
        term_ids = vocabulary_index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        term_counts = count_terms(
            pa.array(term_ids, mask=term_ids < 0).take(encoded.indices), offsets
        )
        terms = to_list_array(term_counts.terms, term_counts.offsets)
        counts = to_list_array(term_counts.counts.astype(np.int32), term_counts.offsets)
        return {"length": np.diff(offsets), "terms": terms, "counts": counts}

    def make_vectorizer() -> TextWorker:
        # A pandas Index caches its hash table, whereas Arrow's lookup would rebuild it for every slice of texts.
        return partial(
            vectorize,
            pd.Index(vocabulary.value.to_numpy(zero_copy_only=False), dtype=object),
        )

    return map_texts(
        docs, "length long, terms array<int>, counts array<int>", make_vectorizer
    ).drop("text")


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    top: int,
    scoring: Bm25,
    block_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a task's candidates: documents that were in a query's running top-k when their shard was searched."""
    query_keys, query_vectors, term_ranks = shared.value
    top_scores = np.zeros((len(query_keys), top), np.int64)
    for shard in _iter_shards(batches):
        terms = term_ranks[shard["terms"].flatten().to_numpy()]
        if not (is_query_term := terms >= 0).any():
            continue
        doc_indices = pc.list_parent_indices(shard["terms"]).to_numpy()[is_query_term]
        term_freqs = (
            shard["counts"].flatten().to_numpy()[is_query_term].astype(np.int64)
        )
        impacts = scoring.impacts(term_freqs, shard["norm"].to_numpy()[doc_indices])
        index = BlockedIndex(doc_indices, terms[is_query_term], impacts, block_size)
        results = []
        for query_idx in range(len(query_keys)):
            term_slice = slice(
                query_vectors.offsets[query_idx], query_vectors.offsets[query_idx + 1]
            )
            hits, scores, _ = index.search(
                query_vectors.terms[term_slice],
                query_vectors.counts[term_slice],
                top_scores[query_idx],
            )
            top_scores[query_idx] = np.sort(np.append(top_scores[query_idx], scores))[
                -top:
            ]
            results.append((np.full(len(hits), query_idx), hits, scores))
        query_indices, hits, scores = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            {
                "query": query_keys.take(query_indices),
                "doc_id": shard["doc_id"].take(hits),
                "score": scores,
            }
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded shards of term vectors, each sorted by ``doc_id``, the tie-breaking order."""
    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).to_numpy() + _POSTINGS_PER_DOCUMENT
        for rows in iter_slices(lengths_to_offsets(sizes), _SHARD_POSTINGS):
            yield batch[rows].sort_by("doc_id")
