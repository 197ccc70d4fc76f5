"""A persistent inverted index for a corpus that grows incrementally and is searched repeatedly.

Each batch of documents is written as a *segment*: Parquet postings sorted by term, where a frequent term's posting
list can span multiple files. Segments are independent of the rest of the corpus. Weights and norms are computed at
query time, so adding documents rewrites nothing and scores match those of a full corpus scan.

Searches never read document text. They group the query terms' postings by document and rank in blocks, like ``search``.
"""

import re
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from servewatch.llm.batches import to_list_array, map_texts
from servewatch.llm.search import (
    Bm25,
    TermVectors,
    run_queries,
    count_terms,
    search,
    split_terms,
)
from servewatch.runtime import filesystem
from servewatch.runtime.workspace import materialize, scratch_space
from servewatch.scaling.joins import lookup_join

# Maximum number of terms pushed down to Parquet so it can skip non-matching pages. Does not affect results.
_MAX_PUSHDOWN_TERMS = 1000


class SearchIndex:
    """An inverted index stored in the directory ``path``. Multiple jobs may add to it and search it concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, docs: DataFrame, label: str) -> None:
        """Index each row's ``text`` under its integer ``doc_id``. The write is atomic, and idempotent per label.

        Rows whose text is null or has no terms do not count as documents. Duplicate rows and ids are treated as
        separate documents, including across labels. Other columns are ignored.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label has letters, digits, '_', '.' and '-' only: {label!r}"
            )
        if filesystem.exists(self.spark, segment_dir := f"{self.path}/segment-{label}"):
            return
        staging_dir = filesystem.staging_path(segment_dir)
        with scratch_space(self.spark):
            texts = docs.select(col("doc_id").cast("long"), "text")
            term_counts = map_texts(
                texts,
                "length long, held array<struct<term: string, count: int>>",
                lambda: _count_all_terms,
            )
            # Materialize the generated ids so that a task retry cannot assign a document a different doc_no.
            vectors = materialize(
                term_counts.drop("text").withColumn(
                    "doc_no", monotonically_increasing_id()
                )
            )
            postings = vectors.select(
                inline("held"),
                lit(label).alias("segment"),
                "doc_no",
                "doc_id",
                "length",
            )
            sorted_postings = postings.repartitionByRange(
                "term", "doc_no"
            ).sortWithinPartitions("term", "doc_no")
            sorted_postings.write.parquet(f"{staging_dir}/postings")
            totals = vectors.selectExpr(
                "count_if(length > 0) AS n_docs", "sum(length) AS total_length"
            )
            totals.write.parquet(f"{staging_dir}/totals")
        with suppress(FileExistsError):
            filesystem.rename(self.spark, staging_dir, segment_dir)

    def search(
        self, queries: DataFrame, top: int = 10, scoring: Bm25 = Bm25(), **options: int
    ) -> DataFrame:
        """Return the same results as ``search`` over all documents added so far. An empty index returns no rows."""
        root = filesystem.escape_glob(self.path)
        segments = [
            f"{root}/{name}"
            for name in filesystem.list_names_descending(self.spark, root, "segment-*")
        ]
        if not segments:
            return search(
                self.spark.createDataFrame([], "doc_id long, text string"),
                queries,
                top,
                scoring,
                **options,
            )
        postings = self.spark.read.parquet(
            *(f"{segment}/postings" for segment in segments)
        )
        totals = self.spark.read.parquet(*(f"{segment}/totals" for segment in segments))
        corpus_stats = totals.selectExpr(
            "sum(n_docs)", "greatest(sum(total_length), 1)"
        ).first()
        return run_queries(
            queries,
            postings,
            partial(_postings_to_term_vectors, *corpus_stats),
            top,
            scoring,
            **options,
        )


def lookup_postings(postings: DataFrame, terms: pa.Array) -> DataFrame:
    """Return the postings for the given distinct ``terms``, with each term's index in ``terms`` as ``number``."""
    indexed_terms = pa.table(
        {"term": terms, "number": np.arange(len(terms), dtype=np.int32)}
    )
    if len(terms) <= _MAX_PUSHDOWN_TERMS:
        postings = postings.filter(col("term").isin(terms.to_pylist()))
    vocabulary = materialize(postings.sparkSession.createDataFrame(indexed_terms))
    return lookup_join(postings, vocabulary, ["term"], spread_by=["doc_no"])


def _postings_to_term_vectors(
    n_docs: int, total_length: int, postings: DataFrame, terms: pa.Array
) -> TermVectors:
    by_document = lookup_postings(postings, terms).groupBy(
        "segment", "doc_no", "doc_id", "length"
    )
    term_counts = by_document.agg(collect_list(struct("number", "count")).alias("held"))
    vectors = term_counts.selectExpr(
        "doc_id", "length", "held.number AS terms", "held.count AS counts"
    )
    return TermVectors(materialize(vectors), n_docs, total_length)


def _count_all_terms(texts: pa.Array) -> dict:
    words, offsets = split_terms(texts)
    encoded = words.dictionary_encode()
    term_counts = count_terms(encoded.indices, offsets)
    entries = pa.record_batch(
        {
            "term": encoded.dictionary.take(term_counts.terms),
            "count": term_counts.counts.astype(np.int32),
        }
    )
    return {
        "length": np.diff(offsets),
        "held": to_list_array(entries.to_struct_array(), term_counts.offsets),
    }
