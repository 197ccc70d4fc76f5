"""Text quality classifier: a small calibrated network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, shiftrightunsigned, xxhash64

from servewatch.llm.batches import to_list_array, map_texts
from servewatch.llm.columns import text_or_empty
from servewatch.llm.network import Network, fit_network
from servewatch.llm.word_vectors import WordVectors, fit_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and network used for scoring. Takes a few megabytes regardless of corpus size."""

    vectors: WordVectors
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vectors: WordVectors | None = None,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1), using only text features.

    By default, the word ``vectors`` are fitted unsupervised on all of ``docs``. The network is trained on at most
    ``max_examples`` labelled documents, sampled by ID hash. Null or non-binary labels, labels with no matching
    document, and IDs with conflicting labels are ignored. If texts share an ID, the lexicographically smallest is used.
    """
    vectors = vectors or fit_word_vectors(docs, seed=seed)
    sampled_labels = _sample_labels(labels, max_examples, seed)
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy("draw", "quality").agg(F.min("text").alias("text"))

    def embed_batch(texts: pa.Array) -> dict:
        return {
            "features": to_list_array(
                vectors.pool(texts).ravel(),
                np.arange(len(texts) + 1) * vectors.n_features,
            )
        }

    table = (
        map_texts(examples, "features array<float>", lambda: embed_batch)
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.n_features)
    )
    return QualityModel(
        vectors, fit_network(features, table["quality"].to_numpy(), seed=seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, rounded to nine decimals. Requires no shuffle.

    Identical texts get identical scores. Text that is null or has no words is scored as an all-zero pooled vector.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": model.network.probabilities(model.vectors.pool(texts)).round(9)
        }

    return map_texts(docs, "score double", lambda: score_batch)


def _sample_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` consistently labelled IDs, taking those with the smallest ``draw`` (a seeded ID hash)."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    hashed_labels = consistent_labels.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1)
    )
    # Downsample first so the final sort handles only a few times the limit, regardless of the number of tasks.
    fraction = (2 * limit + 100) / max(consistent_labels.count(), 1)
    return (
        hashed_labels.filter(col("draw") <= fraction * 2.0**63)
        .orderBy("draw")
        .limit(limit)
    )
