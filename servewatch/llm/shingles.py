"""Build each document's shingle set, sorted by ascending document frequency in the corpus.

Shingles outnumber documents by hundreds to one, so they are packed for the shuffle. Documents are grouped into blocks.
A block sends each distinct shingle once, with its local count, to the bucket for that hash range, and receives a
one-byte frequency level. This avoids skew: even a shingle in a third of all documents costs only one entry per block.

In a large corpus, blocks are hash-partitioned into regions, and each region pre-aggregates its blocks' counts. No task
then receives data from every block, and each row still holds hundreds of shingles.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from servewatch.llm.batches import (
    to_list_array,
    byte_view,
    from_bytes,
    mix64,
    lengths_to_offsets,
    iter_slices,
    split_words,
)
from servewatch.llm.columns import row_key, text_or_empty
from servewatch.runtime.session import shuffle_partitions
from servewatch.runtime.workspace import materialize

SKETCH_WORDS = 8

_BLOCK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Counts are keyed by the top 6 bytes of a hash. A collision inflates two frequencies, which only affects run time.
_KEY_BYTES = 6
_KEY_SHIFT = 64 - 8 * _KEY_BYTES

# Serialization types for per-block and per-region counts.
_BLOCK_COUNT_DTYPE = np.dtype("<u2")
_REGION_COUNT_DTYPE = np.dtype("<u4")

_DETAILS_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "n_common": pa.int64(),
        "typicality": pa.float64(),
        "sketch": pa.list_(pa.int64()),
    }
)


def ordered_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    min_common_docs: int,
    region_bytes: int,
) -> DataFrame:
    """Return one row per document: ``doc`` (its ``doc_id`` and row ``key``), a unique ``node`` and its set ``size``.

    A document is a similarity candidate if the fraction of its shingles found in other documents is at least
    ``threshold``. These columns are populated only for candidates:

    - ``shingles``, the 64-bit hashes in a global order with the rarest first, and their ``fingerprint``;
    - ``n_common``, the number of trailing shingles that occur in roughly ``min_common_docs`` or more documents;
    - ``typicality``, the mean frequency level, which is higher for more common shingles;
    - ``sketch``, a parity bitmap. The Hamming distance of two sketches is at most the size of their sets' symmetric
      difference.

    ``region_bytes`` is the approximate text size per region and does not affect the result.
    """
    blocks = materialize(_pack_blocks(docs))
    text_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_regions = max(1, math.ceil(text_bytes / region_bytes))
    n_groups = max(
        4 * shuffle_partitions(docs.sparkSession), text_bytes / _TEXT_BYTES_PER_BUCKET
    )
    n_buckets = math.ceil(n_groups / n_regions)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _bucket_key_counts(batch.slice(row, 1), width, n_buckets)

    def sort_shingles(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        return _build_ordered_shingle_sets(
            block, block_levels, width, threshold, min_common_docs
        )

    texts = blocks.select("block", "offsets", "texts")
    block_counts = texts.mapInArrow(
        count_shingles, "block long, bucket long, keys binary, counts binary"
    )
    if n_regions == 1:
        levels = _lookup_frequency_levels(block_counts, ["bucket"], _BLOCK_COUNT_DTYPE)
    else:
        levels = _lookup_frequency_levels_by_region(block_counts, n_buckets, n_regions)
    schema = f"""
        doc {blocks.schema["docs"].dataType.elementType.simpleString()}, node long, size long, fingerprint binary,
        shingles array<long>, n_common long, typicality double, sketch array<long>"""
    return (
        blocks.groupBy("block")
        .cogroup(levels.groupBy("block"))
        .applyInArrow(sort_shingles, schema)
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    first_words = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], n_shingles
    )
    max_words = np.repeat(n_words, n_shingles)
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = np.where(
            shift < max_words,
            mix64(hashes + word_hashes.take(first_words + shift, mode="clip")),
            hashes,
        )

    for start, stop in zip(offsets[:-1], offsets[1:]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _pack_blocks(docs: DataFrame) -> DataFrame:
    """Pack texts into compressed blocks. A block's ID is the ID of its first row, which is stable once materialized."""
    rows = docs.select(
        monotonically_increasing_id().alias("node"),
        struct(col("doc_id").alias("doc_id"), row_key().alias("key")).alias("doc"),
        text_or_empty().alias("text"),
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(byte_view(batch["text"])[1], _BLOCK_BYTES):
                data, offsets = byte_view(batch["text"][row_slice])
                yield pa.record_batch(
                    {
                        "block": batch["node"][row_slice][:1],
                        "docs": to_list_array(
                            batch["doc"][row_slice], np.array([0, len(offsets) - 1])
                        ),
                        "n_bytes": [len(data)],
                        "offsets": [offsets.tobytes()],
                        "texts": [zstandard.compress(data.tobytes(), 1)],
                    }
                )

    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(
        pack_batches,
        f"block long, docs array<{doc_type}>, n_bytes long, offsets binary, texts binary",
    )


def _block_shingles(
    block: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(block["offsets"][0].as_py(), np.int64)
    return shingle_hashes(
        from_bytes(zstandard.decompress(block["texts"][0].as_py()), offsets), width
    )


def _bucket_key_counts(
    block: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Return a block's sorted, distinct keys and their counts, with one row per bucket."""
    keys, counts = np.unique(
        _block_shingles(block, width)[0] >> _KEY_SHIFT, return_counts=True
    )
    buckets, *packed = _split_by_hash_range(keys, counts, n_buckets, _BLOCK_COUNT_DTYPE)
    block_ids = pa.repeat(block["block"][0], len(buckets))
    return pa.record_batch(
        [block_ids, buckets, *packed], ["block", "bucket", "keys", "counts"]
    )


def _split_by_hash_range(
    keys: np.ndarray, counts: np.ndarray, n_ranges: int, count_type: np.dtype
) -> list[pa.Array]:
    """Range-partition sorted keys, returning the non-empty hash ranges and the packed keys and counts of each."""
    ranges, sizes = np.unique(
        keys // math.ceil(256**_KEY_BYTES / n_ranges), return_counts=True
    )
    packed_keys = (
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()
    )
    packed_counts = (
        np.minimum(counts, np.iinfo(count_type).max).astype(count_type).tobytes()
    )
    return [
        pa.array(ranges.astype(np.int64)),
        from_bytes(packed_keys, lengths_to_offsets(sizes) * _KEY_BYTES, pa.binary()),
        from_bytes(
            packed_counts, lengths_to_offsets(sizes) * count_type.itemsize, pa.binary()
        ),
    ]


def _lookup_frequency_levels(
    key_counts: DataFrame, range_columns: list[str], count_type: np.dtype
) -> DataFrame:
    """Sum counts by key within each hash range and return the frequency ``levels`` of each input row's keys."""

    def compute_levels(group: pa.Table) -> pa.Table:
        _, totals, inverse = _sum_counts_by_key(group, count_type)
        return _replace_keys_with_levels(group, _quantize_frequency(totals)[inverse])

    id_schema = ", ".join(
        f"{name} long" for name in key_counts.drop("keys", "counts").columns
    )
    return materialize(
        key_counts.groupBy(*range_columns).applyInArrow(
            compute_levels, f"{id_schema}, levels binary"
        )
    )


def _lookup_frequency_levels_by_region(
    block_counts: DataFrame, n_buckets: int, n_regions: int
) -> DataFrame:
    """Look up frequency levels in two stages: pre-aggregate by region, then aggregate by subrange of each bucket."""

    def aggregate_region(group: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_counts_by_key(group, _BLOCK_COUNT_DTYPE)
        subranges, *packed = _split_by_hash_range(
            keys, totals, n_buckets * n_regions, _REGION_COUNT_DTYPE
        )
        id_columns = [
            pa.repeat(group[name][0], len(subranges)) for name in ("region", "bucket")
        ]
        return pa.table(
            [*id_columns, subranges, *packed],
            ["region", "bucket", "part", "keys", "counts"],
        )

    def assign_levels(group: pa.Table, region_levels: pa.Table) -> pa.Table:
        _, _, inverse = _sum_counts_by_key(group, _BLOCK_COUNT_DTYPE)
        return _replace_keys_with_levels(
            group.drop_columns("region"), _levels_by_key(region_levels, "part")[inverse]
        )

    with_region = materialize(
        block_counts.withColumn("region", pmod(xxhash64("block"), lit(n_regions)))
    )
    grouped = with_region.groupBy("region", "bucket")
    region_counts = grouped.applyInArrow(
        aggregate_region,
        "region long, bucket long, part long, keys binary, counts binary",
    )
    levels = _lookup_frequency_levels(
        region_counts, ["bucket", "part"], _REGION_COUNT_DTYPE
    ).groupBy("region", "bucket")
    return materialize(
        grouped.cogroup(levels).applyInArrow(
            assign_levels, "block long, bucket long, levels binary"
        )
    )


def _sum_counts_by_key(
    key_counts: pa.Table, count_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their total counts, and each input key's index into the distinct keys."""
    packed_keys, packed_counts = (
        byte_view(key_counts[name].combine_chunks())[0] for name in ("keys", "counts")
    )
    unpacked_keys = (
        np.pad(packed_keys.reshape(-1, _KEY_BYTES), ((0, 0), (0, 8 - _KEY_BYTES)))
        .view("<u8")
        .ravel()
    )
    keys, inverse = np.unique(unpacked_keys, return_inverse=True)
    return keys, np.bincount(inverse, packed_counts.view(count_type)), inverse


def _replace_keys_with_levels(key_counts: pa.Table, levels: np.ndarray) -> pa.Table:
    """Replace the ``keys`` and ``counts`` columns with a ``levels`` column holding one frequency level per key."""
    offsets = lengths_to_offsets(
        pc.binary_length(key_counts["keys"]).to_numpy() // _KEY_BYTES
    )
    return key_counts.drop_columns(["keys", "counts"]).append_column(
        "levels", from_bytes(levels, offsets, pa.binary())
    )


def _levels_by_key(packed_levels: pa.Table, range_column: str) -> np.ndarray:
    """Unpack the frequency levels of one block or (region, bucket) group in ascending key order."""
    return np.frombuffer(
        b"".join(packed_levels.sort_by(range_column)["levels"].to_pylist()), np.uint8
    )


def _quantize_frequency(n_documents: np.ndarray | int) -> np.ndarray:
    """Quantize a document frequency to a one-byte logarithmic level. Only a frequency of 1 maps to level 0."""
    return np.ceil(4 * np.log2(n_documents)).astype(np.uint8)


def _build_ordered_shingle_sets(
    block: pa.Table,
    block_levels: pa.Table,
    width: int,
    threshold: Fraction,
    min_common_docs: int,
) -> pa.Table:
    hashes, offsets = _block_shingles(block, width)
    levels = _levels_by_key(block_levels, "bucket")[
        np.unique(hashes >> _KEY_SHIFT, return_inverse=True)[1]
    ]
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    candidate_mask = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    details = [
        (
            _summarize_shingles(hashes[start:stop], levels[start:stop], min_common_docs)
            if is_candidate
            else {}
        )
        for start, stop, is_candidate in zip(offsets[:-1], offsets[1:], candidate_mask)
    ]
    nodes = block["block"][0].as_py() + np.arange(len(sizes))
    columns = [
        block["docs"][0].values,
        nodes,
        sizes,
        *pa.Table.from_pylist(details, _DETAILS_SCHEMA).columns,
    ]
    return pa.table(columns, ["doc", "node", "size", *_DETAILS_SCHEMA.names])


def _summarize_shingles(
    hashes: np.ndarray, levels: np.ndarray, min_common_docs: int
) -> dict:
    n_bits = 64 * SKETCH_WORDS
    return {
        "fingerprint": xxhash.xxh3_128_digest(hashes),
        "shingles": hashes[np.argsort(levels, kind="stable")].view(np.int64),
        "n_common": np.count_nonzero(levels >= _quantize_frequency(min_common_docs)),
        "typicality": levels.mean(),
        "sketch": np.packbits(
            np.bincount((hashes % n_bits).astype(np.int64), minlength=n_bits) & 1
        ).view(np.int64),
    }
