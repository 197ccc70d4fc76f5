"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Each text is hashed map-side to a 64-bit fingerprint, so no text is shuffled. Fingerprints are deduplicated and then
partitioned into the cells of a pivot distance table (see ``pivots``), where pairs are pruned by their distances to the
pivots and the remaining candidates are verified. Pruning introduces no false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, expr, xxhash64
from xxhash import xxh64_intdigest

from servewatch.llm.batches import (
    to_list_array,
    byte_view,
    map_texts,
    mix64,
    lengths_to_offsets,
    iter_slices,
    split_words,
    rebatch_by_key,
)
from servewatch.llm.columns import row_key, temp_column_name, with_lookup_columns
from servewatch.llm.hash_set import HashSet
from servewatch.llm.pivots import BITS, Pivots, choose_family_count, find_close_pairs
from servewatch.llm.staging import run_with_cleanup
from servewatch.runtime.workspace import materialize
from servewatch.scaling.components import connected_components
from servewatch.scaling.joins import lookup_join

# Maximum rows in a task's in-memory distance table, unless a single cell is larger.
_TABLE_ROWS = 2**15


def with_fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fingerprint``, a signed long with the bits that are set in over half of the shingles' XXH64 hashes.

    A shingle is ``width`` consecutive words, joined by spaces and ASCII-lowercased. Repeated shingles count once per
    occurrence. A text shorter than ``width`` words is one shingle. Null texts and texts without words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {"fingerprint": _majority_bits(*_shingle_hashes(texts, width, seed))}

    return map_texts(docs, "fingerprint long", lambda: compute_fingerprints)


def simhash_groups(
    docs: DataFrame,
    width: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    max_cell_rows: int = 1024,
) -> DataFrame:
    """Add each text's ``fingerprint`` and connected component, linking fingerprints within ``max_distance`` bits.

    ``component_id`` is the component's minimum ``doc_id``, and is null only if all its IDs are null. ``component_size``
    is its row count. Texts without words have fingerprint zero, which is matched like any other. Duplicate rows share
    a component and are each counted. ``max_cell_rows`` limits the number of fingerprints compared within one cell and
    does not affect the result.
    """

    def assign_components(rows: DataFrame) -> DataFrame:
        labeled = _with_roots(
            _fingerprint_distinct_rows(rows, width, seed), max_distance, max_cell_rows
        )
        groups = labeled.groupBy("root").agg(
            F.min("doc_id").alias("least"), F.sum("count").alias("size")
        )
        return lookup_join(labeled, groups, ["root"], spread_by=["row"]).select(
            "row", "fingerprint", "least", "size"
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "fingerprint": match["fingerprint"],
            "component_id": match["least"],
            "component_size": match["size"],
        }

    return with_lookup_columns(
        docs,
        row_key(),
        run_with_cleanup(docs.select("doc_id", "text"), assign_components),
        build_output_columns,
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    seen: DataFrame | None = None,
    width: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    max_cell_rows: int = 1024,
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each of the ``simhash_groups``, preserving all columns.

    ``seen`` holds the ``fingerprint`` of earlier documents, from ``with_fingerprints`` with the same width and seed. A
    group that matches any of them is dropped entirely, so a new batch can be deduplicated against an existing corpus
    without reading the corpus text.

    Null IDs sort last, and ties are broken by a hash of the text. At most one row with the same ID and text is kept.
    Texts without words form one group. Texts with no duplicates bypass the anti join and are not shuffled.
    """

    def flag_duplicates(rows: DataFrame) -> DataFrame:
        members = _fingerprint_distinct_rows(rows, width, seed)
        if seen is not None:
            members = members.unionByName(
                seen.select("fingerprint").dropna().distinct(), allowMissingColumns=True
            )
        labeled = _with_roots(members, max_distance, max_cell_rows)
        seen_first_order = "struct(row IS NOT NULL, doc_id IS NULL, doc_id, row)"
        representatives = labeled.groupBy("root").agg(
            expr(f"min_by(row, {seen_first_order}) AS first")
        )
        joined = lookup_join(
            labeled.filter("row IS NOT NULL"),
            representatives,
            ["root"],
            spread_by=["row"],
        )
        return joined.filter("count > 1 OR NOT row <=> first").selectExpr(
            "row", "row <=> first AS stays"
        )

    join_key = temp_column_name()
    flagged = run_with_cleanup(docs.select("doc_id", "text"), flag_duplicates)
    candidates, passthrough = HashSet(flagged.select(xxhash64("row"))).split(
        docs, xxhash64(row_key())
    )
    keys_to_drop = flagged.filter("NOT stays").select(col("row").alias(join_key))
    retained_docs = lookup_join(
        candidates.withColumn(join_key, row_key()),
        keys_to_drop,
        [join_key],
        "left_anti",
    )
    return passthrough.union(retained_docs.dropDuplicates([join_key]).drop(join_key))


def fingerprint_components(
    rows: DataFrame, max_distance: int = 3, max_cell_rows: int = 1024
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the minimum fingerprint in its connected component.

    Null fingerprints are ignored. Cells larger than ``max_cell_rows``, such as those around a text with many
    near-duplicates, are recursively split using their own pivots until they fit.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    fingerprints = materialize(rows.select("fingerprint").dropna().distinct())
    pending = fingerprints.selectExpr("0L AS cell", "-1L AS free", "fingerprint")
    n_families = choose_family_count(fingerprints.count(), max_distance)
    finalized = pending.limit(0)
    while True:
        assigned = materialize(_partition_into_cells(pending, n_families, max_distance))
        cell_sizes = (
            assigned.filter(bit_count("free") > max_distance).groupBy("cell").count()
        )
        oversized = materialize(
            cell_sizes.filter(col("count") > max_cell_rows).select("cell")
        )
        if oversized.isEmpty():
            edges = _spanning_forest_edges(
                finalized.unionByName(assigned), max_distance
            )
            return connected_components(edges).withColumnRenamed("node", "fingerprint")
        finalized = finalized.unionByName(
            lookup_join(assigned, oversized, ["cell"], "left_anti", ["fingerprint"])
        )
        pending = lookup_join(
            assigned, oversized, ["cell"], "left_semi", ["fingerprint"]
        )
        n_families = max_distance + 1


def _fingerprint_distinct_rows(docs: DataFrame, width: int, seed: int) -> DataFrame:
    """Return each distinct ``row`` key with its ``doc_id``, ``fingerprint`` and occurrence ``count``."""
    keyed = with_fingerprints(docs, width, seed).select(
        row_key().alias("row"), "doc_id", "fingerprint"
    )
    return keyed.groupBy("row", "doc_id", "fingerprint").count()


def _with_roots(members: DataFrame, max_distance: int, max_cell_rows: int) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each member's connected component."""
    members = materialize(members)
    roots = fingerprint_components(members, max_distance, max_cell_rows)
    joined = lookup_join(members, roots, ["fingerprint"], "left", spread_by=["row"])
    return materialize(joined.withColumn("root", coalesce("root", "fingerprint")))


def _shingle_hashes(
    texts: pa.Array, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the shingle count per text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(to_list_array(words, [0, len(words)]), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = byte_view(words)[1] + np.arange(len(words) + 1)
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    first_words = np.arange(counts.sum()) + np.repeat(
        offsets[:-1] - lengths_to_offsets(counts)[:-1], counts
    )
    stops = word_starts[first_words + np.repeat(np.minimum(n_words, width), counts)] - 1
    hashes = (
        xxh64_intdigest(joined[start:stop], seed)
        for start, stop in zip(word_starts[first_words].data, stops.data)
    )
    return np.fromiter(hashes, "<u8", len(first_words)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, multiplying byte histograms by a bit table to count bits."""
    bit_table = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    histogram_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(counts)
        ).reshape(-1, 256)
        @ bit_table
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")


def _partition_into_cells(
    members: DataFrame, n_families: int, max_distance: int
) -> DataFrame:
    """Split each ``cell`` using pivots over its ``free`` bits, so that near-duplicates share at least one new cell."""

    def split_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents, masks, fingerprints = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            for mask in np.unique(masks):
                rows = np.flatnonzero(masks == mask)
                for cells, free_mask in Pivots(int(mask), n_families).cells(
                    fingerprints[rows], max_distance
                ):
                    columns = (
                        mix64(parents[rows]) + cells,
                        np.full(len(rows), free_mask, np.uint64),
                        fingerprints[rows],
                    )
                    yield pa.record_batch(
                        [column.view(np.int64) for column in columns],
                        batch.schema.names,
                    )

    return members.select("cell", "free", "fingerprint").mapInArrow(
        split_cells, "cell long, free long, fingerprint long"
    )


def _spanning_forest_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest of each cell's near-duplicates. Even a dense cell yields fewer edges than members."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            cells, fingerprints = (column.to_numpy() for column in batch.columns)
            cell_starts = lengths_to_offsets(np.unique(cells, return_counts=True)[1])
            for cell_slice in iter_slices(cell_starts, _TABLE_ROWS):
                rows = slice(
                    cell_starts[cell_slice.start], cell_starts[cell_slice.stop]
                )
                nodes = fingerprints[rows]
                roots = nodes[
                    _find_component_roots(
                        len(nodes),
                        find_close_pairs(
                            cells[rows], nodes.view(np.uint64), max_distance
                        ),
                    )
                ]
                yield pa.record_batch({"node": nodes, "other": roots}).filter(
                    nodes != roots
                )

    partitioned = members.select("cell", "fingerprint").repartition("cell")
    return partitioned.sortWithinPartitions(
        "cell", bit_count("fingerprint")
    ).mapInArrow(build_edges, "node long, other long")


def _find_component_roots(
    n_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the minimum node in each node's connected component, using vectorized union-find."""
    roots = np.arange(n_nodes)
    for left, right in edges:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots
