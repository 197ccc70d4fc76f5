"""Near duplicates by an exact, size-aware Jaccard join on word shingles.

With all sets in one order, two similar sets have two shingles in common within their short *prefixes* (Wang, Li and
Feng, "Can We Beat the Prefix Filtering?", 2012). Such prefixes are found as in Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees" (2018): small sets enumerate the two-element subsets of their prefix and
meet on equal subsets, large sets scan the inverted lists of their prefix and count meetings, and the size that parts
them is the one with the least estimated cost. Every candidate is then checked on the whole sets.

Equal sets are one node. Where only the groups are wanted, near copies do not become all their pairs either: sets that
crowd a list are first checked against a few typical members, and sets that are thereby known to be connected do not
meet again. No connection is lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, struct, xxhash64

from servewatch.llm.columns import row_key, temp_column_name
from servewatch.llm.hash_set import HashSet
from servewatch.llm.shingles import SKETCH_WORDS, ordered_shingle_sets
from servewatch.llm.staging import run_with_cleanup
from servewatch.runtime.workspace import materialize
from servewatch.scaling.components import connected_components
from servewatch.scaling.joins import lookup_join

# Shuffling and grouping one list entry is taken to cost as much as this many comparisons of two entries.
_ENTRY_COST = 30

# How many of the shingles before it an entry carries, by which two sets see that they have met twice already.
_LOOKBACK = 5


@dataclass(frozen=True)
class JoinTuning:
    """How the work is divided. None of this changes the result."""

    # Sets of at most this many shingles are small. By default it is chosen by cost.
    boundary: int | None = None
    # A list is crowded from about this many documents on.
    crowd: int = 16
    # A list with more entries than this is scanned in several tasks.
    tile: int = 256
    # A corpus with more text than this counts its shingles region by region first.
    region_bytes: int = 32 * 2**30


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    A document's set is its distinct runs of ``width`` words, with A-Z in lower case; fewer words make one shingle. Two
    documents link if their Jaccard similarity is at least ``threshold``, a tie included. ``component_id`` is the least
    ``doc_id`` that links lead to. Shingles are compared by 64-bit hashes.

    A text that is null or has no words links with nothing. Rows that repeat or share an id are documents of their
    own, and a null id names a component only if it has no other. Further columns are ignored.
    """
    grouped = _run_on_shingle_sets(docs, width, threshold, tuning, _build_groups)
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Keeps the document with the least ``doc_id`` of each of the ``near_duplicate_groups``, with all its columns.

    A tie between ids is settled by a hash of the text. Of rows equal in id and text, one stays at most. The
    texts of all other rows that stay pass by the join with the dropped ones, and are not shuffled for it.
    """
    key = temp_column_name()
    grouped = _run_on_shingle_sets(docs, width, threshold, tuning, _build_groups)
    per_key = grouped.groupBy("key").agg(
        count("*").alias("n_rows"), bool_or("is_first").alias("stays")
    )
    affected = materialize(per_key.filter("n_rows > 1 OR NOT stays"))
    doubtful, untouched = HashSet(affected.select(xxhash64("key"))).split(
        docs, xxhash64(row_key())
    )
    keyed = doubtful.withColumn(key, row_key())
    if not affected.filter("n_rows > 1").isEmpty():
        keyed = keyed.dropDuplicates([key])
    dropped = affected.filter("NOT stays").select(col("key").alias(key))
    return untouched.union(lookup_join(keyed, dropped, [key], "left_anti").drop(key))


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """The links behind ``near_duplicate_groups``: ``doc_id``, the lesser ``other_id`` and their ``similarity``.

    Documents with equal sets are paired only with the first of them, at similarity 1, and it stands for them in all
    other pairs. Every link between different sets is returned, so a crowd of near copies gives all of its pairs.
    """
    return _run_on_shingle_sets(docs, width, threshold, tuning, _build_pairs)


def choose_size_boundary(
    costs: list[tuple[int, float, float]], threshold: Fraction
) -> int:
    """The size up to which to enumerate subsets, from (largest size, cost by subsets, cost by lists) per size class.

    The small sets just below the boundary pay both costs, since large sets must find them in the lists.
    """
    largest = max((size for size, _, _ in costs), default=0)

    def total(boundary: int) -> float:
        return sum(
            by_subsets * (size <= boundary)
            + by_lists * (boundary < largest and size > boundary * threshold)
            for size, by_subsets, by_lists in costs
        )

    return min([0, *sorted(size for size, _, _ in costs)], key=total)


def _run_on_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: float,
    tuning: JoinTuning,
    job: Callable[..., DataFrame],
) -> DataFrame:
    """Runs a ``job`` on the documents' sets, called ``members``, and on the distinct ``sets`` that could link."""
    # Above one half, different sets need two common shingles to link, which the join relies on.
    if not 0.5 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0.5 and at most 1, and width at least 1"
        )
    exact = Fraction(threshold).limit_denominator(10_000)

    def steps(rows: DataFrame) -> DataFrame:
        members = materialize(
            ordered_shingle_sets(rows, width, exact, tuning.crowd, tuning.region_bytes)
        )
        return job(members, materialize(_deduplicate_sets(members)), exact, tuning)

    return run_with_cleanup(docs, steps)


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """One node per distinct set that could link, with its number of ``copies`` and the ``first`` of them."""
    same = [
        F.first(name).alias(name)
        for name in ("size", "shingles", "n_common", "typicality", "sketch")
    ]
    first = expr("min(struct(doc.doc_id IS NULL AS unnamed, doc, node)) AS first")
    per_set = members.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return per_set.agg(
        F.min("node").alias("node"), count("*").alias("copies"), first, *same
    )


def _build_groups(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tuning: JoinTuning
) -> DataFrame:
    prefixes = _build_prefixes(sets, threshold)
    crowds = connected_components(
        _verify_pairs(materialize(_pivot_pairs(prefixes)), sets, threshold)
    )
    links = _similarity_join(
        _with_component(prefixes, crowds), sets, threshold, tuning
    ).select("node", "other")
    roots = connected_components(
        links.unionByName(crowds.withColumnRenamed("root", "other"))
    )
    return _label_members(members, sets, roots)


def _build_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tuning: JoinTuning
) -> DataFrame:
    unconnected = _build_prefixes(sets, threshold).selectExpr("*", "node AS component")
    links = materialize(_similarity_join(unconnected, sets, threshold, tuning))
    for end, opposite in (("node", "other"), ("other", "node")):
        firsts = sets.selectExpr(f"node AS {end}", f"first AS {end}_first")
        links = lookup_join(links, firsts, [end], spread_by=[opposite])
    near = links.selectExpr(
        "greatest(node_first, other_first).doc.doc_id AS doc_id",
        "least(node_first, other_first).doc.doc_id AS other_id",
        "similarity",
    )
    linked = members.filter("fingerprint IS NOT NULL").select(
        "doc", "node", "fingerprint"
    )
    copies = lookup_join(
        linked, sets.select("fingerprint", "first"), ["fingerprint"], spread_by=["node"]
    )
    return near.union(
        copies.filter("node != first.node").selectExpr(
            "doc.doc_id", "first.doc.doc_id", "1D"
        )
    )


def _similarity_join(
    prefixes: DataFrame, sets: DataFrame, threshold: Fraction, tuning: JoinTuning
) -> DataFrame:
    """The join itself: all similar pairs of sets whose ``component`` differs."""
    postings = materialize(
        _filter_multi_component_lists(_build_postings(prefixes, threshold))
    )
    return _verify_pairs(
        materialize(_generate_candidates(postings, threshold, tuning)), sets, threshold
    )


def _generate_candidates(
    postings: DataFrame, threshold: Fraction, tuning: JoinTuning
) -> DataFrame:
    """The pairs of sets that meet on a subset if both are small, or else in two inverted lists."""
    boundary = (
        choose_size_boundary(_estimate_costs(postings), threshold)
        if tuning.boundary is None
        else tuning.boundary
    )
    subsets = materialize(
        _filter_multi_component_lists(
            _build_subset_postings(postings.filter(f"size <= {boundary}"))
        )
    )
    small = _find_cooccurrences(subsets, threshold, tuning.tile).selectExpr(
        "node", "other", "2 AS shared"
    )
    # A small set stays in a list only if a large one is there and could be similar to it.
    listed = postings.filter(
        f"max_size > {boundary} AND size > {int(boundary * threshold)}"
    )
    large = _find_cooccurrences(listed, threshold, tuning.tile).filter(
        f"larger_size > {boundary}"
    )
    meetings = small.unionByName(large.selectExpr("node", "other", "1 AS shared"))
    return (
        meetings.groupBy("node", "other")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared >= 2")
        .drop("shared")
    )


def _with_component(sets: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup_join(sets, roots, ["node"], "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _label_members(members: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    placed = _with_component(
        sets.select("fingerprint", "node", "copies", "first"), roots
    )
    totals = placed.groupBy("component").agg(
        F.min("first")["doc"].alias("leader"), F.sum("copies").alias("total")
    )
    labels = lookup_join(placed, totals, ["component"], spread_by=["node"]).select(
        "fingerprint", "leader", "total"
    )
    linked = members.filter("fingerprint IS NOT NULL").select(
        "doc", "node", "size", "fingerprint"
    )
    linked = lookup_join(linked, labels, ["fingerprint"], spread_by=["node"]).select(
        "doc", "size", "leader", "total"
    )
    alone = members.filter("fingerprint IS NULL").selectExpr(
        "doc", "size", "doc AS leader", "1L AS total"
    )
    return linked.unionByName(alone).selectExpr(
        "doc.*",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "total AS component_size",
        "doc.key = leader.key AS is_first",
    )


def _meets_threshold(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Whether sets of these sizes are similar if they have ``overlap`` in common, in whole numbers."""
    top, bottom = threshold.as_integer_ratio()
    return f"({overlap}) * {top + bottom}L >= ({size} + {other_size}) * {top}L"


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sets cut to their prefix: as many shingles as a similar set may lack, and two more."""
    top, bottom = threshold.as_integer_ratio()
    prefix = (
        f"slice(shingles, 1, int(size * {bottom - top} DIV {bottom}) + 2) AS prefix"
    )
    return sets.filter("size > 1").selectExpr(
        "node", "size", "n_common", "typicality", "sketch", prefix
    )


def _pivot_pairs(prefixes: DataFrame) -> DataFrame:
    """Pairs each set in a crowded list with the most typical sets of about its size in its first and last one.

    The first list leads to a set's closest relatives, and the last one ties those to the rest of the crowd.
    Every set is in two overlapping size classes, so that a crowd does not fall apart at the edge of one.
    """
    crowded = (
        prefixes.filter("size - n_common < size(prefix)")
        .selectExpr(
            "*",
            "posexplode(slice(prefix, int(size - n_common) + 1, size(prefix))) AS (place, list)",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(log(1.15, size)), floor(log(1.15, size)) + 1)) AS size_class",
        )
    )
    pivots = crowded.groupBy("list", "size_class").agg(
        expr("max(struct(typicality, node)).node AS other")
    )
    ends = crowded.filter("place IN (0, size(prefix) - (size - n_common) - 1)").select(
        "node", "list", "size_class"
    )
    pairs = lookup_join(ends, pivots, ["list", "size_class"], spread_by=["node"])
    return pairs.filter("node != other").select("node", "other").distinct()


def _build_postings(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """The entries of the inverted lists. ``rest`` counts a set's shingles from this one on.

    An entry is ``early`` if its set could be the smaller one of a similar pair that meets there.
    """
    return prefixes.selectExpr("*", "posexplode(prefix) AS (place, list)").selectExpr(
        "list",
        "node",
        "component",
        "size",
        "size - place AS rest",
        f"{_meets_threshold('size - place + 1', 'size', 'size', threshold)} AS early",
        "IF(size - place <= n_common, sketch, NULL) AS sketch",
        f"slice(prefix, greatest(place - {_LOOKBACK}, 0) + 1, least(place, {_LOOKBACK})) AS before",
    )


def _build_subset_postings(postings: DataFrame) -> DataFrame:
    """An entry for each two postings of a set, in the list named by both and at the place of the later one."""
    ordered = expr(
        "sort_array(collect_list(struct(rest, early, sketch, before, list)), false) AS postings"
    )
    return (
        postings.groupBy("node", "component", "size")
        .agg(ordered)
        .selectExpr("*", "posexplode(postings) AS (place, later)")
        .selectExpr(
            "node",
            "component",
            "size",
            "later.*",
            "explode(slice(postings.list, 1, place)) AS earlier",
        )
        .withColumn("list", xxhash64("earlier", "list"))
        .drop("earlier")
    )


def _filter_multi_component_lists(entries: DataFrame) -> DataFrame:
    """The entries of the lists that could still connect two components, with what is known about their list."""
    cells = entries.groupBy("list", "component").agg(
        count("*").alias("entries"),
        bool_or("early").alias("any_early"),
        F.max("size").alias("max_size"),
        F.min(xxhash64("node")).alias("witness"),
    )
    lists = cells.groupBy("list").agg(
        F.sum("entries").alias("entries"),
        bool_or("any_early").alias("any_early"),
        F.max("max_size").alias("max_size"),
        F.min("witness").alias("witness"),
        F.max(struct("entries", "component")).alias("largest"),
    )
    open_lists = lists.filter("any_early AND entries > largest.entries")
    return lookup_join(entries, open_lists, ["list"], spread_by=["node"]).selectExpr(
        *entries.columns,
        "entries",
        "max_size",
        "witness",
        "component = largest.component AS dominant",
        "entries - IF(component = largest.component, largest.entries, 1) AS partners",
    )


def _estimate_costs(postings: DataFrame) -> list[tuple[int, float, float]]:
    """Estimated costs of both ways per size class; there are four classes for each doubling of the size.

    Subsets pay off when a set's lists hold different partners. A list's ``witness`` is a min-hash of its members, so
    the lists of a set with equal witnesses estimate how many partners its subsets would still meet.
    """
    alike = postings.groupBy("node", "size", "witness").agg(
        count("*").alias("n"), F.sum("partners").alias("met")
    )
    per_set = alike.groupBy("node", "size").agg(
        expr(
            f"{_ENTRY_COST} * sum(n) * ((sum(n) - 1) / 2) + sum(met * ((n - 1) / 2)) AS by_subsets"
        ),
        expr(f"double({_ENTRY_COST} * sum(n) + sum(met)) AS by_lists"),
    )
    classes = per_set.groupBy(expr("floor(4 * log2(size))"))
    return [
        tuple(row[1:])
        for row in classes.agg(
            F.max("size"), F.sum("by_subsets"), F.sum("by_lists")
        ).collect()
    ]


def _find_cooccurrences(
    entries: DataFrame, threshold: Fraction, tile: int
) -> DataFrame:
    """Rows for the first two lists, and few others, in which sets of different components meet and could be similar.

    Only entries outside a list's largest component visit, so that component is never paired with itself. Early
    visitors meet everyone; the others meet the early entries of the largest component, which do not visit.
    """
    fields = "struct(node, component, size, rest, early, dominant, sketch, before)"
    visitors = entries.filter("NOT dominant").selectExpr(
        "list",
        "early AS open_to_all",
        f"explode(sequence(0L, entries DIV {tile})) AS tile",
        f"{fields} AS a",
    )
    hosts = entries.selectExpr(
        "list",
        "explode(IF(dominant AND early, array(true, false), array(true))) AS open_to_all",
        f"pmod(xxhash64(node), entries DIV {tile} + 1) AS tile",
        f"{fields} AS b",
    )
    differing = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    by_position = "least(a.rest + 1, b.rest + 1, a.size, b.size)"
    by_sketch = f"(a.size + b.size - coalesce({differing}, 0)) DIV 2"
    return (
        visitors.join(hosts.hint("merge"), ["list", "open_to_all", "tile"])
        .filter(
            "a.component != b.component AND (b.dominant OR NOT b.early OR a.node < b.node)"
        )
        .filter(_meets_threshold(by_position, "a.size", "b.size", threshold))
        .filter(_meets_threshold(by_sketch, "a.size", "b.size", threshold))
        .filter("size(array_intersect(a.before, b.before)) < 2")
        .selectExpr(
            "greatest(a.node, b.node) AS node",
            "least(a.node, b.node) AS other",
            "greatest(a.size, b.size) AS larger_size",
        )
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs of ``node`` and ``other`` whose whole sets are similar, with their ``similarity``."""
    theirs = sets.selectExpr("node AS other", "shingles AS theirs")
    with_theirs = lookup_join(pairs, theirs, ["other"], spread_by=["node"])
    with_both = lookup_join(
        with_theirs,
        sets.select("node", "shingles"),
        ["node"],
        spread_by=["other"],
        like=pairs,
    )
    overlap = "size(array_intersect(shingles, theirs))"
    similar = with_both.filter(
        _meets_threshold(overlap, "size(shingles)", "size(theirs)", threshold)
    )
    return similar.selectExpr(
        "node",
        "other",
        f"{overlap} / size(array_union(shingles, theirs)) AS similarity",
    )
