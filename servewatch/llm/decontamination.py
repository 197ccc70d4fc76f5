"""Detect and remove benchmark contamination in training documents, using only DataFrame functions.

The hashes of the benchmark's word windows (n-grams) are broadcast as a set. Documents are read and tokenized once,
regardless of benchmark size, and their windows are looked up map-side. Only the few candidate matches are shuffled for
exact word-by-word verification.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
    zip_with,
)

from servewatch.llm.columns import (
    bind,
    select_before_explode,
    covered_length,
    gaps_between,
    merge_spans,
    row_key,
    temp_column_name,
    text_or_empty,
    with_lookup_columns,
)
from servewatch.llm.hash_set import MAX_BROADCAST_BYTES, HashSet
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"

# A prefix of this many words prunes nearly every position; a longer one would only add hashing cost.
_PREFIX_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``width`` consecutive words of an item, or the whole item if it is shorter. A-Z are lowercased, and
    ASCII punctuation and whitespace act only as separators. Adds ``n_words``, ``hit_spans`` (merged spans of matched
    words, by word position), ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    Text that is null or has no words yields no matches in a document and no windows in an item. A window shared by
    several items reports all of them; duplicate items count once, and an item with a null ID matches but is not listed.
    If the hash set exceeds ``max_broadcast_bytes``, more candidates need verification, but the result is unchanged.
    """
    windows = materialize(_build_benchmark_windows(benchmark, width))
    candidates = materialize(
        _find_candidate_windows(docs, windows, max_broadcast_bytes).filter(
            "window IS NOT NULL OR start = 0"
        )
    )
    span_expr = "struct(start, start + size(window) AS end) AS span"
    hits = _verify_candidates(candidates, windows).selectExpr(
        "row", span_expr, "item_ids"
    )
    counts_and_hits = (
        candidates.filter("start = 0")
        .select("row", "n_words")
        .unionByName(hits, allowMissingColumns=True)
    )
    doc_stats = counts_and_hits.groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        collect_set("span").alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        return {
            "n_words": stats["n_words"].cast("long"),
            "hit_spans": stats["spans"],
            "n_hit": covered_length(stats["spans"]),
            "item_ids": stats["item_ids"],
            "contaminated": size(stats["spans"]) > 0,
        }

    merged = doc_stats.withColumn(
        "spans", merge_spans(col("spans.start"), col("spans.end"))
    )
    return with_lookup_columns(docs, row_key(), merged, build_output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the documents that ``find_contamination`` would not flag, with their original columns.

    Clean documents bypass the anti-join with the matches, so they are not shuffled.
    """
    windows = materialize(_build_benchmark_windows(benchmark, width))
    candidates = materialize(
        _find_candidate_windows(docs, windows, max_broadcast_bytes)
        .select("row", "window")
        .dropna()
    )
    key_col = temp_column_name()
    contaminated_keys = materialize(
        _verify_candidates(candidates, windows)
        .select(col("row").alias(key_col))
        .distinct()
    )
    candidate_docs, clean_docs = HashSet(
        contaminated_keys.select(xxhash64(key_col)), max_broadcast_bytes
    ).split(docs, xxhash64(row_key()))
    return clean_docs.union(
        lookup_join(
            candidate_docs.withColumn(key_col, row_key()),
            contaminated_keys,
            [key_col],
            "left_anti",
        ).drop(key_col)
    )


def remove_contaminated_documents(annotated_docs: DataFrame) -> DataFrame:
    """Filter the output of ``find_contamination`` to uncontaminated rows."""
    return annotated_docs.filter(~col("contaminated"))


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text`` in the output of ``find_contamination``.

    All other text is preserved verbatim, and null text stays null.
    """

    def remove_matched_tokens(tokens: Column) -> Column:
        def build_keep_mask(clean_span: Column, hit_span: Column) -> Column:
            n_hit = coalesce(hit_span["end"] - hit_span["start"], lit(0))
            n_clean = clean_span["end"] - clean_span["start"]
            return concat(
                array_repeat(lit(True), n_clean), array_repeat(lit(False), n_hit)
            )

        keep_mask = flatten(
            zip_with(
                gaps_between(col("hit_spans"), size(tokens)),
                "hit_spans",
                build_keep_mask,
            )
        )
        return concat_ws(
            "", zip_with(tokens, keep_mask, lambda token, keep: when(keep, token))
        )

    leading_separators = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    cleaned_text = bind(
        regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0),
        remove_matched_tokens,
    )
    return annotated_docs.withColumn(
        "text",
        when(col("contaminated"), concat(leading_separators, cleaned_text)).otherwise(
            col("text")
        ),
    )


def _tokenize() -> Column:
    """Split text into ``_WORD`` tokens, lowercasing A-Z. A single-character split is much faster than a regex."""
    separators = "".join(
        character for character in map(chr, range(128)) if not character.isalnum()
    )
    spaces = " " * len(separators)
    normalized = translate(
        text_or_empty(),
        string.ascii_uppercase + separators,
        string.ascii_lowercase + spaces,
    )
    return array_remove(split(normalized, " "), "")


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct benchmark ``window`` with the ``item_ids`` that contain it."""
    items = select_before_explode(
        benchmark, item_id=col("item_id"), words=_tokenize()
    ).filter("size(words) > 0")
    return (
        items.selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {width - 1}, 1))) AS first",
        )
        .groupBy(F.slice("words", col("first"), width).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return the ``window`` for each ``row``, word position ``start`` and window length whose hash may match.

    Position 0 is always emitted, and every row includes ``n_words``. To prune positions before slicing, the set also
    holds two more hashes per window: its prefix (no longer than the shortest window), and its length and end words.
    """
    lengths = [
        length for (length,) in windows.select(size("window")).distinct().collect()
    ] or [1]

    def build_prefilter_hashes(
        words: str, start: str, length: str
    ) -> tuple[Column, Column]:
        prefix_args = ", ".join(
            f"get({words}, {start} + {offset})"
            for offset in range(min(*lengths, _PREFIX_WORDS))
        )
        boundary_args = (
            f"{length}, get({words}, {start}), get({words}, {start} + {length} - 1)"
        )
        return expr(f"xxhash64({prefix_args})"), expr(f"xxhash64({boundary_args})")

    hashes = array(
        xxhash64("window"), *build_prefilter_hashes("window", "0", "size(window)")
    )
    benchmark_hashes = HashSet(windows.select(explode(hashes)), max_broadcast_bytes)
    prefix_hash, boundary_hash = build_prefilter_hashes("words", "start", "length")
    tokenized = select_before_explode(docs, row=row_key(), words=_tokenize())
    positions = tokenized.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS start"
    )
    prefix_filtered = benchmark_hashes.with_membership(
        positions, prefix_hash, "opens"
    ).filter("opens OR start = 0")
    boundary_checked = benchmark_hashes.with_membership(
        prefix_filtered.withColumn("length", explode(lit(lengths))),
        boundary_hash,
        "fits",
    )
    window = F.slice("words", col("start") + 1, col("length"))
    is_candidate = expr("fits AND start + length <= size(words)")
    probed = benchmark_hashes.with_membership(
        boundary_checked.filter(is_candidate | (col("start") == 0)),
        when(is_candidate, xxhash64(window)),
        "hits",
    )
    return probed.select(
        "row",
        size("words").alias("n_words"),
        "start",
        when(col("hits"), window).alias("window"),
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep exact matches of benchmark windows. Frequently quoted passages are spread across tasks to limit skew."""
    return lookup_join(
        candidates.filter("window IS NOT NULL"), windows, ["window"], spread_by=["row"]
    )
