"""Column expressions and joins shared by the corpus operators. Nothing here runs Python on the executors."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    size,
    sort_array,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from servewatch.scaling.joins import lookup_join


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a join key from ``doc_id`` and text, so results also join back to rows with null or duplicate IDs."""
    return F.struct(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def select_before_explode(df: DataFrame, **columns: Column) -> DataFrame:
    """Evaluate expensive columns before an explode. A plain projection may be re-evaluated for every exploded row."""
    return df.select(
        inline(
            array(F.struct(*(column.alias(name) for name, column in columns.items())))
        )
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    struct_col = temp_column_name()
    struct_df = df.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns(match)``, where ``match`` is the row of ``lookup_df`` whose first column equals ``key``, or null.

    If the join key can be skewed, ``spread_by`` names the columns used to distribute a hot key's rows across tasks.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    keyed_lookup = lookup_df.select(
        lookup_df[0].alias(key_col), F.struct(*lookup_df.columns[1:]).alias(match_col)
    )
    joined = lookup_join(
        df.withColumn(key_col, key), keyed_lookup, [key_col], "left", spread_by
    )
    return joined.withColumns(dict(columns(col(match_col)))).drop(key_col, match_col)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals into sorted, disjoint spans.

    With starts and ends sorted independently, a gap occurs exactly where an end is less than the next start.
    """

    def gaps_to_spans(gaps: Column) -> Column:
        n_spans = size(gaps) - 1
        return zip_with(
            F.slice(gaps["end"], 1, n_spans), F.slice(gaps["start"], 2, n_spans), span
        )

    candidate_gaps = zip_with(
        array_prepend(sort_array(ends), -1),
        array_append(sort_array(starts), 2**31 - 1),
        span,
    )
    return bind(
        F.filter(candidate_gaps, lambda gap: gap["start"] < gap["end"]), gaps_to_spans
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n sorted, disjoint spans. Gaps may be empty."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), span
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, interval: acc + interval["end"] - interval["start"],
    )


def replace_spans(text: Column, byte_spans: Column, replacement: str = "") -> Column:
    """Replace sorted, disjoint UTF-8 byte spans of ``text`` with ``replacement``."""

    def join_gaps(text_bytes: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            return substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string")

        return concat_ws(
            replacement,
            transform(gaps_between(byte_spans, F.length(text_bytes)), extract_segment),
        )

    return bind(text.cast("binary"), join_gaps)
