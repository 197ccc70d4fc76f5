"""Skew-aware joins and salting that distribute hot keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from servewatch.runtime.session import shuffle_partitions
from servewatch.scaling.sizing import (
    SPLITS_PER_PARTITION,
    find_hot_keys,
    fits_broadcast,
    fits_hash_join,
    rows_per_split,
    rows_per_task,
)

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_ways"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key (``how``: inner, left, left_semi or left_anti).

    The lookup is broadcast only if its source files are small enough. Otherwise both sides are shuffled: hot keys
    are salted with a hash of ``spread_by``, and their lookup rows are replicated once per salt value. Leave
    ``spread_by`` empty if ``rows`` has only a few rows per key. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame with the same keys as ``like`` to use for hot key detection.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    key_source_df = rows if like is None else like
    salt_counts = (
        _salt_counts_per_hot_key(key_source_df, on, rows_per_split(rows.sparkSession))
        if spread_by
        else None
    )
    # Either hint prevents Spark from broadcasting ``rows``, whose size it underestimates after an explode.
    strategy = "shuffle_hash" if fits_hash_join(lookup) else "merge"
    if salt_counts is None:
        return rows.join(lookup.hint(strategy), on, how)
    salts = sequence(lit(0), coalesce(_SALT_COUNT_COLUMN, lit(1)) - 1)
    salted_lookup = (
        lookup.join(salt_counts, on, "left")
        .withColumn(_SALT_COLUMN, explode(salts))
        .drop(_SALT_COUNT_COLUMN)
    )
    return (
        _add_salt(rows, salt_counts, on, spread_by)
        .join(salted_lookup.hint(strategy), [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def with_salt(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], name: str
) -> DataFrame:
    """Add a salt column that splits each hot key across the fewest tasks needed. All other keys get salt 0."""
    salt_counts = _salt_counts_per_hot_key(rows, keys, rows_per_task(rows.sparkSession))
    if salt_counts is None:
        return rows.selectExpr("*", f"0 AS {name}")
    return _add_salt(rows, salt_counts, keys, spread_by).withColumnRenamed(
        _SALT_COLUMN, name
    )


def _salt_counts_per_hot_key(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the number of salt values per hot key. Safe to broadcast because ``find_hot_keys`` caps the row count."""
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return None
    spark = rows.sparkSession
    salt_count_sql = f"int(least(ceil(key_rows / {rows_per_salt}), {SPLITS_PER_PARTITION * shuffle_partitions(spark)}))"
    return broadcast(
        spark.createDataFrame(hot_keys).selectExpr(
            *keys, f"{salt_count_sql} AS {_SALT_COUNT_COLUMN}"
        )
    )


def _add_salt(
    rows: DataFrame,
    salt_counts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a deterministic salt, so that a retried task sends every row to the same partition as before."""
    salt = pmod(xxhash64(*spread_by), coalesce(_SALT_COUNT_COLUMN, lit(1))).cast("int")
    return (
        rows.join(salt_counts, list(keys), "left")
        .withColumn(_SALT_COLUMN, salt)
        .drop(_SALT_COUNT_COLUMN)
    )
