"""Sliding-window sums over many periods, using dyadic range decomposition.

Replicating a row into each of the n windows that contain it would shuffle it n times. Instead, periods are grouped into
blocks of n, and each block is halved recursively. The n - 1 periods before a row consist of a prefix of its own block
and a suffix of the previous block, which together decompose into one dyadic range of each size. For each size, a row
therefore updates the range that contains it and queries the running sum of one other range: 24 narrow copies for
3,600 periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from servewatch.functions import exprs
from servewatch.scaling.running import OrderedScan, running_sum

_MIN_LONG = -(2**63)


def sum_preceding_periods(
    df: DataFrame,
    scan: OrderedScan,
    n_periods: int,
    value_cols: Sequence[str],
    prior_sums: DataFrame | None = None,
) -> DataFrame:
    """Sum the non-nullable ``value_cols`` over the ``n_periods`` - 1 periods preceding each row's period.

    Results are keyed by the scan's key and order columns. Only earlier rows with the same key contribute.
    ``prior_sums`` holds sums by key and ``period`` that are treated as preceding every row of ``df``.
    """
    exploded_df = explode_to_dyadic_ranges(
        df.select(scan.key, *scan.order, "period", *value_cols), n_periods, value_cols
    )
    if prior_sums is not None:
        updates_df = explode_to_dyadic_ranges(
            prior_sums.select(scan.key, "period", *value_cols), n_periods, value_cols
        ).filter("NOT asks")
        range_sums = updates_df.groupBy(scan.key, "size", "first").agg(
            *_sum_exprs(value_cols)
        )
        seed_df = range_sums.selectExpr(
            "*", f"{_MIN_LONG}L AS {scan.order[0]}", "false AS asks"
        )
        exploded_df = exploded_df.unionByName(seed_df, allowMissingColumns=True)
    running_sums = scan.running(
        exploded_df,
        {name: running_sum(name) for name in value_cols},
        within=["size", "first"],
    )
    return (
        running_sums.filter("asks")
        .groupBy(scan.key, *scan.order)
        .agg(*_sum_exprs(value_cols))
    )


def explode_to_dyadic_ranges(
    df: DataFrame, n_periods: int, value_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per dyadic range that it updates or queries (``asks`` is true for queries).

    A range is identified by its ``size`` and ``first`` period. A row in a second half queries the first half in its own
    block, and a row in a first half queries the second half in the previous block. If the block ends before that second
    half starts, neither half is ever needed, so both are skipped.
    """
    sizes = ", ".join(f"{2**level}L" for level in range((n_periods - 1).bit_length()))
    block_offset = f"pmod(period, {n_periods})"
    query_start = (
        f"IF(({block_offset} & size) > 0, own - size, own + size - {n_periods})"
    )
    return (
        df.selectExpr("*", f"explode(array({sizes})) AS size")
        .filter(f"(({block_offset} & -size) | size) < {n_periods}")
        .selectExpr(
            "*",
            f"period - {block_offset} % size AS own",
            "explode(array(false, true)) AS asks",
        )
        .selectExpr(
            f"* EXCEPT (period, own, {', '.join(value_cols)})",
            f"IF(asks, {query_start}, own) AS first",
            *(f"IF(asks, 0, {name}) AS {name}" for name in value_cols),
        )
    )


def _sum_exprs(value_cols: Sequence[str]) -> list[Column]:
    return exprs(*(f"sum({name}) AS {name}" for name in value_cols))
