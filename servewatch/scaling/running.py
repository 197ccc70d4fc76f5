"""Skew-aware running aggregates that avoid processing a hot key in a single task.

A window partitioned by key sorts all rows of that key in one task. Here, the rows of hot keys are first
range-partitioned into consecutive *slices* of the sort order, and the window runs within each slice. Each slice is also
reduced to a partial aggregate, a second window over those few rows computes the prefix aggregate of the preceding
slices, and the two results are merged.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from servewatch.functions import exprs, named
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.sizing import find_hot_keys, max_splits, rows_per_split

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``, defined by SQL templates that compute and merge partial results."""

    value: str
    in_window: str
    of_slice: str
    merge: str
    inclusive: bool = True


def running_sum(value: str) -> RunningAggregate:
    """Build a running sum of a non-nullable ``value``, up to and including the current row."""
    return RunningAggregate(
        value, "sum({value})", "sum({value})", "coalesce({earlier}, 0) + {later}"
    )


def running_first(value: str) -> RunningAggregate:
    """Build an aggregate for the first non-null ``value`` up to and including the current row."""
    slice_agg = "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "first({value}, true)", slice_agg, "coalesce({earlier}, {later})"
    )


def running_last(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null ``value`` up to and including the current row."""
    slice_agg = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", slice_agg, "coalesce({later}, {earlier})"
    )


def running_max_exclusive(value: str) -> RunningAggregate:
    """Build a running maximum of ``value`` that excludes the current row. It is null for the first row."""
    return RunningAggregate(
        value,
        "max({value})",
        "max({value})",
        "greatest({earlier}, {later})",
        inclusive=False,
    )


@dataclass(frozen=True)
class OrderedScan:
    """A plan for scanning the rows of each ``key`` in ``order``: hot keys (``busy``) and slice boundaries (``cuts``).

    The first order column must be numeric, and the ordering must be unique within a key. A plan can be reused for any
    number of scans over the same rows or a subset of them.
    """

    key: str
    order: tuple[str, ...]
    busy: tuple = ()
    cuts: tuple[float, ...] = ()

    @classmethod
    def plan(
        cls, df: DataFrame, key: str, order: Sequence[str], max_rows: int | None = None
    ) -> "OrderedScan":
        """Detect hot keys and split their rows at quantiles, which keeps slices balanced despite gaps and bursts."""
        key_counts = find_hot_keys(df, [key], max_rows)
        if key_counts is None:
            return cls(key, tuple(order))
        hot_keys = key_counts[key].to_pylist()
        n_hot_rows = sum(key_counts["key_rows"].to_pylist())
        n_slices = min(
            math.ceil(n_hot_rows / rows_per_split(df.sparkSession)),
            max_splits(df.sparkSession),
        )
        probabilities = [index / n_slices for index in range(1, n_slices)]
        boundaries = df.filter(col(key).isin(hot_keys)).approxQuantile(
            order[0], probabilities, 0.25 / n_slices
        )
        return cls(key, tuple(order), tuple(hot_keys), tuple(sorted(set(boundaries))))

    @property
    def parts(self) -> list[str]:
        """The columns that partition the output of ``sliced`` into groups small enough for one task."""
        return [self.key, _SLICE] if self.cuts else [self.key]

    def is_busy(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return col(self.key).isin(*self.busy)

    def with_lookup(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup with one row per key. Replicating it per slice avoids detecting hot keys again."""
        if self.cuts:
            slice_ids = when(
                self.is_busy(), sequence(lit(0), lit(len(self.cuts)))
            ).otherwise(array(lit(-1)))
            lookup = lookup.withColumn(_SLICE, explode(slice_ids))
            return self.sliced(df).join(lookup.hint("merge"), self.parts, "left")
        return lookup_join(df, lookup, self.parts, "left")

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign a slice ID to each row. Calling this before multiple scans lets them share one shuffle."""
        if not self.cuts or _SLICE in df.columns:
            return df
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.order[0],
            outputCol=_SLICE,
        )
        slice_id = when(self.is_busy(), col(_SLICE).cast("int")).otherwise(-1)
        return bucketizer.transform(df).withColumn(_SLICE, slice_id)

    def running(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add one column per running aggregate, partitioned by the key and the ``within`` columns.

        Rows with a null in ``within`` are kept, but their aggregate values are undefined.
        """
        group_cols = [self.key, *within]
        if not self.cuts:
            return df.withColumns(named(**self._so_far(aggregates, group_cols)))
        sliced_df = self.sliced(df)
        partition_cols = [*group_cols, _SLICE]
        merge_exprs = {
            name: aggregates[name].merge.format(
                earlier=f"_before.{name}", later=window_expr
            )
            for name, window_expr in self._so_far(aggregates, partition_cols).items()
        }
        prefix_df = materialize(
            self._before_each_slice(sliced_df, aggregates, group_cols)
        )
        result = lookup_join(sliced_df, prefix_df, partition_cols, "left").withColumns(
            named(**merge_exprs)
        )
        return result.select(*dict.fromkeys([*df.columns, *aggregates]))

    def _so_far(
        self, aggregates: Mapping[str, RunningAggregate], partition_cols: Sequence[str]
    ) -> dict[str, str]:
        return {
            name: _window_sql(
                spec.in_window.format(value=spec.value),
                partition_cols,
                self.order,
                spec.inclusive,
            )
            for name, spec in aggregates.items()
        }

    def _before_each_slice(
        self,
        sliced_df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        group_cols: list[str],
    ) -> DataFrame:
        """Aggregate all preceding slices into the ``_before`` struct, omitting the first slice of each group."""
        sort_key = f"struct({', '.join(self.order)})"
        partial_exprs, prefix_exprs = [], []
        for name, spec in aggregates.items():
            partial_exprs.append(
                f"{spec.of_slice.format(value=spec.value, order=sort_key)} AS {name}"
            )
            prefix_exprs.append(
                f"{_window_sql(spec.in_window.format(value=name), group_cols, [_SLICE], False)} AS {name}"
            )
        return (
            sliced_df.filter(f"{_SLICE} >= 0")
            .groupBy(*group_cols, _SLICE)
            .agg(*exprs(*partial_exprs))
            .selectExpr(
                *group_cols,
                _SLICE,
                *prefix_exprs,
                f"{_window_sql('count(*)', group_cols, [_SLICE], False)} > 0 AS _continues",
            )
            .filter("_continues")
            .selectExpr(
                *group_cols, _SLICE, f"struct({', '.join(aggregates)}) AS _before"
            )
        )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without shuffling to a single partition. ``order`` must be unique."""
    # Every job resamples the range boundaries, so materialize the result to keep slice assignments stable.
    sliced_df = materialize(
        df.repartitionByRange(*order).withColumn(_SLICE, spark_partition_id())
    )
    # Safe to collect: there is one slice, and therefore one count, per shuffle partition.
    slice_sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    offset = expr(f"bigint(array({', '.join(map(str, offsets))})[{_SLICE}])")
    local_row_number = row_number().over(Window.partitionBy(_SLICE).orderBy(*order))
    return sliced_df.withColumn(output_col, offset + local_row_number).drop(_SLICE)


def _window_sql(
    aggregate: str, partition_cols: Sequence[str], order: Sequence[str], inclusive: bool
) -> str:
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
    return f"{aggregate} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)} {frame})"
