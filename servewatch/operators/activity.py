"""Values that depend on arrival order: endpoint counters, window metrics and sampling.

These are computed per request, since there are fewer requests than predictions, and per-prediction values are then
derived from ``pos``. Scans use the plan from ``plan_arrival_scan``, which splits skewed endpoints.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from servewatch.functions import exprs, named
from servewatch.functions.numeric import floor_div
from servewatch.functions.times import MICROS_PER_SECOND
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.ranges import sum_preceding_periods
from servewatch.scaling.running import (
    OrderedScan,
    running_first,
    running_last,
    running_sum,
)
from servewatch.schemas import ARRIVAL

DEFAULT_SAMPLE_EVERY = 10

# Endpoint counter columns, and the aggregate that returns them as a struct from the endpoint's last request.
COUNTERS = ("first_request", "last_request", "error_count", "prediction_total")
FINAL_COUNTERS = f"max_by(struct({', '.join(COUNTERS)}), struct(seq, item))"

# A prediction's 1-based position within its endpoint. Requires ``with_counters``.
ORDINAL = "(prediction_total - prediction_count + pos + 1)"

# Request latency weighted by prediction count, as a decimal so that sums are exact and cannot overflow.
LATENCY_TOTAL = "CAST(latency AS decimal(19, 0)) * prediction_count"

# Maps each window total to the expression for one request's contribution.
WINDOW_TOTALS = {
    "window_count": "prediction_count",
    "window_latency": f"coalesce({LATENCY_TOTAL}, 0)",
}


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``length`` seconds that slide every ``period`` seconds, aligned to the Unix epoch."""

    length: int = 1
    period: int = 1

    def __post_init__(self):
        if self.period < 1 or self.length < self.period or self.length % self.period:
            raise ValueError(
                "the window length must be a positive multiple of the period"
            )

    @property
    def n_periods(self) -> int:
        """The number of periods per window."""
        return self.length // self.period


ONE_SECOND = SlidingWindow()


def plan_arrival_scan(requests: DataFrame, max_rows: int | None = None) -> OrderedScan:
    """Plan a scan of each endpoint's requests in arrival order. Endpoints above ``max_rows``, if set, are skewed."""
    return OrderedScan.plan(requests, "endpoint_id", ARRIVAL, max_rows)


def with_counters(requests: DataFrame, scan: OrderedScan) -> DataFrame:
    """Add the endpoint's running ``COUNTERS``, including the current row, to every valid or rejected request.

    Any non-error request with a timestamp counts towards ``first_request`` and ``last_request``, even if a later check
    rejects it. ``last_request`` follows arrival order, so it can decrease.
    """
    request_time = "IF(reject_reason <=> 'error', NULL, event_time)"
    counters = {
        "first_request": running_first(request_time),
        "last_request": running_last(request_time),
        "error_count": running_sum("bigint(reject_reason IS NOT NULL)"),
        "prediction_total": running_sum("prediction_count"),
    }
    return scan.running(requests, counters)


def resume_counters(
    requests: DataFrame, initial_state: DataFrame, scan: OrderedScan
) -> DataFrame:
    """Resume the ``COUNTERS`` from each endpoint's row in ``initial_state``, and add that row's other columns."""
    resumed = named(
        first_request="coalesce(start.first_request, first_request)",
        last_request="coalesce(last_request, start.last_request)",
        error_count="error_count + coalesce(start.error_count, 0)",
        prediction_total="prediction_total + coalesce(start.prediction_total, 0)",
    )
    initial_state = initial_state.selectExpr(
        "*", f"struct({', '.join(COUNTERS)}) AS start"
    ).drop(*COUNTERS)
    return scan.with_lookup(requests, initial_state).withColumns(resumed).drop("start")


def sample(predictions: DataFrame, every: int = DEFAULT_SAMPLE_EVERY) -> DataFrame:
    """Deterministically sample each endpoint's first prediction and then one in ``every``, in arrival order."""
    return predictions.filter(f"({ORDINAL} - 1) % {every} = 0")


def with_period_index(
    requests: DataFrame, window: SlidingWindow = ONE_SECOND
) -> DataFrame:
    """Add ``period``, the index of each request's period since the Unix epoch."""
    return requests.withColumns(
        named(
            period=floor_div(
                "unix_micros(event_time)", window.period * MICROS_PER_SECOND
            )
        )
    )


def period_totals(requests: DataFrame, window: SlidingWindow = ONE_SECOND) -> DataFrame:
    """Aggregate the ``WINDOW_TOTALS`` by endpoint and ``period``."""
    totals = exprs(*(f"sum({expr}) AS {name}" for name, expr in WINDOW_TOTALS.items()))
    return (
        with_period_index(requests.filter("prediction_count > 0"), window)
        .groupBy("endpoint_id", "period")
        .agg(*totals)
    )


def with_window_totals(
    requests: DataFrame,
    scan: OrderedScan,
    window: SlidingWindow = ONE_SECOND,
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Add running totals, including the current row, for the window that ends with each request's period.

    A late request is assigned to a window by event time and does not update earlier rows. ``prior_totals`` holds the
    ``period_totals`` of requests that arrived before all of ``requests``.
    """
    bucketed = with_period_index(requests, window)
    with_totals = scan.running(
        bucketed,
        {name: running_sum(expr) for name, expr in WINDOW_TOTALS.items()},
        within=["period"],
    )
    if prior_totals is not None:
        with_totals = _add_window_totals(
            with_totals,
            prior_totals,
            ["endpoint_id", "period"],
            spread_by=scan.order,
            like=bucketed,
        )
    if window.n_periods == 1:
        return with_totals
    increments = bucketed.filter("prediction_count > 0").withColumns(
        named(**WINDOW_TOTALS)
    )
    preceding_totals = materialize(
        sum_preceding_periods(
            increments, scan, window.n_periods, list(WINDOW_TOTALS), prior_totals
        )
    )
    return _add_window_totals(with_totals, preceding_totals, [scan.key, *scan.order])


def window_metrics(pos: str = "pos") -> dict[str, str]:
    """Return SQL for throughput and mean latency as of the prediction at ``pos``. Requires ``with_window_totals``."""
    remaining = f"(prediction_count - 1 - ({pos}))"
    count = f"(window_count - {remaining})"
    latency = f"double(window_latency - CAST(latency AS decimal(19, 0)) * {remaining})"
    return {
        "predictions_per_second_count_1s": count,
        "latency_avg_1s": f"try_divide({latency}, {count})",
    }


def _add_window_totals(
    df: DataFrame, extra_totals: DataFrame, on: Sequence[str], **skew_options: object
) -> DataFrame:
    """Increment each row's ``WINDOW_TOTALS`` by those of its matching row in ``extra_totals``, if any."""
    lookup = extra_totals.select(*on, struct(*WINDOW_TOTALS).alias("more"))
    sums = named(
        **{name: f"{name} + coalesce(more.{name}, 0)" for name in WINDOW_TOTALS}
    )
    return (
        lookup_join(df, lookup, on, "left", **skew_options)
        .withColumns(sums)
        .drop("more")
    )
