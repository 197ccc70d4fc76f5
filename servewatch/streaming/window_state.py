"""Persistent sliding window state: prediction counts and latency totals per endpoint and period.

Events can be arbitrarily late, so periods are never finalized. Pruning keeps each step cheap: the index lists the
blocks of periods in each folder, only folders that share a block with the step are read, and their rows are filtered to
the step's endpoints before aggregation. Commits are compacted as they accumulate, so a period that every step updates
is stored only a few times rather than once per step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap

from servewatch.functions import exprs
from servewatch.functions.numeric import floor_div
from servewatch.operators.activity import (
    WINDOW_TOTALS,
    SlidingWindow,
    with_period_index,
    period_totals,
)
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import StagedWrite

# A block spans one window length. The table is partitioned by slot: whole blocks totaling about this many periods.
_PERIODS_PER_SLOT = 3_600

_SCHEMA = """
    endpoint_id string, period bigint, window_count bigint, window_latency decimal(38, 0), block bigint, slot bigint
"""


class WindowState:
    """Stores the totals of every period seen so far in ``table``."""

    def __init__(self, spark: SparkSession, path: str, window: SlidingWindow):
        self.window = window
        self.table = ManifestTable(
            spark, path, _SCHEMA, "block", ["slot"], {"blocks": "collect_set(block)"}
        )
        self._block = floor_div("period", window.n_periods)
        self._slot = f"{floor_div('block', max(1, _PERIODS_PER_SLOT // window.n_periods))} AS slot"

    def earlier(self, requests: DataFrame) -> DataFrame | None:
        """Return stored totals per endpoint and period that may fall in the requests' windows; None if none exist."""
        if not self.table.parts():
            return None
        block_exprs = (
            f"{self._block}, {self._block} - 1"
            if self.window.n_periods > 1
            else self._block
        )
        indexed_requests = with_period_index(
            requests.filter("prediction_count > 0"), self.window
        )
        required_blocks = materialize(
            indexed_requests.selectExpr(
                "endpoint_id", f"explode(array({block_exprs})) AS block"
            ).distinct()
        )
        low, high = required_blocks.selectExpr("min(block)", "max(block)").first()
        if low is None or not self.table.parts(low, high):
            return None

        def mark_overlapping_folders(index: DataFrame) -> DataFrame:
            slots = (
                required_blocks.selectExpr("block", self._slot)
                .groupBy("slot")
                .agg(*exprs("collect_set(block) AS needed"))
            )
            joined = lookup_join(index, slots, ["slot"], "left")
            return joined.withColumn("is_wanted", arrays_overlap("blocks", "needed"))

        stored_totals = self.table.read(low, high, mark_overlapping_folders)
        return _sum_totals(
            lookup_join(
                stored_totals, required_blocks, required_blocks.columns, "left_semi"
            )
        ).drop("block", "slot")

    def stage(self, requests: DataFrame, label: str) -> StagedWrite:
        """Stage the per-period totals of ``requests`` as part of a step."""
        totals = period_totals(requests, self.window).selectExpr(
            "*", f"{self._block} AS block"
        )
        return self.table.stage(
            _cluster_by_slot(totals.selectExpr("*", self._slot)), label
        )

    def tidy(self) -> None:
        """Compact accumulated commits by summing their totals."""
        self.table.tidy(lambda totals: _cluster_by_slot(_sum_totals(totals)))


def _sum_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in WINDOW_TOTALS))
    return totals.groupBy("endpoint_id", "period", "block", "slot").agg(*sum_exprs)


def _cluster_by_slot(totals: DataFrame) -> DataFrame:
    return totals.hint("rebalance", "slot").sortWithinPartitions("slot", "block")
