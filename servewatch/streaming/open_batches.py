"""Archive batches that stay open across steps until they are full or time out.

Short trigger intervals would otherwise produce small batches, and drift would be measured on small samples. Rows of
open batches are buffered in a separate table that is not visible to archive readers. They are written once and reread
only by a step that closes a batch opened in the same time range.

Batch age is measured against the *clock*, the maximum ``received_at`` seen so far. It is monotonic and shared by all
endpoints, so a batch closes on time even if its own endpoint is idle, regardless of micro-batch boundaries.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampType

from servewatch.functions import exprs, named
from servewatch.functions.times import MICROS_PER_SECOND, to_micros
from servewatch.operators.batching import BatchLimits, nullify_empty_maps
from servewatch.operators.naming import to_named_predictions
from servewatch.operators.timeout_batching import (
    summarize_batches,
    assign_request_positions,
    with_monotonic_received_at,
)
from servewatch.runtime.session import run_concurrently
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import ARRIVAL, NUMBERED_BATCH_KEY
from servewatch.sources.archive import repartition_for_write
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import KeyedTable, StagedWrite, empty_table


class OpenBatches:
    """Writes complete batches to ``archive``, records them in ``closed``, and buffers open batches in ``held``."""

    SCHEMA = """
        endpoint_id string, batch_no bigint, opened_at timestamp, state string, row_count bigint,
        batch_timestamp timestamp
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: ManifestTable,
        limits: BatchLimits,
    ):
        self.spark = spark
        self.archive = archive
        self.limits = limits
        position_expr = "unix_micros(opened_at)"
        buffer_fields = [
            field for field in archive.schema if field.name != "batch_timestamp"
        ]
        buffer_schema = StructType(
            [*buffer_fields, StructField("opened_at", TimestampType())]
        )
        self.closed = ManifestTable(
            spark, f"{folder}/closed", self.SCHEMA, position_expr
        )
        self.held = ManifestTable(
            spark,
            f"{folder}/held",
            buffer_schema,
            position_expr,
            optional=archive.optional,
        )
        self._last = KeyedTable(
            spark, f"{folder}/last", self.SCHEMA, ["endpoint_id"], full_every=8
        )

    def read(self) -> DataFrame:
        """Return all batches, with ``state`` set to ``full``, ``timeout`` or ``open``. Open ones have no timestamp."""
        open_batches = (
            self._last.read().filter("state = 'open'").drop("batch_timestamp")
        )
        return self.closed.read().unionByName(open_batches, allowMissingColumns=True)

    def stage(
        self, messages: DataFrame, enriched: DataFrame, label: str
    ) -> list[StagedWrite]:
        """Stage a step's writes, given the checked requests of all its ``messages`` and their ``enriched`` subset.

        If the ``received_at`` column is missing, it defaults to the current time.
        """
        if "received_at" not in messages.columns:
            messages = messages.withColumn("received_at", lit(datetime.now(UTC)))
        arrivals = messages.select(
            *ARRIVAL, "endpoint_id", "received_at", "event_time", "prediction_count"
        )
        monotonic_arrivals, latest_batches = run_concurrently(
            self.spark,
            lambda: materialize(with_monotonic_received_at(arrivals, self._clock())),
            lambda: materialize(self._last.read()),
        )
        positioned, (now,) = run_concurrently(
            self.spark,
            lambda: materialize(
                assign_request_positions(
                    monotonic_arrivals, latest_batches, self.limits
                )
            ),
            lambda: monotonic_arrivals.selectExpr(
                "unix_micros(max(received_at))"
            ).first(),
        )
        changed_batches = materialize(
            self._changed(
                summarize_batches(positioned, self.limits), latest_batches, now
            )
        )
        positions = positioned.filter("seq IS NOT NULL").select(*ARRIVAL, "place")
        predictions = nullify_empty_maps(
            to_named_predictions(lookup_join(enriched, positions, ARRIVAL))
        )
        numbered = predictions.selectExpr(
            "*", f"(place + pos) DIV {self.limits.rows} AS batch_no"
        )
        archive_rows = numbered.select(
            *(name for name in numbered.columns if name in self.archive.schema.names)
        )
        return self._stage(changed_batches, archive_rows, now, label)

    def stage_tick(self, time: datetime, label: str) -> list[StagedWrite]:
        """Stage a step that advances the clock to ``time`` without any new input."""
        if (now := to_micros(time)) <= self._clock():
            return []
        latest_batches = self._last.read()
        changed_batches = materialize(
            self._changed(latest_batches.drop("state").limit(0), latest_batches, now)
        )
        return self._stage(
            changed_batches,
            empty_table(self.spark, self.held.schema).drop("opened_at"),
            now,
            label,
        )

    def tidy(self) -> None:
        """Expire buffered rows whose batches have all timed out, and compact the table of closed batches."""
        self.held.forget_before(
            self._clock() - self.limits.seconds * MICROS_PER_SECOND + 1
        )
        self.closed.tidy(lambda batches: batches.hint("rebalance"))

    def _clock(self) -> int:
        return self._last.notes().get("clock", 0)

    def _changed(
        self, updated_batches: DataFrame, latest_batches: DataFrame, now: int
    ) -> DataFrame:
        """Return the batches that gain rows or time out in a step, with their ``state`` at the end of the step."""
        is_timed_out = (
            f"unix_micros(opened_at) <= {now - self.limits.seconds * MICROS_PER_SECOND}"
        )
        # An endpoint resumes from its latest batch even if that batch is closed. Exclude it to avoid closing it twice.
        active = lookup_join(
            updated_batches,
            latest_batches.filter("state != 'open'"),
            NUMBERED_BATCH_KEY,
            "left_anti",
        )
        idle = lookup_join(
            latest_batches.filter(f"state = 'open' AND {is_timed_out}"),
            updated_batches,
            NUMBERED_BATCH_KEY,
            "left_anti",
        )
        state = f"CASE WHEN row_count = {self.limits.rows} THEN 'full' WHEN {is_timed_out} THEN 'timeout' ELSE 'open' END"
        return active.unionByName(idle.drop("state")).withColumns(named(state=state))

    def _stage(
        self, changed_batches: DataFrame, predictions: DataFrame, now: int, label: str
    ) -> list[StagedWrite]:
        rows = materialize(
            lookup_join(predictions, changed_batches, NUMBERED_BATCH_KEY)
        )
        closing_batches = changed_batches.filter("state != 'open'")
        latest_batches = (
            changed_batches.groupBy("endpoint_id")
            .agg(*exprs("max_by(struct(*), batch_no) AS last"))
            .select("last.*")
        )
        return run_concurrently(
            self.spark,
            lambda: self.archive.stage(
                repartition_for_write(
                    self._whole(closing_batches, rows.filter("state != 'open'"))
                ),
                label,
            ),
            lambda: self.held.stage(rows.filter("state = 'open'"), label),
            lambda: self.closed.stage(closing_batches, label),
            lambda: self._last.stage(latest_batches, label, {"clock": now}),
        )

    def _whole(self, closing_batches: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return all rows of the closing batches, combining this step's rows with those buffered earlier."""
        low, high = closing_batches.selectExpr(
            "unix_micros(min(opened_at))", "unix_micros(max(opened_at))"
        ).first()
        if low is None or not self.held.parts(low, high):
            return new_rows
        batch_timestamps = closing_batches.select(
            *NUMBERED_BATCH_KEY, "batch_timestamp"
        )
        buffered_rows = lookup_join(
            self.held.read(low, high), batch_timestamps, NUMBERED_BATCH_KEY
        )
        return new_rows.unionByName(buffered_rows, allowMissingColumns=True)
