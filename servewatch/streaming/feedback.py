"""Join the prediction stream with the ground-truth feedback stream. Either side may arrive first."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from servewatch.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
)
from servewatch.operators.outcomes import valid_feedback
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import ARRIVAL, OUTCOME_KEY
from servewatch.sources.tables import AppendTable
from servewatch.streaming.runner import for_each_batch

_PREDICTION = [*OUTCOME_KEY, *ARRIVAL, "event_time", "prediction"]
_FEEDBACK = [*OUTCOME_KEY, "feedback_id", "labeled_at", "label"]

_PAIR_FIELDS = """
    seq bigint, item int, pos int, feedback_id bigint, endpoint_id string, request_id string,
    prediction double, label double
"""


class FeedbackMatches:
    """Appends to ``table`` every prediction-feedback pair labelled at most ``max_delay_seconds`` after the prediction.

    Late-arriving rows are never dropped. Spark's stream-stream join would need unbounded state to guarantee this, so
    rows are stored in Parquet, partitioned by day, and each micro-batch reads only the partitions it could match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_seconds: int = 2 * SECONDS_PER_DAY,
    ):
        self.spark = spark
        self.folder = folder
        self.max_delay_seconds = max_delay_seconds
        self.table = AppendTable(
            spark, f"{folder}/matches", f"{_PAIR_FIELDS}, delay_micros bigint"
        )
        state_schema = (
            f"{_PAIR_FIELDS}, event_time timestamp, labeled_at timestamp, day date"
        )
        self._seen = AppendTable(
            spark, f"{folder}/seen", state_schema, partition_by=["day"], indexed=True
        )

    def stream(self, predictions: DataFrame, feedback: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Duplicate rows in either input are ignored."""
        predictions = predictions.select(*_PREDICTION)
        feedback = valid_feedback(feedback).select(*_FEEDBACK)
        combined = predictions.unionByName(feedback, allowMissingColumns=True)
        with_day = combined.selectExpr(
            "*", f"{utc_date('coalesce(event_time, labeled_at)')} AS day"
        )
        return for_each_batch(
            with_day.select(*self._seen.schema.names),
            self.folder,
            self._process,
            self._seen,
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        new_rows = materialize(batch.distinct(), self.spark)
        stored_rows = self._earlier_rows(new_rows, label)
        if not stored_rows.isEmpty():
            new_rows = materialize(new_rows.subtract(stored_rows))
        pairs = _join_feedback(new_rows, new_rows.union(stored_rows)).union(
            _join_feedback(stored_rows, new_rows)
        )
        self.table.append(self._timely(pairs), label)
        self._seen.append(new_rows.hint("rebalance", "day"), label)

    def _earlier_rows(self, new_rows: DataFrame, label: str) -> DataFrame:
        """Return the stored rows that ``new_rows`` could join with or duplicate."""
        delay_days = math.ceil(self.max_delay_seconds / SECONDS_PER_DAY)
        days = (
            new_rows.select("day")
            .distinct()
            .selectExpr(
                f"explode(sequence(day - {delay_days}, day + {delay_days})) AS day"
            )
        )
        candidates = self._seen.read_around(days, but=label)
        matched = lookup_join(
            candidates,
            new_rows.select(*OUTCOME_KEY).distinct(),
            OUTCOME_KEY,
            "left_semi",
        )
        return materialize(matched.select(*new_rows.columns))

    def _timely(self, pairs: DataFrame) -> DataFrame:
        with_delay = pairs.selectExpr(
            "*", f"{micros_between('event_time', 'labeled_at')} AS delay_micros"
        )
        return with_delay.filter(
            f"delay_micros BETWEEN 0 AND {self.max_delay_seconds * MICROS_PER_SECOND}"
        )


def _join_feedback(
    prediction_source: DataFrame, feedback_source: DataFrame
) -> DataFrame:
    predictions = prediction_source.filter("feedback_id IS NULL").select(*_PREDICTION)
    feedback = feedback_source.filter("feedback_id IS NOT NULL").select(*_FEEDBACK)
    # The join key is nearly unique, so hot key detection would cost as much as the join. Spark handles occasional skew.
    return lookup_join(predictions, feedback, OUTCOME_KEY)
