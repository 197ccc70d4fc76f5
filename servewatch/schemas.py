"""Explicit schemas for the tables that the jobs read and write. Schemas are never inferred from data."""

from typing import NamedTuple

# Tagged union for any JSON value: only the field matching its type is set. ``list`` holds arrays of numbers, strings
# and nulls, and ``json`` holds any other value as serialized JSON. A JSON null is a null struct.
TYPED_VALUE = "struct<number:double,text:string,list:array<struct<number:double,text:string>>,json:string>"


class ValueSchemas(NamedTuple):
    """Schemas parameterized by the ``value`` type of inputs and outputs. ``more_columns`` extends the series schema."""

    value: str
    more_columns: str = ""

    @property
    def event_fields(self) -> str:
        """The fields that a serving function reports for each request."""
        return f"""
            function_uri string, model string, version string, model_class string, class string,
            when_text string, microsec bigint,
            request struct<id: string, inputs: array<array<{self.value}>>, entities: map<string, string>>,
            resp struct<outputs: array<{self.value}>>,
            labels map<string, string>, metrics map<string, double>, error string
        """

    @property
    def archive(self) -> str:
        """The archive schema. ``item`` identifies an event in an envelope; it is null in archives without envelopes."""
        return f"""
            seq bigint, item int, pos int, endpoint_id string, batch_timestamp timestamp,
            function_uri string, model string, model_class string, event_time timestamp, request_id string,
            latency bigint, features array<{self.value}>, prediction {self.value},
            named_features map<string, {self.value}>,
            first_request timestamp, last_request timestamp, error_count bigint,
            labels map<string, string>, metrics map<string, double>, entities map<string, string>
        """

    @property
    def series(self) -> str:
        """The time series schema. ``value`` is always numeric, so charting tools need not handle other types."""
        return f"""
            endpoint_id string, seq bigint, item int, pos int, event_time timestamp,
            record_type string, name string, value double, {self.more_columns} event_date date
        """


NUMBERS = ValueSchemas("double")
MIXED_VALUES = ValueSchemas(
    TYPED_VALUE,
    "text string, list array<struct<number: double, text: string>>, json string,",
)

EVENT_FIELDS = NUMBERS.event_fields

INFERENCE_EVENTS = f"seq bigint, {EVENT_FIELDS}"

RAW_MESSAGES = "seq bigint, received_at timestamp, payload string"

ENDPOINT_RECORDS = """
    endpoint_id string, function_uri string, model string, model_class string, event_time timestamp,
    latency_avg_1s double, predictions_per_second_count_1s bigint,
    first_request timestamp, last_request timestamp, error_count bigint,
    labels string, feature_names string
"""

PREDICTION_ARCHIVE = NUMBERS.archive

# Source file and line number, for rows ingested from logs.
LOG_LINE = "file_name string, line_no bigint"
LINE_KEY = ("file_name", "line_no")

# Stored only where applicable: the line key for rows from logs, and ``batch_no`` for batches that were kept open.
OPTIONAL_COLUMNS = (*LINE_KEY, "batch_no")

REJECTS = "seq bigint, item int, received_at timestamp, endpoint_id string, reject_reason string, payload string"

GROUND_TRUTH = """
    feedback_id bigint, endpoint_id string, request_id string, pos int, label double, labeled_at timestamp
"""

BASELINE_PROFILES = """
    endpoint_id string, kind string, feature string,
    row_count bigint, mean double, std double, min_value double, max_value double,
    counts array<bigint>, edges array<double>
"""

PROFILE_DOCUMENTS = "doc_id bigint, endpoint_id string, side string, created_at timestamp, syntax string, body string"

FEATURE_WEIGHTS = "endpoint_id string, feature string, weight double"

INPUT_TABLES = {
    "inference_events": INFERENCE_EVENTS,
    "raw_messages": RAW_MESSAGES,
    "endpoint_records": ENDPOINT_RECORDS,
    "prediction_archive": PREDICTION_ARCHIVE,
    "ground_truth": GROUND_TRUTH,
    "baseline_profiles": BASELINE_PROFILES,
    "profile_documents": PROFILE_DOCUMENTS,
    "feature_weights": FEATURE_WEIGHTS,
}

# Sort key that orders events by arrival.
ARRIVAL = ("seq", "item")

# Unique keys for a prediction, an archive batch and an endpoint's feature, and the join key for ground truth feedback.
PREDICTION_KEY = ("seq", "item", "pos")
BATCH_KEY = ("endpoint_id", "batch_timestamp")
FEATURE_KEY = ("endpoint_id", "feature")
OUTCOME_KEY = ("request_id", "endpoint_id", "pos")

# Unique key for batches that were kept open, since two of them may share a timestamp.
NUMBERED_BATCH_KEY = ("endpoint_id", "batch_no")
