"""Convert inference events to requests and predictions. The conversions do not shuffle, so they support streaming."""

from pyspark.sql import DataFrame

from servewatch.functions import identity, named
from servewatch.functions.maps import empty_if_null
from servewatch.functions.times import parse_event_time
from servewatch.schemas import LINE_KEY

# Maps each reject reason to its SQL condition. The first matching reason is reported.
REJECT_REASONS = {
    "function_uri": "function_uri IS NULL",
    "model": "model IS NULL",
    "error": "error IS NOT NULL",
    "when": "event_time IS NULL",
    "request.id": "request.id IS NULL",
    "microsec": "microsec IS NULL",
    "request.inputs": "request.inputs IS NULL",
    "resp.outputs": "resp.outputs IS NULL",
}


def with_validation_columns(events: DataFrame) -> DataFrame:
    """Add ``endpoint_id``, ``event_time`` and ``reject_reason``, which is null for a valid event.

    Accepts typed events or decoded messages. Required fields fail only when null: zero, empty strings and empty
    arrays pass. The payload is retained only where it may be needed to report a rejected event.
    """
    reasons = (
        {"malformed": "malformed", **REJECT_REASONS}
        if "malformed" in events.columns
        else REJECT_REASONS
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    derived_columns = named(
        item="item" if "item" in events.columns else "0",
        endpoint_id=identity.endpoint_id(
            "function_uri", identity.versioned_model("model", "version")
        ),
        event_time=parse_event_time("when_text"),
    )
    validated = events.withColumns(derived_columns).selectExpr(
        "*", f"CASE {when_clauses} END AS reject_reason"
    )
    if "has_siblings" in events.columns:
        validated = validated.withColumns(
            named(
                payload="IF(reject_reason IS NOT NULL OR has_siblings, payload, NULL)"
            )
        )
    return validated.drop("malformed", "has_siblings")


def rejected_events(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their reason. The first rejected row of each message carries its original payload."""
    if "payload" in validated.columns:
        first_rejected_item = (
            "min(IF(reject_reason IS NULL, NULL, item)) OVER (PARTITION BY seq)"
        )
        payload = f"IF(item = {first_rejected_item}, max(payload) OVER (PARTITION BY seq), NULL) AS payload"
        validated = validated.filter("reject_reason IS NOT NULL OR payload IS NOT NULL")
    else:
        payload = "CAST(NULL AS string) AS payload"
    received_at = (
        "received_at"
        if "received_at" in validated.columns
        else "CAST(NULL AS timestamp) AS received_at"
    )
    line_keys = [name for name in LINE_KEY if name in validated.columns]
    projected = validated.selectExpr(
        "seq", "item", received_at, "endpoint_id", "reject_reason", payload, *line_keys
    )
    return projected.filter("reject_reason IS NOT NULL")


def to_requests(events: DataFrame) -> DataFrame:
    """Flatten each event, valid or not, into one request row with defaults filled in.

    ``prediction_count`` is the length of the shorter of ``inputs`` and ``outputs``, and 0 for a rejected event.
    """
    flattened_columns = named(
        model_class="IF(model_class != '', model_class, class)",
        request_id="request.id",
        latency="microsec",
        inputs="request.inputs",
        outputs="resp.outputs",
        prediction_count="IF(reject_reason IS NULL, least(array_size(request.inputs), array_size(resp.outputs)), 0)",
        labels=empty_if_null("labels"),
        metrics=empty_if_null("metrics"),
        entities=empty_if_null("request.entities"),
    )
    raw_columns = (
        "version",
        "class",
        "when_text",
        "microsec",
        "request",
        "resp",
        "error",
    )
    return (
        with_validation_columns(events)
        .withColumns(flattened_columns)
        .drop(*raw_columns)
    )


def valid_requests(events: DataFrame) -> DataFrame:
    """Return one request row per valid event."""
    return to_requests(events).filter("reject_reason IS NULL")


def endpoint_requests(events: DataFrame) -> DataFrame:
    """Return one request row per event that identifies its endpoint, including invalid events."""
    return to_requests(events.filter("function_uri IS NOT NULL AND model IS NOT NULL"))


def to_predictions(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per input/output pair, with ``pos``, ``features`` and ``prediction``."""
    explode_expr = "posexplode(slice(arrays_zip(inputs, outputs), 1, prediction_count)) AS (pos, pair)"
    return requests.selectExpr("*", explode_expr).selectExpr(
        "* EXCEPT (inputs, outputs, pair)",
        "pair.inputs AS features",
        "pair.outputs AS prediction",
    )
