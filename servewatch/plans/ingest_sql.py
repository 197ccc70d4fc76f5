"""DuckDB SQL reference queries for the jobs in ``ingest``."""

from servewatch.plans.shared_sql import (
    MESSAGE_TRAFFIC_CTES,
    TRAFFIC_CTES,
    utc_timestamp_sql,
)

PARSE_MESSAGES = f"""
WITH {MESSAGE_TRAFFIC_CTES}
SELECT seq, item, function_uri, model, version, when_text, microsec, request.id AS request_id,
    len(request.inputs)::INT AS input_count, len(resp.outputs)::INT AS output_count, error IS NOT NULL AS has_error
FROM incoming
"""

QUARANTINE_MESSAGES = f"""
WITH {MESSAGE_TRAFFIC_CTES}
SELECT seq, item::INT AS item, {utc_timestamp_sql("received_at")} AS received_at, endpoint_id, reject_reason
FROM (FROM checked UNION ALL BY NAME SELECT *, 'malformed' AS reject_reason FROM malformed)
WHERE reject_reason IS NOT NULL
"""

VALIDATE_EVENTS = (
    f"WITH {TRAFFIC_CTES} SELECT seq, endpoint_id, reject_reason FROM checked"
)

NORMALIZE_EVENTS = f"""
WITH {TRAFFIC_CTES}
SELECT seq, endpoint_id, function_uri, model, model_class, event_time, request_id, latency,
    len(request.inputs)::INT AS input_count, len(resp.outputs)::INT AS output_count,
    coalesce(cardinality(labels), 0)::INT AS label_count, coalesce(cardinality(metrics), 0)::INT AS metric_count,
    coalesce(cardinality(request.entities), 0)::INT AS entity_count
FROM requests
"""

FLATTEN_PREDICTIONS = f"""
WITH {TRAFFIC_CTES} SELECT seq, pos, endpoint_id, event_time, request_id, latency, features, prediction FROM predictions
"""
