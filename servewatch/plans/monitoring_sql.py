"""DuckDB SQL reference queries for the jobs in ``monitoring``."""

from servewatch.plans.shared_sql import (
    MESSAGE_TRAFFIC_CTES,
    TRAFFIC_CTES,
    batched_predictions_sql,
)

MONITOR_STREAM = f"""
WITH {MESSAGE_TRAFFIC_CTES},
written AS (SELECT endpoint_id, record_type FROM series UNION ALL SELECT endpoint_id, 'archive' FROM predictions)
SELECT final_states.*, count(*) FILTER (record_type = 'archive') AS archived_rows,
    count(*) FILTER (record_type = 'base_metrics') AS base_rows,
    count(*) FILTER (record_type = 'endpoint_features') AS feature_rows,
    count(*) FILTER (record_type = 'custom_metrics') AS custom_rows
FROM final_states LEFT JOIN written USING (endpoint_id) GROUP BY ALL
"""

MONITOR_BACKFILL = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, batch_timestamp, count(*) AS archived_rows, count(DISTINCT seq) AS request_count,
    coalesce(sum(names), 0)::BIGINT AS named_values, coalesce(sum(points), 0)::BIGINT AS series_rows,
    last(error_count ORDER BY seq, pos) AS error_count
FROM ({batched_predictions_sql(10_000, 3_600)}) JOIN states USING (endpoint_id, seq)
LEFT JOIN (SELECT seq, pos, count(*) AS names FROM named GROUP BY ALL) USING (seq, pos)
LEFT JOIN (SELECT seq, pos, count(*) AS points FROM series GROUP BY ALL) USING (seq, pos)
GROUP BY ALL
"""

_STATUS_COLUMNS = (
    "function_uri",
    "model",
    "model_class",
    "event_time",
    "latency_avg_1s",
    "predictions_per_second_count_1s",
)

STREAM_ENDPOINT_STATUS = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, {", ".join(f"IF(p.seq IS NULL, r.{name}, p.{name}) AS {name}" for name in _STATUS_COLUMNS)},
    s.first_request, s.last_request, s.error_count,
    IF(p.seq IS NULL, r.labels, coalesce(to_json(p.labels)::VARCHAR, '{{}}')) AS labels,
    coalesce(len(naming.feature_names), 0)::INT AS name_count
FROM final_states s LEFT JOIN records r USING (endpoint_id) LEFT JOIN naming USING (endpoint_id)
LEFT JOIN (FROM stamped QUALIFY ordinal = max(ordinal) OVER (PARTITION BY endpoint_id)) p USING (endpoint_id)
"""

STREAM_METRIC_SERIES = f"WITH {TRAFFIC_CTES} SELECT * EXCLUDE (item) FROM series"

# Archive rows excluding ``batch_timestamp``, which depends on micro-batch boundaries.
ARCHIVED_PREDICTIONS = f"""
WITH {TRAFFIC_CTES}
SELECT seq, pos, endpoint_id, event_time, request_id, latency, prediction, coalesce(names, 0)::INT AS named_count,
    first_request, last_request, error_count, nullif(cardinality(labels), 0)::INT AS label_count,
    nullif(cardinality(metrics), 0)::INT AS metric_count, nullif(cardinality(request.entities), 0)::INT AS entity_count
FROM predictions JOIN states USING (endpoint_id, seq)
LEFT JOIN (SELECT seq, pos, count(*) AS names FROM named GROUP BY ALL) USING (seq, pos)
"""

STREAM_RESUME_STATE = f"WITH {TRAFFIC_CTES} SELECT * EXCLUDE (item) FROM states"
