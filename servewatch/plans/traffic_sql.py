"""DuckDB reference queries for the jobs in ``traffic``."""

from servewatch.plans.shared_sql import (
    ARCHIVE_CTES,
    TRAFFIC_CTES,
    batched_predictions_sql,
)

PREDICTION_WINDOW_METRICS = f"""
WITH {TRAFFIC_CTES} SELECT seq, pos, endpoint_id, event_time, predictions_per_second_count_1s, latency_avg_1s FROM stamped
"""

SLIDING_PREDICTION_METRICS = f"""
WITH {TRAFFIC_CTES},
periods AS (SELECT *, date_trunc('second', event_time) AS start FROM predictions)
SELECT own.seq, own.pos, own.endpoint_id, own.event_time, count(*) AS predictions_per_second_count_10s,
    avg(other.latency) AS latency_avg_10s
FROM periods own JOIN periods other ON own.endpoint_id = other.endpoint_id
    AND other.start BETWEEN own.start - INTERVAL 9 SECOND AND own.start AND (other.seq, other.pos) <= (own.seq, own.pos)
GROUP BY ALL
"""

SAMPLE_PREDICTIONS = f"WITH {TRAFFIC_CTES} SELECT seq, pos, endpoint_id, ordinal, event_time, prediction FROM sampled"

BATCH_BY_ENDPOINT = f"""
WITH {TRAFFIC_CTES}
SELECT sink, endpoint_id, bucket_start, batch_no, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq,
    batch_timestamp
FROM (SELECT 'archive' AS sink, * FROM ({batched_predictions_sql(10_000, 3_600)}) UNION ALL SELECT 'series', *
    FROM ({batched_predictions_sql(10, 300)}))
GROUP BY ALL
"""

METRIC_SERIES_ROLLUP = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, record_type, name, date_trunc('hour', event_time) AS hour_start, count(*) AS point_count,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    last(value ORDER BY event_time, seq, pos) AS last_value
FROM series WHERE isfinite(value) GROUP BY ALL
"""

HOURLY_ENDPOINT_HEALTH = f"""
WITH {TRAFFIC_CTES},
outcomes AS (
    SELECT endpoint_id, date_trunc('hour', event_time) AS hour_start, count(*) AS event_count,
        count(*) FILTER (reject_reason = 'error') AS error_events,
            count(*) FILTER (reject_reason != 'error') AS invalid_events,
        count(reject_reason) / count(*) AS failure_rate
    FROM checked WHERE endpoint_id IS NOT NULL GROUP BY ALL
),
served AS (
    SELECT endpoint_id, date_trunc('hour', event_time) AS hour_start, count(*) AS total, avg(latency) AS latency_avg,
        max(predictions_per_second_count_1s) AS peak
    FROM stamped GROUP BY ALL
)
SELECT outcomes.*, coalesce(total, 0) AS prediction_count, latency_avg, coalesce(peak, 0) AS peak_per_second
FROM outcomes LEFT JOIN served USING (endpoint_id, hour_start)
"""

LATENCY_PERCENTILES = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, len(sorted) AS request_count,
    {", ".join(f"sorted[({k} * len(sorted) + 99) // 100] AS p{k}" for k in (50, 95, 99))}, sorted[-1] AS latency_max
FROM (SELECT endpoint_id, list(latency ORDER BY latency) AS sorted FROM requests GROUP BY ALL)
"""

LATE_EVENT_REPORT = f"""
WITH {TRAFFIC_CTES},
lags AS (
    SELECT endpoint_id, epoch_us(max(event_time) OVER (PARTITION BY endpoint_id ORDER BY seq)) - epoch_us(event_time)
        AS late
    FROM requests
)
SELECT endpoint_id, count(*) AS event_count, count(*) FILTER (late > 0) AS late_count,
    count(*) FILTER (late > 1e6) AS over_1s,
    count(*) FILTER (late > 600e6) AS over_10m, count(*) FILTER (late > 3600e6) AS over_1h, max(late) AS max_lateness
FROM lags GROUP BY ALL
"""

TRAFFIC_ROLLUP = f"""
WITH {ARCHIVE_CTES}
SELECT CASE grouping(project, function_uri, endpoint_id)
        WHEN 0 THEN 'endpoint' WHEN 1 THEN 'function' WHEN 3 THEN 'project' ELSE 'all' END AS level,
    project, function_uri, endpoint_id, count(DISTINCT endpoint_id) AS endpoint_count,
        count(DISTINCT seq) AS request_count,
    count(*) AS prediction_count, avg(latency) AS latency_avg, max(latency) AS latency_max
FROM (SELECT *, IF(contains(function_uri, '/'), split_part(function_uri, '/', 1), '') AS project FROM archive_once)
GROUP BY ROLLUP (project, function_uri, endpoint_id)
"""

ENTITY_LATEST_PREDICTIONS = f"""
WITH {ARCHIVE_CTES},
histories AS (
    SELECT endpoint_id, entity_key, entity_value, count(*) AS prediction_count, count(DISTINCT seq) AS request_count,
        min(event_time) AS first_seen, max(event_time) AS last_seen,
        list({{'seq': seq, 'prediction': prediction}} ORDER BY event_time, seq, pos) AS history
    FROM (SELECT *, unnest(map_keys(entities)) AS entity_key, unnest(map_values(entities)) AS entity_value
        FROM archive_once)
    WHERE entity_value IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (history), history[-1].prediction AS latest_prediction,
    list_filter(history, lambda entry: entry.seq != history[-1].seq)[-1].prediction AS previous_prediction
FROM histories
"""
