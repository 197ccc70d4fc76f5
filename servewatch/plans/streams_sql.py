"""DuckDB reference queries for the final results of the jobs in ``streams``."""

from servewatch.plans.shared_sql import (
    ARCHIVE_CTES,
    MESSAGE_TRAFFIC_CTES,
    TRAFFIC_CTES,
    baseline_drift_sql,
    utc_timestamp_sql,
)

STREAM_THROUGHPUT = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, date_trunc('second', event_time) AS window_start, count(*) AS predictions_per_second_count_1s,
    avg(latency) AS latency_avg_1s
FROM predictions GROUP BY ALL
"""

STREAM_SLIDING_LATENCY = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, date_trunc('minute', event_time) - to_minutes(back) AS window_start, count(*) AS prediction_count,
    count(DISTINCT seq) AS request_count, avg(latency) AS latency_avg, max(latency) AS latency_max
FROM predictions, range(5) steps(back) GROUP BY ALL
"""

STREAM_ERROR_BURSTS = f"""
WITH {TRAFFIC_CTES},
failures AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY endpoint_id ORDER BY event_time)
        + INTERVAL 60 SECOND AS opens
    FROM checked WHERE reject_reason IS NOT NULL AND endpoint_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT endpoint_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS failure_count,
    count(*) FILTER (reject_reason = 'error') AS error_events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY endpoint_id ORDER BY event_time) AS burst FROM failures)
GROUP BY endpoint_id, burst HAVING count(*) >= 3
"""

STREAM_DEDUP_REQUESTS = f"""
WITH {TRAFFIC_CTES}
SELECT endpoint_id, request_id, seq, event_time, latency, prediction_count
FROM requests QUALIFY seq = min(seq) OVER (PARTITION BY endpoint_id, request_id)
"""

STREAM_FEEDBACK_JOIN = """
SELECT DISTINCT seq, pos, feedback_id, endpoint_id, request_id, prediction, label,
    epoch_us(labeled_at) - epoch_us(event_time) AS delay_micros
FROM prediction_archive JOIN ground_truth USING (endpoint_id, request_id, pos)
WHERE isfinite(label) AND delay_micros BETWEEN 0 AND 48 * 3600e6
"""

STREAM_TIMEOUT_BATCHES = f"""
WITH RECURSIVE {MESSAGE_TRAFFIC_CTES},
arrivals AS (SELECT endpoint_id, ordinal, {utc_timestamp_sql("received_at")} AS arrived, event_time FROM stamped),
openings AS (
    SELECT endpoint_id, 0::BIGINT AS batch_no, ordinal AS opener, arrived AS opened_at FROM arrivals WHERE ordinal = 1
    UNION ALL
    SELECT endpoint_id, batch_no + 1, min(ordinal), arg_min(arrived, ordinal) FROM openings
    JOIN arrivals USING (endpoint_id)
    WHERE ordinal > opener AND (ordinal >= opener + 10000 OR arrived >= opened_at + INTERVAL 1 HOUR) GROUP BY ALL
)
SELECT o.endpoint_id, batch_no, opened_at, count(*) AS row_count, arg_max(event_time, ordinal) AS batch_timestamp
FROM arrivals a ASOF JOIN openings o ON a.endpoint_id = o.endpoint_id AND ordinal >= opener GROUP BY ALL
"""

STREAM_HOURLY_DRIFT = f"""
WITH {TRAFFIC_CTES} {baseline_drift_sql("named", "endpoint_id, date_trunc('hour', event_time) AS hour_start, feature")}
"""

STREAM_BATCH_DRIFT = f"""
WITH {ARCHIVE_CTES}
SELECT endpoint_id, batch_timestamp, row_count, count(tvd)::INT AS measured_features,
    avg(tvd) AS tvd_mean, avg(hellinger) AS hellinger_mean, avg(kld) AS kld_mean
FROM (SELECT endpoint_id, batch_timestamp, count(*) AS row_count FROM archive GROUP BY ALL)
LEFT JOIN ({baseline_drift_sql("finite", "endpoint_id, batch_timestamp, feature")}) USING (endpoint_id, batch_timestamp)
GROUP BY ALL
"""
