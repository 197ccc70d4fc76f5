"""DuckDB reference queries for the jobs in ``archive``."""

from servewatch.plans.shared_sql import ARCHIVE_CTES

LATEST_BATCH = f"""
WITH {ARCHIVE_CTES}
SELECT endpoint_id, batch_timestamp, seq, pos, event_time, request_id, prediction,
    cardinality(named_features)::INT AS named_count
FROM archive QUALIFY batch_timestamp = max(batch_timestamp) OVER (PARTITION BY endpoint_id)
"""

ARCHIVE_RANGE_SCAN = f"""
WITH {ARCHIVE_CTES}
SELECT endpoint_id, batch_timestamp, count(*) AS row_count, count(DISTINCT (seq, pos)) AS prediction_count,
    count(DISTINCT request_id) AS request_count, min(event_time) AS min_event_time, max(event_time) AS max_event_time,
    len(list_distinct(flatten(list(map_keys(named_features)))))::INT AS feature_count
FROM archive WHERE batch_timestamp >= TIMESTAMP '2025-03-08' AND batch_timestamp < TIMESTAMP '2025-03-11' GROUP BY ALL
"""

ARCHIVE_COMPACTION = f"""
WITH {ARCHIVE_CTES}
FROM (SELECT endpoint_id, batch_timestamp::DATE AS batch_date, count(*) AS rows_before FROM archive GROUP BY ALL)
JOIN (
    SELECT endpoint_id, batch_timestamp::DATE AS batch_date, count(*) AS rows_after,
        count(DISTINCT batch_timestamp) AS batch_count, sum(cardinality(named_features))::BIGINT AS named_values
    FROM archive_once GROUP BY ALL
) USING (endpoint_id, batch_date)
"""

EXPAND_FEATURES = f"""
WITH {ARCHIVE_CTES},
layouts AS (
    SELECT endpoint_id, list_sort(list_distinct(flatten(list(map_keys(named_features))))) AS column_names FROM archive
    GROUP BY ALL
)
SELECT seq, pos, endpoint_id, batch_timestamp, column_names,
    list_transform(column_names, lambda name: named_features[name]) AS column_values
FROM archive JOIN layouts USING (endpoint_id)
"""

SELECT_AND_UNPACK_FIELDS = f"""
WITH {ARCHIVE_CTES},
candidates AS (
    SELECT seq, pos, endpoint_id, 'latency' AS name, latency::DOUBLE AS value, 'latency' AS source, 1 AS place
    FROM archive_once
    UNION ALL SELECT seq, pos, endpoint_id, 'prediction', prediction, 'prediction', 2 FROM archive_once
    UNION ALL SELECT seq, pos, endpoint_id, unnest(map_keys(metrics)), unnest(map_values(metrics)), 'metrics', 3
    FROM archive_once
    UNION ALL SELECT seq, pos, endpoint_id, unnest(map_keys(named_features)), unnest(map_values(named_features)),
        'named_features', 4
    FROM archive_once
)
SELECT * EXCLUDE (place) FROM candidates QUALIFY place = max(place) OVER (PARTITION BY seq, pos, name)
"""
