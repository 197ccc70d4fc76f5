"""DuckDB reference queries for the jobs in ``registry``."""

from servewatch.plans.shared_sql import TRAFFIC_CTES

ENDPOINT_IDENTITY = f"""
WITH {TRAFFIC_CTES},
seen AS (
    SELECT function_uri, model, versioned_model, endpoint_id, count(*) AS event_count,
        string_split(substr(function_uri, strpos(function_uri, '/') + 1), ':') AS parts
    FROM checked WHERE endpoint_id IS NOT NULL GROUP BY ALL
)
SELECT function_uri, model, versioned_model, endpoint_id,
    IF(contains(function_uri, '/'), split_part(function_uri, '/', 1), '') AS project,
    IF(len(parts) > 1, array_to_string(parts[:-2], ':'), parts[1]) AS function_name,
    IF(len(parts) > 1, parts[-1], '') AS tag,
    project || '_' || function_name || '_' || model || '_' || tag AS endpoint_key, event_count
FROM seen
"""

ENDPOINT_LOOKUP = f"""
WITH {TRAFFIC_CTES},
seen AS (SELECT endpoint_id, count(*) AS events FROM checked WHERE endpoint_id IS NOT NULL GROUP BY ALL)
SELECT endpoint_id,
    CASE WHEN r.endpoint_id IS NULL THEN 'unregistered' WHEN events IS NULL THEN 'silent' ELSE 'active' END AS status,
    coalesce(events, 0) AS event_count, first_request AS stored_first_request, last_request AS stored_last_request,
    error_count AS stored_error_count, IF(r.endpoint_id IS NULL, NULL, coalesce(len(registered), 0))::INT AS name_count
FROM seen FULL JOIN records r USING (endpoint_id)
"""

REGISTER_FEATURE_NAMES = f"WITH {TRAFFIC_CTES} FROM naming"

NAME_FEATURES = (
    f"WITH {TRAFFIC_CTES} SELECT seq, pos, endpoint_id, feature, value FROM named"
)

REQUEST_SHAPE_AUDIT = f"""
WITH {TRAFFIC_CTES},
shapes AS (
    SELECT endpoint_id, prediction_count, len(request.inputs) AS inputs, len(resp.outputs) AS outputs,
        coalesce(len(feature_names), 0)::INT AS name_count,
        list_transform(request.inputs[:prediction_count], lambda vector: len(vector)) AS lengths
    FROM requests LEFT JOIN naming USING (endpoint_id)
)
SELECT endpoint_id, count(*) AS request_count, count(*) FILTER (prediction_count = 0) AS empty_requests,
    sum(inputs - prediction_count)::BIGINT AS dropped_inputs,
        sum(outputs - prediction_count)::BIGINT AS dropped_outputs,
    name_count,
    sum(len(list_filter(lengths, lambda n: n IS NULL)))::BIGINT AS null_vectors,
    sum(len(list_filter(lengths, lambda n: n < name_count)))::BIGINT AS short_vectors,
    sum(len(list_filter(lengths, lambda n: n > name_count)))::BIGINT AS long_vectors,
    coalesce(sum(list_sum(list_transform(lengths, lambda n: greatest(n - name_count, 0)))), 0)::BIGINT AS unnamed_values
FROM shapes GROUP BY endpoint_id, name_count
"""

ENDPOINT_LABEL_COLUMNS = f"""
WITH {TRAFFIC_CTES},
sent AS (
    SELECT endpoint_id, NULL AS seq, TRY_CAST(TRY_CAST(labels AS JSON) AS MAP(VARCHAR, VARCHAR)) AS labels FROM records
    UNION ALL SELECT endpoint_id, seq, labels FROM requests WHERE prediction_count > 0
),
cells AS (
    SELECT endpoint_id, seq, '_' || unnest(map_keys(labels)) AS attribute, unnest(map_values(labels)) AS value FROM sent
)
SELECT endpoint_id, attribute, value FROM cells
QUALIFY row_number() OVER (PARTITION BY endpoint_id, attribute ORDER BY seq DESC NULLS LAST) = 1 AND value IS NOT NULL
"""
