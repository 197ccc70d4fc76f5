"""Shared DuckDB SQL fragments. Each table is exposed as a view of the same name, and timestamps are in UTC.

The SQL favors obvious correctness over performance: it freely uses unbounded windows, cross joins and pairwise joins.
"""


def utc_timestamp_sql(column: str) -> str:
    """Build an expression that converts a column to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def bin_index_sql(value: str, edges: str) -> str:
    """Build an expression for a value's bin index: the number of interior edges at or below it."""
    return f"len(list_filter({edges}[2:-2], lambda edge: edge <= {value}))"


def equal_width_edges_sql(value: str) -> str:
    """Build an aggregate expression for 21 evenly spaced bin edges spanning the range of ``value``."""
    margin = f"IF(min({value}) = max({value}), 0.5, 0)"
    low = f"(min({value}) - {margin})"
    high = f"(max({value}) + {margin})"
    return (
        "["
        + ", ".join(
            [*(f"{low} + {step} * (({high} - {low}) / 20)" for step in range(20)), high]
        )
        + "]"
    )


def histograms(source: str, keys: str) -> str:
    """Build a query for ``value_count``, ``edges`` and ``counts`` per key from rows with ``value`` and ``edges``."""
    return f"""
        SELECT * EXCLUDE (bins),
            list_transform(range(len(edges) - 1), lambda b: len(list_filter(bins, lambda x: x = b))) AS counts
        FROM (
            SELECT {keys}, edges, count(*) AS value_count, list({bin_index_sql("value", "edges")}) AS bins
            FROM {source} GROUP BY ALL
        )"""


def shares(source: str, base: str, current: str) -> str:
    """Build a query that explodes two count arrays into proportions ``p`` and ``q``, one row per source row and bin."""
    return f"""
        SELECT * EXCLUDE ({base}, {current}),
            coalesce({base}[bin + 1], 0) / nullif(list_sum({base}), 0) AS p,
            coalesce({current}[bin + 1], 0) / nullif(list_sum({current}), 0) AS q
        FROM (SELECT *, unnest(range(greatest(len({base}), len({current})))) AS bin FROM ({source}))"""


def symmetric_kld_sql(epsilon: str) -> str:
    """Build an aggregate expression for the symmetric Kullback-Leibler divergence over the output of ``shares``."""
    return f"""sum(
        IF(p = 0, 0 * q, p * ln(p / IF(q = 0, {epsilon}, q)))
            + IF(q = 0, 0 * p, q * ln(q / IF(p = 0, {epsilon}, p)))
    )"""


def distances_sql(source: str, base: str = "base", current: str = "counts") -> str:
    """Build a query that replaces two count arrays in ``source`` with their TVD, Hellinger distance and KLD."""
    return f"""
        SELECT * EXCLUDE (bin, p, q),
            sum(abs(p - q)) / 2 AS tvd,
            sqrt(sum(pow(sqrt(p) - sqrt(q), 2)) / 2) AS hellinger,
            {symmetric_kld_sql("0.0001")} AS kld
        FROM ({shares(source, base, current)}) GROUP BY ALL"""


def baseline_drift_sql(values: str, keys: str, kind: str = "feature") -> str:
    """Build a query for ``value_count`` and the distances from the baseline per key.

    ``values`` must have ``endpoint_id``, ``feature`` and ``value`` columns.
    """
    source = f"""(
        SELECT v.*, b.edges, b.counts AS base FROM {values} v JOIN baseline_profiles b USING (endpoint_id, feature)
        WHERE b.kind = '{kind}' AND isfinite(v.value)
    )"""
    return distances_sql(
        f"SELECT * EXCLUDE (edges) FROM ({histograms(source, f'{keys}, base')})"
    )


STORED_EVENTS_CTE = "incoming AS (SELECT *, 0 AS item FROM inference_events)"


def _last_value_for_key(key: str) -> str:
    return f"cells[len(names) + 1 - list_position(list_reverse(names), '{key}')]"


def _json_text(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN ({expr}) ->> '$' END"


def _json_cast(expr: str, json_types: str, data_type: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ({json_types}) THEN TRY_CAST({expr} AS {data_type}) END"


_MESSAGE_KEYS = "function_uri model version model_class class when microsec request resp labels metrics".split()

DECODED_EVENTS_CTES = f"""
bodies AS (
    SELECT seq, received_at, body, list_has_all(json_keys(body), ['headers', 'values']) AS is_envelope
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT'
            THEN json(payload) END END AS body
        FROM raw_messages
    )
),
envelope_rows AS (
    SELECT seq, received_at, body ->> '$.headers[*]' AS names,
        unnest(body -> '$.values[*]') AS entry, generate_subscripts(body -> '$.values[*]', 1) - 1 AS item
    FROM bodies WHERE is_envelope AND json_type(body, '$.headers') = 'ARRAY' AND json_type(body, '$.values') = 'ARRAY'
),
malformed AS (
    SELECT seq, received_at, 0 AS item FROM bodies
    WHERE body IS NULL OR is_envelope AND (json_type(body, '$.headers') != 'ARRAY'
        OR json_type(body, '$.values') != 'ARRAY')
    UNION ALL SELECT seq, received_at, item FROM envelope_rows WHERE json_type(entry) IS DISTINCT FROM 'ARRAY'
),
paired AS (
    SELECT seq, received_at, 0 AS item, json_keys(body) AS names, body -> '$.*' AS cells FROM bodies
    WHERE NOT is_envelope
    UNION ALL SELECT seq, received_at, item, names[:json_array_length(entry)::INT], entry -> '$[*]'
    FROM envelope_rows WHERE json_type(entry) = 'ARRAY'
),
fields AS (
    SELECT seq, received_at, item::INT AS item, list_contains(names, 'error') AS has_error,
        {", ".join(f"{_last_value_for_key(key)} AS j_{key}" for key in _MESSAGE_KEYS)}
    FROM paired
),
incoming AS (
    SELECT seq, item, received_at, CASE WHEN has_error THEN '' END AS error,
        {", ".join(f"{_json_text(f'j_{key}')} AS {key}" for key in _MESSAGE_KEYS[:5])},
        {_json_text("j_when")} AS when_text,
        {_json_cast("j_microsec", "'BIGINT', 'UBIGINT'", "BIGINT")} AS microsec,
        {{'id': {_json_text("j_request -> '$.id'")},
            'inputs': {_json_cast("j_request -> '$.inputs'", "'ARRAY'", "DOUBLE[][]")},
          'entities': {_json_cast("j_request -> '$.entities'", "'OBJECT'", "MAP(VARCHAR, VARCHAR)")}}} AS request,
        {{'outputs': {_json_cast("j_resp -> '$.outputs'", "'ARRAY'", "DOUBLE[]")}}} AS resp,
        {_json_cast("j_labels", "'OBJECT'", "MAP(VARCHAR, VARCHAR)")} AS labels,
        {_json_cast("j_metrics", "'OBJECT'", "MAP(VARCHAR, DOUBLE)")} AS metrics
    FROM fields
)"""

# CTEs derived from ``incoming`` events. Only the ones a query references are evaluated.
_EVENT_PROCESSING_CTES = rf"""
timed AS (
    SELECT *, model || IF(version != '', '_' || version, '') AS versioned_model,
        sha256(function_uri || '|' || versioned_model) AS endpoint_id,
        CASE WHEN regexp_full_match(when_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
            THEN TRY_CAST(when_text AS TIMESTAMP) END AS event_time
    FROM incoming
),
checked AS (
    SELECT *, CASE
        WHEN function_uri IS NULL THEN 'function_uri' WHEN model IS NULL THEN 'model'
        WHEN error IS NOT NULL THEN 'error' WHEN event_time IS NULL THEN 'when'
        WHEN request.id IS NULL THEN 'request.id' WHEN microsec IS NULL THEN 'microsec'
        WHEN request.inputs IS NULL THEN 'request.inputs' WHEN resp.outputs IS NULL THEN 'resp.outputs'
    END AS reject_reason
    FROM timed
),
requests AS (
    SELECT * REPLACE (coalesce(nullif(model_class, ''), class) AS model_class), request.id AS request_id,
        microsec AS latency, least(len(request.inputs), len(resp.outputs))::INT AS prediction_count
    FROM checked WHERE reject_reason IS NULL
),
predictions AS (
    SELECT *, request.inputs[pos + 1] AS features, resp.outputs[pos + 1] AS prediction
    FROM (SELECT *, unnest(range(prediction_count))::INT AS pos FROM requests)
),
stamped AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint_id ORDER BY seq, item, pos) AS ordinal,
        count(*) OVER this_second AS predictions_per_second_count_1s, avg(latency) OVER this_second AS latency_avg_1s
    FROM predictions
    WINDOW this_second AS (PARTITION BY endpoint_id, date_trunc('second', event_time) ORDER BY seq, item, pos)
),
records AS (
    SELECT *
        REPLACE ({", ".join(f"{utc_timestamp_sql(name)} AS {name}" for name in ("event_time", "first_request", "last_request"))}),
        CASE WHEN json_valid(feature_names) THEN
            CASE WHEN list_distinct(json_type(feature_names, '$[*]')) = ['VARCHAR'] THEN feature_names ->> '$[*]' END
        END AS registered
    FROM endpoint_records
),
first_vectors AS (
    SELECT endpoint_id, first(len(features) ORDER BY seq, item, pos) FILTER (len(features) > 0) AS width
    FROM predictions GROUP BY ALL
),
naming AS (
    SELECT endpoint_id, coalesce(registered, list_transform(range(width), lambda i: 'f' || i), []) AS feature_names,
        CASE WHEN registered IS NOT NULL THEN 'registered' WHEN width > 0 THEN 'generated' ELSE 'none' END AS origin
    FROM records FULL JOIN first_vectors USING (endpoint_id)
),
named AS (
    SELECT seq, item, pos, endpoint_id, event_time, feature_names[place] AS feature, features[place] AS value
    FROM (
        SELECT *, unnest(generate_series(1, least(len(feature_names), len(features)))) AS place
        FROM predictions JOIN naming USING (endpoint_id) WHERE features IS NOT NULL
    )
    QUALIFY place = max(place) OVER (PARTITION BY seq, item, pos, feature)
),
states AS (
    SELECT seq, item, endpoint_id,
        coalesce(r.first_request, first_value(IF(error IS NULL, c.event_time, NULL) IGNORE NULLS) OVER so_far)
            AS first_request,
        last_value(IF(error IS NULL, c.event_time, NULL) IGNORE NULLS) OVER so_far AS last_request,
        coalesce(r.error_count, 0) + count(reject_reason) OVER so_far AS error_count
    FROM checked c LEFT JOIN records r USING (endpoint_id) WHERE endpoint_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY endpoint_id ORDER BY seq, item)
),
final_states AS (
    SELECT endpoint_id, coalesce(s.first_request, r.first_request) AS first_request,
        coalesce(s.last_request, r.last_request) AS last_request, coalesce(s.error_count, r.error_count) AS error_count
    FROM (FROM states QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY seq DESC, item DESC) = 1) s
    FULL JOIN records r USING (endpoint_id)
),
sampled AS (FROM stamped WHERE ordinal % 10 = 1),
series AS (
    SELECT endpoint_id, seq, item, pos, event_time, 'base_metrics' AS record_type,
        unnest(['predictions_per_second_count_1s', 'latency_avg_1s']) AS name,
        unnest([predictions_per_second_count_1s::DOUBLE, latency_avg_1s]) AS value
    FROM sampled
    UNION ALL SELECT endpoint_id, seq, item, pos, event_time, 'endpoint_features', 'prediction', prediction
    FROM sampled ANTI JOIN (FROM named WHERE feature = 'prediction') USING (seq, item, pos)
    UNION ALL SELECT endpoint_id, seq, item, pos, event_time, 'endpoint_features', feature, value
    FROM named SEMI JOIN sampled USING (seq, item, pos)
    UNION ALL SELECT endpoint_id, seq, item, pos, event_time, 'custom_metrics', unnest(map_keys(metrics)),
        unnest(map_values(metrics))
    FROM sampled
)"""

TRAFFIC_CTES = f"{STORED_EVENTS_CTE}, {_EVENT_PROCESSING_CTES}"
MESSAGE_TRAFFIC_CTES = f"{DECODED_EVENTS_CTES}, {_EVENT_PROCESSING_CTES}"


def batched_predictions_sql(rows: int, seconds: int) -> str:
    """Build a query that adds ``bucket_start``, ``batch_no`` and ``batch_timestamp`` to ``predictions``."""
    return f"""
        SELECT *, first_value(event_time) OVER (
            PARTITION BY endpoint_id, bucket_start, batch_no ORDER BY seq DESC, pos DESC
        ) AS batch_timestamp
        FROM (
            SELECT *, time_bucket(INTERVAL {seconds} SECOND, event_time, TIMESTAMP '1970-01-01') AS bucket_start,
                (row_number() OVER (PARTITION BY endpoint_id, bucket_start ORDER BY seq, pos) - 1) // {rows} AS batch_no
            FROM predictions
        )"""


ARCHIVE_CTES = f"""
archive AS (
    SELECT *, event_time::DATE AS event_date, event_time >= TIMESTAMP '2025-03-08' AS is_current
    FROM (
        SELECT * REPLACE ({utc_timestamp_sql("event_time")} AS event_time, {utc_timestamp_sql("batch_timestamp")} AS batch_timestamp)
        FROM prediction_archive
    )
),
archive_once AS (SELECT DISTINCT ON (seq, pos) * FROM archive),
entries AS (
    SELECT * EXCLUDE (features), unnest(map_keys(named_features)) AS feature,
        unnest(map_values(named_features)) AS value
    FROM archive
),
finite AS (FROM entries WHERE isfinite(value)),
baselines AS (FROM baseline_profiles WHERE kind = 'feature'),
daily_drift AS ({baseline_drift_sql("finite", "endpoint_id, event_date, feature")})"""

FINAL_LABELS_CTE = """
final_labels AS (
    SELECT endpoint_id, request_id, pos, last(label ORDER BY labeled_at, feedback_id) AS label FROM ground_truth
    WHERE endpoint_id IS NOT NULL AND request_id IS NOT NULL AND pos IS NOT NULL AND isfinite(label) GROUP BY ALL
)"""
