"""DuckDB SQL reference queries for the jobs in ``drift``."""

from servewatch.plans.profiles_sql import equal_width_histograms_sql
from servewatch.plans.shared_sql import (
    ARCHIVE_CTES,
    FINAL_LABELS_CTE,
    MESSAGE_TRAFFIC_CTES,
    baseline_drift_sql,
    distances_sql,
    equal_width_edges_sql,
    histograms,
    shares,
)

METRICS = ("tvd", "hellinger", "kld")

_BASELINE_JOIN = "finite JOIN baselines USING (endpoint_id, feature)"


def _latest_batch_drift_sql(kind: str) -> str:
    drift_query = baseline_drift_sql(
        f"{kind}_values", "endpoint_id, batch_timestamp, feature", kind
    )
    return f"SELECT *, '{kind}' AS scope FROM ({drift_query})"


EVENTS_TO_DRIFT = (
    f"WITH {MESSAGE_TRAFFIC_CTES} {baseline_drift_sql('named', 'endpoint_id, feature')}"
)

LATEST_BATCH_DRIFT = f"""
WITH {ARCHIVE_CTES},
batches AS (
    SELECT endpoint_id, batch_timestamp, count(*) AS row_count,
        list_sort(list_distinct(flatten(list(map_keys(named_features))))) AS served
    FROM archive GROUP BY endpoint_id, batch_timestamp
    QUALIFY batch_timestamp = max(batch_timestamp) OVER (PARTITION BY endpoint_id)
),
judged AS (
    SELECT endpoint_id, batch_timestamp, row_count, len(served)::INT AS feature_count,
        CASE WHEN expected IS NULL THEN 'no_baseline' WHEN expected = served THEN 'ok' ELSE 'mismatch' END AS status
    FROM batches LEFT JOIN (SELECT endpoint_id, list_sort(list(feature)) AS expected FROM baselines GROUP BY ALL)
        USING (endpoint_id)
),
measured AS (SELECT *, 'ok' AS status FROM ({baseline_drift_sql("finite", "endpoint_id, batch_timestamp, feature")}))
SELECT judged.*, {", ".join(f"sum({metric}) AS {metric}_sum, avg({metric}) AS {metric}_mean" for metric in METRICS)}
FROM judged LEFT JOIN measured USING (endpoint_id, batch_timestamp, status) GROUP BY ALL
"""

LATEST_BATCH_REPORT = f"""
WITH {ARCHIVE_CTES}, {FINAL_LABELS_CTE},
latest AS (FROM archive QUALIFY batch_timestamp = max(batch_timestamp) OVER (PARTITION BY endpoint_id)),
served AS (SELECT endpoint_id, batch_timestamp, unnest(map_keys(named_features)) AS name FROM latest),
expected AS (
    SELECT DISTINCT endpoint_id, batch_timestamp, feature AS name
    FROM latest JOIN baseline_profiles USING (endpoint_id) WHERE kind = 'feature'
),
mismatches AS (
    SELECT *, 'only_in_traffic' AS metric FROM (FROM served EXCEPT FROM expected)
    UNION ALL SELECT *, 'only_in_baseline' FROM (FROM expected EXCEPT FROM served)
),
newest AS (FROM latest ANTI JOIN mismatches USING (endpoint_id)),
feature_values AS (FROM finite SEMI JOIN newest USING (endpoint_id, batch_timestamp)),
prediction_values AS (SELECT *, 'prediction' AS feature, prediction AS value FROM newest),
label_values AS (
    SELECT DISTINCT endpoint_id, batch_timestamp, request_id, pos, 'label' AS feature, label AS value
    FROM newest JOIN final_labels USING (endpoint_id, request_id, pos)
),
measured AS (
    SELECT endpoint_id, batch_timestamp, scope, feature AS name, unnest({list(METRICS)}) AS metric,
        unnest([{", ".join(METRICS)}]) AS value, IF(isfinite(weight), weight, NULL) AS weight
    FROM ({" UNION ALL ".join(map(_latest_batch_drift_sql, ("feature", "prediction", "label")))})
    LEFT JOIN feature_weights USING (endpoint_id, feature)
)
SELECT * EXCLUDE (weight) FROM measured
UNION ALL SELECT endpoint_id, batch_timestamp, 'mismatch', name, metric, NULL FROM mismatches
UNION ALL SELECT endpoint_id, batch_timestamp, 'total', 'sum', metric, sum(value) FROM measured GROUP BY ALL
UNION ALL SELECT endpoint_id, batch_timestamp, 'total', 'mean', metric, avg(value) FROM measured GROUP BY ALL
UNION ALL SELECT endpoint_id, batch_timestamp, 'total', 'weighted_mean', metric, sum(value * weight) FROM measured
GROUP BY ALL HAVING count(weight) = count(*)
"""

DAILY_DRIFT = f"WITH {ARCHIVE_CTES} FROM daily_drift"

PREDICTION_DRIFT = f"""
WITH {ARCHIVE_CTES}, outputs AS (SELECT endpoint_id, event_date, 'prediction' AS feature, prediction AS value FROM archive)
{baseline_drift_sql("outputs", "endpoint_id, event_date", "prediction")}
"""

LABEL_DRIFT = f"""
WITH {FINAL_LABELS_CTE}, outcomes AS (SELECT endpoint_id, 'label' AS feature, label AS value FROM final_labels)
SELECT * RENAME (value_count AS label_count) FROM ({baseline_drift_sql("outcomes", "endpoint_id", "label")})
"""

WEIGHTED_DRIFT_RANKING = f"""
WITH {ARCHIVE_CTES},
totals AS (
    SELECT endpoint_id, count(*)::INT AS feature_count,
        {", ".join(f"sum({metric} * weight) AS {metric}_weighted" for metric in METRICS)}
    FROM ({baseline_drift_sql("finite", "endpoint_id, feature")}) LEFT JOIN feature_weights USING (endpoint_id, feature)
    WHERE tvd IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (isfinite(weight)) = count(*)
)
SELECT *, row_number() OVER (ORDER BY round(tvd_weighted, 9) DESC, endpoint_id) AS drift_rank FROM totals
"""

TOP_DRIFTED_FEATURES = f"""
WITH {ARCHIVE_CTES},
recent AS (
    SELECT endpoint_id, feature, value, edges, counts AS base
    FROM {_BASELINE_JOIN}
    JOIN (SELECT endpoint_id, max(event_time) AS newest FROM archive GROUP BY ALL) USING (endpoint_id)
    WHERE event_time > newest - INTERVAL 24 HOUR AND list_sum(counts) > 0
),
measured AS (
    SELECT endpoint_id, feature, value_count, sqrt(sum(pow(sqrt(p) - sqrt(q), 2)) / 2) AS hellinger,
        first(bin ORDER BY round(q - p, 9) DESC, bin)::INT AS gaining_bin
    FROM ({shares(histograms("recent", "endpoint_id, feature, base"), "base", "counts")}) GROUP BY ALL
)
SELECT endpoint_id, row_number() OVER (PARTITION BY endpoint_id ORDER BY round(hellinger, 9) DESC, feature)::INT
    AS drift_rank,
    feature, value_count, hellinger, gaining_bin
FROM measured QUALIFY drift_rank <= 3
"""

PERIOD_DRIFT = f"""
WITH {ARCHIVE_CTES},
ranges AS (SELECT endpoint_id, feature, {equal_width_edges_sql("value")} AS edges FROM finite WHERE NOT is_current GROUP BY ALL),
sides AS ({histograms("finite JOIN ranges USING (endpoint_id, feature)", "endpoint_id, feature, is_current")}),
pairs AS (
    SELECT endpoint_id, feature, b.value_count AS base_count, c.value_count AS current_count, b.counts AS base, c.counts
    FROM sides b JOIN sides c USING (endpoint_id, feature) WHERE c.is_current AND NOT b.is_current
)
{distances_sql("FROM pairs")}
"""

ROLLING_DRIFT = f"""
WITH {ARCHIVE_CTES},
shifted AS (
    SELECT endpoint_id, feature, value, edges, event_date + days::INT AS event_date, days
    FROM {_BASELINE_JOIN}, range(1, 8) steps(days)
),
pairs AS (
    SELECT endpoint_id, event_date, feature, c.value_count, r.value_count AS reference_count, reference_days,
        r.counts AS base, c.counts
    FROM ({histograms(_BASELINE_JOIN, "endpoint_id, event_date, feature")}) c
    JOIN ({histograms("shifted", "endpoint_id, event_date, feature")}) r USING (endpoint_id, event_date, feature)
    JOIN (SELECT endpoint_id, event_date, feature, count(DISTINCT days)::INT AS reference_days FROM shifted
        GROUP BY ALL)
    USING (endpoint_id, event_date, feature)
)
{distances_sql("FROM pairs")}
"""

BATCH_TO_BATCH_DRIFT = f"""
WITH {ARCHIVE_CTES},
links AS (
    SELECT *, lag(batch_timestamp) OVER (PARTITION BY endpoint_id ORDER BY batch_timestamp) AS previous_timestamp
    FROM (SELECT DISTINCT endpoint_id, batch_timestamp FROM archive)
),
previous AS (
    SELECT * RENAME (batch_timestamp AS previous_timestamp, value_count AS previous_count, counts AS base)
    FROM ({equal_width_histograms_sql("endpoint_id, batch_timestamp, feature")})
),
placed AS (
    FROM finite JOIN links USING (endpoint_id, batch_timestamp)
    JOIN previous USING (endpoint_id, previous_timestamp, feature)
),
pairs AS ({histograms("placed", "endpoint_id, batch_timestamp, feature, previous_timestamp, previous_count, base")})
{distances_sql("SELECT * EXCLUDE (edges) FROM pairs")}
"""

SEGMENT_DRIFT = f"""
WITH {ARCHIVE_CTES},
placed AS (
    SELECT endpoint_id, segment, feature, value, edges, labels['region'] IS NOT DISTINCT FROM segment AS inside
    FROM finite
    JOIN (SELECT endpoint_id, feature, {equal_width_edges_sql("value")} AS edges FROM finite GROUP BY ALL)
        USING (endpoint_id, feature)
    JOIN (SELECT DISTINCT endpoint_id, labels['region'] AS segment FROM archive WHERE segment IS NOT NULL)
        USING (endpoint_id)
),
sides AS ({histograms("placed", "endpoint_id, segment, feature, inside")}),
pairs AS (
    SELECT endpoint_id, segment, feature, s.value_count AS segment_count, r.value_count AS rest_count,
        s.counts AS base, r.counts
    FROM sides s JOIN sides r USING (endpoint_id, segment, feature) WHERE s.inside AND NOT r.inside
)
{distances_sql("FROM pairs")}
"""

SIBLING_PREDICTION_DRIFT = f"""
WITH outputs AS (SELECT function_uri, endpoint_id, prediction AS value FROM prediction_archive
    WHERE isfinite(prediction)),
ranges AS (SELECT function_uri, {equal_width_edges_sql("value")} AS edges FROM outputs GROUP BY ALL),
sides AS (
    FROM ({histograms("outputs JOIN ranges USING (function_uri)", "function_uri, endpoint_id")})
    NATURAL JOIN (SELECT function_uri, endpoint_id, avg(value) AS mean FROM outputs GROUP BY ALL)
),
pairs AS (
    SELECT function_uri, a.endpoint_id AS endpoint_a, b.endpoint_id AS endpoint_b, a.value_count AS count_a,
        b.value_count AS count_b, a.mean AS mean_a, b.mean AS mean_b, a.counts AS base, b.counts
    FROM sides a JOIN sides b USING (function_uri) WHERE a.endpoint_id < b.endpoint_id
)
{distances_sql("FROM pairs")}
"""

_EPISODE_CTES = """
drifted AS (FROM daily_drift WHERE value_count >= 20 AND round(tvd, 9) >= 0.4),
openings AS (
    SELECT endpoint_id, feature, event_date AS start_date FROM drifted d
    WHERE (endpoint_id, feature, event_date - 1) NOT IN (SELECT (endpoint_id, feature, event_date) FROM drifted)
),
episodes AS (
    SELECT d.endpoint_id, d.feature, start_date, max(event_date) AS end_date, count(*)::INT AS day_count,
        max(tvd) AS peak_tvd
    FROM drifted d ASOF JOIN openings o
        ON d.endpoint_id = o.endpoint_id AND d.feature = o.feature AND event_date >= start_date
    GROUP BY ALL
)"""

DRIFT_EPISODES = f"""
WITH {ARCHIVE_CTES}, {_EPISODE_CTES}
SELECT episodes.*, end_date = last_seen AS is_open
FROM episodes NATURAL JOIN (SELECT endpoint_id, feature, max(event_date) AS last_seen FROM daily_drift GROUP BY ALL)
"""

DRIFT_INCIDENT_GROUPS = f"""
WITH RECURSIVE {ARCHIVE_CTES}, {_EPISODE_CTES},
nodes AS (
    SELECT episodes.*, row_number() OVER (ORDER BY start_date, endpoint_id, feature) AS id,
        IF(contains(function_uri, '/'), split_part(function_uri, '/', 1), NULL) AS project
    FROM episodes LEFT JOIN endpoint_records USING (endpoint_id)
),
links AS (
    SELECT a.id, b.id AS other FROM nodes a, nodes b
    WHERE a.start_date <= b.end_date AND b.start_date <= a.end_date
        AND (a.endpoint_id = b.endpoint_id OR a.feature = b.feature AND a.project = b.project)
),
reached AS (FROM links UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id)
SELECT n.endpoint_id, n.feature, n.start_date, arg_min(o.start_date, o.id) AS root_start_date,
    arg_min(o.endpoint_id, o.id) AS root_endpoint_id, arg_min(o.feature, o.id) AS root_feature,
    count(*) AS episode_count, count(DISTINCT o.endpoint_id) AS endpoint_count
FROM nodes n JOIN reached USING (id) JOIN nodes o ON o.id = reached.other GROUP BY ALL
"""
