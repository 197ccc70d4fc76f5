"""DuckDB SQL reference queries for the jobs in ``models`` that can be expressed in SQL."""

from servewatch.plans.shared_sql import ARCHIVE_CTES

FEATURE_CORRELATION_SHIFT = f"""
WITH {ARCHIVE_CTES},
periods AS (
    SELECT endpoint_id, is_current, feature AS feature_a, other.key AS feature_b, count(*) AS n,
        IF(min(value) < max(value) AND min(other.value) < max(other.value), corr(value, other.value), NULL) AS r
    FROM (SELECT *, unnest(map_entries(named_features)) AS other FROM finite)
    WHERE feature < other.key AND isfinite(other.value) GROUP BY ALL HAVING n >= 10
)
SELECT endpoint_id, feature_a, feature_b, b.n AS base_count, c.n AS current_count,
    IF(abs(b.r) < 1e-6, 0, b.r) AS base_corr, IF(abs(c.r) < 1e-6, 0, c.r) AS current_corr
FROM periods b JOIN periods c USING (endpoint_id, feature_a, feature_b) WHERE c.is_current AND NOT b.is_current
"""

LABEL_SHIFT_ESTIMATE = """
WITH RECURSIVE scores AS (
    SELECT endpoint_id, prediction AS s, mean AS t FROM prediction_archive JOIN baseline_profiles USING (endpoint_id)
    WHERE model_class = 'classifier' AND s > 0 AND s < 1 AND kind = 'label' AND feature = 'label' AND t > 0 AND t < 1
),
steps AS (
    SELECT DISTINCT endpoint_id, t AS r, 0 AS step, false AS settled FROM scores
    UNION ALL
    SELECT endpoint_id, avg(s * r / t / (s * r / t + (1 - s) * (1 - r) / (1 - t))) AS next_r, step + 1,
        abs(next_r - r) < 0.0001
    FROM steps JOIN scores USING (endpoint_id) WHERE NOT settled AND step < 30 GROUP BY endpoint_id, r, step
)
FROM (SELECT endpoint_id, count(*) AS score_count, avg(s) AS mean_score, t AS training_rate FROM scores GROUP BY ALL)
NATURAL JOIN (SELECT endpoint_id, arg_max(r, step) AS estimated_rate, max(step) AS rounds FROM steps GROUP BY ALL)
"""
