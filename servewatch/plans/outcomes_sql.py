"""DuckDB reference queries for the jobs in ``outcomes``."""

from servewatch.plans.shared_sql import ARCHIVE_CTES, FINAL_LABELS_CTE

LABELED_CTES = f"""{ARCHIVE_CTES}, {FINAL_LABELS_CTE},
labeled AS (
    SELECT *, coalesce(model_class = 'classifier' AND label IN (0, 1), false) AS is_binary
    FROM (FROM archive QUALIFY row_number() OVER (PARTITION BY endpoint_id, request_id, pos ORDER BY seq) = 1)
    JOIN final_labels USING (endpoint_id, request_id, pos) WHERE isfinite(prediction)
),
performance AS (
    SELECT endpoint_id, event_date, count(*) AS labeled_count, avg(abs(prediction - label)) AS mae,
        sqrt(avg(pow(prediction - label, 2))) AS rmse, count(*) FILTER (is_binary) AS binary_count,
        avg(((prediction >= 0.5) = (label = 1))::INT) FILTER (is_binary) AS accuracy
    FROM labeled GROUP BY ALL
)"""

MODEL_PERFORMANCE = f"WITH {LABELED_CTES} FROM performance"

CLASSIFIER_AUC = f"""
WITH {LABELED_CTES},
pairs AS (
    SELECT endpoint_id, avg((1 + sign(p.prediction - n.prediction)) / 2) AS auc
    FROM labeled p JOIN labeled n USING (endpoint_id)
    WHERE p.is_binary AND n.is_binary AND p.label = 1 AND n.label = 0 GROUP BY ALL
)
SELECT endpoint_id, count(*) FILTER (label = 1) AS positive_count, count(*) FILTER (label = 0) AS negative_count, auc,
    avg(pow(prediction - label, 2)) AS brier
FROM labeled LEFT JOIN pairs USING (endpoint_id) WHERE is_binary GROUP BY ALL
"""

DRIFT_VERSUS_ERROR = f"""
WITH {LABELED_CTES}
SELECT endpoint_id, feature, count(*)::INT AS day_count, avg(tvd) AS mean_tvd, avg(mae) AS mean_mae,
    IF(min(tvd) < max(tvd) AND min(mae) < max(mae), corr(tvd, mae), NULL) AS correlation
FROM (
    SELECT endpoint_id, feature, round(tvd, 9) AS tvd, round(mae, 9) AS mae
    FROM daily_drift JOIN performance USING (endpoint_id, event_date) WHERE tvd IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 5
"""
