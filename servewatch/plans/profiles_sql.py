"""DuckDB reference queries for the jobs in ``profiles``."""

from servewatch.plans.shared_sql import ARCHIVE_CTES, equal_width_edges_sql, histograms

_STATISTICS = "avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value"


def equal_width_histograms_sql(keys: str) -> str:
    """Build a ``histograms`` query with equal-width bins spanning each key's range of finite values."""
    edges = f"(SELECT {keys}, {equal_width_edges_sql('value')} AS edges FROM finite GROUP BY ALL)"
    return histograms(f"finite JOIN {edges} USING ({keys})", keys)


FEATURE_STATS = f"""
WITH {ARCHIVE_CTES}
SELECT endpoint_id, feature, count(value) AS value_count, {_STATISTICS}
FROM (SELECT * REPLACE (IF(isfinite(value), value, NULL) AS value) FROM entries) GROUP BY ALL
"""

FEATURE_HISTOGRAM = f"""
WITH {ARCHIVE_CTES}
SELECT endpoint_id, feature, bin::INT AS bin, edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge,
    counts[bin + 1] AS value_count, counts[bin + 1] / list_sum(counts) AS share
FROM ({equal_width_histograms_sql("endpoint_id, feature")}), range(20) bins(bin)
"""

BATCH_PROFILES = f"""
WITH {ARCHIVE_CTES}
SELECT endpoint_id, batch_timestamp, feature, value_count, mean, std, min_value, max_value, counts, edges
FROM ({equal_width_histograms_sql("endpoint_id, batch_timestamp, feature")})
NATURAL JOIN (SELECT endpoint_id, batch_timestamp, feature, {_STATISTICS} FROM finite GROUP BY ALL)
"""

FEATURE_QUALITY = f"""
WITH {ARCHIVE_CTES},
cells AS (
    SELECT endpoint_id, feature, edges, map_contains(named_features, feature) AS present,
        named_features[feature] AS value
    FROM archive
    JOIN (SELECT endpoint_id, feature FROM entries UNION SELECT endpoint_id, feature FROM baselines) USING (endpoint_id)
    LEFT JOIN baselines USING (endpoint_id, feature)
)
SELECT endpoint_id, feature, count(*) AS row_count, count(*) FILTER (NOT present) AS absent_count,
    count(*) FILTER (present AND value IS NULL) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (isinf(value)) AS infinite_count, count(*) FILTER (isfinite(value)) AS finite_count,
    IF(edges IS NULL, NULL, count(*) FILTER (isfinite(value) AND value < edges[1])) AS below_count,
    IF(edges IS NULL, NULL, count(*) FILTER (isfinite(value) AND value > edges[-1])) AS above_count
FROM cells GROUP BY endpoint_id, feature, edges
"""

BASELINE_REFRESH = f"""
WITH {ARCHIVE_CTES},
added AS ({histograms("finite JOIN baselines USING (endpoint_id, feature)", "endpoint_id, kind, feature")})
SELECT endpoint_id, kind, feature, IF(value_count IS NULL, 'kept', 'updated') AS action,
    coalesce(value_count, 0) AS added_count,
    list_transform(b.counts, lambda n, i: n + coalesce(added.counts[i], 0)) AS counts, b.edges
FROM baseline_profiles b LEFT JOIN added USING (endpoint_id, kind, feature)
UNION ALL SELECT endpoint_id, 'feature', feature, 'inserted', value_count, counts, edges
FROM ({equal_width_histograms_sql("endpoint_id, feature")}) ANTI JOIN baselines USING (endpoint_id, feature)
"""
