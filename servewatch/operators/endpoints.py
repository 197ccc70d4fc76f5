"""List and classify endpoints, and build endpoint record updates from traffic."""

from pyspark.sql import DataFrame

from servewatch.functions import exprs, identity
from servewatch.functions.json_values import parse_string_array
from servewatch.functions.maps import merge_maps
from servewatch.operators.activity import FINAL_COUNTERS, window_metrics

# The number of feature names in an endpoint record; 0 unless the column is a JSON array of strings.
FEATURE_NAME_COUNT = f"coalesce(array_size({parse_string_array('feature_names')}), 0)"


def list_endpoints(events: DataFrame) -> DataFrame:
    """List the endpoints referenced by valid or invalid events, with their ID, readable key and event count."""
    return (
        events.filter("function_uri IS NOT NULL AND model IS NOT NULL")
        .selectExpr(
            "function_uri",
            "model",
            f"{identity.versioned_model('model', 'version')} AS versioned_model",
        )
        .groupBy("function_uri", "model", "versioned_model")
        .count()
        .selectExpr(
            "* EXCEPT (count)",
            f"{identity.endpoint_id('function_uri', 'versioned_model')} AS endpoint_id",
            f"{identity.project_name('function_uri')} AS project",
            f"{identity.function_name('function_uri')} AS function_name",
            f"{identity.function_tag('function_uri')} AS tag",
            f"{identity.endpoint_key('function_uri', 'model')} AS endpoint_key",
            "count AS event_count",
        )
    )


def classify_endpoints(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Classify endpoints as ``active`` (record and traffic), ``unregistered`` (no record) or ``silent`` (no traffic)."""
    request_counts = requests.groupBy("endpoint_id").count()
    return request_counts.join(
        records.selectExpr("*", f"{FEATURE_NAME_COUNT} AS name_count"),
        "endpoint_id",
        "full",
    ).selectExpr(
        "endpoint_id",
        "CASE WHEN name_count IS NULL THEN 'unregistered' WHEN count IS NULL THEN 'silent' ELSE 'active' END AS status",
        "coalesce(count, 0) AS event_count",
        *(
            f"{name} AS stored_{name}"
            for name in ("first_request", "last_request", "error_count")
        ),
        "name_count",
    )


def label_updates(requests: DataFrame) -> DataFrame:
    """Build ``label_cells`` per endpoint: the latest value of each label key across requests with predictions."""
    return (
        requests.filter("prediction_count > 0")
        .selectExpr("endpoint_id", "seq", "item", "explode(labels) AS (key, value)")
        .groupBy("endpoint_id", "key")
        .agg(*exprs("max_by(value, struct(seq, item)) AS value"))
        .groupBy("endpoint_id")
        .agg(
            *exprs("map_from_entries(collect_list(struct(key, value))) AS label_cells")
        )
    )


def build_upsert_records(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the full record to upsert for each endpoint in ``updates``, creating one for new endpoints.

    Columns in ``updates`` overwrite stored values, even with null. ``label_cells`` is merged by key.
    """
    column_exprs = {
        name: name if name in updates.columns else f"stored.{name}"
        for name in records.columns
    }
    if "label_cells" in updates.columns:
        column_exprs["label_cells"] = merge_maps("stored.label_cells", "label_cells")
    return _join_stored_records(updates, records).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def build_updated_records(
    records: DataFrame, enriched_requests: DataFrame
) -> DataFrame:
    """Build each endpoint's full record from requests enriched with counters, window totals and feature names.

    Counters come from the latest request, valid or not. Status fields come from the latest prediction and are
    unchanged if there is none. Feature names are written only if they were generated.
    """
    status_exprs = {
        name: name
        for name in ("function_uri", "model", "model_class", "event_time", "labels")
    }
    status_exprs |= window_metrics(pos="prediction_count - 1")
    struct_fields = ", ".join(
        [
            "feature_names",
            "origin",
            *(f"{expr} AS {name}" for name, expr in status_exprs.items()),
        ]
    )
    latest = enriched_requests.groupBy("endpoint_id").agg(
        *exprs(
            f"{FINAL_COUNTERS} AS counters",
            f"max_by(struct({struct_fields}), struct(seq, item)) FILTER (WHERE prediction_count > 0) AS status",
        )
    )
    update_exprs = {name: f"status.{name}" for name in status_exprs} | {
        "labels": "to_json(status.labels)"
    }
    return _join_stored_records(
        latest.join(label_updates(enriched_requests), "endpoint_id", "left"), records
    ).selectExpr(
        "endpoint_id",
        "counters.*",
        *(
            f"IF(status IS NULL, stored.{name}, {expr}) AS {name}"
            for name, expr in update_exprs.items()
        ),
        "IF(status.origin = 'generated', to_json(status.feature_names), stored.feature_names) AS feature_names",
        f"{merge_maps('stored.label_cells', 'label_cells')} AS label_cells",
    )


def _join_stored_records(updates: DataFrame, records: DataFrame) -> DataFrame:
    return updates.join(
        records.selectExpr("endpoint_id", "struct(*) AS stored"), "endpoint_id", "left"
    )
