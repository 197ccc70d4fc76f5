"""Map the positions of each endpoint's input vectors to feature names."""

from pyspark.sql import DataFrame

from servewatch.functions import exprs
from servewatch.functions.json_values import parse_string_array
from servewatch.functions.maps import zip_to_map
from servewatch.operators.events import to_predictions
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import ARRIVAL


def resolve_feature_names(
    requests: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Resolve ``feature_names`` and ``origin`` per endpoint with predictions (or with a record, if ``how="full"``).

    Names from the endpoint record have origin ``registered``. Otherwise, f0, f1, ... are ``generated`` from the
    first non-empty input vector. If there is no such vector, the list is empty and the origin is ``none``.
    """
    first_vector_size = "array_size(get(filter(slice(inputs, 1, prediction_count), vector -> array_size(vector) > 0), 0))"
    vector_sizes = (
        requests.filter("prediction_count > 0")
        .selectExpr("endpoint_id", "seq", "item", f"{first_vector_size} AS width")
        .groupBy("endpoint_id")
        .agg(
            *exprs("min_by(width, struct(seq, item)) FILTER (WHERE width > 0) AS width")
        )
    )
    stored_names = records.selectExpr(
        "endpoint_id", f"{parse_string_array('feature_names')} AS stored"
    )
    generated_names_expr = "transform(array_repeat('f', coalesce(width, 0)), (prefix, i) -> concat(prefix, i))"
    return materialize(
        vector_sizes.join(stored_names, "endpoint_id", how).selectExpr(
            "endpoint_id",
            f"IF(array_size(stored) > 0, stored, {generated_names_expr}) AS feature_names",
            "IF(array_size(stored) > 0, 'registered', IF(width > 0, 'generated', 'none')) AS origin",
        )
    )


def generated_name_updates(feature_names: DataFrame) -> DataFrame:
    """Return the newly generated feature names, serialized as JSON for endpoint records."""
    return feature_names.filter("origin = 'generated'").selectExpr(
        "endpoint_id", "to_json(feature_names) AS feature_names"
    )


def attach_feature_names(requests: DataFrame, feature_names: DataFrame) -> DataFrame:
    """Join each endpoint's ``feature_names`` and their ``origin`` to its requests."""
    return lookup_join(requests, feature_names, ["endpoint_id"], "left", ARRIVAL)


def to_named_predictions(requests: DataFrame) -> DataFrame:
    """Explode requests into predictions, zipping ``feature_names`` and each vector into a ``named_features`` map."""
    named_features = zip_to_map("feature_names", "features")
    return to_predictions(requests).selectExpr(
        "* EXCEPT (feature_names)", f"{named_features} AS named_features"
    )


def audit_request_shapes(requests: DataFrame) -> DataFrame:
    """Count the values dropped per endpoint when inputs, outputs and ``feature_names`` differ in length."""
    # The outer explode preserves requests without predictions. Request-level metrics use each request's first row.
    vectors = requests.selectExpr(
        "endpoint_id",
        "coalesce(array_size(feature_names), 0) AS names",
        "array_size(inputs) - prediction_count AS spare_inputs",
        "array_size(outputs) - prediction_count AS spare_outputs",
        "posexplode_outer(slice(inputs, 1, prediction_count)) AS (pos, vector)",
    ).selectExpr("*", "coalesce(pos, 0) = 0 AS is_first")
    return vectors.groupBy("endpoint_id").agg(
        *exprs(
            "count_if(is_first) AS request_count",
            "count_if(pos IS NULL) AS empty_requests",
            "sum(spare_inputs) FILTER (WHERE is_first) AS dropped_inputs",
            "sum(spare_outputs) FILTER (WHERE is_first) AS dropped_outputs",
            "max(names) AS name_count",
            "count_if(pos IS NOT NULL AND vector IS NULL) AS null_vectors",
            "count_if(array_size(vector) < names) AS short_vectors",
            "count_if(array_size(vector) > names) AS long_vectors",
            "sum(greatest(array_size(vector) - names, 0)) AS unnamed_values",
        )
    )
