"""Endpoint registry jobs: identities, feature names and labels."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from servewatch.functions.json_values import parse_string_array
from servewatch.operators import naming
from servewatch.operators.archive import feature_values
from servewatch.operators.endpoints import (
    label_updates,
    list_endpoints,
    classify_endpoints,
)
from servewatch.operators.events import endpoint_requests, valid_requests
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.endpoint_table import EndpointTable
from servewatch.sources.inputs import read_input, read_optional_input


def endpoint_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints seen in traffic, with their versioned model name, stable ID and readable key."""
    return list_endpoints(read_input(spark, data_dir, "inference_events"))


def endpoint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join traffic with the endpoint table to find unregistered or inactive endpoints."""
    requests = endpoint_requests(read_input(spark, data_dir, "inference_events"))
    return classify_endpoints(
        requests, read_optional_input(spark, data_dir, "endpoint_records")
    )


def register_feature_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing feature names in ``endpoints`` with generated ones and return the names for all endpoints."""
    events = read_input(spark, data_dir, "inference_events")
    table = _init_endpoint_table(spark, data_dir, output)
    names = naming.resolve_feature_names(
        valid_requests(events), table.read(), how="full"
    )
    table.update(naming.generated_name_updates(names), _new_update_label("names"))
    return (
        names.drop("feature_names")
        .join(table.read(), "endpoint_id", "left")
        .selectExpr(
            "endpoint_id",
            f"coalesce({parse_string_array('feature_names')}, array()) AS feature_names",
            "origin",
        )
    )


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each prediction's feature vector into rows of feature name and value."""
    predictions = naming.to_named_predictions(_requests_with_names(spark, data_dir))
    return feature_values(predictions, ["seq", "pos", "endpoint_id"])


def request_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values silently dropped per endpoint because inputs, outputs and feature names differ in length."""
    return naming.audit_request_shapes(_requests_with_names(spark, data_dir))


def endpoint_label_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert request labels into the ``endpoints`` table, one column per key, and return the non-null values."""
    events = read_input(spark, data_dir, "inference_events")
    table = _init_endpoint_table(spark, data_dir, output)
    table.update(label_updates(valid_requests(events)), _new_update_label("labels"))
    return table.read_attributes()


def _new_update_label(prefix: str) -> str:
    """Generate a unique label for an idempotent update, which needs no replay detection."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _init_endpoint_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> EndpointTable:
    table = EndpointTable(
        spark, f"{output or unique_folder_path(spark, 'registry')}/endpoints"
    )
    table.seed(read_optional_input(spark, data_dir, "endpoint_records"))
    return table


def _requests_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = valid_requests(read_input(spark, data_dir, "inference_events"))
    names = naming.resolve_feature_names(
        requests, read_optional_input(spark, data_dir, "endpoint_records")
    )
    return naming.attach_feature_names(requests, names)
