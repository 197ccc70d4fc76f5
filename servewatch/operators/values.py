"""Handle mixed-type inputs and outputs. Each typed value is a struct with the field for its type populated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType

from servewatch.functions import exprs, named
from servewatch.functions.json_values import number_to_typed_value
from servewatch.functions.numeric import clamp

_NUMERIC_EXPRS = {
    "features": "features.number",
    "prediction": "prediction.number",
    "named_features": "transform_values(named_features, (_, value) -> value.number)",
}


def with_typed_values(events: DataFrame) -> DataFrame:
    """Convert plain numeric inputs and outputs to typed value structs, leaving already typed events unchanged."""
    if events.schema["resp"].dataType["outputs"].dataType.elementType != DoubleType():
        return events
    inputs = expr(
        f"transform(request.inputs, vector -> transform(vector, x -> {number_to_typed_value('x')}))"
    )
    outputs = expr(f"transform(resp.outputs, y -> {number_to_typed_value('y')})")
    request = col("request").withField("inputs", inputs)
    resp = col("resp").withField("outputs", outputs)
    return events.withColumns({"request": request, "resp": resp})


def has_typed_values(predictions: DataFrame) -> bool:
    """Return whether ``named_features`` holds typed values rather than plain numbers."""
    return predictions.schema["named_features"].dataType.valueType != DoubleType()


def with_plain_numbers(predictions: DataFrame) -> DataFrame:
    """Convert archive rows to plain numbers for the histogram and drift operators. Non-numeric values become null."""
    if not has_typed_values(predictions):
        return predictions
    typed_cols = _NUMERIC_EXPRS.keys() & predictions.columns
    return predictions.withColumns(
        named(**{name: _NUMERIC_EXPRS[name] for name in typed_cols})
    )


def named_values(predictions: DataFrame) -> DataFrame:
    """Explode typed archive rows to one row per ``kind`` and ``name``, with ``number``, ``text`` and ``is_null``.

    Inputs have kind ``feature``. The ``output`` is named ``prediction``, unless it is a list, whose elements are named
    ``prediction_0``, ``prediction_1`` and so on. An empty list produces no output rows.
    """

    def build_struct(kind: str, name: str, value: str) -> str:
        value_fields = f"{value}.number AS number, {value}.text AS text, {value} IS NULL AS is_null"
        return f"struct('{kind}' AS kind, {name} AS name, {value_fields})"

    feature = build_struct("feature", "pair.key", "pair.value")
    element = build_struct("output", "concat('prediction_', i)", "one")
    scalar = build_struct("output", "'prediction'", "prediction")
    features = f"transform(map_entries(named_features), pair -> {feature})"
    outputs = (
        f"coalesce(transform(prediction.list, (one, i) -> {element}), array({scalar}))"
    )
    return predictions.selectExpr(
        "endpoint_id", f"inline(concat({features}, {outputs}))"
    )


def profile_values(predictions: DataFrame) -> DataFrame:
    """Compute counts by value type and summary statistics per endpoint, kind and name of ``named_values``.

    Ties for ``top_text`` go to the first string in code point order. ``other_count`` covers booleans, objects and lists
    that are not exploded. Rows are pre-aggregated by text value, so a free-text feature is distributed across all
    tasks.
    """
    if not has_typed_values(predictions):
        raise ValueError(
            "these predictions hold plain numbers, which summarize_features describes"
        )
    keys = ["endpoint_id", "kind", "name"]
    partial_aggs = exprs(
        "count(*) AS n",
        "count_if(is_null) AS n_nulls",
        "count(number) AS n_numbers",
        "sum(number) AS total",
        "min(number) AS low",
        "max(number) AS high",
    )
    final_aggs = exprs(
        "sum(n_nulls) AS null_count",
        "sum(n_numbers) AS number_count",
        "sum(IF(text IS NULL, 0, n)) AS text_count",
        f"IF(sum(n_numbers) > 0, {clamp('sum(total) / sum(n_numbers)', 'min(low)', 'max(high)')}, NULL) AS mean",
        "min(low) AS min_value",
        "max(high) AS max_value",
        "count(text) AS distinct_texts",
        "min_by(text, struct(-n, text)) FILTER (WHERE text IS NOT NULL) AS top_text",
        "sum(IF(text IS NULL, n - n_nulls - n_numbers, 0)) AS other_count",
    )
    return (
        named_values(predictions)
        .groupBy(*keys, "text")
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*final_aggs)
    )
