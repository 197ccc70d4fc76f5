"""Decode JSON messages that contain either a single inference event or an envelope of multiple events."""

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StructField, StructType

from servewatch.functions import named, quoted
from servewatch.functions.json_values import (
    LIST,
    MARKER,
    OBJECT,
    cast_parsed,
    has_member,
    get_member,
    parse_document,
    parse_objects,
    strict_cast,
)
from servewatch.scaling.sizing import repartition_small_input
from servewatch.schemas import EVENT_FIELDS

# Event fields whose JSON key differs from their column name.
_WIRE_KEYS = {"when_text": "when"}


def decode_messages(
    messages: DataFrame, event_fields: str = EVENT_FIELDS, keep_empty: bool = False
) -> DataFrame:
    """Decode the ``payload`` of batch or streaming messages into one row per event, preserving the message columns.

    An object with the keys ``headers`` and ``values`` is an envelope: a small table with one event per row.
    ``item`` is the event's index in its message. Fields of the wrong type become null. A payload or envelope row
    that is not an event produces a row with ``malformed`` set, so bad input never fails a job and is never dropped.
    Only the first event of a message keeps the ``payload``; ``has_siblings`` indicates whether there are others. With
    ``keep_empty``, an empty envelope produces a row with a null ``item``.
    """
    passthrough_cols = [*map(quoted, messages.columns), "item", "has_siblings"]
    event_schema = StructType.fromDDL(event_fields)
    raw_field_exprs = (
        f"{get_member('names', 'cells', _WIRE_KEYS.get(name, name))} AS {name}"
        for name in event_schema.names
    )
    typed_fields_sql = ", ".join(
        f"{_typed_field_sql(field)} AS {field.name}" for field in event_schema
    )
    return (
        _split_into_items(repartition_small_input(messages, by=["seq"]), keep_empty)
        .selectExpr(
            *passthrough_cols,
            "cells IS NULL AS malformed",
            f"{has_member('names', 'error')} AS has_error",
            *raw_field_exprs,
        )
        .selectExpr(
            "*", f"{parse_objects(list(filter(_is_object, event_schema)))} AS objects"
        )
        # A generator blocks predicate pushdown, so downstream filters reuse the typed fields instead of recasting.
        .selectExpr(
            *passthrough_cols, f"inline(array(struct(malformed, {typed_fields_sql})))"
        )
    )


def _split_into_items(messages: DataFrame, keep_empty: bool) -> DataFrame:
    """Normalize single events and envelope rows to two arrays of equal length, ``names`` and ``cells``."""
    passthrough_cols = list(map(quoted, messages.columns))
    headers_sql = f"from_json({get_member('names', 'cells', 'headers')}, '{LIST}')"
    rows_sql = f"IF(headers IS NULL, NULL, from_json({get_member('names', 'cells', 'values')}, '{LIST}'))"
    min_length_sql = "least(array_size(names), array_size(cells))"
    return (
        messages.selectExpr(
            *passthrough_cols, f"{parse_document('payload', OBJECT)} AS body"
        )
        .selectExpr(
            *passthrough_cols, "map_keys(body) AS names", "map_values(body) AS cells"
        )
        .selectExpr(
            "*",
            f"{has_member('names', 'headers')} AND {has_member('names', 'values')} AS is_envelope",
        )
        .selectExpr("*", f"IF(is_envelope, {headers_sql}, NULL) AS headers")
        .selectExpr(
            *passthrough_cols,
            "IF(is_envelope, headers, names) AS names",
            "IF(is_envelope, NULL, cells) AS own_cells",
            f"coalesce({rows_sql}, array(NULL)) AS rows",
        )
        .selectExpr("*", "array_size(rows) > 1 AS has_siblings")
        # An inner explode would make Spark infer a non-empty filter, which parses every payload a second time.
        .selectExpr("*", "posexplode_outer(rows) AS (item, row)")
        .filter(f"item IS NOT NULL OR {keep_empty}")
        .withColumns(named(payload="IF(item = 0, payload, NULL)"))
        .selectExpr("*", f"coalesce(own_cells, from_json(row, '{LIST}')) AS cells")
        .selectExpr(
            *passthrough_cols,
            "item",
            "has_siblings",
            *(f"slice({x}, 1, {min_length_sql}) AS {x}" for x in ("names", "cells")),
        )
    )


def _is_object(field: StructField) -> bool:
    return isinstance(field.dataType, StructType | MapType)


def _typed_field_sql(field: StructField) -> str:
    cast_sql = strict_cast(field.name, field.dataType)
    if _is_object(field):
        return f"IF(objects.misfit IS NULL, {cast_parsed(f'objects.{field.name}', field.dataType)}, {cast_sql})"
    if field.name == "error":
        # The presence of the key marks a failure, whatever its value. Non-string values are kept as JSON.
        return f"""IF(has_error, coalesce({cast_sql}, replace(error, '"{MARKER}', '"'), 'null'), NULL)"""
    return cast_sql
