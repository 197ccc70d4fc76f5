"""Strict JSON parsing.

Spark's JSON parser is lenient: it coerces any value to a string if the schema asks for one, and it ignores trailing
content. Validation must distinguish ``"12"`` from ``12``, so every string in a document, including keys, is prefixed
with ``MARKER`` before parsing. A value read as a string, called a *cell* here, is a JSON string if it starts with the
marker, and otherwise the raw JSON of a number, array or object. (Spark's variant type also preserves types, but
rejects duplicate keys.)
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from servewatch.functions import literal
from servewatch.functions.maps import zip_to_map
from servewatch.schemas import TYPED_VALUE

MARKER = "~"

# Schemas that parse one nesting level of a document into cells.
OBJECT = "map<string, string>"
LIST = "array<string>"

# An unterminated string matches to the end of the input, so a quote inside it cannot start a new match.
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Matches a flat numeric array, which can be split without invoking the JSON parser.
_NUMBER_LIST = r"^\[[-+.,\dE]++\]$"

# Each document is wrapped in an array ending in a sentinel, to verify that the parser consumed the whole input. The
# sentinel string has no marker, so input cannot forge it. Maps each schema to (sentinel JSON, SQL to read its string).
_SENTINELS = {
    OBJECT: ('{"end":"end"}', "try_element_at(found[1], 'end')"),
    LIST: ('["end"]', "get(found[1], 0)"),
}


def parse_document(text: str, schema: str) -> str:
    """Parse ``text`` as an ``OBJECT`` or ``LIST``. Return null on malformed JSON, type mismatch or trailing content."""
    sentinel, sentinel_lookup = _SENTINELS[schema]
    marked_json = f"""regexp_replace({text}, r'{_STRING}', '"{MARKER}$1')"""
    documents = f"from_json(concat('[', {marked_json}, ',{sentinel}]'), 'array<{schema}>', {_STANDARD_JSON})"
    return _bind_once(
        documents,
        "found",
        f"IF(array_size(found) = 2 AND {sentinel_lookup} = 'end', found[0], NULL)",
    )


def get_member(keys: str, cells: str, key: str) -> str:
    """Return the cell for the last occurrence of ``key`` in two parallel arrays, or null if the key is absent."""
    return f"get({cells}, array_size({cells}) - int(array_position(reverse({keys}), {literal(MARKER + key)})))"


def has_member(keys: str, key: str) -> str:
    """Check whether ``key`` is present in ``keys``, regardless of its value."""
    return f"array_contains({keys}, {literal(MARKER + key)})"


def strict_cast(cell: str, data_type: DataType) -> str:
    """Cast a cell to ``data_type``, returning null on a type mismatch. Integers are accepted as strings.

    Object members are validated individually, while a numeric array is null if any element is invalid. Any value can
    be cast to ``TYPED_VALUE``, but casting to a nested array of that type returns null unless the elements are arrays.
    """
    match data_type:
        case StringType():
            return rf"IF(startswith({cell}, '{MARKER}'), substr({cell}, 2), IF({cell} RLIKE r'^-?\d+$', {cell}, NULL))"
        case StructType() if data_type.simpleString() == TYPED_VALUE:
            return _to_typed_value(cell)
        case ArrayType(elementType=ArrayType(elementType=value_type)) if (
            value_type.simpleString() == TYPED_VALUE
        ):
            cells = f"from_json({cell}, 'array<{LIST}>')"
            return f"transform({cells}, vector -> transform(vector, cell -> {_to_typed_value('cell')}))"
        case StructType():
            cells = {
                name: get_member("map_keys(object)", "map_values(object)", name)
                for name in data_type.names
            }
            fields = (
                f"{strict_cast(cells[field.name], field.dataType)} AS {field.name}"
                for field in data_type
            )
            return _bind_once(
                f"from_json({cell}, '{OBJECT}')",
                "object",
                f"struct({', '.join(fields)})",
            )
        case MapType():
            return _to_typed_map(f"from_json({cell}, '{OBJECT}')", data_type.valueType)
        case ArrayType() if "string" in data_type.simpleString():
            return f"transform(from_json({cell}, '{LIST}'), cell -> {strict_cast('cell', data_type.elementType)})"
        case ArrayType():
            return f"from_json({cell}, '{data_type.simpleString()}')"
    return f"try_cast({cell} AS {data_type.simpleString()})"


def parse_objects(columns: Sequence[StructField]) -> str:
    """Fully parse cell columns expected to hold JSON objects into one struct, in a single pass.

    Parser initialization costs more than parsing a small object, and ``strict_cast`` repeats it per object and array.
    Pass the resulting fields to ``cast_parsed`` unless ``misfit`` is set, which indicates a type mismatch in a member.
    """
    members = (
        f"""'"{field.name}":', IF(startswith({field.name}, '{{'), {field.name}, 'null')"""
        for field in columns
    )
    document = "concat('{', " + ", ',', ".join(members) + ", '}')"
    schema = ", ".join(
        f"{field.name}: {_parsed_type(field.dataType)}" for field in columns
    )
    return f"from_json({document}, 'struct<{schema}, misfit: string>', map('columnNameOfCorruptRecord', 'misfit'))"


def cast_parsed(value: str, data_type: DataType) -> str:
    """Cast a ``value`` from ``parse_objects``, giving the same result as ``strict_cast`` on the original cell."""
    match data_type:
        case StructType() if data_type.simpleString() != TYPED_VALUE:
            fields = (
                f"{cast_parsed(f'{value}.`{MARKER}{field.name}`', field.dataType)} AS {field.name}"
                for field in data_type
            )
            return f"struct({', '.join(fields)})"
        case MapType():
            return _to_typed_map(value, data_type.valueType)
        case ArrayType() if "string" in data_type.simpleString():
            return f"transform({value}, cell -> {cast_parsed('cell', data_type.elementType)})"
        case ArrayType():
            return value
    return strict_cast(value, data_type)


def number_to_typed_value(number: str) -> str:
    """Wrap a number in a ``TYPED_VALUE`` struct."""
    return f"IF({number} IS NULL, NULL, CAST(struct({number}, NULL, NULL, NULL) AS {TYPED_VALUE}))"


def parse_string_array(text: str) -> str:
    """Parse a JSON array of strings. Return null unless ``text`` is an array containing only strings."""
    all_strings = (
        f"forall({parse_document(text, LIST)}, cell -> startswith(cell, '{MARKER}'))"
    )
    return f"IF({all_strings}, from_json({text}, 'array<string>'), NULL)"


def parse_string_map(text: str) -> str:
    """Parse a JSON object into a string map. Values other than strings and integers become null."""
    return _to_typed_map(parse_document(text, OBJECT), StringType())


def _parsed_type(data_type: DataType) -> str:
    """Return the parsing schema: the same nesting, with marked keys and cells for all values outside numeric arrays."""
    match data_type:
        case StructType() if data_type.simpleString() != TYPED_VALUE:
            return f"struct<{', '.join(f'`{MARKER}{field.name}`: {_parsed_type(field.dataType)}' for field in data_type)}>"
        case MapType():
            return OBJECT
        case ArrayType() if "string" in data_type.simpleString():
            return f"array<{_parsed_type(data_type.elementType)}>"
        case ArrayType():
            return data_type.simpleString()
    return "string"


def _to_typed_value(cell: str) -> str:
    """Convert a cell to a ``TYPED_VALUE`` based on its first character, so strings are never coerced to numbers."""

    def is_number_or_string(value: str) -> str:
        return f"contains('{MARKER}-0123456789', substr({value}, 1, 1))"

    def build_scalar_fields(value: str) -> str:
        is_text = f"startswith({value}, '{MARKER}')"
        number = f"try_cast({value} AS double)"
        return f"IF({is_text}, NULL, {number}) AS number, IF({is_text}, substr({value}, 2), NULL) AS text"

    def build_nested_value(list_expr: str, json_expr: str) -> str:
        return f"struct(NULL AS number, NULL AS text, {list_expr} AS list, {json_expr} AS json)"

    is_flat = f"forall(elements, one -> one IS NULL OR {is_number_or_string('one')})"
    list_value = build_nested_value(
        f"transform(elements, one -> IF(one IS NULL, NULL, struct({build_scalar_fields('one')})))",
        "NULL",
    )
    json_value = build_nested_value(
        "NULL", f"""regexp_replace({cell}, r'"{MARKER}{_STRING[1:]}', '"$1')"""
    )
    elements = f"""CASE
        WHEN {cell} RLIKE r'{_NUMBER_LIST}' THEN split(btrim({cell}, '[]'), ',')
        WHEN startswith({cell}, '[') THEN from_json({cell}, '{LIST}')
    END"""
    return f"""CASE
        WHEN {is_number_or_string(cell)} THEN struct({build_scalar_fields(cell)}, NULL AS list, NULL AS json)
        WHEN {cell} IS NOT NULL THEN {_bind_once(elements, "elements", f"IF({is_flat}, {list_value}, {json_value})")}
    END"""


def _to_typed_map(cells: str, value_type: DataType) -> str:
    """Convert a parsed JSON object to a typed map, deduplicating its keys."""
    has_duplicate_keys = (
        "array_size(array_distinct(map_keys(object))) < array_size(map_keys(object))"
    )
    entries = f"map_entries(IF({has_duplicate_keys}, {zip_to_map('map_keys(object)', 'map_values(object)')}, object))"
    typed_entry = (
        f"struct(substr(entry.key, 2), {strict_cast('entry.value', value_type)})"
    )
    return _bind_once(
        cells,
        "object",
        f"map_from_entries(transform({entries}, entry -> {typed_entry}))",
    )


def _bind_once(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
