"""Map expressions that handle null maps and duplicate keys."""

from collections.abc import Sequence

from servewatch.functions import literal


def map_size(map_expr: str) -> str:
    """Return the number of entries, or null for a null map regardless of SQL mode."""
    return f"array_size(map_keys({map_expr}))"


def empty_if_null(map_expr: str) -> str:
    """Replace a null map with an empty map."""
    return f"coalesce({map_expr}, map())"


def null_if_empty(map_expr: str) -> str:
    """Replace an empty map with null."""
    return f"IF({map_size(map_expr)} > 0, {map_expr}, NULL)"


def filter_keys(map_expr: str, keys: Sequence[str]) -> str:
    """Filter a map to the given keys. Return null if none match."""
    allowed_keys = f"CAST(array({', '.join(map(literal, keys))}) AS array<string>)"
    return null_if_empty(
        f"map_filter({map_expr}, (key, _) -> array_contains({allowed_keys}, key))"
    )


def values_at(map_expr: str, keys: str) -> str:
    """Look up an array of distinct keys, with null for missing keys. Hash lookups keep this fast for large maps."""
    zipped_map = f"map_zip_with(map_from_arrays({keys}, {keys}), {empty_if_null(map_expr)}, (key, _, value) -> value)"
    return f"slice(map_values({zipped_map}), 1, array_size({keys}))"


def merge_maps(base: str, updates: str) -> str:
    """Merge two maps. On a key conflict the value from ``updates`` takes precedence, even if it is null."""
    updates = empty_if_null(updates)
    return f"map_concat(map_filter({empty_if_null(base)}, (key, _) -> NOT map_contains_key({updates}, key)), {updates})"


def zip_to_map(keys: str, values: str) -> str:
    """Zip two arrays into a map, truncating to the shorter array.

    Duplicate keys keep their last value. If either array is null, the result is an empty map.
    """
    length = f"least(array_size({keys}), array_size({values}))"
    paired_keys = f"slice({keys}, 1, {length})"
    paired_values = f"slice({values}, 1, {length})"
    last_value = (
        f"get({values}, {length} - int(array_position(reverse({paired_keys}), key)))"
    )
    return f"""CASE
        WHEN {keys} IS NULL OR {values} IS NULL THEN map()
        WHEN array_size(array_distinct({keys})) = array_size({keys})
            THEN map_from_arrays({paired_keys}, {paired_values})
        ELSE map_from_entries(transform(array_distinct({paired_keys}), key -> struct(key, {last_value})))
    END"""
