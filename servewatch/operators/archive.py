"""Views of archived predictions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from servewatch.functions import exprs, literal, named, quoted
from servewatch.functions.maps import empty_if_null, values_at
from servewatch.functions.numeric import is_finite
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import BATCH_KEY, PREDICTION_KEY


def deduplicate_predictions(archive: DataFrame) -> DataFrame:
    """Drop rows that were written more than once. A request resent under a new offset is not a duplicate."""
    return archive.dropDuplicates(list(PREDICTION_KEY))


def with_is_current(df: DataFrame, split_time: datetime) -> DataFrame:
    """Add ``is_current``, which is true if the event time is at or after ``split_time``."""
    return df.withColumn("is_current", col("event_time") >= split_time)


def feature_values(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``named_features`` into ``feature`` and ``value``, retaining ``keep_cols``."""
    return df.selectExpr(*keep_cols, "explode(named_features) AS (feature, value)")


def finite_feature_values(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``feature_values`` without null, NaN and infinite values."""
    return feature_values(df, keep_cols).filter(is_finite("value"))


def feature_values_with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    lookup_col: str,
    on: Sequence[str],
    keep_cols: Sequence[str] = (),
    spread_by: Sequence[str] = PREDICTION_KEY,
) -> DataFrame:
    """Return ``finite_feature_values`` with ``lookup_col`` from ``lookup``, inner-joined by ``on`` and feature.

    The join runs before the explode, so it shuffles one row per prediction instead of one per value. Both sides are
    sorted by feature name and matched by position, falling back to a key lookup only if the feature sets differ.
    """
    map_agg = f"map_from_entries(sort_array(collect_list(struct(feature, {lookup_col})))) AS details"
    joined = lookup_join(
        df, lookup.groupBy(*on).agg(*exprs(map_agg)), on, spread_by=spread_by
    )
    exploded = joined.selectExpr(
        "*", "posexplode(sort_array(map_entries(named_features))) AS (i, entry)"
    )
    lookup_expr = "IF(get(map_keys(details), i) = entry.key, map_values(details)[i], try_element_at(details, entry.key))"
    enriched = exploded.selectExpr(
        *on,
        *keep_cols,
        "entry.key AS feature",
        "entry.value AS value",
        f"{lookup_expr} AS {lookup_col}",
    )
    return enriched.filter(f"{is_finite('value')} AND {lookup_col} IS NOT NULL")


def explode_entities(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``entities`` into ``entity_key`` and non-null ``entity_value``, retaining ``keep_cols``."""
    return df.selectExpr(
        *keep_cols, "explode(entities) AS (entity_key, entity_value)"
    ).filter("entity_value IS NOT NULL")


def get_latest_batches(archive: DataFrame, by: str = "batch_timestamp") -> DataFrame:
    """The rows of each endpoint's newest batch; ``by="_metadata.file_modification_time"`` takes the last written."""
    batches = archive.selectExpr(*BATCH_KEY, f"{by} AS recency").distinct()
    latest_agg = exprs(
        "max_by(batch_timestamp, struct(recency, batch_timestamp)) AS batch_timestamp"
    )
    latest = materialize(batches.groupBy("endpoint_id").agg(*latest_agg))
    # Dynamic partition pruning requires a comparison filter on the lookup side, so add one that is always true.
    return lookup_join(
        archive,
        latest.filter("length(endpoint_id) >= 0"),
        BATCH_KEY,
        "left_semi",
        PREDICTION_KEY,
    )


def describe_batches(archive: DataFrame) -> DataFrame:
    """Summarise each batch: row count, distinct prediction, request and feature counts, and event time range."""
    batch_stats = archive.groupBy(*BATCH_KEY).agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT struct(seq, item, pos)) AS prediction_count",
            "count(DISTINCT request_id) AS request_count",
            "min(event_time) AS min_event_time",
            "max(event_time) AS max_event_time",
        )
    )
    feature_counts = (
        feature_values(archive, BATCH_KEY)
        .groupBy(*BATCH_KEY)
        .agg(*exprs("count(DISTINCT feature) AS features"))
    )
    summary = lookup_join(batch_stats, feature_counts, BATCH_KEY, "left")
    return summary.selectExpr(
        "* EXCEPT (features)", "int(coalesce(features, 0)) AS feature_count"
    )


def align_features(archive: DataFrame) -> DataFrame:
    """Add ``column_names``, the endpoint's sorted feature names, and the row's corresponding ``column_values``."""
    features = feature_values(archive, ["endpoint_id"]).drop("value").distinct()
    feature_names = features.groupBy("endpoint_id").agg(
        *exprs("sort_array(collect_list(feature)) AS column_names")
    )
    return (
        lookup_join(
            archive, materialize(feature_names), ["endpoint_id"], "left", PREDICTION_KEY
        )
        .withColumns(named(column_names="coalesce(column_names, array())"))
        .selectExpr(
            "*", f"{values_at('named_features', 'column_names')} AS column_values"
        )
    )


def to_name_value_records(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    unpack: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric ``fields`` into rows of ``name``, ``value`` and ``source`` field.

    Missing fields are skipped. Maps and structs listed in ``unpack`` are flattened to one row per member. On a name
    collision, the field listed later takes precedence.
    """
    fields = [field for field in fields if field in df.columns]
    map_exprs = (
        _to_map_expr(df.schema[field], unpack=field in unpack) for field in fields
    )
    override_conditions = [
        f"(place < {i} AND map_contains_key(maps[{i}], name))"
        for i in range(1, len(fields))
    ]
    return (
        df.selectExpr(
            *keys,
            f"CAST(array({', '.join(map_exprs)}) AS array<map<string, double>>) AS maps",
        )
        .selectExpr("*", "posexplode(maps) AS (place, entries)")
        .selectExpr("*", "explode(entries) AS (name, value)")
        .filter(f"NOT ({' OR '.join(['false', *override_conditions])})")
        .selectExpr(
            *keys,
            "name",
            "value",
            f"string(array({', '.join(map(literal, fields))})[place]) AS source",
        )
    )


def _to_map_expr(field: StructField, unpack: bool) -> str:
    column = quoted(field.name)
    if not unpack:
        members = {field.name: column}
    elif isinstance(field.dataType, StructType):
        members = {name: f"{column}.{quoted(name)}" for name in field.dataType.names}
    else:
        return empty_if_null(column)
    return (
        "map("
        + ", ".join(
            f"{literal(name)}, double({value})" for name, value in members.items()
        )
        + ")"
    )
