"""Profile documents: YAML or JSON text that maps each feature to ``{count, mean, std, min, max, hist}``.

``hist`` is a pair of lists: bin counts and bin edges. The mapping may be nested under a ``feature_stats`` key.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from servewatch.runtime.workspace import materialize
from servewatch.scaling.sizing import repartition_small_input

OUTER_KEY = "feature_stats"

# The YAML library builds documents recursively in C, so nesting deeper than this could crash the task.
_MAX_DEPTH = 10_000

# Limit on the text parsed at a time, since the resulting Python objects take many times more memory.
BYTES_PER_CHUNK = 2**20

_HISTOGRAMS = pa.list_(
    pa.struct(
        {
            "feature": pa.string(),
            "counts": pa.list_(pa.int64()),
            "edges": pa.list_(pa.float64()),
            "stated_count": pa.int64(),
        }
    )
)


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as rows of ``path``, ``syntax`` and ``body``. All but ``*.json`` count as YAML."""
    file_path = col("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        file_path.alias("path"),
        when(file_path.endswith(".json"), "json").otherwise("yaml").alias("syntax"),
        col("value").alias("body"),
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with ``histograms`` sorted by feature name, or with an error in ``problem`` if parsing fails.

    Spark has no YAML reader, so this step runs in Python, on Arrow batches.
    """
    result_fields = [
        StructField("histograms", from_arrow_type(_HISTOGRAMS)),
        StructField("problem", StringType()),
    ]
    passthrough_schema = documents.drop("body").schema
    return repartition_small_input(documents, by=passthrough_schema.names).mapInArrow(
        _parse_batches, StructType(passthrough_schema.fields + result_fields)
    )


def import_documents(documents: DataFrame) -> DataFrame:
    """Parse each document once and materialize the result, because parsing costs more than all downstream steps."""
    return materialize(parse_documents(documents))


def to_documents(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize ``profile_features`` rows to one JSON ``body`` per key, in the format ``parse_documents`` reads."""
    stats = expr("""named_struct(
        'count', value_count, 'mean', mean, 'std', std, 'min', min_value, 'max', max_value,
        'hist', array(CAST(counts AS variant), CAST(edges AS variant))
    )""")
    features = map_from_entries(collect_list(struct("feature", stats)))
    body = to_json(struct(features.alias(OUTER_KEY)), {"ignoreNullFields": "false"})
    return profiles.groupBy(*keys).agg(lit("json").alias("syntax"), body.alias("body"))


class _InvalidProfileError(Exception):
    """Raised when a syntactically valid document is not a valid profile."""


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``BYTES_PER_CHUNK`` of text. A larger document gets its own chunk."""
    for batch in batches:
        start, chunk_bytes = 0, 0
        for row_index, size in enumerate(
            pc.binary_length(batch["body"]).fill_null(0).to_pylist()
        ):
            if row_index > start and chunk_bytes + size > BYTES_PER_CHUNK:
                yield batch[start:row_index]
                start, chunk_bytes = row_index, 0
            chunk_bytes += size
        yield batch[start:]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches_by_size(batches):
        syntaxes = batch["syntax"].to_pylist()
        loaders = {
            "json": json.loads,
            "yaml": _yaml_loader() if "yaml" in syntaxes else None,
        }
        parsed = [
            _parse(body, loaders.get(syntax))
            for body, syntax in zip(batch["body"].to_pylist(), syntaxes)
        ]
        yield (
            batch.drop_columns("body")
            .append_column(
                "histograms",
                pa.array([histograms for histograms, _ in parsed], _HISTOGRAMS),
            )
            .append_column(
                "problem", pa.array([error for _, error in parsed], pa.string())
            )
        )


def _parse(
    body: str | None, loader: Callable[[str], object] | None
) -> tuple[list | None, str | None]:
    if not body:
        return None, "empty body"
    if loader is None:
        return None, "unknown syntax"
    try:
        profile = loader(body)
        if isinstance(profile, dict) and list(profile) == [OUTER_KEY]:
            profile = profile[OUTER_KEY]
        if not isinstance(profile, dict) or not profile:
            raise _InvalidProfileError("not a mapping of features")
        return [_parse_histogram(name, profile[name]) for name in sorted(profile)], None
    except _InvalidProfileError as error:
        return None, str(error)
    except RecursionError:
        return None, "nested too deeply"
    except (ValueError, OverflowError):
        return None, "broken syntax"


def _parse_histogram(name: str, stats: object) -> tuple:
    match stats:
        case {"hist": [[_, *_] as counts, [_, *_] as edges]}:
            if not all(
                _is_int64_value(count) and count >= 0 for count in counts
            ) or not _is_int64_value(sum(counts)):
                raise _InvalidProfileError(
                    f"the counts of {name!r} are not whole numbers of at least 0"
                )
            if not all(type(edge) in (int, float) for edge in edges):
                raise _InvalidProfileError(f"the edges of {name!r} are not numbers")
            stated_count = stats.get("count")
            stated_count = int(stated_count) if _is_int64_value(stated_count) else None
            # Encode here so that a name with invalid Unicode fails only this document.
            return (
                name.encode(),
                list(map(int, counts)),
                list(map(float, edges)),
                stated_count,
            )
    raise _InvalidProfileError(f"{name!r} has no hist of counts and edges")


def _is_int64_value(value: object) -> bool:
    return type(value) in (int, float) and abs(value) < 2**63 and value == int(value)


def _yaml_loader() -> Callable[[str], object]:
    """Build a safe loader that keeps keys as strings (a feature may be named ``no``) and reads ``1e-05`` as a float."""
    try:
        import yaml
    except ImportError as import_error:
        raise ImportError(
            "reading YAML profiles needs PyYAML on the executors"
        ) from import_error

    class Loader(getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
        def construct_mapping(self, node, deep=False):
            self.flatten_mapping(node)
            for key, _ in node.value:
                key.tag = self.DEFAULT_SCALAR_TAG
            return super().construct_mapping(node, deep)

    exponent_pattern = re.compile(r"[-+]?(\d+\.?\d*|\.\d+)[eE][-+]?\d+$")
    Loader.add_implicit_resolver(
        "tag:yaml.org,2002:float", exponent_pattern, list("-+.0123456789")
    )

    def exceeds_max_depth(body: str) -> bool:
        """Check the nesting depth. Each level needs an indicator character, so skip parsing if there are few."""
        if sum(map(body.count, "[{-?:")) <= _MAX_DEPTH:
            return False
        events = yaml.parse(body, Loader)
        depth_deltas = (
            isinstance(e, yaml.CollectionStartEvent)
            - isinstance(e, yaml.CollectionEndEvent)
            for e in events
        )
        return any(depth > _MAX_DEPTH for depth in accumulate(depth_deltas))

    def load(body: str) -> object:
        try:
            if exceeds_max_depth(body):
                raise RecursionError("nested too deeply")
            return yaml.load(body, Loader)
        except (yaml.YAMLError, LookupError, TypeError, AttributeError) as error:
            # PyYAML raises built-in exceptions when a value does not match its explicit tag.
            raise ValueError(error) from error

    return load
