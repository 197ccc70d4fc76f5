"""Point-in-time URL filtering: each capture is checked against the list entries active when it was fetched.

Lists are given as a change log with these columns:

- ``list_name``;
- ``kind`` and ``pattern``: a ``domain`` with its subdomains, a ``prefix`` (a host and whole path segments), or an exact
  ``url`` with its query;
- ``action``: ``block``, ``allow``, or ``remove`` to delete the entry from the list;
- ``effective_at`` and a nullable ``expires_at``.

URL matching ignores the scheme, user info, port, fragment and empty path segments. Hosts are lowercased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    inline,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from servewatch.llm.columns import bind, with_lookup_columns
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join

# Ordered from least to most specific.
KINDS = ("domain", "prefix", "url")
# Ordered from lowest to highest precedence.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:]++)(?::\d*+)?(?=[/?#]|\s*$)([^?#]*)(\?[^#]+)?"
)
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_MICROS_PER_DAY = 86_400 * 10**6


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per entry and validity interval ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended.

    A change applies until the next change to the same list entry, or until it expires. For equal timestamps, precedence
    is ``block``, ``allow``, ``remove``, with ties going to the later expiry; duplicates count once. Changes without a
    timestamp, a parseable pattern, or a known kind and action are ignored. A null ``list_name`` is a list of its own.
    """
    entries = changes.select(
        "list_name",
        bind(_parse_url(col("pattern")), _entry_key).alias("entry"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("strength"),
        _to_epoch_micros("effective_at").alias("start"),
        coalesce(_to_epoch_micros("expires_at"), lit(_MAX_TIMESTAMP_MICROS)).alias(
            "expiry"
        ),
    ).filter("entry IS NOT NULL AND strength > 0 AND start IS NOT NULL")
    deduped = entries.groupBy("list_name", "entry", "start").agg(
        F.max(struct("strength", "expiry")).alias("winner")
    )
    deduped = deduped.withColumn("day", _to_epoch_day("start"))

    # Look for the next change within the day and then across days, so no task holds an entry's full history.
    entry_window = Window.partitionBy("list_name", "entry")
    day_starts = deduped.groupBy("list_name", "entry", "day").agg(
        F.min("start").alias("first")
    )
    next_starts = day_starts.withColumn(
        "start", lead("first").over(entry_window.orderBy("day"))
    ).drop("first")
    day_window = Window.partitionBy("list_name", "entry", "day").orderBy(
        asc_nulls_last("start")
    )
    return (
        deduped.unionByName(next_starts, allowMissingColumns=True)
        .withColumn("end", least(lead("start").over(day_window), "winner.expiry"))
        .withColumn("action", element_at(lit(list(ACTIONS)), col("winner.strength")))
        .filter("action != 'remove' AND start < end")
        .selectExpr(
            "list_name",
            "entry.*",
            "action",
            "timestamp_micros(start) AS valid_from",
            f"timestamp_micros(nullif(end, {_MAX_TIMESTAMP_MICROS})) AS valid_to",
        )
    )


def filter_urls(
    captures: DataFrame, changes: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Evaluate ``captures`` (``url``, ``fetched_at``) against the lists as of each ``fetched_at``.

    Adds ``verdict``, ``kept``, ``n_active`` (the number of matching active entries), and the winning entry's
    ``list_name``, ``matched_kind``, ``matched_pattern``, ``valid_from`` and ``valid_to``. The most specific entry
    wins. Ties go to ``block``, then to the list name that sorts last.

    The verdict is ``block``, ``allow``, ``unlisted``, or ``unreadable`` if the timestamp is null or the URL is null or
    has no host; ``kept`` is true for ``allow`` and ``unlisted``. Duplicate captures are evaluated once and all are
    returned. Heavily duplicated captures are spread across tasks by ``id_column`` to avoid skew.
    """
    intervals = materialize(validity_intervals(changes))
    capture_key = struct(
        _parse_url(col("url")).alias("address"),
        _to_epoch_micros("fetched_at").alias("time"),
    )
    is_valid = capture_key["address"].isNotNull() & capture_key["time"].isNotNull()
    distinct_captures = (
        captures.filter(is_valid).select(capture_key.alias("capture")).distinct()
    )
    decisions = materialize(
        _join_active_intervals(
            materialize(_explode_lookup_keys(distinct_captures, intervals)), intervals
        )
    )

    def build_verdict_columns(decision: Column) -> dict[str, Column]:
        entry = decision["entry"]
        verdict = when(is_valid, coalesce(entry["action"], lit("unlisted"))).otherwise(
            "unreadable"
        )
        return {
            "verdict": verdict,
            "kept": verdict.isin("allow", "unlisted"),
            "n_active": coalesce(decision["n_active"], lit(0)),
            "list_name": entry["list_name"],
            "matched_kind": entry["kind"],
            "matched_pattern": entry["pattern"],
            "valid_from": entry["valid_from"],
            "valid_to": entry["valid_to"],
        }

    return with_lookup_columns(
        captures, capture_key, decisions, build_verdict_columns, [id_column]
    )


def _to_epoch_micros(column: str) -> Column:
    return unix_micros(col(column).try_cast("timestamp"))


def _to_epoch_day(micros: str) -> Column:
    return expr(f"{micros} DIV {_MICROS_PER_DAY}")


def _parse_url(url: Column) -> Column:
    """Parse a URL into a struct of host ``labels``, path ``segments`` and ``query``, or null if it has no host."""
    host, path, query = (
        trim(regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2, 3)
    )
    labels = array_remove(split(lower(host), r"\."), "")
    parts = (
        labels.alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
        query.alias("query"),
    )
    return when(size(labels) > 0, struct(*parts))


def _match_key(kind: str, address: Column, depth: Column) -> Column:
    """Build the join key for ``kind`` from a URL's last ``depth`` host labels or first ``depth`` path segments."""
    host = concat_ws(".", address["labels"])
    prefix = concat_ws("/", host, F.slice(address["segments"], 1, depth))
    patterns = {
        "domain": concat_ws(".", F.slice(address["labels"], -depth, depth)),
        "prefix": prefix,
        "url": concat(prefix, address["query"]),
    }
    return struct(
        lit(kind).alias("kind"), patterns[kind].alias("pattern"), depth.alias("depth")
    )


def _full_depth(kind: str, address: Column) -> Column:
    return size(address["labels" if kind == "domain" else "segments"])


def _entry_key(address: Column) -> Column:
    keys = [
        when(col("kind") == kind, _match_key(kind, address, _full_depth(kind, address)))
        for kind in KINDS
    ]
    return when(address.isNotNull(), coalesce(*keys))


def _explode_lookup_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into its candidate join keys, up to the maximum depth found in the lists."""
    max_depth_by_kind = dict(intervals.groupBy("kind").agg(F.max("depth")).collect())
    address = col("capture.address")

    def build_keys(kind: str, min_depth: int) -> Column:
        max_depth = least(
            _full_depth(kind, address), lit(max_depth_by_kind.get(kind, min_depth))
        )
        return transform(
            sequence(lit(min_depth), max_depth),
            lambda depth: _match_key(kind, address, depth),
        )

    keys = concat(
        build_keys("domain", 1),
        build_keys("prefix", 0),
        array(_match_key("url", address, _full_depth("url", address))),
    )
    return captures.select(
        "capture", _to_epoch_day("capture.time").alias("day"), inline(keys)
    ).drop("depth")


def _join_active_intervals(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find each capture's winning entry with an as-of join, joining only intervals that overlap the capture's day."""
    start = "unix_micros(valid_from)"
    end = f"coalesce(unix_micros(valid_to), {_MAX_TIMESTAMP_MICROS})"
    distinct_keys = lookups.select("kind", "pattern", "day").distinct()
    daily_intervals = lookup_join(
        intervals, distinct_keys, ["kind", "pattern"], spread_by=["valid_from"]
    )
    daily_intervals = materialize(
        daily_intervals.filter(
            col("day").between(_to_epoch_day(start), _to_epoch_day(end))
        )
    )
    candidates = lookup_join(
        lookups, daily_intervals, ["kind", "pattern", "day"], spread_by=["capture"]
    )
    active = candidates.filter(f"{start} <= capture.time AND capture.time < {end}")
    specificity = array_position(lit(list(KINDS)), col("kind")).alias("specificity")
    entry = struct(
        specificity,
        "depth",
        "action",
        "list_name",
        "kind",
        "pattern",
        "valid_from",
        "valid_to",
    )
    return active.groupBy("capture").agg(
        F.max(entry).alias("entry"), count("*").alias("n_active")
    )
