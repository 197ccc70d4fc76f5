"""Incremental secret scanning backed by a ledger, using only built-in DataFrame functions.

Most versions in a history repeat content that was seen before, under another path or in an earlier run. Each text is
therefore treated as a *blob* addressed by its SHA-256. A ledger records which rule versions have scanned each blob and
what they found, so a run scans only the missing (blob, rule version) pairs. The ledger stores offsets, never secrets.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    expr,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from servewatch.llm.columns import (
    replace_spans,
    merge_spans,
    text_or_empty,
    with_lookup_columns,
)
from servewatch.llm.hash_set import HashSet
from servewatch.runtime import filesystem
from servewatch.runtime.workspace import materialize, scratch_space
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.sizing import fits_broadcast


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret from the leftmost non-overlapping matches of a Java regular expression.

    The secret is capture ``group``, which must end where the match ends. Secrets shorter than ``min_length`` are
    dropped. ``keyword`` is a prefilter: every match must contain it, and blobs without it skip the regex search.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""

    @property
    def version(self) -> str:
        """An identifier that changes with the rule or the finding schema, forcing a rescan of every blob."""
        return f"{self.kind}@{hashlib.sha256(repr((astuple(self), _FINDING)).encode()).hexdigest()[:12]}"


# Generic secrets: credential assignments, access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18, keyword="AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

_BEGIN, _END = (
    rf"-{{4,5}} ?{marker} [A-Z0-9 ]{{0,40}}PRIVATE KEY(?: BLOCK)? ?-{{4,5}}"
    for marker in ("BEGIN", "END")
)

# Stop at the next PEM marker of any type, so each span of text is searched from only one BEGIN marker.
_UNTIL_PEM_MARKER = r"(?:[^-]++|-(?!-{3,4} ?(?:BEGIN|END) ))*+"

# Key lines as they appear in files, source code and JSON, where they may be separated by escapes, quotes and comment
# markers.
_LINE_SEPARATOR = (
    r"""(?:\\++[nrt"]|[\s"'`#>*;]|(?<=[\s"'])(?:\+|//)(?=[\s"'])|\\(?=[\r\n]))*+"""
)
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/|\\u00[23][bBdDfF])"
_HEADER = r"[A-Z][A-Za-z-]{2,20}: [^\r\n\\]{0,200}+(?=[\r\n\\])"
_KEY_LINE = rf"""{_BASE64}{{16,}}+|{_BASE64}++(?= *+(?:[\r\n\\"'`…\[]|\.\.\.|----|$))"""

# A full-length line also matches after a short arbitrary prefix, such as a log line prefix.
_FULL_LINE = f"{_BASE64}{{40,}}+"
_NEXT_LINE = (
    rf"(?:(?!----)[\s\S]){{0,160}}?{_FULL_LINE}|{_LINE_SEPARATOR}(?:{_KEY_LINE})"
)

# A key spans everything from its BEGIN marker to its END marker. If one marker is missing, the match extends from the
# other for as long as the text looks like a key. The last alternative captures no secret: it consumes base64 that has
# no END marker, which the regex engine would otherwise rescan from every character.
_COMPLETE_KEY = f"{_BEGIN}{_UNTIL_PEM_MARKER}{_END}"
_KEY_WITHOUT_END = f"{_BEGIN}(?:{_LINE_SEPARATOR}{_HEADER})*+(?:{_NEXT_LINE})++"
_BASE64_LINES = f"{_FULL_LINE}(?:{_LINE_SEPARATOR}(?:{_KEY_LINE}))*+"
_PRIVATE_KEY = f"({_COMPLETE_KEY}|{_KEY_WITHOUT_END}|{_BASE64_LINES}{_LINE_SEPARATOR}{_END})|{_BASE64_LINES}"

# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}", keyword="_"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    SecretRule("google", r"AIza[\w-]{35}", keyword="AIza"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}", keyword="k_live_"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", keyword=".eyJ"
    ),
    SecretRule(
        "bearer",
        r"Bearer\x20+([\w.~+/-]+=*)",
        group=1,
        min_length=20,
        keyword="Bearer ",
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, keyword="://"
    ),
    SecretRule("private_key", _PRIVATE_KEY, group=1, keyword="PRIVATE KEY"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_FINDING = "struct<rule: string, start: int, end: int, byte_start: int, byte_end: int, match_start: int>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<string>, findings array<{_FINDING}>"


class BlobLedger:
    """An append-only table of the rule versions applied and their findings, per run and blob."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        filesystem.make_folder(self.spark, f"{self.path}/runs")
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self.path}/runs", recursiveFileLookup=True
        )

    def update(
        self, versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Each run is committed atomically, so a failed run leaves the ledger unchanged.
        """
        blobs = versions.select(
            _blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        with scratch_space(self.spark):
            scan_status = materialize(self._due(blobs, rules))
            n_pairs = scan_status.agg(F.sum(size("rules"))).first()[0] or 0
            if n_pairs:
                run_id = uuid.uuid4().hex
                _scan_blobs(
                    _join_blob_text(scan_status, blobs, rules), rules
                ).write.parquet(f"{self.path}/_staging-{run_id}")
                filesystem.rename(
                    self.spark,
                    f"{self.path}/_staging-{run_id}",
                    f"{self.path}/runs/{run_id}",
                )
        return n_pairs

    def findings(self, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
        """Return the ``secrets`` of each blob with findings for these rules, sorted by start and then rule order."""
        rank = array_position(
            _string_array_literal([rule.version for rule in rules]), col("rule")
        ).cast("int")
        ranked = (
            self.read()
            .select("blob_id", inline("findings"))
            .withColumn("rank", rank)
            .filter("rank > 0")
        )
        kind = element_at(
            _string_array_literal([rule.kind for rule in rules]), col("rank")
        ).alias("kind")
        secret = struct(
            kind, "start", "end", "byte_start", "byte_end", "match_start"
        ).alias("secret")
        # Deduplicate with collect_set, because concurrent runs may record the same blob.
        sorted_findings = sort_array(collect_set(struct("start", "rank", secret)))
        return ranked.groupBy("blob_id").agg(sorted_findings["secret"].alias("secrets"))

    def _due(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each input blob's number of ``copies`` and the ``rules`` that have not scanned it yet."""
        requested = blobs.select("blob_id", lit(True).alias("asked"))
        combined = requested.unionByName(
            self.read().select("blob_id", "rules"), allowMissingColumns=True
        )
        missing = array_except(
            _string_array_literal([rule.version for rule in rules]),
            flatten(collect_list("rules")),
        )
        per_blob = combined.groupBy("blob_id").agg(
            count("asked").alias("copies"), missing.alias("rules")
        )
        return per_blob.filter("copies > 0")


def scan_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column to ``versions``.

    Each secret has a ``kind``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``.
    ``match_start`` is the code point offset of the full regex match, which may begin at the variable name in an
    assignment, for example. Secrets are sorted by start and then rule order, and different kinds may overlap. Null and
    empty texts have no secrets. Duplicate rows are scanned once and all reported.

    ``path_columns`` identify a version, such as path and commit, and are used to spread skewed blobs across tasks.
    Texts without secrets bypass the join with the findings.
    """
    ledger.update(versions, rules)
    findings = materialize(ledger.findings(rules))

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {"secrets": coalesce(match["secrets"], array())}

    if fits_broadcast(findings):
        return with_lookup_columns(versions, _blob_id(), findings, build_output_columns)
    candidates, clean = _split_by_blob(versions, findings)
    joined = with_lookup_columns(
        candidates, _blob_id(), findings, build_output_columns, path_columns
    )
    return joined.union(clean.withColumn("secrets", array()))


def redact_secrets(scanned: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the ``secrets`` in ``text`` with ``mask``, merging overlaps. Other texts and nulls are unchanged."""
    spans = merge_spans(col("secrets.byte_start"), col("secrets.byte_end"))
    redacted = when(
        size("secrets") > 0, replace_spans(col("text"), spans, mask)
    ).otherwise(col("text"))
    return scanned.withColumn("text", redacted)


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _split_by_blob(
    texts: DataFrame, blob_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose blob may be in ``blob_ids`` and those whose blob definitely is not."""
    return HashSet(blob_ids.select(xxhash64("blob_id"))).split(
        texts, xxhash64(_blob_id())
    )


def _join_blob_text(
    scan_status: DataFrame, blobs: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row, including the text, for each blob with pending rules.

    If few blobs are pending, no other text is shuffled. If many are pending, most are new and unique, and those are
    scanned without a shuffle.
    """
    pending = materialize(scan_status.filter("size(rules) > 0").drop("copies"))

    def deduplicate_pending(texts: DataFrame) -> DataFrame:
        if fits_broadcast(pending):
            texts = lookup_join(texts, pending, ["blob_id"], "left_semi")
        return lookup_join(texts.dropDuplicates(["blob_id"]), pending, ["blob_id"])

    all_rules = array_distinct(_string_array_literal([rule.version for rule in rules]))
    seen_or_duplicate, new_unique = _split_by_blob(
        blobs, scan_status.filter((col("copies") > 1) | (col("rules") != all_rules))
    )
    return deduplicate_pending(seen_or_duplicate).unionByName(
        new_unique.withColumn("rules", all_rules)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs into ledger entries. Spark does not report match offsets, so they are running sums of lengths."""
    match_lengths = flatten(array(*map(_steps, dict.fromkeys(rules))))
    matches = blobs.select("blob_id", "rules", inline_outer(match_lengths))
    window_spec = (
        Window.partitionBy("blob_id", "rule")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumns(
        {
            "end": F.sum("chars").over(window_spec).cast("int"),
            "byte_end": F.sum("bytes").over(window_spec).cast("int"),
        }
    )
    offsets_sql = "end - secret_chars AS start, end, byte_end - secret_bytes AS byte_start, byte_end"
    finding = expr(f"struct(rule, {offsets_sql}, end - match_chars AS match_start)")
    return with_offsets.groupBy("blob_id", "rules").agg(
        collect_list(when(col("counts"), finding)).alias("findings")
    )


def _steps(rule: SecretRule) -> Column:
    """For each match of a pending rule, return its end relative to the previous end, its length and secret length."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("skipped"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("index"),
            (length(part["skipped"]) + length(part["match"])).alias("chars"),
            (octet_length(part["skipped"]) + octet_length(part["match"])).alias(
                "bytes"
            ),
            length(part["match"]).alias("match_chars"),
            length(part["secret"]).alias("secret_chars"),
            octet_length(part["secret"]).alias("secret_bytes"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    rule_applies = (
        array_contains("rules", rule.version)
        & text.contains(rule.keyword)
        & text.rlike(rule.pattern)
    )
    return when(rule_applies, transform(parts, measure_match)).otherwise(array())
