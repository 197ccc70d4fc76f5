"""Track what has been ingested from a source, so that each row is ingested exactly once across all of its readers.

A ledger deduplicates at two levels. Fully ingested files are not reopened. Rows redelivered in another file or from a
stream are deduplicated by offset, against only those commits whose offset range overlaps theirs. As long as offsets
keep increasing, nothing overlaps and no stored keys are read. Duplicates within a batch are detected by counting
offsets, so a redelivered row is dropped whether it arrives in the same batch or a later one.

Offsets are counted and stored as bitmaps of 64-bit *words*. Adjacent offsets are usually read by the same task and
aggregated before the shuffle, so for dense offsets a ledger shuffles, writes and broadcasts one row per 64 offsets.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct, to_json

from servewatch.functions import exprs
from servewatch.runtime import filesystem
from servewatch.runtime.session import run_concurrently
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.sizing import fits_broadcast
from servewatch.sources.manifest_table import ManifestTable
from servewatch.sources.tables import StagedWrite, local_table

_FILES = "name string, uri string, size bigint, modified bigint"

_WORD = "shiftright(seq, 6) AS word"
_BIT = "shiftleft(1L, int(seq & 63))"


class SourceFile(NamedTuple):
    """Metadata for a source file: its identifying ``name``, URI, size in bytes and modification time."""

    name: str
    uri: str
    size: int
    modified: int

    @property
    def path(self) -> str:
        """The decoded, glob-escaped path to pass to Spark readers."""
        return filesystem.escape_glob(unquote(self.uri))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's files as ``SourceFile`` rows named by their full path, without opening them."""
    return describe_files(spark.read.format("binaryFile").load(path), "path")


def describe_files(listing: DataFrame, name_expr: str) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` listing to ``SourceFile`` rows named by the SQL in ``name_expr``."""
    modified_expr = "unix_micros(modificationTime) AS modified"
    return listing.selectExpr(
        f"{name_expr} AS name",
        "_metadata.file_path AS uri",
        "length AS size",
        modified_expr,
    )


class FileLedger:
    """Tracks fully ingested files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = ManifestTable(
            spark, f"{folder}/files", _FILES, position="modified"
        )

    def unseen(
        self, listing: DataFrame, max_files: int | None = None, may_change: bool = False
    ) -> list[SourceFile]:
        """Return the listed files that have not been ingested, optionally limited to the first ``max_files`` by name.

        Only those entries are collected to the driver. Raises ``ValueError`` if a file's size has changed since it was
        ingested. If ``may_change`` is set, a rewritten file is treated as new instead.
        """
        ingested = self.table.read()
        join_keys = ["name", "size", "modified"] if may_change else ["name", "size"]
        new_df = lookup_join(
            listing, ingested.select(*join_keys), join_keys, "left_anti"
        )
        new_df = lookup_join(
            new_df,
            ingested.selectExpr("name", "true AS was_taken").distinct(),
            ["name"],
            "left",
        )
        new_files = (
            new_df if max_files is None else new_df.orderBy("name").limit(max_files)
        ).collect()
        if not may_change and (
            changed := [file.name for file in new_files if file.was_taken]
        ):
            raise ValueError(
                f"{changed[0]} has changed since it was read; new rows must come in new files"
            )
        return sorted(
            SourceFile(*(file[field] for field in SourceFile._fields))
            for file in new_files
        )

    def stage(self, files: Sequence[SourceFile], label: str) -> StagedWrite:
        """Stage ledger entries for ``files`` as part of a transaction."""
        return self.table.stage(local_table(self.spark, files, _FILES), label)

    def record(self, files: Sequence[SourceFile], label: str) -> None:
        """Record ``files`` in a standalone commit. Idempotent per label."""
        self.table.append(local_table(self.spark, files, _FILES), label)
        self.tidy()

    def tidy(self) -> None:
        """Compact the ledger's own data files."""
        self.table.tidy(lambda df: df.hint("rebalance"))


class IntakeLedger:
    """Tracks the ``files`` and ``offsets`` ingested from one source. Rows with the same ``seq`` are ingested together.

    Each entry holds one bitmap word in ``bits`` and its highest offset in ``seq``. If ``bits`` is null, the entry
    covers only that offset.
    """

    SCHEMA = "seq bigint, bits bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.files = FileLedger(spark, folder)
        self.offsets = ManifestTable(
            spark, f"{folder}/offsets", self.SCHEMA, position="seq", optional=["bits"]
        )

    def last_offset(self) -> int | None:
        """Return the highest offset ingested so far."""
        return max((part.high for part in self.offsets.parts()), default=None)

    def unseen(self, df: DataFrame) -> DataFrame | None:
        """Return the rows that have not been ingested, or None if there are none.

        Rows are deduplicated on ``seq``, plus ``item`` if that column is present. If duplicates differ in other
        columns, one of them is chosen deterministically.
        """
        spark = df.sparkSession
        (low, high), candidate_offsets = run_concurrently(
            spark, lambda: offset_range(df), lambda: self._repeated(df)
        )
        if low is None:
            return None
        new_df = (
            df
            if candidate_offsets is None
            else materialize(_deduplicate(df, candidate_offsets))
        )
        end_of_word = high | 63
        if not self.offsets.parts(low, end_of_word):
            return new_df
        new_df = materialize(
            self._without(new_df, self.offsets.read(low, end_of_word)).select(
                *df.columns
            )
        )
        return None if new_df.isEmpty() else new_df

    def stage(self, df: DataFrame, label: str) -> StagedWrite:
        """Stage ledger entries for the rows returned by ``unseen`` as part of a transaction."""
        return self.offsets.stage(self._entries(df), label)

    def tidy(self) -> None:
        """Compact the ledger's indexes."""
        self.files.tidy()
        self.offsets.tidy()

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*exprs(_WORD)).agg(
            *exprs("max(seq) AS seq", f"bit_or({_BIT}) AS bits")
        )

    def _repeated(self, df: DataFrame) -> DataFrame | None:
        """Return all offsets in words that contain duplicates (more rows than set bits), or None if there are none."""
        by_word = df.groupBy(*exprs(_WORD), *_event_key(df)[1:])
        dup_words = by_word.agg(
            *exprs("count(*) AS n_rows", f"bit_or({_BIT}) AS bits")
        ).filter("n_rows > bit_count(bits)")
        offsets = dup_words.selectExpr(
            "bits", "explode(sequence(word * 64, word * 64 + 63)) AS seq"
        )
        return (
            None
            if dup_words.isEmpty()
            else materialize(
                offsets.filter(f"bits & {_BIT} != 0").select("seq").distinct()
            )
        )

    def _without(self, df: DataFrame, ingested: DataFrame) -> DataFrame:
        bitmaps = ingested.groupBy(*exprs(_WORD)).agg(
            *exprs(f"bit_or(coalesce(bits, {_BIT})) AS bits")
        )
        joined = lookup_join(
            df.selectExpr("struct(*) AS offered", "seq", _WORD),
            bitmaps,
            ["word"],
            "left",
        )
        return joined.filter(f"coalesce(bits, 0) & {_BIT} = 0").select("offered.*")


class CopyLedger(IntakeLedger):
    """Ledger for predictions, which may contain valid duplicates. Each occurrence is ingested once, even if late.

    The input to ``unseen`` must therefore include every occurrence of each row, including those already ingested.
    """

    SCHEMA = "seq bigint, place struct<item: int, pos: int>, copies bigint"
    _KEY = ("seq", "place")

    def _entries(self, df: DataFrame) -> DataFrame:
        return (
            _with_item_position(df)
            .groupBy(*self._KEY)
            .agg(*exprs("count(*) AS copies"))
        )

    def _repeated(self, df: DataFrame) -> None:
        return None

    def _without(self, df: DataFrame, ingested: DataFrame) -> DataFrame:
        deltas = self._entries(df).union(ingested.selectExpr(*self._KEY, "-copies"))
        pending = materialize(
            deltas.groupBy(*self._KEY)
            .agg(*exprs("sum(copies) AS copies"))
            .filter("copies > 0")
        )
        deduplicated = lookup_join(
            _with_item_position(df), pending, self._KEY
        ).dropDuplicates(list(self._KEY))
        return deduplicated.selectExpr("*", "explode(sequence(1, copies))")


def offset_range(df: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum ``seq``. Raises ``ValueError`` if any ``seq`` is null."""
    low, high, n_missing = df.selectExpr(
        "min(seq)", "max(seq)", "count_if(seq IS NULL)"
    ).first()
    if n_missing:
        raise ValueError(
            f"{n_missing} rows have no seq; files without offsets are read as event logs"
        )
    return low, high


def _event_key(df: DataFrame) -> list[str]:
    return ["seq", "item"] if "item" in df.columns else ["seq"]


def _deduplicate(df: DataFrame, candidate_offsets: DataFrame) -> DataFrame:
    """Deduplicate by event key, using map-side aggregation to reduce the shuffle.

    If ``candidate_offsets`` is small enough to broadcast, only rows with those offsets are shuffled.
    """

    def drop_duplicates(candidates: DataFrame) -> DataFrame:
        min_row = min_by(struct("*"), to_json(struct("*"), {"timeZone": "UTC"})).alias(
            "kept"
        )
        return candidates.groupBy(*_event_key(df)).agg(min_row).select("kept.*")

    if not fits_broadcast(candidate_offsets):
        return drop_duplicates(df)
    unique_df, candidates = (
        lookup_join(df, candidate_offsets, ["seq"], how)
        for how in ("left_anti", "left_semi")
    )
    return drop_duplicates(candidates.select(*df.columns)).unionByName(unique_df)


def _with_item_position(df: DataFrame) -> DataFrame:
    return df.withColumn("place", struct("item", "pos"))
