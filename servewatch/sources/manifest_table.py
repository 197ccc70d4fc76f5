"""An appendable table with a two-level index for cheap reads, and support for compacting commits.

The lower level has one row per partition folder and is only ever processed by Spark. The upper level (see ``manifest``)
prunes most of those rows without reading them, using a table-defined *position* such as a timestamp or an offset.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from servewatch.functions import exprs, literal
from servewatch.runtime import filesystem
from servewatch.runtime.workspace import materialize, scratch_space
from servewatch.scaling.joins import lookup_join
from servewatch.sources.manifest import MANIFEST, Manifest, Part
from servewatch.sources.plain_folders import discover_partitions
from servewatch.sources.tables import (
    INDEX,
    StagedWrite,
    to_struct_type,
    validate_label,
    empty_table,
    partition_path_sql,
    prune_schema,
    read_selected_partitions,
    stage,
)
from servewatch.sources.task_reads import read_in_tasks

Transform = Callable[[DataFrame], DataFrame]

# Merge once this many parts are of similar size, so the part count grows logarithmically with the number of commits.
MERGE_FACTOR = 4

# Compacted commits are hidden from plain Parquet readers, which would otherwise see duplicate rows.
_COMPACTED = "_compacted"

# Commit label for rows that predate the table's manifest.
ADOPTED = "adopted"


class ManifestTable:
    """A table that stores appends in ``commit=<label>`` folders and contains exactly the data its manifest lists.

    ``position`` is a SQL expression for a non-null integer. ``aggregates`` are additional named aggregates that the
    index stores per folder. ``optional`` columns are written only when present, and otherwise read as null.
    Nothing is deleted: folders removed from the table become ``retired``. For ``small_folders``, see ``tables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        position: str,
        partition_by: Sequence[str] = (),
        aggregates: Mapping[str, str] | None = None,
        optional: Sequence[str] = (),
        small_folders: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.position = position
        self.partition_by = list(partition_by)
        self.figures = aggregates or {}
        self.optional = optional
        self.small_folders = small_folders
        self.manifest = Manifest(spark, path)

    def start(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.manifest.exists():
            if filesystem.count(
                self.spark, f"{filesystem.escape_glob(self.path)}/[^_.]*"
            ):
                raise FileExistsError(
                    f"{self.path} holds files that a new manifest would hide; adopt them first"
                )
            self.manifest.start(self.schema)

    def adopt(self, columns: Sequence[str]) -> None:
        """Create the table from the existing partition folders under its path, unless it already has a manifest.

        The folders are registered atomically as the ``ADOPTED`` append, without being moved or rewritten. Only the
        ``columns`` needed for the position and the aggregates are read. The original writer must have stopped.
        """
        if self.manifest.exists():
            return
        if not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(self.path)
        partition_fields = [self.schema[name] for name in self.partition_by]
        read_schema = StructType(
            [
                StructField("folder", StringType()),
                *partition_fields,
                *(self.schema[name] for name in columns),
            ]
        )
        with scratch_space(self.spark):
            df = read_in_tasks(
                self.path,
                read_schema,
                discover_partitions(self.spark, self.path, partition_fields),
                self.partition_by,
            )
            parts = self._new_part(
                self._summed_up(df, ADOPTED, "", "folder"), replaced=[]
            )
        self.manifest.start(
            self.schema, ADOPTED, [part._replace(n_commits=1) for part in parts]
        )

    def has(self, label: str) -> bool:
        """Return whether the change with this label has been committed."""
        return self.manifest.has(label)

    def stage(
        self,
        df: DataFrame,
        label: str,
        is_grouped: bool = False,
        outline: DataFrame | None = None,
    ) -> StagedWrite:
        """Write an append to staging. It is committed once it is moved into place and registered in the manifest.

        For ``is_grouped``, see ``write_in_tasks``. If ``df`` is expensive to compute, pass ``outline`` to build the
        index from: the same rows, projected to the columns needed for partitioning, the position and the aggregates.
        """
        self.start()
        staged, parts = self._write(
            df, label, f"commit={validate_label(label)}", 1, is_grouped, outline
        )
        self.manifest.describe(staged.staging, parts)
        return staged

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``. Idempotent per label, so retry an interrupted append with the same label."""
        if not self._is_append(label):
            if self.has(label):
                raise ValueError(f"{label} is the label of another change")
            self.stage(df, label).commit()
        self.manifest.enter(label)

    def parts(self, low: int | None = None, high: int | None = None) -> list[Part]:
        """Return the index parts that overlap the position range ``low`` to ``high``, inclusive."""
        return [part for part in self.manifest.read().parts if part.overlaps(low, high)]

    def index(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Return one row per folder listed in ``parts`` (all parts by default).

        Each row has the partition values, ``row_count``, the ``low`` and ``high`` positions, the aggregates, the
        ``commit``, and the columns that ``read_selected_partitions`` needs.
        """
        folders = [
            f"{self.path}/{part.folder}"
            for part in (self.parts() if parts is None else parts)
        ]
        if not folders:
            return empty_table(self.spark, self._index_schema)
        return self.spark.read.schema(self._index_schema).parquet(
            *map(filesystem.escape_glob, folders)
        )

    def read(
        self,
        low: int | None = None,
        high: int | None = None,
        selector: Transform | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the rows from ``low`` to ``high``, inclusive. Later commits do not affect the result.

        ``selector`` prunes folders further by adding ``is_wanted`` to the index. If ``columns`` is given, only those
        and the partition columns are read; when bounds are set, they must be enough to compute the position.
        """
        parts = self.parts(low, high)
        schema = prune_schema(self.schema, columns, self.partition_by)
        if not parts:
            return empty_table(self.spark, schema)
        df = self._wanted(self._choose(parts, low, high, selector), schema)
        return df.filter(
            _overlaps_range(expr(self.position), expr(self.position), low, high)
        )

    def drop(
        self,
        label: str,
        selector: Transform,
        low: int | None = None,
        high: int | None = None,
    ) -> None:
        """Remove the selected folders that overlap ``low`` to ``high`` from the table. Idempotent per label."""
        if label == ADOPTED or self._is_append(label):
            raise ValueError(f"{label} is the label of an append")
        while not self.has(label):
            parts = self.parts(low, high)
            self.manifest.change(
                label,
                self._without(self._choose(parts, low, high, selector), parts),
                parts,
            )

    def compact(
        self, rewrite: Transform, low: int | None = None, high: int | None = None
    ) -> None:
        """Compact the partitions from ``low`` to ``high`` that span multiple commits into a single commit.

        ``rewrite`` defines the new data layout. Readers switch over atomically, so an interrupted compaction has no
        effect. Concurrent appends are allowed and are left untouched.
        """
        with scratch_space(self.spark):
            index = self._choose(self.parts(low, high), low, high, None)
            folder_counts = (
                index.filter("is_wanted").groupBy(*self.partition_by).count()
            )
            index_with_counts = lookup_join(
                index, folder_counts, self.partition_by, "left", spread_by=["commit"]
            )
            flagged_index = materialize(
                index_with_counts.withColumn(
                    "is_wanted", expr("is_wanted AND count > 1")
                )
            )
            superseded = flagged_index.filter("is_wanted").select("folder", "is_wanted")
            if n_folders := superseded.count():
                self._supersede(
                    superseded,
                    n_folders,
                    self._rewritten(flagged_index, rewrite, n_commits=1),
                    low,
                    high,
                )

    def tidy(self, rewrite: Transform | None = None) -> None:
        """Merge index parts while a size tier has at least ``MERGE_FACTOR``. ``rewrite`` also compacts their data."""
        while parts := _select_parts_to_merge(self.parts()):
            index = self._choose(parts, None, None, None)
            if rewrite is None:
                merged = self._new_part(index, parts)
            else:
                merged = self._rewritten(
                    index, rewrite, sum(part.n_commits for part in parts)
                )
            self.manifest.change(None, merged, parts)

    def forget_before(self, low: int) -> None:
        """Retire the index parts that end before ``low``, and their folders. Other parts may retain older rows."""
        if expired_parts := [part for part in self.parts() if part.high < low]:
            self.manifest.change(None, [], expired_parts)

    def retired(self) -> DataFrame:
        """Return the ``index`` rows of folders removed from the table. New readers never open their files."""
        latest_version = self.manifest.read()
        if latest_version.number < 0:
            return self.index([])
        historical_index = self.index(self.manifest.first_parts()).unionByName(
            self._committed(latest_version.number)
        )
        return lookup_join(
            historical_index,
            self.index(latest_version.parts).select("folder"),
            ["folder"],
            "left_anti",
        )

    def _committed(self, last_version: int) -> DataFrame:
        """Return the original index rows of all commits up to ``last_version``."""
        root = filesystem.escape_glob(self.path)
        patterns = (f"{root}/commit=*/{INDEX}", f"{root}/{_COMPACTED}/commit=*/{INDEX}")
        index_globs = [
            pattern for pattern in patterns if filesystem.count(self.spark, pattern)
        ]
        if not index_globs:
            return self.index([])
        # A commit that is not in any manifest version yet is not retired: it may be about to be registered.
        versions = self.spark.read.schema("parts array<struct<folder: string>>").json(
            self.manifest.versions.folder
        )
        visible_versions = versions.filter(
            f"bigint(substring_index(_metadata.file_name, '.', 1)) <= {last_version}"
        )
        registered_commits = visible_versions.selectExpr(
            "explode(parts.folder) AS part"
        ).selectExpr(f"replace(part, '/{INDEX}') AS home")
        written_index = self.spark.read.schema(self._index_schema).parquet(*index_globs)
        return lookup_join(
            written_index,
            registered_commits.distinct(),
            ["home"],
            "left_semi",
            spread_by=["folder"],
        )

    def _is_append(self, label: str) -> bool:
        return filesystem.exists(
            self.spark, f"{self.path}/commit={validate_label(label)}"
        )

    def _choose(
        self,
        parts: Sequence[Part],
        low: int | None,
        high: int | None,
        selector: Transform | None,
    ) -> DataFrame:
        index = (
            selector(self.index(parts))
            if selector
            else self.index(parts).withColumn("is_wanted", lit(True))
        )
        is_selected = col("is_wanted") & _overlaps_range(
            col("low"), col("high"), low, high
        )
        return index.withColumn("is_wanted", is_selected.eqNullSafe(True))

    def _wanted(self, flagged_index: DataFrame, schema: StructType) -> DataFrame:
        return read_selected_partitions(
            self.path, schema, flagged_index, self.partition_by, self.small_folders
        )

    def _write(
        self,
        df: DataFrame,
        label: str,
        commit_dir: str,
        n_commits: int,
        is_grouped: bool = False,
        outline: DataFrame | None = None,
    ) -> tuple[StagedWrite, list[Part]]:
        missing_columns = set(self.optional).difference(df.columns)
        df = df.selectExpr(
            *(name for name in self.schema.names if name not in missing_columns)
        )
        folder = f"{self.path}/{commit_dir}"
        index = self._index_of(df if outline is None else outline, label, commit_dir)
        staged = stage(
            df,
            folder,
            self.partition_by,
            small_folders=self.small_folders,
            is_grouped=is_grouped,
        )
        bounds = self._write_index(index, f"{staged.staging}/{INDEX}")
        return staged, (
            [Part(f"{commit_dir}/{INDEX}", n_commits, *bounds)] if bounds else []
        )

    def _rewritten(
        self, flagged_index: DataFrame, rewrite: Transform, n_commits: int
    ) -> list[Part]:
        """Rewrite the selected folders into a new commit that is not yet registered in the manifest."""
        label = uuid.uuid4().hex
        df = rewrite(self._wanted(flagged_index, self.schema))
        staged, parts = self._write(
            df, label, f"{_COMPACTED}/commit={label}", n_commits
        )
        staged.commit()
        return parts

    def _supersede(
        self,
        old_folders: DataFrame,
        n_old: int,
        new_parts: Sequence[Part],
        low: int | None,
        high: int | None,
    ) -> None:
        """Replace the old folders in the latest index, failing if any of them were removed during the rewrite."""
        while True:
            parts = self.parts(low, high)
            flagged_index = self._choose(
                parts,
                low,
                high,
                lambda index: lookup_join(index, old_folders, ["folder"], "left"),
            )
            if flagged_index.filter("is_wanted").count() < n_old:
                raise RuntimeError(
                    f"another job has compacted or dropped the same folders of {self.path}"
                )
            if self.manifest.change(
                None, [*self._without(flagged_index, parts), *new_parts], parts
            ):
                return

    def _without(self, flagged_index: DataFrame, parts: Sequence[Part]) -> list[Part]:
        """Write one index part for the unselected folders. A commit that loses a folder can no longer be read whole."""
        removal_flags = flagged_index.groupBy("home").agg(
            *exprs("any(is_wanted) AS loses")
        )
        remaining_index = lookup_join(
            flagged_index.filter("NOT is_wanted"),
            removal_flags,
            ["home"],
            spread_by=["folder"],
        )
        return self._new_part(
            remaining_index.withColumn("is_whole", expr("is_whole AND NOT loses")),
            parts,
        )

    def _new_part(self, index: DataFrame, replaced: Sequence[Part]) -> list[Part]:
        folder = f"{MANIFEST}/parts/{uuid.uuid4().hex}"
        sorted_index = (
            index.select(*self._index_schema.names)
            .hint("rebalance")
            .sortWithinPartitions("commit")
        )
        bounds = self._write_index(sorted_index, f"{self.path}/{folder}")
        return (
            [Part(folder, sum(part.n_commits for part in replaced), *bounds)]
            if bounds
            else []
        )

    def _write_index(self, index: DataFrame, path: str) -> tuple[int, int] | None:
        """Write the index and return its minimum and maximum position, or None if it is empty."""
        index.write.options(**filesystem.NO_SUCCESS_MARKER).parquet(path)
        written_index = self.spark.read.schema("low bigint, high bigint").parquet(
            filesystem.escape_glob(path)
        )
        ((low, high),) = written_index.selectExpr("min(low)", "max(high)").collect()
        return None if low is None else (low, high)

    def _index_of(self, df: DataFrame, label: str, commit_dir: str) -> DataFrame:
        partition_fields = [self.schema[name] for name in self.partition_by]
        return self._summed_up(df, label, commit_dir).selectExpr(
            "*", f"{partition_path_sql('home', partition_fields)} AS folder"
        )

    def _summed_up(
        self, df: DataFrame, label: str, commit_dir: str, *extra_keys: str
    ) -> DataFrame:
        bounds = {
            "low": f"bigint(min({self.position}))",
            "high": f"bigint(max({self.position}))",
        }
        aggregates = {"row_count": "count(*)", **bounds, **self.figures}
        return (
            df.groupBy(*self.partition_by, *extra_keys)
            .agg(
                *exprs(
                    *(f"{agg_sql} AS {name}" for name, agg_sql in aggregates.items())
                )
            )
            .selectExpr(
                "*",
                f"{literal(label)} AS commit",
                f"{literal(commit_dir)} AS home",
                "true AS is_whole",
            )
        )

    @cached_property
    def _index_schema(self) -> StructType:
        return self._index_of(empty_table(self.spark, self.schema), "", "").schema


def _overlaps_range(
    min_position: Column, max_position: Column, low: int | None, high: int | None
) -> Column:
    return (lit(True) if low is None else max_position >= low) & (
        lit(True) if high is None else min_position <= high
    )


def _select_parts_to_merge(parts: Sequence[Part]) -> list[Part]:
    """Return the smallest size tier with at least ``MERGE_FACTOR`` parts. Tiers are powers of ``MERGE_FACTOR``."""
    tiers = defaultdict(list)
    for part in parts:
        size = 1
        while size * MERGE_FACTOR <= part.n_commits:
            size *= MERGE_FACTOR
        tiers[size].append(part)
    return next(
        (tier for _, tier in sorted(tiers.items()) if len(tier) >= MERGE_FACTOR), []
    )
