"""Parquet tables with atomic, idempotent writes that can be retried without losing or duplicating rows.

Every write goes to a hidden staging directory and is committed by a single rename, like Spark's streaming checkpoints.
A *label* identifies the unit of work and acts as an idempotency key: writes with an already committed label are skipped.
Data is never overwritten or deleted. Each table supports one writer at a time.

An *indexed* write also stores a partition index, so readers can select partitions without listing the whole table.

Set ``small_folders`` for tables whose cost is dominated by file count rather than row count. If PyArrow supports the
file system, tasks write these files directly, and also read them directly unless only a few are selected.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from servewatch.functions import exprs, literal, quoted
from servewatch.runtime import filesystem
from servewatch.runtime.session import run_concurrently, shuffle_partitions
from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join
from servewatch.scaling.sizing import source_bytes
from servewatch.sources.task_reads import is_reachable, read_in_tasks
from servewatch.sources.task_writes import ESCAPED, NO_VALUE, write_in_tasks

# All readers and writers use UTC for timestamps in partition paths.
FOLDER_TIME_ZONE = {"timeZone": "UTC"}

INDEX = "_index/partitions"

# Session config: maximum number of explicit partition paths per read. Above this, commit paths are used instead.
MAX_NAMED_FOLDERS = "spark.servewatch.maxNamedFolders"
DEFAULT_MAX_NAMED_FOLDERS = 10_000

# Session config: maximum number of partition directories Spark lists per read. Above this, tasks list the files.
MAX_LISTED_FOLDERS = "spark.servewatch.maxListedFolders"
DEFAULT_MAX_LISTED_FOLDERS = 500_000

# Session config: the listing limit for small partitions, which tasks can read faster than Spark can list them.
MAX_LISTED_SMALL_FOLDERS = "spark.servewatch.maxListedSmallFolders"
DEFAULT_MAX_LISTED_SMALL_FOLDERS = 256

# Session config: size threshold for splitting the buckets of a keyed table.
BYTES_PER_BUCKET = "spark.servewatch.bytesPerBucket"
DEFAULT_BYTES_PER_BUCKET = 32 * 2**20


class StagedWrite(NamedTuple):
    """A write in the hidden ``staging`` directory, ready to be committed to ``target``."""

    spark: SparkSession
    staging: str
    target: str

    def commit(self) -> None:
        """Rename the staging directory to the target, unless this or another job already has."""
        try:
            filesystem.rename(self.spark, self.staging, self.target)
        except FileExistsError:
            if filesystem.exists(self.spark, self.staging):
                raise


def stage(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    indexed: bool = False,
    small_folders: bool = False,
    is_grouped: bool = False,
) -> StagedWrite:
    """Write ``rows`` to a staging directory for a later commit to ``path``, which must not exist.

    For ``is_grouped``, see ``write_in_tasks``.
    """
    spark = rows.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    staging = filesystem.staging_path(path)
    options = FOLDER_TIME_ZONE | filesystem.NO_SUCCESS_MARKER
    if small_folders:
        filesystem.make_folder(spark, staging)
    if small_folders and is_reachable(spark, staging):
        write_in_tasks(
            rows,
            staging,
            {name: _partition_string_sql(rows.schema[name]) for name in partition_by},
            is_grouped,
        )
    else:
        rows.write.options(**options).parquet(
            staging, "append" if small_folders else None, list(partition_by)
        )
    if indexed:
        rows.select(*partition_by).distinct().write.options(**options).parquet(
            f"{staging}/{INDEX}"
        )
    return StagedWrite(spark, staging, path)


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    indexed: bool = False,
    small_folders: bool = False,
) -> None:
    """Atomically write ``rows`` to ``path``. Fail if the path already exists."""
    stage(rows, path, partition_by, indexed, small_folders).commit()


def publish_all(folder: str, **tables: DataFrame) -> None:
    """Publish tables concurrently, each to a subdirectory of ``folder`` named after its keyword."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(publish, df, f"{folder}/{name}") for name, df in tables.items()),
    )


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``rows`` and return a DataFrame backed by the written files."""
    publish(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema for both data and partition columns. A missing table reads as empty."""
    schema = to_struct_type(schema)
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**FOLDER_TIME_ZONE)
        .parquet(path)
        .selectExpr(*map(quoted, schema.names))
    )


def read_index(
    spark: SparkSession, path: str, schema: StructType | str, columns: Sequence[str]
) -> DataFrame | None:
    """Return a table's partition index, or None unless every write to the table was indexed.

    Each row has a partition's ``columns``, its ``commit`` if any, and the metadata ``read_selected_partitions`` needs.
    """
    index_glob = f"{filesystem.escape_glob(path)}/{INDEX}"
    commit_dir_sql = literal("")
    if not filesystem.exists(spark, f"{path}/{INDEX}"):
        commit_glob = f"{filesystem.escape_glob(path)}/commit=*"
        index_glob = f"{commit_glob}/{INDEX}"
        commit_dir_sql = (
            f"regexp_extract(_metadata.file_path, '/(commit=[^/]+)/{INDEX}/')"
        )
        if (
            not 0
            < filesystem.count(spark, commit_glob)
            <= filesystem.count(spark, index_glob)
        ):
            return None
    fields = [to_struct_type(schema)[name] for name in columns]
    index = (
        spark.read.schema(StructType(fields))
        .parquet(index_glob)
        .selectExpr("*", f"{commit_dir_sql} AS home")
    )
    folder_sql = f"{partition_path_sql('home', fields)} AS folder"
    return index.selectExpr(
        "*", "substring_index(home, '=', -1) AS commit", folder_sql, "true AS is_whole"
    )


def partition_path_sql(base_dir_sql: str, columns: Sequence[StructField]) -> str:
    """Build SQL for a row's partition path from its values in ``columns``, under the directory ``base_dir_sql``."""
    segments = [f"nullif({base_dir_sql}, '')"]
    for column in columns:
        escaped = (
            f"IF(c RLIKE {literal(ESCAPED)}, concat('%', lpad(hex(c), 2, '0')), c)"
        )
        tokens = f"split({_partition_string_sql(column)}, {literal(f'(?={ESCAPED})|(?<={ESCAPED})')})"
        value = f"nullif(array_join(transform({tokens}, c -> {escaped}), ''), '')"
        segments.append(f"concat('{column.name}=', coalesce({value}, '{NO_VALUE}'))")
    return f"concat_ws('/', {', '.join(segments)})"


def read_partitions(
    path: str,
    schema: StructType | str,
    partitions: DataFrame,
    partition_by: Sequence[str],
    small_folders: bool = False,
) -> DataFrame:
    """Read the partitions identified by the given index rows, without listing or opening any others."""
    spark = partitions.sparkSession
    limit = _listing_limit(spark, path, small_folders)
    folders = [row.folder for row in partitions.select("folder").take(limit + 1)]
    if len(folders) > limit:
        return read_in_tasks(path, to_struct_type(schema), partitions, partition_by)
    return _read_folders(spark, path, schema, partition_by, folders)


def read_selected_partitions(
    path: str,
    schema: StructType | str,
    index: DataFrame,
    partition_by: Sequence[str],
    small_folders: bool = False,
) -> DataFrame:
    """Read any number of partitions flagged ``is_wanted`` in ``index``.

    Each index row has the partition path (``folder``), its commit directory (``home``) and whether that commit is still
    intact (``is_whole``). The read strategy is chosen per commit. Intact, fully selected commits are read by commit path.
    The others are read by explicit partition paths up to a limit, and any remaining commits are filtered by a semi join
    with the index. If this would list too many directories, all listing is deferred to the tasks.
    """
    spark = index.sparkSession
    aggregates = exprs(
        "count(*) AS n_held",
        "count_if(is_wanted) AS n_wanted",
        "every(is_wanted AND is_whole) AS whole",
    )
    commits = sorted(
        index.groupBy("home").agg(*aggregates).filter("n_wanted > 0").collect(),
        key=lambda row: row.n_wanted,
    )
    partial_commits = [commit for commit in commits if not commit.whole]
    limit = int(spark.conf.get(MAX_NAMED_FOLDERS, str(DEFAULT_MAX_NAMED_FOLDERS)))
    n_pruned = sum(
        total <= limit
        for total in accumulate(commit.n_wanted for commit in partial_commits)
    )
    pruned_commits = partial_commits[:n_pruned]
    unpruned_commits = partial_commits[n_pruned:]
    n_skipped = sum(commit.n_held - commit.n_wanted for commit in pruned_commits)
    if sum(commit.n_held for commit in commits) - n_skipped > _listing_limit(
        spark, path, small_folders
    ):
        return read_in_tasks(
            path, to_struct_type(schema), index.filter("is_wanted"), partition_by
        )

    def select_partitions(commit_rows: list[Row]) -> DataFrame:
        return index.filter(
            col("is_wanted") & col("home").isin([commit.home for commit in commit_rows])
        )

    folders = [commit.home for commit in commits if commit.whole]
    if pruned_commits:
        folders += [
            row.folder
            for row in select_partitions(pruned_commits).select("folder").collect()
        ]
    rows = _read_folders(spark, path, schema, partition_by, folders)
    if unpruned_commits:
        scan_schema = StructType(
            [*to_struct_type(schema), StructField("commit", StringType())]
        )
        candidates = _read_folders(
            spark,
            path,
            scan_schema,
            partition_by,
            [commit.home for commit in unpruned_commits],
        )
        selected = select_partitions(unpruned_commits).selectExpr(
            "substring_index(home, '=', -1) AS commit", *partition_by
        )
        matched = lookup_join(
            candidates.fillna("", ["commit"]), selected, selected.columns, "left_semi"
        )
        rows = rows.unionByName(matched.drop("commit"))
    return rows


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from one or more local rows without starting Python workers on the executors."""
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), to_struct_type(schema).names), schema
    ).coalesce(1)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in to_struct_type(schema)
    )
    return spark.range(0).selectExpr(*columns).limit(0)


class AppendTable:
    """An append-only table. Each append is a ``commit=<label>`` directory, so any Parquet reader can read it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        indexed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self.indexed = indexed

    def next_label(self, prefix: str) -> str:
        """Return the next sequential commit label for ``prefix``."""
        n_commits = filesystem.count(
            self.spark, f"{filesystem.escape_glob(self._folder(prefix))}-*"
        )
        return f"{prefix}-{n_commits:010d}"

    def has(self, label: str) -> bool:
        """Return whether an append with this label has been committed."""
        return filesystem.exists(self.spark, self._folder(label))

    def stage(self, rows: DataFrame, label: str) -> StagedWrite:
        """Stage an append without committing it."""
        return stage(
            rows.selectExpr(*self.schema.names),
            self._folder(label),
            self.partition_by,
            self.indexed,
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows``, unless this label has already been committed."""
        if not self.has(label):
            self.stage(rows, label).commit()

    def read(self, label: str | None = None) -> DataFrame:
        """Read all commits, or only the one with the given label."""
        return read_parquet(
            self.spark, self.path if label is None else self._folder(label), self.schema
        )

    def read_around(self, partition_values: DataFrame, but: str) -> DataFrame:
        """Read the partitions matching ``partition_values``, excluding the commit labelled ``but``."""
        index = read_index(self.spark, self.path, self.schema, self.partition_by)
        scan_schema = StructType([*self.schema, StructField("commit", StringType())])
        candidates = (
            read_parquet(self.spark, self.path, scan_schema) if index is None else index
        )
        matched = lookup_join(
            candidates.filter(col("commit") != but),
            partition_values,
            self.partition_by,
            "left_semi",
        )
        if index is None:
            return matched.select(*self.schema.names)
        return read_partitions(self.path, self.schema, matched, self.partition_by)

    def _folder(self, label: str) -> str:
        return f"{self.path}/commit={validate_label(label)}"


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows to a ``version=<number>.<delta|full>.<label>`` directory, and reads return
    the latest row per key. Every ``full_every``-th version is compacted into a full snapshot, provided that the deltas
    have reached the size of the previous snapshot, which keeps the total work linear. Readers start from the latest
    snapshot, so older versions can be expired.

    With multiple ``buckets``, each version is hash-partitioned by key, so a lookup opens only the relevant buckets.
    Once a snapshot's buckets exceed ``BYTES_PER_BUCKET``, the next compaction runs regardless of delta size and increases
    the bucket count as needed. This keeps the cost of a key lookup independent of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        full_every: int = 32,
        buckets: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.key = list(key)
        self.full_every = full_every
        self._first_buckets = buckets

    def exists(self) -> bool:
        """Return whether the table has any committed versions."""
        return any(self._versions())

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return any(self._versions(validate_label(label)))

    def notes(self) -> dict:
        """Return the metadata stored with the latest version."""
        return self._notes_of(next(self._versions(), ""))

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        return self._merged(self._live_versions())

    def read_keys(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the current rows for ``lookup_keys``, listing and opening only their buckets."""
        versions, buckets = self._live_versions(), None
        if versions and (n_buckets := self._bucket_count(versions[0])) > 1:
            bucket_ids = [
                row.bucket
                for row in lookup_keys.selectExpr(self._bucket(n_buckets))
                .distinct()
                .collect()
            ]
            buckets = bucket_ids if len(bucket_ids) < n_buckets else None
        return lookup_join(
            self._merged(versions, buckets),
            lookup_keys.select(*self.key).distinct(),
            self.key,
            "left_semi",
        )

    def read_for(self, lookup_keys: DataFrame, time_col: str) -> DataFrame:
        """Read the current rows for ``lookup_keys``, using the minimum of key column ``time_col`` to skip older files."""
        if not self.exists():
            return self.read()
        keys = materialize(lookup_keys.select(*self.key))
        (min_micros,) = keys.selectExpr(
            f"coalesce(unix_micros(min({time_col})), 0)"
        ).first()
        return lookup_join(
            self.read().filter(f"{time_col} >= timestamp_micros({min_micros})"),
            keys,
            self.key,
            "left_semi",
        )

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows``, which must be unique by key, unless this label has already been committed."""
        if not self.has(label):
            self.stage(rows, label).commit()

    def stage(
        self, rows: DataFrame, label: str, metadata: dict | None = None
    ) -> StagedWrite:
        """Stage an upsert without committing it."""
        versions = self._live_versions()
        version_no = (
            int(versions[0].removeprefix("version=").split(".")[0]) + 1
            if versions
            else 0
        )
        n_buckets = self._bucket_count(versions[0]) if versions else self._first_buckets
        rows = rows.selectExpr(*self.schema.names)
        kind = "delta" if version_no else "full"
        if version_no and version_no % self.full_every == 0:
            current = self._merged(versions)
            snapshot_bytes = source_bytes(self._merged(versions[-1:]))
            if (
                source_bytes(current) >= 2 * snapshot_bytes
                or self._enough_buckets(n_buckets, snapshot_bytes) > n_buckets
            ):
                rows = rows.unionByName(current.join(rows, self.key, "left_anti"))
                kind = "full"
                n_buckets = self._enough_buckets(n_buckets, snapshot_bytes)
        metadata = (metadata or {}) | ({"buckets": n_buckets} if n_buckets > 1 else {})
        return self._stage(
            rows,
            f"{self.path}/version={version_no:010d}.{kind}.{validate_label(label)}",
            metadata,
        )

    def _stage(self, rows: DataFrame, folder: str, metadata: dict) -> StagedWrite:
        if "buckets" not in metadata:
            staged = stage(rows, folder)
        else:
            n_tasks = min(metadata["buckets"], shuffle_partitions(self.spark))
            bucket_sql = self._bucket(metadata["buckets"])
            staged = stage(
                rows.selectExpr("*", bucket_sql).repartition(n_tasks, "bucket"),
                folder,
                ["bucket"],
            )
        if metadata:
            filesystem.write_text(
                self.spark, f"{staged.staging}/_notes.json", json.dumps(metadata)
            )
        return staged

    def _notes_of(self, version: str) -> dict:
        file = f"{self.path}/{version}/_notes.json"
        return (
            json.loads(filesystem.read_text(self.spark, file))
            if filesystem.exists(self.spark, file)
            else {}
        )

    def _bucket(self, n_buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.key)}), {n_buckets}) AS bucket"

    def _bucket_count(self, version: str) -> int:
        """Return a version's bucket count, which only changes at a full snapshot."""
        return self._notes_of(version).get("buckets", 1)

    def _enough_buckets(self, n_buckets: int, n_bytes: int) -> int:
        max_bucket_bytes = int(
            self.spark.conf.get(BYTES_PER_BUCKET, str(DEFAULT_BYTES_PER_BUCKET))
        )
        while 1 < n_buckets < n_bytes / max_bucket_bytes:
            n_buckets *= 2
        return n_buckets

    def _versions(self, label: str = "*") -> Iterator[str]:
        """List the version directory names whose label matches a glob pattern, newest first."""
        return filesystem.list_names_descending(
            self.spark, self.path, f"version=*.{label}"
        )

    def _live_versions(self) -> list[str]:
        """List the directory names of the latest full snapshot and its subsequent deltas, newest first."""
        versions = []
        for name in self._versions():
            versions.append(name)
            if ".full." in name:
                break
        return versions

    def _merged(
        self, versions: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in versions]
        if buckets is not None:
            patterns = (
                f"{folder}/bucket={{{','.join(map(str, buckets))}}}"
                for folder in folders
                if buckets
            )
            folders = [
                pattern for pattern in patterns if filesystem.count(self.spark, pattern)
            ]
        if not folders:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("version", StringType())])
        )
        rows = reader.option("basePath", self.path).parquet(*folders)
        if len(folders) > 1:
            rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC)"
            rows = (
                rows.selectExpr("*", f"{rank_sql} AS version_age")
                .filter("version_age = 1")
                .drop("version_age")
            )
        return rows.drop("version", "bucket")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def prune_schema(
    schema: StructType | str, columns: Sequence[str] | None, partition_by: Sequence[str]
) -> StructType:
    """Restrict a schema to ``columns`` and the partition columns. Keep all fields if ``columns`` is None."""
    fields = to_struct_type(schema)
    return (
        fields
        if columns is None
        else StructType(
            [field for field in fields if field.name in {*partition_by, *columns}]
        )
    )


def validate_label(label: str) -> str:
    """Return ``label`` if it is safe to use in a directory name, otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '-' and '_', not {label!r}"
        )
    return label


def _listing_limit(spark: SparkSession, path: str, small_folders: bool) -> int:
    limit = int(spark.conf.get(MAX_LISTED_FOLDERS, str(DEFAULT_MAX_LISTED_FOLDERS)))
    if small_folders and is_reachable(spark, path):
        return min(
            limit,
            int(
                spark.conf.get(
                    MAX_LISTED_SMALL_FOLDERS, str(DEFAULT_MAX_LISTED_SMALL_FOLDERS)
                )
            ),
        )
    return limit


def _read_folders(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str],
    folders: Iterable[str],
) -> DataFrame:
    """Read ``folders`` relative to ``path``, using one scan for commits that share a parent directory.

    An empty string selects all partitions directly under ``path``, outside any commit.
    """
    schema = to_struct_type(schema)
    root = filesystem.escape_glob(path)
    scans = []
    for (parent_dir, _), group in groupby(
        sorted(folders), lambda folder: folder.rpartition("commit=")[:2]
    ):
        reader = spark.read.schema(schema).options(
            basePath=f"{path}/{parent_dir}", **FOLDER_TIME_ZONE
        )
        patterns = (
            filesystem.escape_glob(folder) or f"{partition_by[0]}=*" for folder in group
        )
        scan = reader.parquet(*(f"{root}/{pattern}" for pattern in patterns))
        scans.append(scan.selectExpr(*map(quoted, schema.names)))
    return reduce(DataFrame.union, scans) if scans else empty_table(spark, schema)


def _partition_string_sql(column: StructField) -> str:
    if isinstance(column.dataType, TimestampType):
        return f"string(timestampadd(MICROSECOND, unix_micros({column.name}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    return f"string({column.name})"
