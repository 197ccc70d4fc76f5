"""The catalog of a managed archive: tracks its batches, their row counts and the commits that contain them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from servewatch.functions import exprs, literal
from servewatch.functions.times import to_micros
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import BATCH_KEY, OPTIONAL_COLUMNS, PREDICTION_ARCHIVE
from servewatch.sources.manifest import Manifest
from servewatch.sources.manifest_table import ManifestTable

_EVENT_TIMES = {
    "min_event_time": "min(event_time)",
    "max_event_time": "max(event_time)",
}


class BatchCatalog:
    """The batch catalog of the archive at ``path``, and the source of truth for which rows belong to it.

    It is backed by the index of the archive's ``table``, so queries never scan archived rows. Every commit has a unique
    label and is atomic and idempotent. ``schema`` is the row schema to use for a new archive.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = PREDICTION_ARCHIVE
    ):
        self.spark = spark
        self.path = path
        stored_schema = Manifest(spark, path).read().schema
        row_schema = StructType.fromJson(stored_schema) if stored_schema else schema
        position_expr = "unix_micros(batch_timestamp)"
        self.table = ManifestTable(
            spark,
            path,
            row_schema,
            position_expr,
            BATCH_KEY,
            _EVENT_TIMES,
            OPTIONAL_COLUMNS,
            small_folders=True,
        )

    def exists(self) -> bool:
        """Return whether the archive has a catalog."""
        return self.table.manifest.exists()

    def adopt(self) -> None:
        """Gives a catalog to an archive of plain ``endpoint_id=…/batch_timestamp=…`` folders, unless it has one.

        It can then be appended to, expired and followed. Of its files only ``event_time`` is read, once, and none is
        moved or rewritten. Anything visible that is not such a folder raises an error, and nothing changes.
        """
        self.table.adopt(["event_time"])

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return the current batches, or those as of the commit labelled ``as_of``. A missing archive has none.

        ``added_rows`` counts the rows added by that commit. An endpoint's latest batch is the one with the greatest
        ``batch_timestamp``, regardless of when it was written.
        """
        version = self.table.manifest.read(as_of)
        agg_exprs = exprs(
            "sum(row_count) AS row_count",
            f"sum(IF(commit = {literal(version.label or '')}, row_count, 0)) AS added_rows",
            "min(min_event_time) AS min_event_time",
            "max(max_event_time) AS max_event_time",
        )
        return _with_latest_flag(
            self.table.index(version.parts).groupBy(*BATCH_KEY).agg(*agg_exprs)
        )

    def retired_folders(self) -> DataFrame:
        """Return one row per expired batch and ``commit`` that contained it. Readers no longer access these files."""
        return self.table.retired().select(*BATCH_KEY, "commit")

    def expire(self, cutoff: datetime, label: str) -> None:
        """Expire entire batches with a timestamp before ``cutoff``, always retaining each endpoint's latest batch.

        This is a metadata-only operation: no data files are read, rewritten or deleted, and expired batches are listed
        in ``retired_folders``. It is safe to run while a monitor is writing to the archive.
        """
        if not self.exists():
            raise FileNotFoundError(f"{self.path} is not an archive with a catalog")

        def flag_expired_batches(candidates: DataFrame) -> DataFrame:
            return _with_latest_flag(candidates, among=self.table.index()).selectExpr(
                "*", "NOT is_newest AS is_wanted"
            )

        self.table.drop(label, flag_expired_batches, high=to_micros(cutoff) - 1)


def _with_latest_flag(entries: DataFrame, among: DataFrame | None = None) -> DataFrame:
    latest_df = (
        (entries if among is None else among)
        .groupBy("endpoint_id")
        .agg(*exprs("max(batch_timestamp) AS newest"))
    )
    joined_df = lookup_join(
        entries, latest_df, ["endpoint_id"], spread_by=["batch_timestamp"]
    )
    return joined_df.selectExpr(
        "* EXCEPT (newest)", "batch_timestamp = newest AS is_newest"
    )
