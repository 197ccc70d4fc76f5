"""The persisted endpoint table: one current record per endpoint, with one string column per label key."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays
from pyspark.sql.types import StringType, StructField, StructType

from servewatch.functions import literal, quoted
from servewatch.functions.json_values import parse_string_map
from servewatch.operators.endpoints import build_upsert_records
from servewatch.runtime.session import fork_session
from servewatch.runtime.workspace import materialize, scratch_space
from servewatch.schemas import ENDPOINT_RECORDS
from servewatch.sources.tables import KeyedTable, StagedWrite

LABEL_PREFIX = "_"

# Session config: the number of buckets for a new endpoint table.
ENDPOINT_BUCKETS = "spark.servewatch.endpointBuckets"
DEFAULT_ENDPOINT_BUCKETS = 32


class EndpointTable(KeyedTable):
    """Endpoint records plus ``prediction_total`` and ``label_cells``, the latest value for each label key.

    On disk, ``label_cells`` is also pivoted into columns named ``_<key>``. Schema evolution is additive: a new key adds
    a column and no column is ever dropped. Keys that differ only in case map to different columns, so label columns are
    written and read in a separate case-sensitive session; ``read`` omits them and works in any session.
    """

    def __init__(self, spark: SparkSession, path: str, full_every: int = 8):
        schema = f"{ENDPOINT_RECORDS}, prediction_total bigint, label_cells map<string, string>"
        n_buckets = int(spark.conf.get(ENDPOINT_BUCKETS, str(DEFAULT_ENDPOINT_BUCKETS)))
        super().__init__(spark, path, schema, ["endpoint_id"], full_every, n_buckets)

    def seed(self, records: DataFrame) -> None:
        """Initialize the table from plain endpoint records if it does not exist yet."""
        if not self.exists():
            labels_expr = f"{parse_string_map('labels')} AS label_cells"
            self.upsert(
                records.selectExpr("*", "0L AS prediction_total", labels_expr), "seed"
            )

    def update(self, updates: DataFrame, label: str) -> None:
        """Upsert the columns in ``updates``, leaving all other columns and endpoints unchanged."""
        self.upsert(build_upsert_records(self.read(), updates), label)

    def label_columns(self) -> list[str]:
        """Return the label column names. The latest version includes all of them."""
        return self.notes().get("label_columns", [])

    def read_wide(self) -> DataFrame:
        """Read the current records, including their label columns."""
        fields = self.schema.fields + [
            StructField(name, StringType()) for name in self.label_columns()
        ]
        return KeyedTable(
            self._exact_case, self.path, StructType(fields), self.key
        ).read()

    def read_attributes(self) -> DataFrame:
        """Unpivot the non-null label values into ``endpoint_id``, ``attribute`` and ``value``."""
        wide_df = self.read_wide()
        columns = wide_df.columns[len(self.schema) :]
        label_map = map_from_arrays(lit(columns), array(*map(quoted, columns))).cast(
            "map<string, string>"
        )
        long_df = wide_df.select(
            "endpoint_id", explode(label_map).alias("attribute", "value")
        )
        return materialize(long_df.filter("value IS NOT NULL"), self.spark)

    @cached_property
    def _exact_case(self) -> SparkSession:
        return fork_session(self.spark, {"spark.sql.caseSensitive": "true"})

    def _stage(self, df: DataFrame, folder: str, metadata: dict) -> StagedWrite:
        with scratch_space(self.spark):
            df = materialize(df, self._exact_case)
            columns = self.label_columns()
            keys = df.selectExpr("explode(map_keys(label_cells))").distinct().collect()
            columns += sorted(
                {LABEL_PREFIX + key for (key,) in keys}.difference(columns)
            )
            values = (
                f"try_element_at(label_cells, {literal(name.removeprefix(LABEL_PREFIX))})"
                for name in columns
            )
            wide_df = df.selectExpr("*", *values).toDF(*df.columns, *columns)
            return super()._stage(
                wide_df, folder, metadata | {"label_columns": columns}
            )
