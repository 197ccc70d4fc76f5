"""Jobs that profile archived features and refresh baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from servewatch import schemas
from servewatch.operators import profiles
from servewatch.runtime.session import run_concurrently
from servewatch.runtime.workspace import unique_folder_path
from servewatch.sources.inputs import read_input
from servewatch.sources.intake import CopyLedger, list_files, offset_range
from servewatch.sources.journal import Journal
from servewatch.sources.profile_documents import to_documents
from servewatch.sources.tables import KeyedTable, StagedWrite, publish, save


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per endpoint and feature over the full archive."""
    return profiles.summarize_features(
        read_input(spark, data_dir, "prediction_archive"), ["endpoint_id"]
    )


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram per endpoint and feature over the full archive, one row per bin."""
    profiles_df = profiles.profile_features(
        read_input(spark, data_dir, "prediction_archive"), ["endpoint_id"]
    )
    return profiles.histogram_bins(profiles_df, ["endpoint_id"])


def batch_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-batch feature profiles to ``profiles`` and serialize them to ``documents`` for the drift report."""
    output = output or unique_folder_path(spark, "profiles")
    profiles_df = profiles.profile_features(
        read_input(spark, data_dir, "prediction_archive"), schemas.BATCH_KEY
    )
    saved_profiles = save(profiles_df, f"{output}/profiles")
    documents = to_documents(saved_profiles, schemas.BATCH_KEY).select(
        xxhash64(*schemas.BATCH_KEY).alias("doc_id"),
        "endpoint_id",
        lit("current").alias("side"),
        col("batch_timestamp").alias("created_at"),
        "syntax",
        "body",
    )
    publish(documents, f"{output}/documents")
    return saved_profiles


def feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid and out-of-range values that drift metrics skip or clamp into the outermost bins."""
    return profiles.assess_quality(
        read_input(spark, data_dir, "prediction_archive"),
        read_input(spark, data_dir, "baseline_profiles"),
    )


def baseline_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge the archive into the ``baselines`` table, skipping rows merged by earlier runs.

    ``action`` and ``added_count`` describe the last refresh that modified a row.
    """
    output = output or unique_folder_path(spark, "baselines")
    key_columns = ["endpoint_id", "kind", "feature"]
    seed_df = read_input(spark, data_dir, "baseline_profiles").selectExpr(
        "*", "'kept' AS action", "0L AS added_count"
    )
    table = KeyedTable(spark, f"{output}/baselines", seed_df.schema, key_columns)
    table.upsert(seed_df, "seed")
    ledger = CopyLedger(spark, f"{output}/sources/prediction_archive")

    def stage_refresh(label: str) -> list[StagedWrite]:
        files = ledger.files.unseen(
            list_files(spark, f"{data_dir}/prediction_archive.parquet"), may_change=True
        )
        if not files:
            return []
        writes = [lambda: ledger.files.stage(files, label)]
        # New files may contain late duplicates of rows in processed files, so recount the overlapping offset range.
        low, high = offset_range(
            spark.read.schema("seq bigint").parquet(*(file.path for file in files))
        )
        new_df = ledger.unseen(
            read_input(spark, data_dir, "prediction_archive").filter(
                col("seq").between(low, high)
            )
        )
        if new_df is not None:
            writes.append(lambda: ledger.stage(new_df, label))
            writes.append(
                lambda: table.stage(
                    profiles.merge_into_baselines(new_df, table.read()), label
                )
            )
        return run_concurrently(spark, *writes)

    Journal(spark, output).run("refresh", stage_refresh)
    ledger.tidy()
    return table.read().select(*key_columns, "action", "added_count", "counts", "edges")
