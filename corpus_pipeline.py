"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output. Texts are never chunked or
truncated, so a task needs enough memory for roughly a dozen copies of the longest text.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--ledger FOLDER] [--work-dir FOLDER]
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from servewatch.llm import decontamination
from servewatch.llm.byte_bpe import ByteBpe, encode_texts
from servewatch.llm.columns import temp_column_name
from servewatch.llm.jaccard import drop_near_duplicates
from servewatch.llm.quality_rules import apply_quality_rules
from servewatch.llm.reports import BYTE_BPE_FILE, read_table, tokenizer_file
from servewatch.llm.secrets import BlobLedger, redact_secrets, scan_secrets
from servewatch.llm.staging import run_with_cleanup
from servewatch.runtime import filesystem
from servewatch.runtime.session import build_session
from servewatch.runtime.workspace import materialize, unique_folder_path, scratch_space
from servewatch.scaling.sizing import repartition_small_input
from servewatch.sources.tables import publish


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return _apply_preserving_columns(
        repartition_small_input(docs, ["doc_id"]),
        lambda df: apply_quality_rules(df).filter("kept"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate group. Texts without words never match."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the ``benchmark`` table. Null texts, empty texts and clean duplicates are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. All rows are kept, and null texts stay null."""
    scan_ledger = BlobLedger(
        spark, ledger or unique_folder_path(spark, "secret-ledger")
    )
    masked_df = _apply_preserving_columns(
        docs, lambda df: redact_secrets(scan_secrets(df, scan_ledger))
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode back to the text).

    Null texts have no tokens. Existing columns with these three names are overwritten; all others are preserved.
    """
    bpe = ByteBpe.from_rank_file(tokenizer_file(BYTE_BPE_FILE))
    backup_col = temp_column_name()
    repartitioned_df = repartition_small_input(
        docs.withColumnRenamed("decoded_bytes", backup_col), ["doc_id"]
    )
    encoded_df = encode_texts(repartitioned_df, bpe, round_trip=True)
    round_trips = col("decoded_bytes") == coalesce("text", lit("")).cast("binary")
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trips": round_trips}
    )
    return result_df.drop("decoded_bytes").withColumnRenamed(
        backup_col, "decoded_bytes"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    ledger: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    Pass the ``ledger`` directory from earlier runs to scan only new texts for secrets. If ``work_dir`` is set, stage
    outputs are checkpointed there and reruns skip completed stages, so it must not be reused for a different input.
    Otherwise, intermediate results are cleaned up.
    """
    stages = dict(STAGES) | {"secret_scans": partial(mask_secrets, ledger=ledger)}
    if work_dir is None:
        return run_with_cleanup(
            read_table(spark, sf_dir, "documents"),
            partial(_run_stages, list(stages.values()), sf_dir),
        )
    table_paths = [
        f"{sf_dir}/documents.parquet",
        *(f"{work_dir}/{name}" for name in stages),
    ]
    for stage, source, target in zip(stages.values(), table_paths, table_paths[1:]):
        if not filesystem.exists(spark, target):
            with scratch_space(spark):
                publish(stage(spark, spark.read.parquet(source), sf_dir), target)
    return spark.read.parquet(table_paths[-1])


def _run_stages(stages: list[Callable], sf_dir: str, docs: DataFrame) -> DataFrame:
    for stage in stages[:-1]:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return stages[-1](docs.sparkSession, docs, sf_dir)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or edits texts, aliasing pass-through columns to avoid name collisions."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--ledger", help="folder in which secret scans are remembered from run to run"
    )
    parser.add_argument(
        "--work-dir",
        help="folder for the stages' results, from which a stopped run goes on",
    )
    options = parser.parse_args()
    run(
        build_session(), options.data_dir, options.ledger, options.work_dir
    ).write.parquet(options.output)
