"""Predefined corpus jobs. Each applies one operator to full tables in a data directory and returns a row-level report.

Large outputs, such as token ids, are reported as SHA-256 digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from servewatch.llm.byte_bpe import ByteBpe, encode_texts
from servewatch.llm.columns import row_key, text_or_empty, with_lookup_columns
from servewatch.llm.decontamination import find_contamination
from servewatch.llm.jaccard import near_duplicate_groups
from servewatch.llm.licenses import scan_licenses
from servewatch.llm.passages import count_shared_passages
from servewatch.llm.periodic_runs import collapse_runs, longest_run
from servewatch.llm.quality_classifier import fit_quality_model, score_quality
from servewatch.llm.quality_rules import apply_quality_rules
from servewatch.llm.repeats import remove_repeats
from servewatch.llm.search import search
from servewatch.llm.secrets import BASE_RULES, DEFAULT_RULES, BlobLedger, scan_secrets
from servewatch.llm.simhash import simhash_groups
from servewatch.llm.token_counts import UnigramVocabulary, count_tokens
from servewatch.llm.url_filter import filter_urls
from servewatch.runtime.workspace import unique_folder_path
from servewatch.scaling.sizing import repartition_small_input

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts from a data directory, with enough partitions to use every core."""
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secrets: counts and a digest for the base rules, and ``spans`` for all rules.

    A base rule's span covers the full match, so for an assignment it starts at the variable name. If ``ledger`` points
    to the ledger directory of a previous run, only new content is scanned.
    """
    docs = read_documents(spark, data_dir)
    scanned = scan_secrets(
        docs, BlobLedger(spark, ledger or unique_folder_path(spark, "secret-ledger"))
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def build_span(secret: Column) -> Column:
        start = when(secret["kind"].isin(*base_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        rank = array_position(
            lit([rule.kind for rule in DEFAULT_RULES]), secret["kind"]
        )
        text = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, build_span))["text"], ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, compression metrics, quality filter result and any rejection reasons."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and sentence ids as comma-separated lists, and its most restrictive category."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    bpe = ByteBpe.from_rank_file(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return encode_texts(read_documents(spark, data_dir), bpe, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the number of pieces in each document's optimal unigram segmentation.

    Pieces and scores come from a BPE model loaded as a unigram vocabulary. The counts are exact for that vocabulary,
    but differ from those of the BPE tokenizer itself. For a real token budget, pass ``count_tokens`` a unigram model.
    """
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary).drop("text")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report each document's removal statistics and remaining text.

    A passage of over 50 words can be shorter than 400 bytes, in which case it is retained. ``n_shared_passages`` counts
    the distinct word 51-grams that also occur in another document, whether or not they were removed.
    ``shares_passage`` is true if there is at least one.
    """

    def build_passage_columns(match: Column) -> dict[str, Column]:
        count = coalesce(match["n_shared_passages"], lit(0))
        return {"n_shared_passages": count, "shares_passage": count > 0}

    docs = read_documents(spark, data_dir)
    removals = remove_repeats(docs).select(
        row_key().alias("row"),
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (col("n_removed") > 0).alias("has_repeats"),
        "kept_text",
    )
    return with_lookup_columns(
        removals, col("row"), count_shared_passages(docs), build_passage_columns
    ).drop("row")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Report each document's quality classifier ``score``, with ``predicted`` set to 1 at or above ``threshold``.

    One fifth of the ids are marked ``held_out`` and their labels excluded from training, so accuracy can be measured.
    """
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the URL filter verdict for each row of ``captures``, applying ``list_changes`` as of its fetch time."""
    captures = read_table(spark, data_dir, "captures").select(
        "page_id", "url", "fetched_at"
    )
    return filter_urls(captures, read_table(spark, data_dir, "list_changes"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and a digest of the matched items."""
    annotated = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash of three-word shingles, and its group at a Hamming distance of up to 3."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return simhash_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id", "component_size"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten documents by BM25 score for each benchmark item's text."""
    results = search(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return results.select("item_id", "rank", "doc_id", "score")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs of at least twelve words, as summarized by ``describe_runs``."""
    return describe_runs(collapse_runs(read_documents(spark, data_dir)))


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize ``collapse_runs`` output: the run count, the longest run, and digests of the runs and collapsed text.

    ``exponent_milli`` is the number of periods in the longest run, in thousandths. The longest-run columns are null
    for documents with no runs.
    """
    lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return collapsed.withColumn("longest", longest_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
        "n_dropped",
    )
