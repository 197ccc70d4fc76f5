"""Tests for the persisted search index, checked against brute-force scoring of all indexed documents."""

import pyarrow as pa
import pytest

from servewatch.llm.search_index import SearchIndex, lookup_postings
from servewatch.runtime.session import fork_session


def test_frequent_term_spans_multiple_files_and_small_lookup_uses_predicate_pushdown(
    spark, tmp_path, capsys
):
    spark = fork_session(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    )
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "IF(id = 7, 'common rare', 'common') AS text"
    )
    SearchIndex(spark, str(tmp_path)).add(docs, "all")
    postings = spark.read.parquet(f"{tmp_path}/segment-all/postings")
    assert (
        postings.filter("term = 'common'")
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 1
    )
    matched_df = lookup_postings(postings, pa.array(["unknown", "rare"]))
    matched_df.explain("formatted")
    assert "PushedFilters: [In(term" in capsys.readouterr().out
    assert matched_df.select("doc_id", "number").collect() == [(7, 1)]
