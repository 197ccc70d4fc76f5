"""Tests that the pipeline matches the result of applying its stages sequentially."""

import re

import pyarrow.parquet as pq

import corpus_pipeline
from servewatch.llm import reports
from tests.compare import physical_plan
from tests.llm import brute_force


def test_pipeline_applies_every_stage(spark, data_dir):
    documents, items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    passing_ids = {
        row.doc_id
        for row in reports.quality_verdicts(spark, data_dir).where("kept").collect()
    }
    filtered = [
        (row["doc_id"], row["text"])
        for row in documents
        if row["doc_id"] in passing_ids
    ]
    deduplicated = [
        row
        for row, group in zip(filtered, brute_force.near_duplicates(filtered))
        if row[0] == group[2]
    ]
    hits = brute_force.contamination(
        deduplicated, [(item["item_id"], item["text"]) for item in items]
    )
    clean = dict(row for row, hit in zip(deduplicated, hits) if not hit[2])
    assert len(documents) > len(filtered) > len(deduplicated) > len(clean)

    result = corpus_pipeline.run(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in result) == sorted(clean)
    for row in result:
        assert (row["text"] != clean[row["doc_id"]]) == any(
            brute_force.secrets(clean[row["doc_id"]])[:3]
        )
        assert not any(brute_force.secrets(row["text"])[:3])
        assert row["token_ids"] == brute_force.byte_bpe().encode_ordinary(row["text"])
        assert row["round_trips"] and row["n_chars"] == len(row["text"])


def test_native_scans_use_no_python_udfs(spark, data_dir):
    for job in (
        reports.secret_findings,
        reports.license_findings,
        reports.benchmark_contamination,
    ):
        assert not re.search("Python|Arrow|Pandas", physical_plan(job(spark, data_dir)))
