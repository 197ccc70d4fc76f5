"""Tests for detecting and removing benchmark n-gram contamination in documents."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from servewatch.llm.decontamination import (
    drop_contaminated,
)
from servewatch.llm.hash_set import HashSet

ITEMS = "item_id long, text string"


def test_approximate_hash_set_has_no_false_negatives_and_few_false_positives(spark):
    hash_set = HashSet(spark.range(4000).selectExpr("xxhash64(id)"), max_bytes=64_000)
    matched_df, _ = hash_set.split(spark.range(104_000), xxhash64("id"))
    assert not hash_set.is_exact and matched_df.filter("id < 4000").count() == 4000
    assert matched_df.filter("id >= 4000").count() < 1000
