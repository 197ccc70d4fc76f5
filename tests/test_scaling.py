"""Tests that skewed keys are split across tasks without changing results."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from servewatch.runtime.session import build_session, fork_session
from servewatch.runtime.workspace import materialize
from servewatch.scaling.components import connected_components
from servewatch.scaling.joins import lookup_join, with_salt
from servewatch.scaling.running import (
    OrderedScan,
    running_max_exclusive,
    running_first,
    running_last,
    running_sum,
    with_global_row_number,
)
from servewatch.scaling.sizing import rows_per_task
from tests.compare import assert_same_rows, physical_plan
from tests.samples import make_df

ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame where half the rows share one key. Offsets are sparse, and some exceed double precision."""
    session = fork_session(
        strained,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    )
    df = session.range(ROWS).selectExpr(
        "IF(id % 2 = 0, 'busy', string(id % 101)) AS key",
        "id * id * id + IF(id > 4000, 4000000000000000000, 0) AS seq",
        "IF(id % 7 = 0 AND id > 500, hash(id) % 100, NULL) AS value",
        "id % 3 AS part",
    )
    return materialize(df)


def max_partition_rows(df):
    return max(
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    )


@pytest.mark.parametrize("within", [[], ["part"]])
def test_running_aggregates_match_window_functions(skewed, within):
    aggregates = {
        "total": running_sum("coalesce(value, 0)"),
        "first": running_first("value"),
        "last": running_last("value"),
        "record": running_max_exclusive("value"),
    }
    window = f"PARTITION BY {', '.join(['key', *within])} ORDER BY seq"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(coalesce(value, 0)) OVER ({window})",
        f"first(value, true) OVER ({window})",
        f"last(value, true) OVER ({window})",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    running_df = OrderedScan.plan(skewed, "key", ["seq"]).running(
        skewed, aggregates, within
    )
    result_df = materialize(running_df.withColumn("task", spark_partition_id()))
    assert_same_rows(result_df.drop("task"), expected_df)
    assert (
        max(count for _, count in result_df.groupBy("task").count().collect())
        < ROWS / 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = materialize(skewed.filter("key NOT LIKE '1%'").groupBy("key").count())
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by=["seq"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_rows(joined_df) < ROWS / 6


def test_lookup_of_unknown_size_uses_sort_merge_join(skewed):
    lookup_df = skewed.sparkSession.createDataFrame(
        [("busy", 1), ("7", 2)], "key string, size int"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by=["seq"])
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))


def test_lookup_is_broadcast_only_when_size_is_verified(spark, data_dir):
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    archive_df, endpoints_df, baselines_df = (
        session.read.parquet(f"{data_dir}/{name}.parquet").select("endpoint_id")
        for name in ("prediction_archive", "endpoint_records", "baseline_profiles")
    )
    assert "Broadcast" in physical_plan(
        lookup_join(archive_df, endpoints_df, ["endpoint_id"])
    )
    assert "Broadcast" not in physical_plan(
        lookup_join(archive_df, baselines_df.distinct(), ["endpoint_id"])
    )


def test_only_hot_key_is_salted(skewed):
    salted_df = with_salt(skewed, ["key"], spread_by=["seq"], name="salt")
    assert [
        row.key
        for row in salted_df.filter("salt > 0").select("key").distinct().collect()
    ] == ["busy"]
    assert (
        salted_df.groupBy("key", "salt")
        .count()
        .filter(f"count > 2 * {rows_per_task(skewed.sparkSession)}")
        .isEmpty()
    )
    assert_same_rows(salted_df.drop("salt"), skewed)


def test_global_row_number_matches_unpartitioned_window(skewed):
    ranked_df = with_global_row_number(skewed, [desc("part"), asc("seq")], "rank")
    assert_same_rows(
        ranked_df, skewed.selectExpr("*", "row_number() OVER (ORDER BY part DESC, seq)")
    )


def test_connected_components_handles_long_chain_star_and_cycles(strained):
    chain = Random(2).sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (7000, 7000),
        (2001, 2000),
        (2000, 2001),
    ]
    edges_df = make_df(
        strained,
        "node int, other int",
        [{"node": node, "other": other} for node, other in edges],
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 1500]
    ]
    assert_same_rows(connected_components(edges_df), [*expected, (2001, 2000)])


def test_session_reused_with_cluster_settings_can_be_forked(spark):
    reused_session = build_session(settings={"spark.executor.memory": "3g"})
    assert (
        fork_session(reused_session, {}).conf.get("spark.sql.shuffle.partitions") == "8"
    )
