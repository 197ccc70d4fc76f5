"""Test that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from servewatch.operators import sketches
from servewatch.plans import estimates
from tests.compare import to_sorted_rows
from tests.samples import (
    make_archive_row,
    baseline,
    finite_values,
    make_df,
    load,
    write_folder,
)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write data for one endpoint that exceeds every sketch's capacity; a third of the rows duplicate one row."""
    rng = Random(1)
    rows = [
        make_archive_row(
            seq,
            {"x": rng.lognormvariate(0, 1), "sorted": float(seq)},
            second=seq * 9,
            latency=int(rng.paretovariate(1) * 100),
            entities={"user": f"u{rng.randrange(30)}" if seq % 3 else f"rare{seq}"},
        )
        for seq in range(20_000)
    ]
    baselines = [
        baseline("x", [5, 3, 1, 1]),
        baseline("sorted", [1, 1], [0, 10_000, 20_000]),
    ]
    folder = tmp_path_factory.mktemp("busy")
    return write_folder(
        folder,
        prediction_archive=rows + [rows[1]] * 10_000,
        baseline_profiles=baselines,
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "busy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def periods(row):
    return str(row["event_time"].date()), "all"


def iter_entity_values(folder):
    for row in load(folder, "prediction_archive"):
        yield from (
            (row, key, value)
            for key, value in (row["entities"] or {}).items()
            if value is not None
        )


def assert_near_rank(sorted_values, estimate, probability):
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (probability + 0.01) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (probability - 0.01) * len(sorted_values) - 1
    )


def test_latency_percentiles(spark, folder):
    groups = defaultdict(list)
    for row in load(folder, "prediction_archive"):
        for period in periods(row):
            groups[row["endpoint_id"], period].append(row["latency"])
    for endpoint, period, row_count, *quantiles in to_sorted_rows(
        estimates.approx_latency_percentiles(spark, folder)
    ):
        latencies = sorted(groups.pop((endpoint, period)))
        assert row_count == len(latencies)
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(latencies, estimate, probability)
    assert not groups


def test_daily_sketches_roll_up_to_longer_periods(spark):
    rows = [
        make_archive_row(day, {}, day * 86_400, latency=day) for day in range(1, 15)
    ]
    daily_df = sketches.daily_latency_sketches(
        make_df(spark, "prediction_archive", rows)
    )
    weekly_df = sketches.latency_quantiles(
        daily_df, "string(trunc(event_date, 'week'))", percents=[50]
    )
    assert to_sorted_rows(weekly_df) == [
        ("e", "2025-03-10", 7, 4),
        ("e", "2025-03-17", 7, 11),
    ]


def test_distinct_entities(spark, folder):
    groups = defaultdict(list)
    for row, key, value in iter_entity_values(folder):
        for period in periods(row):
            groups[row["endpoint_id"], key, period].append(value)
    for *key, mention_count, estimate in to_sorted_rows(
        estimates.approx_distinct_entities(spark, folder)
    ):
        values = groups.pop(tuple(key))
        assert mention_count == len(values)
        assert 1 <= estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
    assert not groups


def test_heavy_hitter_entities(spark, folder):
    groups = defaultdict(Counter)
    for row, key, value in iter_entity_values(folder):
        groups[row["endpoint_id"], key][value] += 1
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(estimates.approx_heavy_entities(spark, folder))
    }
    for key, counts in groups.items():
        total = counts.total()
        for value, count in counts.items():
            actual_counts = actual.pop((*key, value), None)
            if actual_counts is None:
                assert count < 0.02 * total
            else:
                assert count >= 0.01 * total
                assert actual_counts == (total, pytest.approx(count, abs=0.01 * total))
    assert not actual


def test_quantile_edges(spark, folder):
    edges = defaultdict(dict)
    for endpoint, feature, index, value_count, edge in to_sorted_rows(
        estimates.approx_quantile_edges(spark, folder)
    ):
        edges[endpoint, feature, value_count][index] = edge
    for key, values in finite_values(load(folder, "prediction_archive")).items():
        feature_edges = edges.pop((*key, len(values)))
        assert [feature_edges[index] for index in range(1, 20)] == sorted(
            feature_edges.values()
        )
        for index, edge in feature_edges.items():
            assert_near_rank(sorted(values), edge, index / 20)
    assert not edges


def test_sampled_drift(spark, folder):
    values = finite_values(load(folder, "prediction_archive"))
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(estimates.approx_sampled_drift(spark, folder))
    }
    for row in load(folder, "baseline_profiles"):
        key, counts = (row["endpoint_id"], row["feature"]), row["counts"]
        if row["kind"] == "feature" and key in values and any(counts):
            n = len(values[key])
            bins = Counter(
                bisect_right(row["edges"][1:-1], value) for value in values[key]
            )
            exact_tvd = (
                sum(
                    abs(count / sum(counts) - bins[index] / n)
                    for index, count in enumerate(counts)
                )
                / 2
            )
            assert actual.pop(key) == (
                n,
                min(n, 500),
                pytest.approx(exact_tvd, abs=0.15 if n > 500 else 1e-9),
            )
    assert not actual


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = make_df(
        spark,
        "prediction_archive",
        [make_archive_row(seq, {"x": float(seq % 150)}) for seq in range(400)],
    )
    sample = to_sorted_rows(sketches.sample_values(df, size=40))
    assert (
        to_sorted_rows(
            sketches.sample_values(df.orderBy("request_id").repartition(5), size=40)
        )
        == sample
    )
    assert to_sorted_rows(sketches.sample_values(df, size=40, seed=1)) != sample


def test_duplicate_values_are_sampled_independently(spark):
    """In a sample of 10 from 30 identical and 70 distinct values, the count of identical values is hypergeometric."""
    trials = 400
    rows = [
        make_archive_row(seq, {f"trial{n}": float(max(seq, 29)) for n in range(trials)})
        for seq in range(100)
    ]
    sample = to_sorted_rows(
        sketches.sample_values(make_df(spark, "prediction_archive", rows), size=10)
    )
    hits = Counter(feature for _, feature, value in sample if value == 29)
    counts = [hits[f"trial{n}"] for n in range(trials)]
    variance = 10 * 0.3 * 0.7 * 90 / 99
    assert sum(counts) / trials == pytest.approx(
        3, abs=4 * math.sqrt(variance / trials)
    )
    assert sum((count - 3) ** 2 for count in counts) / trials == pytest.approx(
        variance, rel=0.25
    )
