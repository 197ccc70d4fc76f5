"""Validate learned models against NumPy reference implementations, optimality conditions and held-out accuracy.

In the awkward setting, the high-traffic endpoint is too large for one task, which exercises distributed fitting.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from servewatch.plans import drift, models, outcomes
from servewatch.plans.outcomes_sql import LABELED_CTES
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import make_archive_row, finite_values, is_finite, load, write_folder

DAY = 86_400


def group_by_endpoint(data_dir, once=False):
    rows = load(data_dir, "prediction_archive")
    groups = defaultdict(list)
    for row in (
        {(row["seq"], row["pos"]): row for row in rows}.values() if once else rows
    ):
        groups[row["endpoint_id"]].append(
            row | {"is_current": row["event_time"] >= drift.PERIOD_SPLIT}
        )
    return groups


def fit_scaling_params(rows):
    feature_values = sorted(finite_values(rows).items())
    return {
        name: (np.mean(values), np.std(values))
        for (_, name), values in feature_values
        if min(values) < max(values)
    }


def standardize(rows, scaling_params):
    def z_score(value, mean, std):
        return (value - mean) / std if is_finite(value) else 0.0

    return np.array(
        [
            [
                z_score(row["named_features"].get(name), *params)
                for name, params in scaling_params.items()
            ]
            for row in rows
        ]
    )


def auc(positives, negatives):
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_ridge_weights(setting, tmp_path):
    expected = []
    for endpoint, rows in group_by_endpoint(setting.data_dir).items():
        rows = [row for row in rows if is_finite(row["prediction"])]
        targets = np.array([row["prediction"] for row in rows])
        scaling_params = fit_scaling_params(rows)
        if len(rows) >= 50 and len(set(targets)) > 1 and scaling_params:
            n_rows, n_features = len(rows), len(scaling_params)
            penalties = np.sqrt(0.1 * n_rows) * np.eye(n_features, n_features + 1)
            design = np.vstack(
                [
                    np.column_stack(
                        [standardize(rows, scaling_params), np.ones(n_rows)]
                    ),
                    penalties,
                ]
            )
            coefs = np.linalg.lstsq(design, np.append(targets, np.zeros(n_features)))[
                0
            ][:-1].tolist()
            expected += [
                (endpoint, name, n_rows, c, abs(c) / sum(map(abs, coefs)))
                for name, c in zip(scaling_params, coefs)
            ]
    assert_same_rows(
        models.learned_feature_weights(*setting, output=str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    weights_df = setting.spark.read.parquet(f"{tmp_path}/feature_weights")
    assert_same_rows(
        weights_df, [(*row[:2], row[4]) for row in expected], tolerance=1e-7
    )


def test_outlier_distances(setting):
    expected = []
    for endpoint, rows in group_by_endpoint(setting.data_dir, once=True).items():
        train_rows, scoring_rows = (
            [row for row in rows if row["is_current"] == is_current]
            for is_current in (False, True)
        )
        scaling_params = fit_scaling_params(train_rows)
        if len(train_rows) >= 20 and scaling_params:
            x_train = standardize(train_rows, scaling_params)
            inv_cov = np.linalg.inv(
                x_train.T @ x_train / len(x_train) + 0.1 * np.eye(len(scaling_params))
            )
            for row, z in zip(scoring_rows, standardize(scoring_rows, scaling_params)):
                missing_count = sum(
                    not is_finite(row["named_features"].get(name))
                    for name in scaling_params
                )
                expected.append(
                    (
                        row["seq"],
                        row["pos"],
                        endpoint,
                        math.sqrt(z @ inv_cov @ z),
                        missing_count,
                    )
                )
    assert_same_rows(models.input_outlier_scores(*setting), expected, tolerance=1e-7)


def test_kmeans_bins(setting):
    expected = []
    for key, values in finite_values(
        load(setting.data_dir, "prediction_archive")
    ).items():
        low, high = min(values), max(values)
        if low == high:
            continue
        centroids = [low + (i + 0.5) * (high - low) / 20 for i in range(20)]
        for _ in range(10):
            edges = [round((a + b) / 2, 6) for a, b in zip(centroids, centroids[1:])]
            clusters = [[] for _ in centroids]
            for value in values:
                clusters[bisect_right(edges, value)].append(value)
            centroids = [
                math.fsum(cluster) / len(cluster) if cluster else centroid
                for centroid, cluster in zip(centroids, clusters)
            ]
        lower_edges = [low, *((a + b) / 2 for a, b in zip(centroids, centroids[1:]))]
        expected += [
            (*key, i, lower_edges[i], centroids[i], len(clusters[i])) for i in range(20)
        ]
    assert_same_rows(models.kmeans_bin_edges(*setting), expected)


def test_calibration_converges_to_minimum(setting):
    labeled = defaultdict(list)
    sql = f"WITH {LABELED_CTES} SELECT endpoint_id, prediction, label FROM labeled WHERE is_binary"
    for endpoint, *pair in to_sorted_rows(run_sql(setting.data_dir, sql)):
        labeled[endpoint].append(pair)
    fitted = {
        row[0]: row[1:]
        for row in to_sorted_rows(outcomes.prediction_calibration(*setting))
    }
    assert fitted.keys() == {
        endpoint for endpoint, pairs in labeled.items() if len(pairs) >= 20
    }
    for endpoint, (count, slope, intercept, *losses) in fitted.items():
        scores, labels = np.array(labeled[endpoint]).T
        uncalibrated = scores.clip(0.001, 0.999)
        logits = np.log(uncalibrated / (1 - uncalibrated))
        calibrated = 1 / (1 + np.exp(-(slope * logits + intercept)))
        gradient = [
            (calibrated - labels) @ logits + slope - 1,
            (calibrated - labels).sum() + intercept,
        ]
        assert count == len(labels)
        assert gradient == pytest.approx([0, 0], abs=1e-7)
        assert losses == pytest.approx(
            [
                -np.log(np.where(labels, p, 1 - p)).mean()
                for p in (uncalibrated, calibrated)
            ]
        )


def test_cluster_inertia_is_no_worse_than_any_single_feature_split(setting, tmp_path):
    def inertia(points, labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    assignments = {
        row[:2]: row[2:]
        for row in to_sorted_rows(
            models.input_cluster_drift(*setting, output=str(tmp_path))
        )
    }
    distances = dict(
        setting.spark.read.parquet(f"{tmp_path}/shares")
        .select("endpoint_id", "tvd")
        .collect()
    )
    for endpoint, rows in group_by_endpoint(setting.data_dir, once=True).items():
        if len(rows) < 50:
            continue
        endpoint_ids, is_current, clusters = map(
            np.array, zip(*(assignments.pop((row["seq"], row["pos"])) for row in rows))
        )
        points = standardize(rows, fit_scaling_params(rows)).clip(-4, 4)
        assert set(endpoint_ids) == {endpoint} and set(clusters) <= set(range(8))
        assert is_current.tolist() == [row["is_current"] for row in rows]
        assert inertia(points, clusters) <= min(
            inertia(points, coordinate > 0) for coordinate in points.T
        )
        assert len(
            {(*point, cluster) for point, cluster in zip(points, clusters)}
        ) == len(set(map(tuple, points)))
        if len(set(is_current)) == 2:
            baseline, current = (
                np.bincount(clusters[mask], minlength=8) / mask.sum()
                for mask in (~is_current, is_current)
            )
            assert distances[endpoint] == pytest.approx(
                abs(baseline - current).sum() / 2
            )
    assert not assignments


def test_clustering_handles_constant_and_binary_features(spark, tmp_path):
    rows = [
        make_archive_row(seq, {"flat": 1.0}, endpoint_id="flat") for seq in range(50)
    ]
    rows += [
        make_archive_row(seq, {"flag": float(seq % 2)}, endpoint_id="flag")
        for seq in range(50, 100)
    ]
    result_df = models.input_cluster_drift(
        spark, write_folder(tmp_path, prediction_archive=rows), f"{tmp_path}/out"
    )
    cluster_sizes_df = result_df.groupBy("endpoint_id", "cluster").count()
    assert to_sorted_rows(cluster_sizes_df) == [
        ("flag", 0, 25),
        ("flag", 1, 25),
        ("flat", 0, 50),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/centres").select("value"), [(0.0,), (1.0,)]
    )


def test_classifier_detects_univariate_drift(setting, tmp_path):
    scores = {
        row[:2]: row[4]
        for row in to_sorted_rows(
            models.drift_classifier(*setting, output=str(tmp_path))
        )
    }
    reported_aucs = dict(
        setting.spark.read.parquet(f"{tmp_path}/held_out_auc")
        .select("endpoint_id", "auc")
        .collect()
    )
    drifted_aucs = []
    for endpoint, rows in group_by_endpoint(setting.data_dir, once=True).items():
        periods = [
            [row for row in rows if row["is_current"] == is_current]
            for is_current in (True, False)
        ]
        if min(map(len, periods)) < 20:
            continue
        held_out = [
            [row for row in period if row["event_time"].second % 4 == 0]
            for period in periods
        ]
        held_out_scores = [
            [scores.pop((row["seq"], row["pos"])) for row in period]
            for period in held_out
        ]
        assert all(0 <= score <= 1 for period in held_out_scores for score in period)
        if min(map(len, held_out)) >= 25:
            assert reported_aucs[endpoint] == pytest.approx(auc(*held_out_scores))
            current, baseline = map(finite_values, held_out)
            if any(
                abs(auc(current[key], baseline[key]) - 0.5) >= 0.25
                for key in current.keys() & baseline.keys()
            ):
                drifted_aucs.append(auc(*held_out_scores))
    assert not scores
    assert len(drifted_aucs) >= 2 and np.mean(drifted_aucs) >= 0.75


def test_classifier_detects_variance_shift_without_holdout_leakage(spark, tmp_path):
    rng = Random(3)
    rows = [
        make_archive_row(
            seq,
            {"x": rng.gauss(0, 4 if seq > 400 else 1)},
            seq + (0 if seq > 400 else -5 * DAY),
        )
        for seq in range(800)
    ]
    rows += [
        make_archive_row(
            seq, {}, seq - seq % 2 * 5 * DAY - seq % 2, endpoint_id="no features"
        )
        for seq in range(800, 860)
    ]
    extra_held_out = [
        make_archive_row(1000 + seq, {"x": 50.0, "y": float(seq)}, 4 * seq)
        for seq in range(200)
    ]
    folders = (
        write_folder(tmp_path / str(len(table)), prediction_archive=table)
        for table in (rows, rows + extra_held_out)
    )
    original, perturbed = (
        to_sorted_rows(models.drift_classifier(spark, folder).filter("seq < 1000"))
        for folder in folders
    )
    assert_same_rows(original, perturbed)
    assert (
        auc(
            *(
                [row[4] for row in original if row[2:4] == ("e", is_current)]
                for is_current in (True, False)
            )
        )
        > 0.75
    )
    assert len({row[4] for row in original if row[2] == "no features"}) == 1


def test_change_points(setting):
    def find_change_points(histograms, depth):
        candidates = []
        for split in range(1, len(histograms)):
            left, right = (
                sum(counts for _, counts in segment)
                for segment in (histograms[:split], histograms[split:])
            )
            sizes = int(left.sum()), int(right.sum())
            tvd = float(abs(left / sizes[0] - right / sizes[1]).sum() / 2)
            score = tvd * math.sqrt(math.prod(sizes) / sum(sizes))
            candidates.append(
                (
                    -round(score, 9),
                    split,
                    (histograms[split][0], depth, *sizes, tvd, score),
                )
            )
        if not candidates or -min(candidates)[0] < 2.5:
            return []
        _, split, change_point = min(candidates)
        return [
            change_point,
            *find_change_points(histograms[:split], depth + 1),
            *find_change_points(histograms[split:], depth + 1),
        ]

    rows_by_day = defaultdict(list)
    for row in load(setting.data_dir, "prediction_archive"):
        rows_by_day[row["event_time"].date()].append(row)
    values_by_day = {
        day: finite_values(rows) for day, rows in sorted(rows_by_day.items())
    }
    expected = []
    for row in load(setting.data_dir, "baseline_profiles"):
        key, interior_edges = (row["endpoint_id"], row["feature"]), row["edges"][1:-1]
        histograms = [
            (
                day,
                np.bincount(
                    [bisect_right(interior_edges, value) for value in day_values[key]],
                    minlength=len(row["counts"]),
                ),
            )
            for day, day_values in values_by_day.items()
            if row["kind"] == "feature" and key in day_values
        ]
        expected += [
            (*key, *change_point) for change_point in find_change_points(histograms, 1)
        ]
    assert {row[3] for row in expected} >= {1, 2}
    assert_same_rows(drift.drift_change_points(*setting), expected)
