"""Test profile documents and the drift report against known values and a pure Python reference."""

import json
import math
from functools import cache
from itertools import accumulate, zip_longest

import pyarrow as pa
import pytest
import yaml
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, zip_with

from servewatch.operators import report
from servewatch.plans import documents, profiles
from servewatch.sources import profile_documents
from servewatch.sources.profile_documents import parse_documents, read_document_files
from tests.compare import assert_same_rows
from tests.samples import make_archive_row, make_document, make_df, load, write_folder

# Bin counts of the four iris features in a baseline (training) sample and a current sample.
IRIS_BASELINE = {
    "sepal length (cm)": [4, 2, 1, 0, 1, 3, 4, 0, 3, 4, 1, 1, 2, 1, 0, 1, 0, 0, 1, 1],
    "sepal width (cm)": [1, 0, 0, 1, 0, 0, 3, 4, 2, 0, 3, 3, 2, 2, 0, 3, 1, 1, 0, 4],
    "petal length (cm)": [6, 4, 0, 0, 0, 0, 0, 0, 1, 2, 0, 3, 3, 2, 2, 3, 1, 1, 1, 1],
    "petal width (cm)": [5, 3, 2, 0, 0, 0, 0, 0, 1, 2, 3, 2, 1, 0, 2, 3, 1, 1, 0, 4],
}
IRIS_CURRENT = {
    "sepal length (cm)": [4, 4, 4, 4, 4, 3, 4, 0, 3, 4, 1, 1, 2, 1, 0, 1, 0, 0, 1, 1],
    "sepal width (cm)": [1, 1, 1, 1, 1, 1, 1, 1, 2, 0, 3, 3, 2, 2, 0, 3, 1, 1, 0, 4],
    "petal length (cm)": [6, 6, 6, 6, 6, 6, 0, 0, 1, 2, 0, 3, 3, 2, 2, 3, 1, 1, 1, 1],
    "petal width (cm)": [5, 5, 5, 5, 5, 5, 0, 0, 1, 2, 3, 2, 1, 0, 2, 3, 1, 1, 0, 4],
}


def symmetric_kl_divergence(p, q, epsilon):
    return sum(
        a * math.log(a / (b or epsilon)) for a, b in [*zip(p, q), *zip(q, p)] if a
    )


def one_sided(p, q):
    return sum((a == 0) != (b == 0) for a, b in zip(p, q))


STANDARD_REFERENCE_METRICS = {
    "tvd": lambda p, q: sum(abs(a - b) for a, b in zip(p, q)) / 2,
    "hellinger": lambda p, q: math.sqrt(
        sum((a**0.5 - b**0.5) ** 2 for a, b in zip(p, q)) / 2
    ),
    "kld": lambda p, q: symmetric_kl_divergence(p, q, 0.0001),
}
EXTRA_REFERENCE_METRICS = {
    "jsd": lambda p, q: sum(
        a * math.log(a / ((a + b) / 2)) for a, b in [*zip(p, q), *zip(q, p)] if a
    )
    / 2,
    "ks": lambda p, q: max(abs(a - b) for a, b in zip(accumulate(p), accumulate(q))),
}


@cache
def readable(data_dir):
    """Return the parseable documents, oldest first, each with its parsed ``features``."""
    valid_docs = []
    for row in sorted(
        load(data_dir, "profile_documents"),
        key=lambda row: (row["created_at"], row["doc_id"]),
    ):
        try:
            parsed = (json.loads if row["syntax"] == "json" else yaml.safe_load)(
                row["body"] or "null"
            )
        except (ValueError, yaml.YAMLError):
            continue
        if isinstance(parsed, dict):
            features = parsed.get("feature_stats", parsed)
            if all("hist" in stats for stats in features.values()):
                valid_docs.append(row | {"features": features})
    return valid_docs


def load_document_pairs(data_dir):
    baselines = {
        row["endpoint_id"]: row
        for row in readable(data_dir)
        if row["side"] == "baseline"
    }
    current_docs = [row for row in readable(data_dir) if row["side"] == "current"]
    return [
        (baselines[row["endpoint_id"]], row)
        for row in current_docs
        if row["endpoint_id"] in baselines
    ]


def pair_ids(base, current):
    return current["doc_id"], base["doc_id"], base["endpoint_id"]


def paired_counts(base, current, name):
    return list(
        zip(
            *zip_longest(
                base["features"][name]["hist"][0],
                current["features"][name]["hist"][0],
                fillvalue=0,
            )
        )
    )


def to_proportions(counts):
    return [count / sum(counts) if any(counts) else None for count in counts]


def compute_metrics(base, current, metrics):
    """Return the metric values per feature, or an empty dict if the feature sets differ."""
    if base["features"].keys() != current["features"].keys():
        return {}
    counts_by_feature = {
        name: paired_counts(base, current, name) for name in base["features"]
    }
    return {
        name: [
            metric(to_proportions(a), to_proportions(b)) if any(a) and any(b) else None
            for metric in metrics
        ]
        for name, (a, b) in counts_by_feature.items()
    }


def expected_feature_metrics(data_dir, metrics):
    return [
        (current["doc_id"], current["endpoint_id"], name, *values)
        for base, current in load_document_pairs(data_dir)
        for name, values in compute_metrics(base, current, metrics).items()
    ]


def expected_report_rows(base, current, metrics, roles=(), weights=None):
    by_feature = compute_metrics(base, current, metrics.values())
    for index, metric in enumerate(metrics if by_feature else ()):
        non_null = {
            name: values[index]
            for name, values in by_feature.items()
            if values[index] is not None
        }
        yield from (
            (name if name in roles else "feature", name, metric, non_null.get(name))
            for name in by_feature
        )
        yield "total", "sum", metric, sum(non_null.values()) if non_null else None
        yield "total", "mean", metric, (
            sum(non_null.values()) / len(non_null) if non_null else None
        )
        if weights and by_feature.keys() <= weights.keys():
            weighted_sum = sum(non_null[name] * weights[name] for name in non_null)
            yield "total", "weighted_mean", metric, weighted_sum if non_null else None


def test_import_returns_all_parseable_histograms(setting, tmp_path):
    expected = []
    for row in readable(setting.data_dir):
        for name, stats in row["features"].items():
            counts, edges = stats["hist"]
            histogram = (
                name,
                counts,
                list(map(float, edges)),
                sum(counts),
                stats.get("count"),
            )
            expected.append(
                (row["doc_id"], row["endpoint_id"], row["side"], *histogram)
            )
    assert_same_rows(
        documents.profile_import(*setting, output=str(tmp_path)), expected, tolerance=0
    )
    unreadable_count = setting.spark.read.parquet(f"{tmp_path}/unreadable").count()
    assert (
        unreadable_count
        == len(load(setting.data_dir, "profile_documents"))
        - len(readable(setting.data_dir))
        > 0
    )


def test_bins_are_aligned_by_position(setting):
    expected = []
    for base, current in load_document_pairs(setting.data_dir):
        for name in base["features"].keys() & current["features"].keys():
            a, b = paired_counts(base, current, name)
            same_edges = (
                base["features"][name]["hist"][1]
                == current["features"][name]["hist"][1]
            )
            for position, bin_stats in enumerate(
                zip(a, b, to_proportions(a), to_proportions(b))
            ):
                expected.append(
                    (*pair_ids(base, current), name, position, *bin_stats, same_edges)
                )
    assert_same_rows(documents.align_histograms(*setting), expected)


def test_feature_set_check_lists_unmatched_features(setting):
    expected = [
        (
            *pair_ids(base, current),
            name,
            "baseline" if name in base["features"] else "current",
        )
        for base, current in load_document_pairs(setting.data_dir)
        for name in base["features"].keys() ^ current["features"].keys()
    ]
    assert expected
    assert_same_rows(documents.feature_set_check(*setting), expected)


def test_standard_distances(setting):
    assert_same_rows(
        documents.drift_per_feature(*setting),
        expected_feature_metrics(setting.data_dir, STANDARD_REFERENCE_METRICS.values()),
    )


def test_kl_divergence_settings(setting):
    def capped_kld(p, q):
        return 10.0 if one_sided(p, q) else symmetric_kl_divergence(p, q, 0)

    metrics = [one_sided, lambda p, q: symmetric_kl_divergence(p, q, 0.001), capped_kld]
    assert_same_rows(
        documents.drift_kld_settings(*setting),
        expected_feature_metrics(setting.data_dir, metrics),
    )


def test_custom_metrics_include_totals(setting):
    expected = [
        (current["doc_id"], current["endpoint_id"], *row)
        for base, current in load_document_pairs(setting.data_dir)
        for row in expected_report_rows(base, current, EXTRA_REFERENCE_METRICS)
    ]
    assert_same_rows(documents.custom_drift_metric(*setting), expected)


def test_report_compares_latest_documents(setting):
    weights = {}
    for row in load(setting.data_dir, "feature_weights"):
        if row["weight"] is not None and math.isfinite(row["weight"]):
            weights.setdefault(row["endpoint_id"], {})[row["feature"]] = row["weight"]
    latest_pairs = {
        base["endpoint_id"]: (base, current)
        for base, current in load_document_pairs(setting.data_dir)
    }
    expected = [
        (endpoint, *row)
        for endpoint, pair in latest_pairs.items()
        for row in expected_report_rows(
            *pair,
            STANDARD_REFERENCE_METRICS,
            ("label", "prediction"),
            weights.get(endpoint),
        )
    ]
    assert any(row[2] == "weighted_mean" for row in expected)
    assert_same_rows(documents.drift_report(*setting), expected)


def collect_report(spark, base, current, **options):
    rows = [make_document(1, "baseline", base), make_document(2, "current", current)]
    result = report.build_report(
        parse_documents(make_df(spark, "profile_documents", rows)), **options
    )
    return {
        (row.scope, row.name, row.metric): row.value for row in result.rows.collect()
    }


def test_known_iris_distances(spark):
    weights = [
        {"endpoint_id": "e", "feature": name, "weight": w}
        for name, w in zip(IRIS_BASELINE, [4, 3, 2, 1])
    ]
    values = collect_report(
        spark,
        IRIS_BASELINE,
        IRIS_CURRENT,
        weights=make_df(spark, "feature_weights", weights),
    )
    expected = {
        ("feature", "sepal length (cm)"): (
            0.247619047619,
            0.274160241433,
            0.876720397625,
        ),
        ("feature", "petal length (cm)"): (
            0.428571428571,
            0.496127092235,
            3.246910301258,
        ),
        ("total", "sum"): (1.173891625616, 1.492145681124, 7.390023137032),
        ("total", "mean"): (0.293472906404, 0.373036420281, 1.847505784258),
        ("total", "weighted_mean"): (2.674055829228, 3.422958033814, 15.287644917021),
    }
    for key, distances in expected.items():
        assert [
            values[*key, metric] for metric in STANDARD_REFERENCE_METRICS
        ] == pytest.approx(distances, abs=1e-9)


def test_identical_profiles_have_zero_drift(spark):
    assert set(collect_report(spark, IRIS_BASELINE, IRIS_BASELINE).values()) == {0}


def test_label_column_and_metrics_are_configurable(spark):
    def max_abs_diff(p, q):
        return array_max(zip_with(p, q, lambda a, b: F.abs(a - b)))

    base = {"it's y": [1, 1], "label": [1, 0]}
    current = {"it's y": [1, 3], "label": [0, 1]}
    values = collect_report(
        spark, base, current, label_column="it's y", metrics={"max. gap": max_abs_diff}
    )
    assert values == {
        ("label", "it's y", "max. gap"): 0.25,
        ("feature", "label", "max. gap"): 1,
        ("total", "sum", "max. gap"): 1.25,
        ("total", "mean", "max. gap"): 0.625,
    }


def test_strict_mode_raises_on_feature_mismatch(spark):
    assert collect_report(spark, {"a": [1]}, {"A": [1]}) == {}
    with pytest.raises(report.FeatureMismatchError, match="only in the"):
        collect_report(spark, {"a": [1]}, {"A": [1]}, strict=True)


def test_edge_case_documents_parse_or_report_an_error(spark):
    # The bodies are synthetic, and most are deliberately malformed.
    cases = {
        "no: {hist: [[1, 2.0], [1e-05, 2]]}\n007: {count: 3, hist: [[1], [0]]}": [
            "007",
            "no",
        ],
        "feature_stats:\n  feature_stats: &shared {hist: [[1], [0]]}\n  b: {<<: *shared}": [
            "b",
            "feature_stats",
        ],
        "a: {hist: [[true], [0]]}": "the counts of 'a' are not whole numbers of at least 0",
        "a: {hist: [[-1], [0]]}": "the counts of 'a' are not whole numbers of at least 0",
        "a: {hist: [[.nan], [0]]}": "the counts of 'a' are not whole numbers of at least 0",
        "a: {hist: [[1], ['0']]}": "the edges of 'a' are not numbers",
        "a: {hist: [[], []]}": "'a' has no hist of counts and edges",
        "a: {hist: [[1], [0], [0]]}": "'a' has no hist of counts and edges",
        "feature_stats: {}": "not a mapping of features",
        "a: [1, 2,": "broken syntax",
        "a: !!python/object/apply:os.getcwd []": "broken syntax",
        "a: !!bool maybe": "broken syntax",
        "[1]: 2": "broken syntax",
        "- " * 9_999 + "1": "not a mapping of features",
        "- " * 200_000 + "1": "nested too deeply",
    }
    rows = [
        make_document(doc_id, "current", body, "yaml")
        for doc_id, body in enumerate(cases)
    ]
    parsed = (
        parse_documents(make_df(spark, "profile_documents", rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        row.problem or [entry.feature for entry in row.histograms] for row in parsed
    ] == list(cases.values())
    assert tuple(parsed[0].histograms[1]) == ("no", [1, 2], [1e-05, 2.0], None)


def test_documents_are_read_from_files(spark, tmp_path):
    (tmp_path / "one.yaml").write_text("a:\n  hist:\n    - [1, 2]\n    - [0, 1, 2]\n")
    (tmp_path / "two.json").write_text('{"b": {"hist": [[3], [0, 1]]}}')
    parsed_df = parse_documents(read_document_files(spark, str(tmp_path)))
    assert_same_rows(
        parsed_df.select("syntax", "histograms.counts"),
        [("yaml", [[1, 2]]), ("json", [[3]])],
    )


def test_batch_profiles_round_trip_through_documents(spark, tmp_path):
    rows = [
        make_archive_row(
            seq, {"feature_stats": seq / 7, 'q"x': 1e-7}, second=min(seq, 1)
        )
        for seq in range(10)
    ]
    data_dir = write_folder(tmp_path, prediction_archive=rows)
    profiles_df = profiles.batch_profiles(spark, data_dir, output=f"{tmp_path}/out")
    parsed_df = parse_documents(spark.read.parquet(f"{tmp_path}/out/documents"))
    actual_df = parsed_df.selectExpr("created_at", "inline(histograms)")
    expected_df = profiles_df.select(
        "batch_timestamp", "feature", "counts", "edges", "value_count"
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_yaml_parsing_is_independent_of_document_size(spark):
    template = (
        "f{}:\n  count:\t3\n  hist:\n  - ["
        + "1, " * 20
        + "]\n  -\n"
        + "    - 0.5\n" * 21
    )
    bodies = ["".join(map(template.format, range(size))) for size in (150, 2500)]
    rows = [
        make_document(doc_id, "current", body, "yaml")
        for doc_id, body in enumerate(bodies)
    ]
    parsed_df = parse_documents(make_df(spark, "profile_documents", rows))
    assert_same_rows(
        parsed_df.selectExpr("problem", "size(histograms)"), [(None, 150), (None, 2500)]
    )


def test_large_batch_is_parsed_in_bounded_chunks_without_splitting_documents():
    body = json.dumps({"x": {"hist": [[1], [0, 1]]}})
    limit = profile_documents.BYTES_PER_CHUNK
    bodies = [
        body.rjust(size)
        for size in (limit // 2, limit // 2, limit // 2, 3 * limit, 100)
    ] + [None]
    batch = pa.record_batch(
        {"doc_id": list(range(6)), "syntax": ["json"] * 6, "body": bodies}
    )
    chunks = list(profile_documents._parse_batches(iter([batch])))
    assert [chunk["doc_id"].to_pylist() for chunk in chunks] == [
        [0, 1],
        [2],
        [3],
        [4, 5],
    ]
    assert pa.concat_batches(chunks)["problem"].to_pylist() == [None] * 5 + [
        "empty body"
    ]
