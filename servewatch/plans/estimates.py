"""Jobs that compute approximate results with stated error bounds from fixed-size sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from servewatch.functions.distances import total_variation
from servewatch.operators import drift, sketches
from servewatch.operators.profiles import filter_baselines_by_kind
from servewatch.runtime.workspace import unique_folder_path
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import FEATURE_KEY
from servewatch.sources.inputs import read_input
from servewatch.sources.tables import save


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write latency sketches to ``daily_sketches`` and estimate daily and overall percentiles from them alone."""
    output = output or unique_folder_path(spark, "latency")
    daily_sketches = save(
        sketches.daily_latency_sketches(_read_archive(spark, data_dir)),
        f"{output}/daily_sketches",
    )
    return sketches.latency_quantiles(daily_sketches)


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct counts of entities, such as accounts or devices, per endpoint."""
    return sketches.estimate_distinct_entities(_read_archive(spark, data_dir))


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: entities that dominate an endpoint's traffic and can cause spurious feature drift."""
    return sketches.find_heavy_hitters(_read_archive(spark, data_dir))


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges, which suit skewed features better than equal-width bins."""
    return sketches.quantile_edges(_read_archive(spark, data_dir))


def approx_sampled_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Write a uniform ``sample`` of each feature and use it to estimate drift."""
    output = output or unique_folder_path(spark, "sample")
    archive = _read_archive(spark, data_dir)
    counts = sketches.count_values(archive)
    row_id_columns = ("seq", "_metadata.file_name", "_metadata.row_index")
    sample = save(
        sketches.sample_values(archive, size, seed, row_id_columns, counts),
        f"{output}/sample",
    )
    estimates = drift.baseline_drift(
        sample.selectExpr("endpoint_id", "map(feature, value) AS named_features"),
        drift.non_empty_baselines(
            filter_baselines_by_kind(read_input(spark, data_dir, "baseline_profiles"))
        ),
        metrics={"tvd_estimate": total_variation},
        spread_by=(),
    ).withColumnRenamed("value_count", "sample_count")
    estimates_with_counts = lookup_join(estimates, counts, FEATURE_KEY)
    return estimates_with_counts.select(
        *FEATURE_KEY, "value_count", "sample_count", "tvd_estimate"
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_archive")
