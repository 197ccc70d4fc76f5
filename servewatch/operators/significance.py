"""Distinguish drift from small-sample noise with a permutation test on histograms.

Randomly splitting the pooled values into two samples gives bin counts with a multivariate hypergeometric distribution.
The test therefore needs only the counts, and its cost scales with the number of histograms rather than values.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, xxhash64

from servewatch.functions.distances import total_variation
from servewatch.functions.numeric import count_total
from servewatch.operators.drift import non_empty_baselines, with_distances
from servewatch.runtime.session import shuffle_partitions
from servewatch.scaling.joins import lookup_join
from servewatch.schemas import FEATURE_KEY

# The standard error of a p-value P is sqrt(P * (1 - P) / draws), so at most 0.016.
DEFAULT_DRAWS = 1_000

# NumPy's hypergeometric samplers require a population smaller than this.
_NUMPY_POPULATION_LIMIT = 10**9

# Sampling one bin count costs about as much as sampling this many individual values.
_VALUES_PER_BIN_DRAW = 10


def baseline_significance(
    histograms: DataFrame, baselines: DataFrame, draws: int = DEFAULT_DRAWS
) -> DataFrame:
    """Compute each histogram's total variation distance (``tvd``) from its baseline and its permutation ``p_value``.

    Histograms with a missing or empty baseline are dropped. Sampling is seeded by the histogram's keys, so results
    are deterministic across partitionings and task retries.
    """
    if draws < 1:
        raise ValueError("draws must be positive")

    @pandas_udf("double")
    def compute_p_values(
        base: pd.Series, counts: pd.Series, seed: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [permutation_p_value(*args, draws) for args in zip(base, counts, seed)],
            dtype=float,
        )

    keys = histograms.drop("value_count", "counts").columns
    paired = lookup_join(
        histograms,
        non_empty_baselines(baselines).selectExpr(*FEATURE_KEY, "counts AS base"),
        FEATURE_KEY,
    )
    # Rows are small but CPU-intensive, so size-based partitioning would give far too few partitions.
    repartitioned = paired.repartition(
        shuffle_partitions(histograms.sparkSession), *keys
    )
    tested = repartitioned.withColumn(
        "p_value", compute_p_values("base", "counts", xxhash64(*keys))
    )
    distances = with_distances(tested, "base", "counts", {"tvd": total_variation})
    return distances.selectExpr(
        *keys, f"{count_total('base')} AS base_count", "value_count", "tvd", "p_value"
    )


def permutation_p_value(
    base: Sequence[int], current: Sequence[int], seed: int, draws: int = DEFAULT_DRAWS
) -> float:
    """Estimate the fraction of splits of the pooled values whose distance is at least the observed distance.

    Distances are compared as integers, so ties are exact. The observed split counts as an additional draw, which
    keeps the estimate above 0.
    """
    pooled = np.add(base, current)
    sample_size = int(np.sum(current))
    total, non_empty = int(pooled.sum()), pooled > 0
    samples = _sample_split_counts(
        np.random.default_rng(int(seed) % 2**64), pooled[non_empty], sample_size, draws
    )
    int_dtype = np.int64 if 2 * total * sample_size < 2**63 else object
    splits = np.vstack([np.compress(non_empty, current), samples]).astype(int_dtype)
    # Total variation distance of each split, up to a common scale factor.
    distances = np.abs(
        splits * total - pooled[non_empty].astype(int_dtype) * sample_size
    ).sum(axis=1)
    return np.count_nonzero(distances >= distances[0]) / len(splits)


def _sample_split_counts(
    rng: np.random.Generator, pooled: np.ndarray, sample_size: int, draws: int
) -> np.ndarray:
    """Sample ``sample_size`` values from ``pooled`` without replacement, returning one row of bin counts per draw."""
    total = int(pooled.sum())
    if total < _NUMPY_POPULATION_LIMIT:
        use_count_method = total / draws + min(
            sample_size, total - sample_size
        ) < _VALUES_PER_BIN_DRAW * len(pooled)
        return rng.multivariate_hypergeometric(
            pooled, sample_size, draws, "count" if use_count_method else "marginals"
        )
    columns = []
    remaining = np.full(draws, sample_size)
    for bin_count in pooled.tolist():
        columns.append(_sample_hypergeometric(rng, bin_count, total, remaining))
        remaining = remaining - columns[-1]
        total = total - bin_count
    return np.column_stack(columns)


def _sample_hypergeometric(
    rng: np.random.Generator, successes: int, total: int, sample_size: np.ndarray
) -> np.ndarray:
    """Draw success counts for samples of ``sample_size`` from ``total`` values, ``successes`` of which are successes.

    Beyond NumPy's limit, the smallest cell of the 2x2 contingency table is approximated by a binomial draw over its
    smaller margin, scaled to the true variance. Either that margin is a tiny fraction of the total, or the cell is so
    large that both distributions are approximately normal; the error is far below the sampling error of a p-value.
    """
    if total < _NUMPY_POPULATION_LIMIT:
        return rng.hypergeometric(successes, total - successes, sample_size)
    row_total = min(successes, total - successes)
    column_total = np.minimum(sample_size, total - sample_size)
    trials = np.minimum(row_total, column_total)
    probability = np.maximum(row_total, column_total) / total
    deviation = (rng.binomial(trials, probability) - trials * probability) * np.sqrt(
        1 - trials / total
    )
    cell_count = np.rint(trials * probability + deviation).astype(np.int64)
    sampled_in_row = np.where(
        column_total == sample_size, cell_count, row_total - cell_count
    )
    return sampled_in_row if row_total == successes else sample_size - sampled_in_row
