"""Distances between two distributions.

A *metric* is any function that takes the names of two equal-length array columns, the probability vectors ``p`` and
``q``, and returns a numeric Column or SQL expression. Drift jobs accept a mapping from name to metric, so callers can
add custom metrics without modifying a job.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column

from servewatch.functions.numeric import array_sum

Metric = Callable[[str, str], Column | str]

# Probability substituted for an empty bin in the denominator of the Kullback-Leibler divergence.
DEFAULT_ZERO_SUBSTITUTE = 0.0001


def shares(counts: str, length: str) -> str:
    """Normalize counts to probabilities and zero-pad to ``length``. Return null if the counts sum to 0."""
    padded = f"concat(transform({counts}, n -> n / total), array_repeat(0D, {length} - array_size({counts})))"
    return f"aggregate({counts}, 0D, (total, n) -> total + n, total -> IF(total > 0, {padded}, NULL))"


def total_variation(p: str, q: str) -> str:
    """Compute the total variation distance (half the sum of absolute differences), between 0 and 1."""
    return f"({_sum_over_bins(p, q, 'abs(a - b)')} / 2)"


def hellinger(p: str, q: str) -> str:
    """Compute the Hellinger distance, between 0 and 1."""
    return f"sqrt(aggregate(zip_with({p}, {q}, (a, b) -> sqrt(a) - sqrt(b)), 0D, (total, d) -> total + d * d) / 2)"


def symmetric_kl(
    p: str,
    q: str,
    zero_substitute: float = DEFAULT_ZERO_SUBSTITUTE,
    cap: float | None = None,
) -> str:
    """Compute the symmetric Kullback-Leibler divergence, ``KL(p || q) + KL(q || p)``.

    An empty bin in a denominator is replaced with ``zero_substitute`` without renormalizing, so the result can be
    slightly negative. With a substitute of 0, a bin that is empty in only one distribution makes the result infinite.
    ``cap`` replaces an infinite result and does not affect finite ones.
    """
    one_sided_term = (
        f"(a + b) * ln((a + b) / {zero_substitute}D)"
        if zero_substitute
        else "double('Infinity')"
    )
    term = f"CASE WHEN a = b THEN 0D WHEN a = 0 OR b = 0 THEN {one_sided_term} ELSE (a - b) * ln(a / b) END"
    total = _sum_over_bins(p, q, term)
    return (
        total
        if cap is None
        else f"coalesce(nullif({total}, double('Infinity')), {cap}D)"
    )


def jensen_shannon(p: str, q: str) -> str:
    """Compute the Jensen-Shannon divergence, between 0 and ln 2."""
    term = "IF(a = 0, 0D, a * ln(2 * a / (a + b))) + IF(b = 0, 0D, b * ln(2 * b / (a + b)))"
    return f"({_sum_over_bins(p, q, term)} / 2)"


def kolmogorov_smirnov(p: str, q: str) -> str:
    """Compute the Kolmogorov-Smirnov statistic, the maximum absolute difference between the two CDFs."""
    return f"""aggregate(
        zip_with({p}, {q}, (a, b) -> a - b),
        named_struct('gap', 0D, 'widest', 0D),
        (run, step) -> named_struct('gap', run.gap + step, 'widest', greatest(run.widest, abs(run.gap + step)))
    ).widest"""


def one_sided_bins(p: str, q: str) -> str:
    """Count the bins that are non-empty in exactly one distribution."""
    return f"int({_sum_over_bins(p, q, 'double((a = 0) != (b = 0))')})"


def _sum_over_bins(p: str, q: str, term: str) -> str:
    """Sum ``term`` over all bins. The expression refers to each bin's two probabilities as ``a`` and ``b``."""
    return array_sum(f"zip_with({p}, {q}, (a, b) -> {term})")


STANDARD_METRICS: Mapping[str, Metric] = {
    "tvd": total_variation,
    "hellinger": hellinger,
    "kld": symmetric_kl,
}
