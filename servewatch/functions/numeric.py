"""Arithmetic expressions for scalars and numeric arrays."""


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def clamp(value: str, low: float | str, high: float | str) -> str:
    """Clamp ``value`` to the range ``[low, high]``. Null becomes ``low``."""
    return f"least(greatest({value}, {low}), {high})"


def floor_div(value: str, divisor: int) -> str:
    """Divide an integer by ``divisor``, rounding toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor}L)) DIV {divisor}L)"


def array_sum(values: str) -> str:
    """Sum an array of doubles in array order."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays."""
    return array_sum(f"zip_with({left}, {right}, (a, b) -> a * b)")


def count_total(counts: str) -> str:
    """Sum an array of integer counts."""
    return f"aggregate({counts}, 0L, (total, term) -> total + term)"


def add_counts(left: str, right: str) -> str:
    """Add two histograms element-wise, treating missing bins as 0."""
    return f"zip_with({left}, {right}, (a, b) -> coalesce(a, 0) + coalesce(b, 0))"


def sum_histograms(histograms: str) -> str:
    """Sum an array of histograms element-wise."""
    return f"aggregate({histograms}, CAST(array() AS array<bigint>), (sums, next) -> {add_counts('sums', 'next')})"
