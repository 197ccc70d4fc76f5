"""Expressions for histogram bin edges and bin assignment."""

from servewatch.functions.numeric import clamp

DEFAULT_BINS = 20


def equal_width_edges(
    min_value: str, max_value: str, num_bins: int = DEFAULT_BINS
) -> str:
    """Return ``num_bins + 1`` evenly spaced edges over a range. A zero-width range is padded by 0.5 on each side."""
    margin = f"IF({min_value} = {max_value}, 0.5D, 0D)"
    low = f"({min_value} - {margin})"
    high = f"({max_value} + {margin})"
    return f"array_append(transform(sequence(0, {num_bins - 1}), i -> {low} + i * (({high} - {low}) / {num_bins})), {high})"


def bin_index(value: str, edges: str) -> str:
    """Return the bin index of ``value``, defined as the number of interior edges at or below it.

    Out-of-range values fall in the first or last bin. Edges are usually evenly spaced, so the index is estimated
    arithmetically and checked against that bin's bounds. If the check fails, the value is ranked among the edges.
    Neither path uses a lambda function, so the scan that counts every value stays within whole-stage codegen.
    """
    num_bins = f"(array_size({edges}) - 1)"
    last_bin = f"(array_size({edges}) - 2)"
    relative_position = f"try_divide({value} - get({edges}, 0), get({edges}, {num_bins}) - get({edges}, 0))"
    estimate = f"int({clamp(f'{relative_position} * {num_bins}', 0, last_bin)})"
    sorted_desc = (
        f"sort_array(concat(slice({edges}, 2, {last_bin}), array({value})), false)"
    )
    return f"""IF(
        ({estimate} = 0 OR get({edges}, {estimate}) <= {value}) AND ({estimate} = {last_bin} OR {value} < get({edges}, {estimate} + 1)),
        {estimate},
        {num_bins} - int(array_position({sorted_desc}, {value}))
    )"""
