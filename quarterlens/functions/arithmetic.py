"""Financial arithmetic in which a missing or undefined value is always null.

Spark orders NaN above every number, so a NaN would pass any "greater than" comparison downstream.
"""

from __future__ import annotations

from quarterlens.functions import double

INFINITY = "double('inf')"

# Tolerance for floating-point comparisons.
EPSILON = double(1e-9)


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def is_infinite(value: str) -> str:
    """Check whether the value is positive or negative infinity."""
    return f"(abs({value}) = {INFINITY})"


def snap_to_zero(value: str) -> str:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return f"IF(abs({value}) <= {EPSILON}, 0D, {value})"


def divide(numerator: str, denominator: str) -> str:
    """Divide two values; nonzero / 0 is infinity with the numerator's sign, and 0 / 0 is null.

    The distinction matters downstream: cleaning keeps rows with infinities but drops rows with nulls.
    """
    return nan_to_null(
        f"IF(({denominator}) = 0, ({numerator}) * {INFINITY}, try_divide({numerator}, {denominator}))"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two counts, returning 0 when undefined, as is conventional for precision and recall."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def relative_change(before: str, after: str) -> str:
    """Compute ``after / before - 1``. A negative base flips the sign."""
    return f"({divide(after, before)} - 1)"


def exceeds(value: str, threshold: str) -> str:
    """Return 1 if the value exceeds the threshold beyond the relative tolerance, else 0. Null inputs give 0."""
    return f"IF({value} - {threshold} > {EPSILON} * abs({threshold}), 1, 0)"


def beats_index(stock_return: str, index_return: str, threshold: float) -> str:
    """Compute the stored 0/1 flag: 1 if the excess return is strictly above the threshold."""
    return f"IF({nan_to_null(f'{stock_return} - {index_return}')} > {double(_validate_threshold(threshold))}, 1, 0)"


def outperforms(stock_return: str, index_return: str, threshold: float) -> str:
    """Compute the training label: true if the excess return is at least the threshold, compared in percentage points."""
    excess_return_pct = nan_to_null(f"100 * {stock_return} - 100 * {index_return}")
    return f"coalesce({excess_return_pct} >= {double(100 * _validate_threshold(threshold))}, false)"


def _validate_threshold(threshold: float) -> float:
    if threshold < 0:
        raise ValueError(
            f"the outperformance threshold must be zero or more, not {threshold}"
        )
    return threshold
