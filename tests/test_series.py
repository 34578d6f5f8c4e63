"""Tests for time series window operators against hand-computed results."""

import pytest
from pyspark.sql import Window

from quarterlens.operators import series
from tests.support import INF, assert_same, collect_column


@pytest.fixture
def over(frame):
    """Return a helper that applies an operator to values in column ``x``, with a second partition to detect leakage."""

    def apply_operator(values: list, operator, result_col: str) -> list:
        rows = [
            (name, step, value if name == "A" else 7.0)
            for name in "BA"
            for step, value in enumerate(values)
        ]
        window = Window.partitionBy("name").orderBy("step")
        result_df = operator(
            frame("name STRING, step INT, x DOUBLE", reversed(rows)), window
        )
        return collect_column(result_df.filter("name = 'A'"), result_col, "step")

    return apply_operator


def test_forward_fill_preserves_leading_nulls(over):
    assert over(
        [None, 2, None, 4], lambda df, w: series.forward_fill(df, ["x"], w), "x"
    ) == [None, 2, 2, 4]


@pytest.mark.parametrize(
    ("values", "result", "expected"),
    [
        ([10, None, 15, 0, 0, 5], "x_qoq", [None, 0, 0.5, -1, None, INF]),
        ([-2, 1], "x_qoq", [None, -1.5]),
        ([None, 2, 9, 9, 9, 3], "x_yoy", [None, None, None, None, None, 0.5]),
    ],
)
def test_growth_rates(over, values, result, expected):
    assert_same(
        over(values, lambda df, w: series.with_growth_rates(df, ["x"], w), result),
        expected,
    )


@pytest.mark.parametrize(
    ("values", "first"),
    [
        ([100, 1, 1, 1, 200], 1),
        ([100, 1, 1, 1, 0], None),
        ([0, 1, 1, 1, 5], INF),
        ([100, 1, 1, 50, None], -0.5),
    ],
)
def test_forward_returns(over, values, first):
    assert_same(
        over(values, lambda df, w: series.with_forward_returns(df, {"r": "x"}, w), "r"),
        [first, *[None] * 4],
    )


@pytest.mark.parametrize(
    ("values", "from_fourth"),
    [([1, 2, 3, 4, None, 6], [10, None, None]), ([INF, 0.1, 0.2, -0.3, 0], [None, 0])],
)
def test_trailing_sums_require_four_finite_values(over, values, from_fourth):
    assert (
        over(values, lambda df, w: series.with_trailing_sums(df, {"t": "x"}, w), "t")
        == [None] * 3 + from_fourth
    )


def test_rolling_means_treat_nulls_as_zero(over):
    means = over(
        [None, None, None, 3, 6, 9],
        lambda df, w: series.with_rolling_means(df, "x", {"m": 3}, w),
        "m",
    )
    assert_same(means, [None, None, 0, 1, 3, 6])
