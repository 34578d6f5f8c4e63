"""Window operators over time series. Frames count rows, not calendar time.

``window`` must be partitioned by company or ticker and ordered by time. A ticker's
deduplicated prices have at most one row per trading day and can use a plain window. Reports have
no such bound and get their window from :class:`~quarterlens.operators.histories.Histories`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns
from quarterlens.functions.arithmetic import (
    finite_or_null,
    relative_change,
    snap_to_zero,
)
from quarterlens.functions.dates import QUARTERS_PER_YEAR

# Maps each growth column suffix to its lag, in reports.
GROWTH_LAGS = {"qoq": 1, "yoy": QUARTERS_PER_YEAR}


def last_non_null(column: str, window: WindowSpec) -> Column:
    """Return the column's last non-null value up to and including the current row."""
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Forward-fill nulls with no limit on gap length. Leading nulls remain null."""
    return df.withColumns({name: last_non_null(name, window) for name in columns})


def with_growth_rates(
    df: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add ``<column>_qoq`` and ``<column>_yoy``. Nulls are forward-filled first, so gaps show no growth."""
    filled_columns = {name: f"_filled_{name}" for name in columns}
    growth_specs = {
        f"{name}_{suffix}": (filled_columns[name], lag)
        for name in columns
        for suffix, lag in GROWTH_LAGS.items()
    }
    df = df.withColumns(
        {filled_columns[name]: last_non_null(name, window) for name in columns}
    )
    df = df.withColumns(
        {
            name: F.lag(column, lag).over(window)
            for name, (column, lag) in growth_specs.items()
        }
    )
    df = with_sql_columns(
        df,
        **{
            name: relative_change(name, column)
            for name, (column, _) in growth_specs.items()
        },
    )
    return df.drop(*filled_columns.values())


def with_forward_returns(
    df: DataFrame,
    price_columns: Mapping[str, str],
    window: WindowSpec,
    horizon: int = QUARTERS_PER_YEAR,
) -> DataFrame:
    """Add returns over the next ``horizon`` rows. ``price_columns`` maps output names to input columns.

    Nulls are forward-filled first. A future price of 0 is treated as a bad quote and yields null, not -100%.
    """
    filled_columns = {name: f"_filled_{price}" for name, price in price_columns.items()}
    df = df.withColumns(
        {
            filled_columns[name]: last_non_null(price, window)
            for name, price in price_columns.items()
        }
    )
    df = df.withColumns(
        {
            name: F.lead(filled_columns[name], horizon).over(window)
            for name in price_columns
        }
    )
    df = with_sql_columns(
        df,
        **{
            name: relative_change(filled_columns[name], f"nullif({name}, 0)")
            for name in price_columns
        },
    )
    return df.drop(*filled_columns.values())


def with_trailing_sums(
    df: DataFrame,
    amount_columns: Mapping[str, str],
    window: WindowSpec,
    window_size: int = QUARTERS_PER_YEAR,
) -> DataFrame:
    """Add sums over the last ``window_size`` rows. ``amount_columns`` maps output names to input columns.

    The sum is null unless all terms are finite. Terms that cancel give exactly 0, so that
    floating-point error never becomes the denominator of a valuation multiple.
    """
    trailing_window = window.rowsBetween(1 - window_size, 0)
    df = with_sql_columns(
        df, **{name: finite_or_null(column) for name, column in amount_columns.items()}
    )
    sums = {
        name: F.when(
            F.count(name).over(trailing_window) == window_size,
            F.sum(name).over(trailing_window),
        )
        for name in amount_columns
    }
    return with_sql_columns(
        df.withColumns(sums), **{name: snap_to_zero(name) for name in amount_columns}
    )


def with_rolling_means(
    df: DataFrame, column: str, window_sizes: Mapping[str, int], window: WindowSpec
) -> DataFrame:
    """Add rolling means of ``column``. ``window_sizes`` maps output names to row counts.

    Nulls count as 0, and a mean is null until its window is full. Each mean is computed from the
    difference of two cumulative sums, so its cost does not depend on the window size.
    """
    frame_ends = {"_total": 0, **{name: -size for name, size in window_sizes.items()}}
    cumulative_sums = {
        name: F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in frame_ends.items()
    }
    summed = df.withColumns(
        {**cumulative_sums, "_rows": F.row_number().over(window)}
    ).fillna(0.0, list(cumulative_sums))
    mean_exprs = {
        name: f"IF(_rows >= {size}, (_total - {name}) / {size}, NULL)"
        for name, size in window_sizes.items()
    }
    return with_sql_columns(summed, **mean_exprs).drop("_total", "_rows")
