"""Moving averages on selected days, and the trend flags derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.columns import MOVING_AVERAGES, TREND_FLAGS
from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.arithmetic import exceeds
from quarterlens.operators.prices import build_price_spans, ticker_window

MAX_MOVING_AVERAGE_DAYS = max(MOVING_AVERAGES.values())

# Bin size in trading days (about one quarter). Binning turns the range join of spans to quarter ends into an equi-join.
_BLOCK_DAYS = 64


def with_trend_flags(averages: DataFrame) -> DataFrame:
    """Add the five 0/1 flags that compare the close and its moving averages."""
    return with_sql_columns(
        averages, **{flag: exceeds(*operands) for flag, operands in TREND_FLAGS.items()}
    )


def compute_quarter_end_trends(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute every priced ticker's close, moving averages and flags on each quarter's last trading day.

    The daily series is never materialized. Each price span is joined to the few quarter ends whose lookback
    window overlaps it and is weighted by the days it covers. Days before a listing count as 0.
    """
    bins_expr = f"sequence(first_day div {_BLOCK_DAYS}, (last_day + {MAX_MOVING_AVERAGE_DAYS - 1}) div {_BLOCK_DAYS})"
    spans = build_price_spans(quotes, calendar).selectExpr(
        "*", f"explode({bins_expr}) AS stretch"
    )
    quarter_ends = calendar.filter("is_quarter_end").selectExpr(
        "quarter", "date", "day", f"day div {_BLOCK_DAYS} AS stretch"
    )
    lookback_spans = spans.join(F.broadcast(quarter_ends), "stretch").filter(
        f"day >= first_day AND day - {MAX_MOVING_AVERAGE_DAYS} < last_day"
    )

    def build_average_expr(window_size: int) -> str:
        overlap_days = f"greatest(least(last_day, day) - greatest(first_day - 1, day - {window_size}), 0)"
        return f"IF(day + 1 >= {window_size}, coalesce(sum(close * {overlap_days}), 0D) / {window_size}, NULL)"

    averages = aggregate_by(
        lookback_spans,
        ["ticker", "quarter", "date", "day"],
        close="max(IF(day <= last_day, close, NULL))",
        **{
            name: build_average_expr(window_size)
            for name, window_size in MOVING_AVERAGES.items()
        },
    )
    return with_trend_flags(averages.drop("day"))


def detect_crossovers(averages: DataFrame) -> DataFrame:
    """Return one row per ticker, day and trend flag that changed from the previous day, with the crossover ``direction``.

    ``averages`` has the close and its moving averages for every trading day. A flag is evaluated only when both
    operands are non-null. Reusing the window of the moving averages avoids an extra shuffle.
    """
    flag_exprs = {
        flag: f"IF({a} + {b} IS NULL, NULL, {exceeds(a, b)})"
        for flag, (a, b) in TREND_FLAGS.items()
    }
    flag_deltas = {
        flag: F.col(flag) - F.lag(flag).over(ticker_window()) for flag in TREND_FLAGS
    }
    changed = (
        with_sql_columns(averages, **flag_exprs)
        .withColumns(flag_deltas)
        .filter(" OR ".join(f"{flag} <> 0" for flag in TREND_FLAGS))
    )
    signal_structs = ", ".join(
        f"struct({string(flag)} AS signal, {flag} AS change)" for flag in TREND_FLAGS
    )
    crossovers = changed.selectExpr(
        "ticker", "date", "close", f"inline(array({signal_structs}))"
    ).filter("change <> 0")
    return crossovers.selectExpr(
        "ticker", "date", "signal", "IF(change > 0, 'up', 'down') AS direction", "close"
    )


def compute_latest_trends(quotes: DataFrame) -> DataFrame:
    """Compute each ticker's latest close, moving averages and flags from its most recent non-null closes."""
    latest_first_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    ranked = quotes.filter("close IS NOT NULL").withColumn(
        "age", F.row_number().over(latest_first_window)
    )
    averages = aggregate_by(
        ranked.filter(f"age <= {MAX_MOVING_AVERAGE_DAYS}"),
        ["ticker"],
        date="max(date)",
        close="max_by(close, date)",
        **{
            name: f"IF(count(*) >= {window_size}, avg(close) FILTER (WHERE age <= {window_size}), NULL)"
            for name, window_size in MOVING_AVERAGES.items()
        },
    )
    return with_trend_flags(averages)
