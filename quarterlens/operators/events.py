"""Event study of stock returns relative to the index around the date a report became available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.arithmetic import snap_to_zero
from quarterlens.functions.dates import utc_date
from quarterlens.operators.prices import get_index_levels, build_price_spans
from quarterlens.operators.reports import REPORT_KEY

# A week, a month, a quarter and a year, in trading days.
HORIZONS = (5, 21, 63, 252)


def build_report_events(loads: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each listed company's report dates, with its ``ticker`` and the UTC date of the first load as ``known_on``."""
    first_loads = aggregate_by(loads, REPORT_KEY, known_on=utc_date("min(loaded_at)"))
    return first_loads.join(
        universe.selectExpr("source_name", "upper(ticker) AS ticker"), "source_name"
    )


def compute_event_returns(
    events: DataFrame,
    quotes: DataFrame,
    calendar: DataFrame,
    index_bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Add ``entry_date`` and the excess returns around it to each event, dropping tickers without prices.

    The entry date is the first trading day after both ``date`` and ``known_on``. ``excess_before`` runs from the last
    trading day on or before ``date`` to entry, and ``excess_N`` covers the N trading days after entry. Each ticker's closes
    are collected into one array, bounded by the calendar length, so one join finds all prices without a daily table.
    """
    spans_expr = "sort_array(collect_list(struct(first_day, last_day, close)))"
    closes_expr = f"flatten(transform({spans_expr}, span -> array_repeat(span.close, span.last_day - span.first_day + 1)))"
    price_series = aggregate_by(
        build_price_spans(quotes, calendar), ["ticker"], closes=closes_expr
    )

    # These lookup tables are small: one row per trading day or per calendar date in the study period.
    index_levels = get_index_levels(calendar, index_bars)
    day_window = Window.orderBy("day")
    forward_levels = [
        F.lead("level", horizon).over(day_window).alias(f"level_{horizon}")
        for horizon in horizons
    ]
    entry_lookup = index_levels.select(
        *(F.col(name).alias(f"entry_{name}") for name in ("day", "date", "level")),
        *forward_levels,
    )
    date_range = F.sequence(
        "date", F.coalesce(F.lead("date").over(day_window) - 1, "date")
    )
    date_lookup = index_levels.withColumn("dates", date_range).selectExpr(
        "explode(dates) AS _on", "day", "level"
    )
    last_date = calendar.select(F.max("date")).scalar()

    def join_trading_day_asof(df: DataFrame, date_expr: str, prefix: str) -> DataFrame:
        lookup = F.broadcast(
            date_lookup.toDF("_on", f"{prefix}_day", f"{prefix}_level")
        )
        return (
            df.withColumn("_on", F.least(F.expr(date_expr), last_date))
            .join(lookup, "_on", "left")
            .drop("_on")
        )

    aligned = join_trading_day_asof(
        join_trading_day_asof(events, "date", "report"),
        "greatest(date, known_on)",
        "known",
    )
    with_entry = with_sql_columns(aligned, entry_day="coalesce(known_day + 1, 0)").join(
        F.broadcast(entry_lookup), "entry_day", "left"
    )
    excess_exprs = {
        f"excess_{horizon}": _excess_return_sql(
            "entry", f"entry_day + {horizon}", f"level_{horizon}"
        )
        for horizon in horizons
    }
    excess_exprs = {
        "excess_before": _excess_return_sql("report", "entry_day", "entry_level"),
        **excess_exprs,
    }
    # Force a sort-merge join: Spark would broadcast based on shuffle size, but the arrays are far larger in memory.
    with_prices = with_entry.join(price_series.hint("merge"), "ticker")
    return with_sql_columns(with_prices, **excess_exprs).select(
        *REPORT_KEY, "ticker", "known_on", "entry_date", *excess_exprs
    )


def _excess_return_sql(start_prefix: str, end_day: str, end_level: str) -> str:
    start_close = f"get(closes, {start_prefix}_day)"
    start_level = f"{start_prefix}_level"
    excess_return = (
        f"get(closes, {end_day}) / {start_close} - {end_level} / {start_level}"
    )
    return f"IF({start_close} > 0 AND {start_level} > 0, {snap_to_zero(excess_return)}, NULL)"
