"""Daily portfolio values and risk metrics for pick lists over a one-year holding period."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.arithmetic import snap_to_zero
from quarterlens.functions.dates import QUARTERS_PER_YEAR, quarter_number
from quarterlens.operators.prices import get_index_levels, build_price_spans
from quarterlens.operators.skew import salted_left_join

TRADING_DAYS_PER_YEAR = 252

# Each holding explodes into a year of daily rows, which Spark cannot estimate, so size partitions by holding count.
_HOLDINGS_PER_TASK = 10_000

# Widely held tickers and long lists are split into buckets of about this many holdings to limit skew.
_HOLDINGS_PER_PART = 2_000


def compute_pick_list_risk(
    pick_lists: DataFrame, quotes: DataFrame, calendar: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Compute each list's final value, maximum drawdown, annualized volatility and beta against the index.

    A list is bought with equal weights on its quarter's last trading day and held for a year. Tickers without
    a positive price on that day are excluded, as are lists left empty. Each price history is computed once,
    however many lists hold the stock. Closes are shuffled as arrays and exploded into daily rows just before aggregation.
    """
    tickers_expr = (
        "posexplode(array_distinct(array_compact(tickers))) AS (place, ticker)"
    )
    holdings = pick_lists.selectExpr("list_id", "quarter", tickers_expr)
    num_partitions = max(math.ceil(holdings.count() / _HOLDINGS_PER_TASK), 1)
    holding_closes = with_sql_columns(
        _collect_holding_closes(holdings, quotes, calendar, num_partitions),
        part=f"place DIV {_HOLDINGS_PER_PART}",
    )
    daily_closes = holding_closes.repartition(
        num_partitions, "list_id", "part"
    ).selectExpr("*", "posexplode(closes) AS (age, close)")
    partial_sums = aggregate_by(
        with_sql_columns(daily_closes, day="bought_on + age"),
        ["list_id", "quarter", "part", "day"],
        worth="sum(close / cost)",
        holdings="count(*)",
    )
    sums_by_list = partial_sums.repartition(num_partitions, "list_id")
    mean_expr = "sum(worth) / sum(holdings)"
    daily_values = aggregate_by(
        sums_by_list,
        ["list_id", "quarter", "day"],
        value=mean_expr,
        holdings="sum(holdings)",
    )

    over_clause = "OVER (PARTITION BY list_id ORDER BY day)"
    daily_returns = with_sql_columns(
        daily_values.join(F.broadcast(get_index_levels(calendar, index_bars)), "day"),
        drawdown=f"1 - value / max(value) {over_clause}",
        own=f"IF(lag(value) {over_clause} > 0, value / lag(value) {over_clause} - 1, NULL)",
        market=f"IF(lag(level) {over_clause} > 0, level / lag(level) {over_clause} - 1, NULL)",
    )
    return aggregate_by(
        daily_returns,
        ["list_id", "quarter"],
        holdings="max(holdings)",
        days="count(*)",
        final_value=snap_to_zero("max_by(value, day)"),
        max_drawdown=snap_to_zero("max(drawdown)"),
        volatility=snap_to_zero(f"stddev_samp(own) * sqrt({TRADING_DAYS_PER_YEAR})"),
        beta=snap_to_zero("regr_slope(own, market)"),
    )


def _get_holding_periods(calendar: DataFrame) -> DataFrame:
    """Return ``quarter, bought_on, length``: each quarter's purchase day and holding period in trading days."""
    quarter_expr = quarter_number("date")
    purchases = calendar.filter("is_quarter_end").selectExpr(
        "quarter", f"{quarter_expr} AS bought_in", "day AS bought_on"
    )
    days = calendar.selectExpr(
        "day",
        f"explode(sequence({quarter_expr} - {QUARTERS_PER_YEAR}, {quarter_expr})) AS bought_in",
    )
    holding_days = days.join(F.broadcast(purchases), "bought_in").filter(
        "day >= bought_on"
    )
    return aggregate_by(holding_days, ["quarter", "bought_on"], length="int(count(*))")


def _collect_holding_closes(
    holdings: DataFrame, quotes: DataFrame, calendar: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the holdings that have a positive ``cost``, with an array of daily ``closes`` starting at ``bought_on``."""
    bucket_counts = aggregate_by(
        holdings, ["ticker"], parts=f"ceil(count(*) / {_HOLDINGS_PER_PART})"
    )
    salted_holdings = with_sql_columns(
        salted_left_join(holdings, bucket_counts, ["ticker"], "list_id"),
        part="pmod(xxhash64(list_id), parts)",
    )
    holdings_with_periods = salted_holdings.join(
        F.broadcast(_get_holding_periods(calendar)), "quarter"
    )

    spans_expr = "sort_array(collect_list(struct(first_day, last_day, close)))"
    history_expr = f"flatten(transform({spans_expr}, span -> array_repeat(span.close, span.last_day - span.first_day + 1)))"
    histories = aggregate_by(
        build_price_spans(quotes, calendar), ["ticker"], history=history_expr
    )
    replicated_histories = histories.join(bucket_counts, "ticker").selectExpr(
        "ticker", "history", "explode(sequence(0, parts - 1)) AS part"
    )

    holdings_with_periods, replicated_histories = (
        df.repartition(num_partitions, "ticker", "part")
        for df in (holdings_with_periods, replicated_histories)
    )
    price_exprs = (
        "get(history, bought_on) AS cost",
        "slice(history, bought_on + 1, length) AS closes",
    )
    holding_closes = replicated_histories.join(
        holdings_with_periods, ["ticker", "part"]
    ).selectExpr("list_id", "quarter", "place", "bought_on", *price_exprs)
    return holding_closes.filter("cost > 0")
