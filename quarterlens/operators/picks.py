"""Select each run's stock picks and compute their returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.arithmetic import nan_to_null, relative_change
from quarterlens.functions.dates import (
    QUARTERS_PER_YEAR,
    date_literal,
    quarter_label_to_number,
    quarter_label,
    shift_quarter,
)
from quarterlens.operators.evaluation import EXCESS_RETURN, filter_known_returns
from quarterlens.operators.prices import ticker_window
from quarterlens.operators.skew import salted_left_join

PICKED_TICKERS = "sort_array(collect_list(IF(prediction, ticker, NULL)))"

# Picks are equally weighted. A quarter without picks falls back to the index return.
_QUARTERLY_AGGREGATES = {
    "candidates": "count(*)",
    "trades": "count_if(prediction)",
    "stock_return": "coalesce(avg(IF(prediction, fwd_return, NULL)), avg(index_fwd_return))",
    "index_return": "avg(index_fwd_return)",
}


def compute_quarterly_returns(scored_df: DataFrame) -> DataFrame:
    """Compute candidate and trade counts and one-year forward returns of the picks and index, per run and quarter."""
    return aggregate_by(
        filter_known_returns(scored_df), ["run_id", "quarter"], **_QUARTERLY_AGGREGATES
    )


def compute_quarterly_picks(scored_df: DataFrame) -> DataFrame:
    """Like :func:`compute_quarterly_returns`, but return the sorted list of picked ``tickers`` instead of their count."""
    picks_df = aggregate_by(
        filter_known_returns(scored_df),
        ["run_id", "quarter"],
        **_QUARTERLY_AGGREGATES,
        tickers=PICKED_TICKERS,
    )
    return picks_df.select(
        "run_id", "quarter", "candidates", "tickers", "stock_return", "index_return"
    )


def compute_pooled_returns(scored_df: DataFrame) -> DataFrame:
    """Compute each run's mean stock and index returns for picked and unpicked rows, pooled across quarters."""
    return aggregate_by(
        filter_known_returns(scored_df),
        ["run_id"],
        trades="count_if(prediction)",
        unpicked="count_if(NOT prediction)",
        picked_return="avg(fwd_return) FILTER (WHERE prediction)",
        picked_index_return="avg(index_fwd_return) FILTER (WHERE prediction)",
        unpicked_return="avg(fwd_return) FILTER (WHERE NOT prediction)",
        unpicked_index_return="avg(index_fwd_return) FILTER (WHERE NOT prediction)",
    )


def select_top_picks(scored_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` picks by probability per run and quarter. Spark limits each group before the shuffle."""
    rank_window = Window.partitionBy("run_id", "quarter").orderBy(
        F.desc("p1"), "ticker"
    )
    ranked_df = (
        scored_df.filter("prediction")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {top_n}")
    )
    return ranked_df.selectExpr(
        "run_id", "quarter", "rank", "ticker", "p1", f"{EXCESS_RETURN} AS excess_return"
    )


def select_consensus_picks(scored_df: DataFrame, min_runs: int = 2) -> DataFrame:
    """Return the stocks picked by a strict majority of the runs that scored them in a quarter."""
    votes_df = aggregate_by(
        scored_df,
        ["ticker", "quarter"],
        runs="count(*)",
        votes="count_if(prediction)",
        mean_p1="avg(p1)",
    )
    return votes_df.filter(f"runs >= {min_runs} AND 2 * votes > runs")


def compute_annual_index_returns(
    index_bars_df: DataFrame, price_col: str = "close"
) -> DataFrame:
    """Return ``quarter, index_return``, measured from each quarter's last index bar to the same quarter's a year later."""
    levels_df = aggregate_by(
        with_sql_columns(index_bars_df, quarter=quarter_label("date")),
        ["quarter"],
        level=f"max_by({price_col}, date)",
    )
    next_year_df = levels_df.selectExpr(
        f"{shift_quarter('quarter', -QUARTERS_PER_YEAR)} AS quarter", "level AS later"
    )
    return levels_df.join(next_year_df, "quarter").selectExpr(
        "quarter", f"{relative_change('level', 'later')} AS index_return"
    )


def compute_annual_stock_returns(closes_df: DataFrame) -> DataFrame:
    """Return ``ticker, quarter, stock_return``, measured from each quarter's close to the close a year later."""
    next_year_window = ticker_window("number").rangeBetween(
        QUARTERS_PER_YEAR, QUARTERS_PER_YEAR
    )
    paired_closes_df = with_sql_columns(
        closes_df, number=quarter_label_to_number("quarter")
    ).withColumn("later", F.max("close").over(next_year_window))
    return paired_closes_df.selectExpr(
        "ticker", "quarter", f"{relative_change('close', 'later')} AS stock_return"
    )


def compute_pick_list_returns(
    pick_lists_df: DataFrame,
    closes_df: DataFrame,
    index_bars_df: DataFrame,
    index_column: str = "close",
) -> DataFrame:
    """Compute the one-year forward return of each pick list (``list_id, quarter, tickers``) and of the index.

    By default the index return excludes dividends, which biases the comparison toward the pick lists;
    use ``index_column="adj_close"`` to include dividends on both sides.
    """
    picks_df = pick_lists_df.selectExpr(
        "list_id",
        "quarter",
        "explode_outer(array_distinct(array_compact(tickers))) AS ticker",
    )
    list_returns_df = aggregate_by(
        salted_left_join(
            picks_df,
            compute_annual_stock_returns(closes_df),
            ["ticker", "quarter"],
            "list_id",
        ),
        ["list_id", "quarter"],
        picks="count(ticker)",
        priced="count(stock_return)",
        portfolio_return=nan_to_null("avg(stock_return)"),
    )
    # The index has one return per quarter, so it is safe to broadcast.
    comparison_df = list_returns_df.join(
        F.broadcast(compute_annual_index_returns(index_bars_df, index_column)),
        "quarter",
        "left",
    )
    return comparison_df.select(
        "list_id", "quarter", "picks", "priced", "portfolio_return", "index_return"
    )


def compute_returns_to_date(
    quotes_df: DataFrame, keys: Sequence[str], quarters: Sequence[str], as_of_date: date
) -> DataFrame:
    """Return, per series and quarter, the closes as of quarter end and ``as_of_date``, and the ``gain`` between them."""
    quarter_literals = ", ".join(map(string, sorted(set(quarters))))
    prices_df = aggregate_by(
        with_sql_columns(
            quotes_df.filter("close IS NOT NULL"),
            quarter=f"explode(array({quarter_literals}))",
        ),
        [*keys, "quarter"],
        buy_price=f"max_by(close, date) FILTER (WHERE {quarter_label('date')} <= quarter)",
        last_price=f"max_by(close, date) FILTER (WHERE date <= {date_literal(as_of_date)})",
    )
    return with_sql_columns(prices_df, gain="try_divide(last_price, buy_price) - 1")
