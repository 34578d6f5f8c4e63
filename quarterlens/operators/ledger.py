"""Portfolio accounting for any number of runs at once.

A contribution is made every quarter and held for four quarters, then sold and reinvested.
Every purchase and sale incurs commission, and gains are taxed. The ``model`` strategy buys the
picks and the ``index`` strategy buys the index.

``returns_df`` has one row per ``run_id`` and ``quarter`` with ``trades``, ``stock_return``,
``index_return`` and the run's account terms. A run has four such rows per year, regardless of the
number of stocks, so all windows here share one small shuffle by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.dates import QUARTERS_PER_YEAR, quarter_label_to_number

ACCOUNT_TERMS = ("initial_capital", "contribution", "commission", "tax_rate")
LEDGER_COLUMNS = ("run_id", "strategy", "quarter", "inflow", "net_inflow", "proceeds")

HOLDING_QUARTERS = QUARTERS_PER_YEAR


def build_contribution_ledger(returns_df: DataFrame) -> DataFrame:
    """Build a ledger in which a sale deducts only the contributed capital from the book value.

    From the third year on, reinvested gains are therefore counted more than once;
    :func:`build_cost_basis_ledger` avoids that.
    """
    return _compute_contribution_book_value(returns_df).select(
        *LEDGER_COLUMNS, "book_value"
    )


def build_cost_basis_ledger(returns_df: DataFrame) -> DataFrame:
    """Build a ledger in which the book value is the cost basis of the open positions."""
    cash_flows_df = _compute_cash_flows(
        returns_df, invested="(holding.net_inflow + proceeds * kept)"
    )
    holding_window = _account_window().rowsBetween(1 - HOLDING_QUARTERS, 0)
    purchases_df = with_sql_columns(
        cash_flows_df, purchase="net_inflow + proceeds * kept"
    )
    return purchases_df.select(
        *LEDGER_COLUMNS,
        "purchase",
        F.sum("purchase").over(holding_window).alias("book_value"),
    )


def summarize_performance(returns_df: DataFrame) -> DataFrame:
    """Return each run's contributed capital, final value and annual growth per strategy, and outperformance.

    Outperformance is in percentage points. The first year has no sales and is excluded, so growth
    requires more than five quarters.
    """
    ledger_df = with_sql_columns(
        _compute_contribution_book_value(returns_df),
        number=quarter_label_to_number("quarter"),
    )
    model_filter = "FILTER (WHERE strategy = 'model')"
    index_filter = "FILTER (WHERE strategy = 'index')"
    totals_df = aggregate_by(
        ledger_df,
        ["run_id"],
        trades=f"sum(trades) {model_filter}",
        quarters=f"count(*) {model_filter}",
        capital="max_by(initial_capital + contribution * step, step)",
        model_value=f"max_by(book_value, step) {model_filter}",
        index_value=f"max_by(book_value, step) {index_filter}",
        years=f"(max(number) - min(number)) / {QUARTERS_PER_YEAR} - 1",
    )

    def build_cagr_expr(value_col: str) -> str:
        return f"IF(years > 0 AND capital > 0 AND {value_col} >= 0, power({value_col} / capital, 1 / years) - 1, NULL)"

    growth_df = with_sql_columns(
        totals_df,
        model_growth=build_cagr_expr("model_value"),
        index_growth=build_cagr_expr("index_value"),
    )
    return with_sql_columns(
        growth_df, outperformance="100 * (model_growth - index_growth)"
    )


def _account_window(*partition_exprs: str) -> WindowSpec:
    return Window.partitionBy(
        "run_id", "strategy", *map(F.expr, partition_exprs)
    ).orderBy("quarter")


def _compute_cash_flows(returns_df: DataFrame, invested: str) -> DataFrame:
    """Compute the ``inflow``, ``net_inflow`` and sale ``proceeds`` per run, strategy and quarter.

    Positions are sold after four quarters, so an account consists of four independent tranches.
    A quarter's proceeds are a fold over the earlier holdings of its tranche, one per year. ``invested`` is
    a SQL expression for the amount invested in a ``holding``, given the ``proceeds`` of the previous one.
    """
    strategies_df = returns_df.repartition("run_id").selectExpr(
        "*",
        "1 - commission AS kept",
        "stack(2, 'model', stock_return, 'index', index_return) AS (strategy, earned)",
    )
    periods_df = strategies_df.withColumn(
        "step", F.row_number().over(_account_window()) - 1
    )
    periods_df = with_sql_columns(
        periods_df, inflow="IF(step = 0, initial_capital, contribution)"
    )
    periods_df = with_sql_columns(
        periods_df,
        net_inflow="inflow * kept",
        growth="1 + IF(earned > 0, earned * (1 - tax_rate), earned)",
    )
    prior_holdings_window = _account_window(f"step % {HOLDING_QUARTERS}").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tranches_df = periods_df.withColumn(
        "chain",
        F.collect_list(F.struct("net_inflow", "growth")).over(prior_holdings_window),
    )
    proceeds_expr = f"aggregate(chain, 0D, (proceeds, holding) -> {invested} * holding.growth * kept)"
    return with_sql_columns(tranches_df, proceeds=proceeds_expr).drop("chain")


def _compute_contribution_book_value(returns_df: DataFrame) -> DataFrame:
    cash_flows_df = _compute_cash_flows(
        returns_df, invested="(proceeds + holding.net_inflow)"
    )
    prior_years_window = _account_window("right(quarter, 1)").rowsBetween(
        Window.unboundedPreceding, -1
    )
    released_capital = F.when(
        F.col("step") < 2 * HOLDING_QUARTERS,
        F.lag("net_inflow", HOLDING_QUARTERS).over(_account_window()),
    ).otherwise(F.sum("net_inflow").over(prior_years_window))
    book_value_change = F.expr("net_inflow - coalesce(released, 0D) + proceeds * kept")
    cumulative_window = _account_window().rowsBetween(Window.unboundedPreceding, 0)
    return cash_flows_df.withColumn("released", released_capital).withColumn(
        "book_value", F.sum(book_value_change).over(cumulative_window)
    )
