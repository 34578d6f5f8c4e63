"""DuckDB reference queries for the pick and portfolio jobs."""

from quarterlens.plans.evaluation_sql import SCORED, WITH_RETURNS

QUARTERLY_PICKS = f"""
SELECT run_id, quarter, count(*) AS candidates,
       coalesce(list(ticker ORDER BY ticker) FILTER (prediction), []) AS tickers,
       coalesce(avg(fwd_return) FILTER (prediction), avg(index_fwd_return)) AS stock_return,
       avg(index_fwd_return) AS index_return
FROM ({WITH_RETURNS}) GROUP BY run_id, quarter
"""

POOLED_RETURNS = f"""
SELECT run_id, count(*) FILTER (prediction) AS trades, count(*) FILTER (NOT prediction) AS unpicked,
       avg(fwd_return) FILTER (prediction) AS picked_return,
       avg(index_fwd_return) FILTER (prediction) AS picked_index_return,
       avg(fwd_return) FILTER (NOT prediction) AS unpicked_return,
       avg(index_fwd_return) FILTER (NOT prediction) AS unpicked_index_return
FROM ({WITH_RETURNS}) GROUP BY run_id
"""

TOP_PICKS = f"""
SELECT run_id, quarter, (row_number() OVER (PARTITION BY run_id, quarter ORDER BY p1 DESC, ticker))::INT AS rank,
       ticker, p1, excess AS excess_return
FROM ({SCORED}) WHERE prediction QUALIFY rank <= 5
"""

CONSENSUS_PICKS = f"""
SELECT ticker, quarter, count(*) AS runs, count(*) FILTER (prediction) AS votes, avg(p1) AS mean_p1
FROM ({SCORED}) GROUP BY ticker, quarter HAVING runs >= 2 AND votes > runs / 2
"""


def _build_cash_flows_sql(invested_expr: str) -> str:
    """Build SQL for quarterly cash flows, including sale proceeds on ``invested_expr`` from four quarters earlier."""
    return f"""
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, strategy ORDER BY quarter) - 1 AS i, 1 - commission AS c,
               CASE WHEN r > 0 THEN 1 + r * (1 - tax_rate) ELSE 1 + r END AS g
        FROM (SELECT run_id, quarter, unnest(['model', 'index']) AS strategy, unnest([stock_return, index_return]) AS r
              FROM ({QUARTERLY_PICKS}))
        JOIN backtest_runs USING (run_id)
    ), paid AS (
        SELECT *, CASE WHEN i = 0 THEN initial_capital ELSE contribution END AS inflow, inflow * c AS net_inflow
        FROM steps
    ), flows AS (
        SELECT *, 0::DOUBLE AS proceeds FROM paid WHERE i < 4
        UNION ALL
        SELECT p.*, ({invested_expr}) * f.g * f.c
        FROM flows f JOIN paid p ON p.run_id = f.run_id AND p.strategy = f.strategy AND p.i = f.i + 4
    )
    SELECT * FROM flows
    """


_ACCOUNT_WINDOW = "WINDOW w AS (PARTITION BY run_id, strategy ORDER BY i)"

CONTRIBUTION_LEDGER = f"""
WITH cash AS ({_build_cash_flows_sql("f.proceeds + f.net_inflow")}),
deducted AS (
    SELECT *, (SELECT coalesce(sum(e.net_inflow), 0) FROM cash e
               WHERE e.run_id = q.run_id AND e.strategy = q.strategy AND e.i < q.i
                 AND CASE WHEN q.i < 8 THEN e.i = q.i - 4 ELSE right(e.quarter, 1) = right(q.quarter, 1) END) AS d
    FROM cash q
)
SELECT run_id, strategy, quarter, inflow, net_inflow, proceeds, sum(net_inflow - d + proceeds * c) OVER w AS book_value
FROM deducted {_ACCOUNT_WINDOW}
"""

COST_BASIS_LEDGER = f"""
SELECT run_id, strategy, quarter, inflow, net_inflow, proceeds, net_inflow + proceeds * c AS purchase,
       sum(net_inflow + proceeds * c) OVER (w ROWS 3 PRECEDING) AS book_value
FROM ({_build_cash_flows_sql("f.net_inflow + f.proceeds * f.c")}) {_ACCOUNT_WINDOW}
"""

PERFORMANCE = f"""
WITH spans AS (
    SELECT run_id, count(*) FILTER (prediction) AS trades, count(DISTINCT quarter) AS quarters,
           (max(n) - min(n)) / 4 - 1 AS years
    FROM (SELECT *, 4 * left(quarter, 4)::INT + right(quarter, 1)::INT AS n FROM ({WITH_RETURNS})) GROUP BY run_id
), finals AS (
    SELECT run_id, arg_max(book_value, quarter) FILTER (strategy = 'model') AS model_value,
           arg_max(book_value, quarter) FILTER (strategy = 'index') AS index_value
    FROM ({CONTRIBUTION_LEDGER}) GROUP BY run_id
)
SELECT run_id, trades, quarters, initial_capital + contribution * (quarters - 1) AS capital,
       model_value, index_value, years,
       CASE WHEN years > 0 AND capital > 0 AND model_value >= 0 THEN pow(model_value / capital, 1 / years) - 1 END
           AS model_growth,
       CASE WHEN years > 0 AND capital > 0 AND index_value >= 0 THEN pow(index_value / capital, 1 / years) - 1 END
           AS index_growth,
       100 * (model_growth - index_growth) AS outperformance
FROM spans JOIN finals USING (run_id) JOIN backtest_runs USING (run_id)
"""
