"""DuckDB reference queries for the multi-stage jobs under default settings."""

from quarterlens.plans.datasets_sql import SCORING_SLICE, TRAINING_SET
from quarterlens.plans.features_sql import build_panel_sql
from quarterlens.plans.prices_sql import SHEET_PRICES
from quarterlens.plans.reports_sql import METRIC_LIST, QUARTER, TYPED_LOADS
from quarterlens.plans.statements_sql import CRAWLED_REPORTS, rewrite_for_later_crawl

_REPORTS_OF_ALL_LOADS = f"""
SELECT source_name, date, min([number, micros]) AS loaded_at, upper(u.ticker) AS ticker,
       year(date)::INT AS year, {QUARTER} AS quarter, {METRIC_LIST}
FROM (
    SELECT source_name, date, 0 AS number, epoch_us(loaded_at) AS micros, {METRIC_LIST} FROM ({TYPED_LOADS})
    UNION ALL SELECT source_name, date, 1, 0, {METRIC_LIST} FROM ({CRAWLED_REPORTS})
    UNION ALL SELECT source_name, date, 2, 0, {METRIC_LIST} FROM ({rewrite_for_later_crawl(CRAWLED_REPORTS)})
) LEFT JOIN universe u USING (source_name)
GROUP BY ALL
"""

PANEL_OF_ALL_LOADS = f"""
SELECT source_name, date, (row_number() OVER (PARTITION BY source_name, date ORDER BY loaded_at))::INT AS version,
       loaded_at[1]::INT AS report_load, * EXCLUDE (source_name, date, loaded_at)
FROM ({build_panel_sql(_REPORTS_OF_ALL_LOADS)})
"""

# Covers only the columns of the open picks that do not depend on the random forest model.
CANDIDATE_RETURNS = f"""
WITH prices AS (SELECT *, {QUARTER} AS priced_in FROM ({SHEET_PRICES}) WHERE close IS NOT NULL),
levels AS (SELECT *, {QUARTER} AS priced_in FROM index_bars WHERE close IS NOT NULL),
held AS (
    SELECT ticker, quarter, (SELECT count(*) FROM ({TRAINING_SET})) AS train_rows,
           (SELECT arg_max(close, date) FROM prices WHERE ticker = c.ticker AND priced_in <= c.quarter) AS buy_price,
           (SELECT arg_max(close, date) FROM prices WHERE ticker = c.ticker AND date <= '2024-10-30') AS last_price,
           (SELECT arg_max(close, date) FROM levels WHERE priced_in <= c.quarter) AS buy_level,
           (SELECT arg_max(close, date) FROM levels WHERE date <= '2024-10-30') AS last_level
    FROM ({SCORING_SLICE}) c
)
SELECT * EXCLUDE (buy_level, last_level), last_price / nullif(buy_price, 0) - 1 AS stock_return,
       last_level / nullif(buy_level, 0) - 1 AS index_return
FROM held
"""
