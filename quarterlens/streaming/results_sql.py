"""DuckDB reference queries for the output of each streaming job once all input is processed."""

from quarterlens.columns import MOVING_AVERAGES
from quarterlens.plans.evaluation_sql import SCORED
from quarterlens.plans.prices_sql import CURRENT_BARS, FLAGS
from quarterlens.plans.reports_sql import QUARTER, TYPED_LOADS
from quarterlens.plans.statements_sql import JOINED_STATEMENTS, PARSED_PAGES

CURRENT_CRAWLED_REPORTS = JOINED_STATEMENTS

CRAWL_HEALTH = f"""
SELECT to_timestamp(3600 * floor(epoch(fetched_at) / 3600)) AS hour_start, count(*) AS pages,
       count(*) FILTER (NOT found) AS invalid, count(*) FILTER (found AND NOT marked) AS no_payload,
       count(*) FILTER (found AND marked AND NOT filled) AS broken, count(*) FILTER (found AND filled) AS readable
FROM (
    SELECT fetched_at, contains(url, 'stocks') AS found,
           coalesce(contains(html, 'var originalData = '), false) AS marked,
           coalesce(len(objects), 0) > 0 AS filled
    FROM ({PARSED_PAGES})
) GROUP BY 1
"""

NEW_REPORTS = f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({TYPED_LOADS})"

LAST_BARS_OF_QUARTERS = f"""
SELECT ticker, {QUARTER} AS quarter, date, fetched_at, b.adj_close AS close, i.adj_close AS index_close
FROM price_bars b LEFT JOIN index_bars i USING (date)
WHERE ticker IN (SELECT upper(ticker) FROM universe)
QUALIFY row_number() OVER (PARTITION BY ticker, {QUARTER} ORDER BY date DESC, fetched_at DESC) = 1
"""

_AVERAGES = ", ".join(
    f"CASE WHEN len(closes) >= {days} THEN list_avg(closes[1:{days}]) END AS {name}"
    for name, days in MOVING_AVERAGES.items()
)

LATEST_TRENDS = f"""
SELECT ticker, date, closes[1] AS close, {_AVERAGES}, {FLAGS}
FROM (
    SELECT ticker, max(date) AS date, list(adj_close ORDER BY date DESC) AS closes
    FROM ({CURRENT_BARS}) WHERE adj_close IS NOT NULL GROUP BY ticker
)
"""

RUN_QUALITY = f"""
SELECT run_id, count(*) AS scored, count(*) FILTER (prediction) AS trades, count(*) - count(label) AS pending,
       count(*) FILTER (prediction AND label) AS tp, count(*) FILTER (prediction AND NOT label) AS fp,
       count(*) FILTER (NOT prediction AND label) AS fn, count(*) FILTER (NOT prediction AND NOT label) AS tn,
       coalesce(avg((prediction = label)::INT), 0) AS accuracy,
       coalesce(avg(label::INT) FILTER (prediction), 0) AS precision
FROM ({SCORED}) GROUP BY run_id
"""
