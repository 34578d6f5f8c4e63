"""DuckDB reference queries for the price jobs under default settings."""

from quarterlens.columns import MOVING_AVERAGES, TREND_FLAGS


def ratio(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns signed infinity for nonzero over zero and null for an undefined result."""
    return f"""nullif(CASE WHEN ({denominator}) <> 0 THEN ({numerator}) / ({denominator})
                           WHEN ({denominator}) = 0 AND ({numerator}) > 0 THEN 'inf'::DOUBLE
                           WHEN ({denominator}) = 0 AND ({numerator}) < 0 THEN '-inf'::DOUBLE END, 'nan'::DOUBLE)"""


def snap_to_zero(expr: str) -> str:
    """Build a SQL expression that replaces values within floating-point tolerance of zero with 0."""
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def forward_return(price_col: str, window_name: str) -> str:
    """Build a SQL expression for the forward return over the next four rows of a named window."""
    return (
        ratio(f"nullif(lead({price_col}, 4) OVER {window_name}, 0)", price_col) + " - 1"
    )


BEATS_INDEX = "coalesce(nullif(fwd_return - index_fwd_return, 'nan'::DOUBLE) > 0.1::DOUBLE, false)::INT"
LABEL = "coalesce(nullif(100 * fwd_return - 100 * index_fwd_return, 'nan'::DOUBLE) >= 10, false)"
FLAGS = ", ".join(
    f"coalesce({x} - {y} > 1e-9 * abs({y}), false)::INT AS {flag}"
    for flag, (x, y) in TREND_FLAGS.items()
)

CURRENT_BARS = """
SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
"""

STUDY_INDEX_BARS = (
    "SELECT * FROM index_bars WHERE date BETWEEN '2003-01-01' AND '2024-10-30'"
)

LISTED_BARS = f"""
SELECT ticker, date, year(date) || 'Q' || quarter(date) AS quarter, adj_close
FROM ({CURRENT_BARS})
WHERE date BETWEEN '2003-01-01' AND '2024-10-30' AND ticker IN (SELECT upper(ticker) FROM universe)
"""

DAILY_PRICES = f"""
WITH bars AS ({LISTED_BARS})
SELECT ticker, date, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS close
FROM (
    SELECT ticker, unnest((SELECT list(DISTINCT date) FROM bars)) AS date
    FROM (SELECT DISTINCT ticker FROM bars WHERE adj_close IS NOT NULL)
) LEFT JOIN bars USING (ticker, date)
"""

MISSING_TICKERS = f"""
SELECT u.ticker, u.source_name, CASE WHEN count(b.date) = 0 THEN 'no_bars' ELSE 'only_nulls' END AS reason
FROM universe u LEFT JOIN ({LISTED_BARS}) b ON b.ticker = upper(u.ticker)
GROUP BY 1, 2 HAVING count(b.adj_close) = 0
"""

FILLED_DAYS = f"""
WITH days AS (
    SELECT ticker, date, close, adj_close, count(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS prices_so_far
    FROM ({DAILY_PRICES}) LEFT JOIN ({LISTED_BARS}) USING (ticker, date)
)
SELECT ticker, (count(*) - count(close))::INT AS days_before_listing, count(adj_close)::INT AS priced_days,
       (count(*) FILTER (adj_close = 0))::INT AS zero_prices, (count(close) - count(adj_close))::INT AS carried_days,
       (max(age) FILTER (close IS NOT NULL))::INT AS longest_carry, arg_max(age, date)::INT AS days_since_last_price
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, prices_so_far ORDER BY date) - 1 AS age FROM days)
GROUP BY ticker
"""

STACKED_PRICES = f"""
SELECT ticker, date, year(date)::INT AS year, year(date) || 'Q' || quarter(date) AS quarter, close, false AS placeholder
FROM ({DAILY_PRICES})
UNION ALL
SELECT upper(ticker), DATE '1900-01-01', 1900, '1900Q1', 0, true FROM ({MISSING_TICKERS})
"""

_QUARTER_ENDS = (
    f"SELECT quarter, max(date) AS date FROM ({LISTED_BARS}) GROUP BY quarter"
)

QUARTER_END_PRICES = f"""
SELECT ticker, quarter, date, p.close, i.adj_close AS index_close
FROM ({DAILY_PRICES}) p JOIN ({_QUARTER_ENDS}) USING (date) LEFT JOIN index_bars i USING (date)
"""

INDEX_BEATERS = f"""
WITH levels AS (
    SELECT *, last_value(index_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS level
    FROM ({QUARTER_END_PRICES})
), outcomes AS (
    SELECT ticker, quarter, close,
           {forward_return("close", "w")} AS fwd_return, {forward_return("level", "w")} AS index_fwd_return
    FROM levels WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT *, {BEATS_INDEX} AS beats_index, {LABEL} AS label
FROM outcomes WHERE fwd_return IS NOT NULL AND index_fwd_return IS NOT NULL
"""

_MOVING_AVERAGE_COLUMNS = ", ".join(
    f"""CASE WHEN row_number() OVER w >= {days}
             THEN sum(coalesce(close, 0)) OVER (w ROWS {days - 1} PRECEDING) / {days} END AS {name}"""
    for name, days in MOVING_AVERAGES.items()
)

DAILY_AVERAGES = f"SELECT *, {_MOVING_AVERAGE_COLUMNS} FROM ({DAILY_PRICES}) WINDOW w AS (PARTITION BY ticker ORDER BY date)"

QUARTER_END_TRENDS = f"""
SELECT ticker, quarter, date, close, ma15, ma50, ma200, {FLAGS}
FROM ({DAILY_AVERAGES}) JOIN ({_QUARTER_ENDS}) USING (date)
"""

_CROSSOVER_SIGNALS = " UNION ALL ".join(
    f"""SELECT ticker, date, '{flag}' AS signal, close,
               ({x} - {y} > 1e-9 * abs({y}))::INT AS above FROM averages"""
    for flag, (x, y) in TREND_FLAGS.items()
)

TREND_CROSSOVERS = f"""
WITH averages AS MATERIALIZED ({DAILY_AVERAGES})
SELECT ticker, date, signal, CASE above WHEN 1 THEN 'up' ELSE 'down' END AS direction, close
FROM ({_CROSSOVER_SIGNALS}) QUALIFY above <> lag(above) OVER (PARTITION BY ticker, signal ORDER BY date)
"""

TRADING_DAY_COVERAGE = f"""
SELECT date, quarter, count(adj_close) AS priced, count(*) - count(adj_close) AS empty,
       date = max(date) OVER q AS is_quarter_end, 2 * priced < max(priced) OVER q AS thin,
       date IN (SELECT date FROM index_bars WHERE adj_close IS NOT NULL) AS has_index
FROM ({LISTED_BARS}) GROUP BY date, quarter WINDOW q AS (PARTITION BY quarter)
"""

REALIZED_RETURNS = f"""
WITH closes AS ({QUARTER_END_PRICES}),
lists AS (SELECT *, (left(quarter, 4)::INT + 1) || right(quarter, 2) AS year_later FROM pick_lists),
picks AS (SELECT DISTINCT list_id, quarter, year_later, upper(unnest(tickers)) AS ticker FROM lists),
earned AS (
    SELECT list_id, p.ticker, {ratio("e.close", "s.close")} - 1 AS gain
    FROM picks p
    LEFT JOIN closes s ON s.ticker = p.ticker AND s.quarter = p.quarter
    LEFT JOIN closes e ON e.ticker = p.ticker AND e.quarter = p.year_later
),
levels AS (
    SELECT year(date) || 'Q' || quarter(date) AS quarter, arg_max_null(close, date) AS close
    FROM ({STUDY_INDEX_BARS}) GROUP BY 1
)
SELECT list_id, l.quarter, count(ticker) AS picks, count(gain) AS priced,
       nullif(avg(gain), 'nan'::DOUBLE) AS portfolio_return,
       any_value({ratio("e.close", "s.close")} - 1) AS index_return
FROM lists l LEFT JOIN earned USING (list_id)
LEFT JOIN levels s ON s.quarter = l.quarter
LEFT JOIN levels e ON e.quarter = l.year_later
GROUP BY 1, 2
"""

PRICE_MATRIX = f"""
WITH bars AS ({LISTED_BARS}),
layout AS (
    SELECT ticker, ((row_number() OVER (ORDER BY ticker) - 1) // 500)::INT AS sheet
    FROM (SELECT DISTINCT ticker FROM bars WHERE adj_close IS NOT NULL)
)
SELECT sheet, date, min(ticker) AS first_ticker, max(ticker) AS last_ticker, list(adj_close ORDER BY ticker) AS closes
FROM (SELECT DISTINCT sheet, date FROM bars JOIN layout USING (ticker))
JOIN layout USING (sheet) LEFT JOIN bars USING (ticker, date)
GROUP BY sheet, date
"""

SHEET_PRICES = """
WITH sheets AS (
    SELECT sheet_id,
           list_filter(string_split(replace(csv_text, chr(13), ''), chr(10)), lambda line: line <> '') AS lines
    FROM price_sheets
), lines AS (
    SELECT sheet_id, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells FROM sheets
), newest AS (
    SELECT ticker, max(sheet_id) AS sheet_id
    FROM (SELECT sheet_id, unnest(string_split(lines[1], ',')[2:]) AS ticker FROM sheets) GROUP BY ticker
)
SELECT ticker, date, nullif(try_cast(cell AS DOUBLE), 'nan'::DOUBLE) AS close, sheet_id
FROM (SELECT sheet_id, cells[1]::DATE AS date, unnest(header[2:]) AS ticker, unnest(cells[2:]) AS cell FROM lines)
JOIN newest USING (ticker, sheet_id)
"""

EXACT_PRICE_COVERAGE = """
SELECT coalesce(quarter, 'all') AS quarter, count(*) AS bars,
       count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS ticker_days
FROM (SELECT *, year(date) || 'Q' || quarter(date) AS quarter FROM price_bars WHERE adj_close IS NOT NULL)
GROUP BY ROLLUP (quarter)
"""

PICK_LIST_RISK = f"""
WITH prices AS (SELECT *, year(date) || 'Q' || quarter(date) AS quarter FROM ({DAILY_PRICES})),
starts AS (SELECT * FROM prices QUALIFY date = max(date) OVER (PARTITION BY quarter) AND close > 0),
held AS (SELECT DISTINCT list_id, quarter, upper(unnest(tickers)) AS ticker FROM pick_lists),
daily AS (
    SELECT list_id, s.quarter, p.date, count(*) AS holdings, avg(p.close / s.close) AS value
    FROM held JOIN starts s USING (ticker, quarter)
    JOIN prices p ON p.ticker = s.ticker AND p.date >= s.date
                 AND p.date < date_trunc('quarter', s.date) + INTERVAL 15 MONTH
    GROUP BY ALL
), moves AS (
    SELECT *, 1 - value / max(value) OVER w AS drawdown,
           CASE WHEN lag(value) OVER w > 0 THEN value / lag(value) OVER w - 1 END AS own,
           CASE WHEN lag(adj_close) OVER w > 0 THEN adj_close / lag(adj_close) OVER w - 1 END AS market
    FROM daily ASOF LEFT JOIN (SELECT date, adj_close FROM index_bars WHERE adj_close IS NOT NULL) USING (date)
    WINDOW w AS (PARTITION BY list_id ORDER BY date)
)
SELECT list_id, quarter, max(holdings) AS holdings, count(*) AS days, {snap_to_zero("arg_max(value, date)")} AS final_value,
       {snap_to_zero("max(drawdown)")} AS max_drawdown, {snap_to_zero("stddev_samp(own) * sqrt(252)")} AS volatility,
       {snap_to_zero("covar_samp(own, market) / nullif(var_samp(market) FILTER (own IS NOT NULL), 0)")} AS beta
FROM moves GROUP BY list_id, quarter
"""

_EXCESS_RETURN = "CASE WHEN a.close > 0 AND a.level > 0 THEN b.close / a.close - b.level / a.level END"

EVENT_RETURNS = f"""
WITH days AS MATERIALIZED (
    SELECT p.*, level, row_number() OVER (PARTITION BY ticker ORDER BY p.date) AS day
    FROM ({DAILY_PRICES}) p
    ASOF LEFT JOIN (SELECT date, adj_close AS level FROM index_bars WHERE adj_close IS NOT NULL) i ON p.date >= i.date
), known AS (
    SELECT source_name, date, upper(ticker) AS ticker, min(loaded_at)::DATE AS known_on
    FROM fundamentals JOIN universe ON source_name = left(rtrim(date_ticker, ' '), -11)
    WHERE upper(ticker) IN (SELECT ticker FROM days) GROUP BY ALL
), events AS (
    SELECT k.*, e.date AS entry_date, e.day AS entry_day, r.day AS report_day
    FROM known k
    ASOF LEFT JOIN days r ON k.ticker = r.ticker AND k.date >= r.date
    ASOF LEFT JOIN days e ON k.ticker = e.ticker AND greatest(k.date, k.known_on) < e.date
), periods AS (
    SELECT *, CASE horizon WHEN 0 THEN report_day ELSE entry_day END AS first_day, entry_day + horizon AS last_day
    FROM (SELECT *, unnest([0, 5, 21, 63, 252]) AS horizon FROM events)
), earned AS (
    SELECT p.*, {snap_to_zero(_EXCESS_RETURN)} AS excess
    FROM periods p
    LEFT JOIN days a ON a.ticker = p.ticker AND a.day = first_day
    LEFT JOIN days b ON b.ticker = p.ticker AND b.day = last_day
)
SELECT source_name, date, ticker, known_on, entry_date,
       {", ".join(f"max(excess) FILTER (horizon = {n}) AS excess_{n or 'before'}" for n in (0, 5, 21, 63, 252))}
FROM earned GROUP BY ALL
"""
