"""DuckDB reference queries for the report store jobs under default settings."""

from quarterlens.columns import METRICS
from quarterlens.operators.dashboard import PANELS


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a decimal string as a double, returning null for non-numeric text."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN try_cast({expr} AS DOUBLE) END"""


METRIC_LIST = ", ".join(METRICS)
QUARTER = "year(date) || 'Q' || quarter(date)"

TYPED_LOADS = f"""
SELECT left(rtrim(date_ticker, ' '), -11) AS source_name, date, loaded_at,
       {", ".join(f"{parse_number_sql(name)} AS {name}" for name in METRICS)}
FROM fundamentals
"""

_LATEST_LOAD = "QUALIFY row_number() OVER (PARTITION BY source_name, date ORDER BY loaded_at DESC) = 1"

CURRENT_REPORTS = f"SELECT * FROM ({TYPED_LOADS}) {_LATEST_LOAD}"

DISTINCT_REPORTS = f"""
SELECT source_name, date, min(loaded_at) AS loaded_at, count(DISTINCT loaded_at) AS loads, upper(u.ticker) AS ticker,
       year(date)::INT AS year, {QUARTER} AS quarter, {QUARTER} || '_' || upper(u.ticker) AS row_label, {METRIC_LIST}
FROM ({TYPED_LOADS}) LEFT JOIN universe u USING (source_name)
GROUP BY ALL
"""

RESTATEMENTS = f"""
SELECT source_name, date, loaded_at, metric,
       lag(loaded_at) OVER w AS previous_loaded_at, lag(value) OVER w AS old_value, value AS new_value
FROM (SELECT DISTINCT * FROM ({TYPED_LOADS})) UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRIC_LIST}))
WINDOW w AS (PARTITION BY source_name, date, metric ORDER BY loaded_at)
QUALIFY previous_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

CALENDAR_AUDIT = f"""
WITH dates AS (
    SELECT DISTINCT source_name, date, {QUARTER} AS quarter, 4 * year(date) + quarter(date) AS n FROM ({TYPED_LOADS})
), spaced AS (
    SELECT *, lead(n, 4) OVER (PARTITION BY source_name ORDER BY date) - n AS year_length,
           count(*) OVER (PARTITION BY source_name, n) AS in_quarter
    FROM dates
)
SELECT source_name, count(*) AS reports, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
       max(n) - min(n) + 1 - count(DISTINCT n) AS skipped_quarters,
       count(DISTINCT n) FILTER (in_quarter > 1) AS doubled_quarters, count(*) FILTER (year_length <> 4) AS uneven_years
FROM spaced GROUP BY source_name
"""

POINT_IN_TIME_REPORTS = f"""
WITH loads AS (SELECT *, date_trunc('quarter', loaded_at AT TIME ZONE 'UTC') AS loaded_in FROM ({TYPED_LOADS})),
quarters AS (
    SELECT source_name,
           unnest(generate_series(min(loaded_in), (SELECT max(loaded_in) FROM loads), INTERVAL 3 MONTH)) AS start
    FROM loads GROUP BY source_name
)
SELECT source_name, year(start) || 'Q' || quarter(start) AS quarter, date, loaded_at,
       ((start + INTERVAL 3 MONTH)::DATE - 1 - date)::INT AS age_days,
       revenue, epsearningspershare, bookvaluepershare, debtequityratio, currentratio, cashonhand, totalliabilities
FROM quarters JOIN loads USING (source_name) WHERE loaded_in <= start
QUALIFY row_number() OVER (PARTITION BY source_name, start ORDER BY date DESC, loaded_at DESC) = 1
"""

_PANEL_SERIES = ", ".join(
    f"({panel}, '{name}')" for panel, names in PANELS.items() for name in names
)

DASHBOARD_SERIES = f"""
SELECT source_name, date, panel, series, CASE WHEN panel = 8 THEN value / 10000 ELSE value END AS value
FROM (SELECT *, freecashflowpershare * sharesoutstanding / 1000 AS fcf FROM ({CURRENT_REPORTS}))
     UNPIVOT INCLUDE NULLS (value FOR series IN ({METRIC_LIST}, fcf))
JOIN (VALUES {_PANEL_SERIES}) panels(panel, series) USING (series)
"""

COMPANY_EXPORTS = f"""
SELECT source_name, count(*) AS reports, min(date) AS first_date, max(date) AS last_date,
       sum(27 - list_count([{METRIC_LIST}]))::BIGINT AS null_cells, arg_max_null(revenue, date) AS last_revenue
FROM ({CURRENT_REPORTS}) GROUP BY source_name
"""

MERGED_REPORTS = f"""
WITH loads AS (SELECT *, [{METRIC_LIST}] AS figures FROM ({TYPED_LOADS})),
stored AS (SELECT * FROM loads WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' {_LATEST_LOAD}),
incoming AS (SELECT * FROM loads WHERE loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' {_LATEST_LOAD}),
merged AS (
    SELECT i.*, CASE WHEN s.loaded_at IS NULL THEN 'inserted'
                     WHEN s.figures IS NOT DISTINCT FROM i.figures THEN 'unchanged' ELSE 'updated' END AS action
    FROM incoming i LEFT JOIN stored s USING (source_name, date)
    UNION ALL
    SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (source_name, date)
)
SELECT source_name, date, loaded_at, action, {METRIC_LIST} FROM merged
"""

DATABASE_ROWS = f"SELECT rtrim(date_ticker, ' ') AS date_ticker, date, {METRIC_LIST} FROM fundamentals"

CHECKED_REPORTS = f"""
WITH checks AS (
    SELECT source_name, date, loaded_at, unnest([
        ('totalassets', totalassets, totalliabilities + shareholderequity, 0.2),
        ('epsearningspershare', epsearningspershare, netincome / nullif(sharesoutstanding, 0), 0.02),
        ('grossmargin', grossmargin, 100 * grossprofit / nullif(revenue, 0), 1),
        ('operatingmargin', operatingmargin, 100 * operatingincome / nullif(revenue, 0), 1),
        ('currentratio', currentratio, totalcurrentassets / nullif(totalcurrentliabilities, 0), 0.02),
        ('debtequityratio', debtequityratio, longtermdebt / nullif(shareholderequity, 0), 0.02)
    ]::STRUCT(name TEXT, reported DOUBLE, derived DOUBLE, slack DOUBLE)[], recursive := true)
    FROM ({CURRENT_REPORTS})
), judged AS (
    SELECT *, abs(reported - derived) > slack + 0.02::DOUBLE * abs(derived) + 1e-9 AS fails FROM checks
)
SELECT source_name, date, year(date)::INT AS year, loaded_at, count(fails)::INT AS checked,
       coalesce(list(name ORDER BY name) FILTER (fails), []) AS failed,
       CASE WHEN bool_or(fails) THEN 'quarantined' ELSE 'published' END AS status
FROM judged GROUP BY source_name, date, loaded_at
"""
