"""DuckDB reference queries for the panel and feature jobs under default settings."""

from quarterlens.columns import KEYSTATS_COLUMNS, METRICS, TREND_FLAGS
from quarterlens.plans.prices_sql import (
    BEATS_INDEX,
    LISTED_BARS,
    QUARTER_END_PRICES,
    QUARTER_END_TRENDS,
    forward_return,
    ratio,
)
from quarterlens.plans.reports_sql import DISTINCT_REPORTS, METRIC_LIST

_KEY = "source_name, date, loaded_at"
_HISTORY_WINDOW = "WINDOW w AS (PARTITION BY source_name ORDER BY date, loaded_at)"
_GROWTH_RATES = [
    (f"{metric}_{suffix}", metric, lag)
    for metric in METRICS
    for suffix, lag in (("qoq", 1), ("yoy", 4))
]


def build_panel_sql(reports_query: str) -> str:
    """Build the quarterly panel SQL from a query of deduplicated reports with tickers and calendar keys."""
    return f"""
    WITH priced AS (
        SELECT r.*, p.close, p.index_close,
               last_value(p.close IGNORE NULLS) OVER w AS price, last_value(p.index_close IGNORE NULLS) OVER w AS level
        FROM ({reports_query}) r LEFT JOIN (SELECT * EXCLUDE (date) FROM ({QUARTER_END_PRICES})) p USING (ticker, quarter)
        {_HISTORY_WINDOW}
    ), outcomes AS (
        SELECT *, {forward_return("price", "w")} AS fwd_return, {forward_return("level", "w")} AS index_fwd_return
        FROM priced {_HISTORY_WINDOW}
    )
    SELECT {_KEY}, ticker, year, quarter, close, index_close, fwd_return, index_fwd_return,
           {BEATS_INDEX} AS beats_index, {METRIC_LIST}
    FROM outcomes
    """


def _with_imputed_metrics(reports_query: str) -> str:
    def impute(metric: str, fallback: str) -> str:
        return f"""CASE WHEN count({metric}) OVER (PARTITION BY source_name) = 0 THEN {fallback}
                        ELSE coalesce(last_value({metric} IGNORE NULLS) OVER w, 0) END AS {metric}"""

    return f"""
    SELECT * REPLACE ({impute("debtequityratio", ratio("longtermdebt", "shareholderequity"))})
    FROM (
        SELECT * REPLACE (
            {impute("epsearningspershare", ratio("netincome", "sharesoutstanding"))},
            {impute("ebitda", "netincome")},
            {impute("grossmargin", ratio("grossprofit", "revenue"))},
            {impute("operatingmargin", ratio("operatingincome", "revenue"))},
            {impute("currentratio", ratio("totalcurrentassets", "totalcurrentliabilities"))},
            {impute("longtermdebt", "totalliabilities")})
        FROM ({reports_query}) {_HISTORY_WINDOW}
    ) {_HISTORY_WINDOW}
    """


def _with_growth(reports_query: str) -> str:
    forward_filled = ", ".join(
        f"last_value({metric} IGNORE NULLS) OVER w AS x_{metric}" for metric in METRICS
    )
    rates = ", ".join(
        f"{ratio(f'x_{metric}', f'lag(x_{metric}, {lag}) OVER w')} - 1 AS {name}"
        for name, metric, lag in _GROWTH_RATES
    )
    return f"SELECT *, {rates} FROM (SELECT *, {forward_filled} FROM ({reports_query}) {_HISTORY_WINDOW}) {_HISTORY_WINDOW}"


def _with_trailing_totals(reports_query: str) -> str:
    def trailing_sum_sql(metric: str) -> str:
        return f"""CASE WHEN count(*) FILTER (isfinite({metric})) OVER (w ROWS 3 PRECEDING) < 4 THEN NULL
                        WHEN abs(sum({metric}) OVER (w ROWS 3 PRECEDING)) <= 1e-9 THEN 0
                        ELSE sum({metric}) OVER (w ROWS 3 PRECEDING) END"""

    return f"""
    SELECT *, {trailing_sum_sql("epsearningspershare")} AS eps_ttm, {trailing_sum_sql("revenue")} AS revenue_ttm,
           {trailing_sum_sql("ebitda")} AS ebitda_ttm
    FROM ({reports_query}) {_HISTORY_WINDOW}
    """


def _with_valuation(priced_reports_query: str) -> str:
    return f"""
    SELECT *, sharesoutstanding * close * 1e6 AS market_cap,
           market_cap + totalliabilities - cashonhand AS enterprise_value,
           market_cap + totalliabilities * 1e6 - cashonhand * 1e6 AS enterprise_value_scaled,
           {ratio("close", "eps_ttm")} AS trailing_pe,
           {ratio("market_cap", "revenue_ttm")} / 1e6 AS price_sales,
           {ratio("close", "bookvaluepershare")} AS price_book,
           {ratio("enterprise_value", "revenue_ttm")} / 1e6 AS ev_revenue,
           {ratio("enterprise_value", "ebitda_ttm")} / 1e6 AS ev_ebitda,
           {ratio("revenue", "sharesoutstanding")} AS revenue_per_share,
           CASE WHEN eps_ttm > 0 AND bookvaluepershare > 0 THEN sqrt(22.5 * eps_ttm * bookvaluepershare)
                ELSE 0 END AS graham_number,
           CASE WHEN graham_number = 0 THEN 0 ELSE {ratio("graham_number", "close")} END AS graham_to_price
    FROM ({_with_trailing_totals(priced_reports_query)})
    """


def build_keystats_sql(reports_query: str) -> str:
    """Build the key statistics SQL from a query of deduplicated reports with tickers and calendar keys."""
    features_query = _with_valuation(
        _with_growth(
            _with_imputed_metrics(
                f"SELECT * FROM ({build_panel_sql(reports_query)}) WHERE ticker IS NOT NULL"
            )
        )
    )
    columns = (
        f"coalesce(t.{name}, 0) AS {name}" if name in TREND_FLAGS else f"r.{name}"
        for name in KEYSTATS_COLUMNS
    )
    return f"""
    SELECT {", ".join(columns)}, CASE WHEN r.date <= '2023-09-30' THEN 'in_sample' ELSE 'out_of_sample' END AS split
    FROM ({features_query}) r LEFT JOIN ({QUARTER_END_TRENDS}) t USING (ticker, quarter)
    QUALIFY row_number() OVER (PARTITION BY r.ticker, r.quarter ORDER BY r.date, r.loaded_at) = 1
    """


QUARTERLY_PANEL = build_panel_sql(DISTINCT_REPORTS)

KEY_STATISTICS = build_keystats_sql(DISTINCT_REPORTS)

_OLD_PANEL = build_panel_sql(
    f"SELECT * FROM ({DISTINCT_REPORTS}) WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
)

PANEL_CHANGES = f"""
SELECT {_KEY}, CASE WHEN o.quarter IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.fwd_return AS old_fwd_return, n.fwd_return, n.index_fwd_return, n.beats_index
FROM ({QUARTERLY_PANEL}) n LEFT JOIN ({_OLD_PANEL}) o USING ({_KEY})
WHERE o.quarter IS NULL
   OR (n.fwd_return IS NULL) <> (o.fwd_return IS NULL)
   OR (n.index_fwd_return IS NULL) <> (o.index_fwd_return IS NULL)
   OR n.fwd_return <> o.fwd_return AND abs(n.fwd_return - o.fwd_return) > 1e-9
   OR n.index_fwd_return <> o.index_fwd_return AND abs(n.index_fwd_return - o.index_fwd_return) > 1e-9
"""

IMPUTED_METRICS = f"""
SELECT {_KEY}, epsearningspershare, ebitda, grossmargin, operatingmargin, currentratio, longtermdebt, debtequityratio
FROM ({_with_imputed_metrics(DISTINCT_REPORTS)})
"""

METRIC_GROWTH = f"SELECT {_KEY}, {', '.join(name for name, _, _ in _GROWTH_RATES)} FROM ({_with_growth(DISTINCT_REPORTS)})"

TRAILING_TOTALS = f"SELECT {_KEY}, eps_ttm, revenue_ttm, ebitda_ttm FROM ({_with_trailing_totals(DISTINCT_REPORTS)})"

_REPORTS_WITH_LATEST_PRICE = f"""
SELECT r.*, b.adj_close AS close
FROM ({DISTINCT_REPORTS}) r ASOF LEFT JOIN (SELECT * FROM ({LISTED_BARS}) WHERE adj_close IS NOT NULL) b
  ON r.ticker = b.ticker AND (date_trunc('quarter', r.date) + INTERVAL 3 MONTH)::DATE > b.date
"""

VALUATIONS = f"""
SELECT {_KEY}, ticker, close, market_cap, enterprise_value, enterprise_value_scaled,
       trailing_pe, price_sales, price_book, ev_revenue, ev_ebitda, revenue_per_share
FROM ({_with_valuation(_REPORTS_WITH_LATEST_PRICE)})
"""

GRAHAM_NUMBERS = f"""
SELECT {_KEY}, ticker, close, eps_ttm, graham_number, graham_to_price FROM ({_with_valuation(_REPORTS_WITH_LATEST_PRICE)})
"""
