"""DDL schemas for the input tables and the intermediate stages shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from quarterlens.columns import (
    BACKTEST_FEATURES,
    KEYSTATS_COLUMNS,
    METRICS,
    MOVING_AVERAGES,
    TREND_FLAGS,
)


def _columns_ddl(data_type: str, names: Iterable[str]) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_KEY_TYPES = {"date": "DATE", "year": "INT", "quarter": "STRING", "ticker": "STRING"}
_KEYSTATS_TYPES = {**_KEY_TYPES, **dict.fromkeys(TREND_FLAGS, "INT")}

_PAGES_SCHEMA = "page_id BIGINT, source_name STRING, statement STRING, url STRING, fetched_at TIMESTAMP, html STRING"

INPUT_TABLES = {
    "universe": "ticker STRING, source_name STRING",
    "statement_pages": _PAGES_SCHEMA,
    "later_pages": _PAGES_SCHEMA,
    "grid_tokens": "doc_id BIGINT, position INT, token STRING",
    "fundamentals": f"date_ticker STRING, date DATE, loaded_at TIMESTAMP, {_columns_ddl('STRING', METRICS)}",
    "price_bars": "ticker STRING, date DATE, close DOUBLE, adj_close DOUBLE, volume BIGINT, fetched_at TIMESTAMP",
    "index_bars": "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT",
    "pick_lists": "list_id BIGINT, quarter STRING, tickers ARRAY<STRING>",
    "keystats": ", ".join(
        f"{name} {_KEYSTATS_TYPES.get(name, 'DOUBLE')}" for name in KEYSTATS_COLUMNS
    ),
    "price_sheets": "sheet_id BIGINT, csv_text STRING",
    "backtest_runs": (
        "run_id BIGINT, split_mode STRING, test_size DOUBLE, trees INT, max_depth INT, min_leaf INT, min_split INT, "
        "initial_capital DOUBLE, contribution DOUBLE, commission DOUBLE, tax_rate DOUBLE"
    ),
    "predictions": (
        "run_id BIGINT, ticker STRING, date DATE, quarter STRING, label BOOLEAN, prediction BOOLEAN, "
        f"p0 DOUBLE, p1 DOUBLE, fwd_return DOUBLE, index_fwd_return DOUBLE, {_columns_ddl('DOUBLE', BACKTEST_FEATURES)}"
    ),
}

KEYSTATS = INPUT_TABLES["keystats"]
QUOTES = "ticker STRING, date DATE, close DOUBLE"
_TREND_COLUMNS = f"date DATE, close DOUBLE, {_columns_ddl('DOUBLE', MOVING_AVERAGES)}, {_columns_ddl('INT', TREND_FLAGS)}"
TRENDS = f"ticker STRING, quarter STRING, {_TREND_COLUMNS}"
LATEST_TRENDS = f"ticker STRING, {_TREND_COLUMNS}"
REPORTS = f"source_name STRING, date DATE, loaded_at TIMESTAMP, {_columns_ddl('DOUBLE', METRICS)}"
FIGURES = "source_name STRING, date DATE, figures MAP<STRING, DOUBLE>"
REPORTS_BY_COMPANY = (
    "source_name STRING, fetches ARRAY<STRUCT<fetched_at TIMESTAMP, page_id BIGINT>>, "
    f"reports ARRAY<STRUCT<date DATE, as_of TIMESTAMP, {_columns_ddl('DOUBLE', METRICS)}>>"
)
COMPANY_HISTORY = f"date DATE, {_columns_ddl('DOUBLE', METRICS)}"
PANEL = (
    "source_name STRING, date DATE, loaded_at TIMESTAMP, ticker STRING, year INT, quarter STRING, close DOUBLE, "
    f"index_close DOUBLE, fwd_return DOUBLE, index_fwd_return DOUBLE, beats_index INT, {_columns_ddl('DOUBLE', METRICS)}"
)
PICKS = "ticker STRING, quarter STRING, date DATE, close DOUBLE, train_rows BIGINT, p1 DOUBLE, picked BOOLEAN"
GRID_RESULTS = "max_depth INT, min_split INT, min_leaf INT, trees INT, train_rows BIGINT, mean_accuracy DOUBLE, is_best BOOLEAN"
