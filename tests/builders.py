"""Row builders for the input tables. All companies, pages and figures are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np

from quarterlens.columns import FEATURES, STATEMENTS, TREND_FLAGS
from tests.support import day, utc_timestamp


def make_bar(
    ticker: str, on: str, price: float | None, fetched: str = "2024-11-01"
) -> tuple:
    return ticker, day(on), price, price, 100, utc_timestamp(fetched)


def index_bar(on: str, adj_close: float | None, close: float | None = None) -> dict:
    return {"date": day(on), "adj_close": adj_close, "close": close}


def load(company: str, on: str, loaded: str = "2024-01-01", **metrics: object) -> dict:
    raw_metrics = {
        metric: None if value is None else str(value)
        for metric, value in metrics.items()
    }
    return {
        "date_ticker": f"{company}-{on}".ljust(40),
        "date": day(on),
        "loaded_at": utc_timestamp(loaded),
        **raw_metrics,
    }


def quarter_end(quarter_index: int) -> date:
    """Return the last day of a quarter, where index 0 is 2015Q1."""
    year_offset, quarter = divmod(quarter_index + 1, 4)
    return date(2015 + year_offset, 3 * quarter + 1, 1) - timedelta(days=1)


def make_load_history(company: str, **metrics: Sequence) -> list[dict]:
    """Build one load record per quarter starting at 2015Q1, taking each metric's values in date order."""
    return [
        load(company, str(quarter_end(quarter_index)), **dict(zip(metrics, values)))
        for quarter_index, values in enumerate(zip(*metrics.values(), strict=True))
    ]


def page_html(payload: str, dates: Sequence[str]) -> str:
    data_fields = ",".join(f"{{name:'{name}'}}" for name in ("field_name", *dates))
    return f"<script>\r\nvar originalData = {payload};\r\nvar source = {{ datafields: [{data_fields}], }};\r\n</script>"


def grid_html(dates: Sequence[str], line_items: Mapping[str, Sequence]) -> str:
    records = [
        {"field_name": f"<a href='/m'>{title}</a>", **dict(zip(dates, cells))}
        for title, cells in line_items.items()
    ]
    return page_html(json.dumps(records), dates)


def make_page(
    page_id: int,
    company: str,
    statement: str | None,
    html: str | None,
    fetched: str = "2024-11-01",
) -> tuple:
    path = f"stocks/charts/SYM{page_id}/slug/{statement}" if statement else "find"
    return (
        page_id,
        company,
        statement,
        f"https://example.com/{path}",
        utc_timestamp(fetched),
        html,
    )


def make_company_pages(
    first_id: int, company: str, dates: Sequence[str], fetched: str = "2024-11-01"
) -> list[tuple]:
    """Build the four statement pages, each with one line item whose values increment from 1 across the dates."""
    titles = (
        "Revenue",
        "Cash On Hand",
        "Cash Flow From Operating Activities",
        "Current Ratio",
    )
    return [
        make_page(
            first_id + offset,
            company,
            statement,
            grid_html(dates, {title: range(1, len(dates) + 1)}),
            fetched,
        )
        for offset, (statement, title) in enumerate(zip(STATEMENTS, titles))
    ]


def make_keystats_row(ticker: str, quarter: int, **values: object) -> dict:
    """Build a fully populated keystats row, where quarter 0 is 2015Q1."""
    end_date = quarter_end(quarter)
    keys = {
        "date": end_date,
        "year": end_date.year,
        "quarter": f"{end_date.year}Q{quarter % 4 + 1}",
        "ticker": ticker,
    }
    prices = {
        "close": 10.0,
        "index_close": 100.0,
        "fwd_return": 0.0,
        "index_fwd_return": 0.0,
    }
    return {
        **keys,
        **prices,
        **dict.fromkeys(FEATURES, 1.0),
        **dict.fromkeys(TREND_FLAGS, 0),
        **values,
    }


def make_synthetic_keystats(
    num_companies: int = 40, num_quarters: int = 39
) -> list[dict]:
    """Generate rows with random features, where a stock beats the index if and only if ``price_book`` is negative."""
    rng = np.random.default_rng(5)
    rows = []
    for company in range(num_companies):
        for quarter in range(num_quarters):
            features = {
                name: float(rng.normal())
                for name in FEATURES
                if name not in TREND_FLAGS
            }
            fwd_return = 0.3 if features["price_book"] < 0 else -0.1
            rows.append(
                make_keystats_row(
                    f"T{company:02d}",
                    quarter,
                    fwd_return=fwd_return,
                    index_fwd_return=0.05,
                    **features,
                )
            )
    return rows


def score(
    run_id: int,
    ticker: str,
    quarter: int,
    label: bool | None,
    p1: float,
    fwd_return=0.0,
    index_fwd_return=0.0,
) -> dict:
    """Build a prediction row, where quarter 0 is 2015Q1."""
    keys = {
        name: value
        for name, value in make_keystats_row(ticker, quarter).items()
        if name in ("ticker", "date", "quarter")
    }
    scores = {"label": label, "prediction": p1 > 0.5, "p0": 1 - p1, "p1": p1}
    return {
        "run_id": run_id,
        **keys,
        **scores,
        "fwd_return": fwd_return,
        "index_fwd_return": index_fwd_return,
    }


def run(
    run_id: int, capital=10000.0, contribution=3000.0, commission=0.0025, tax_rate=0.19
) -> tuple:
    return (
        run_id,
        "sorted",
        0.2,
        100,
        None,
        1,
        2,
        capital,
        contribution,
        commission,
        tax_rate,
    )
