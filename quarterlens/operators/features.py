"""Feature engineering on priced reports. For short company histories, all window functions share one sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.columns import KEYSTATS_COLUMNS, TREND_FLAGS, YEARLY_GROWTH_METRICS
from quarterlens.functions import with_sql_columns, double
from quarterlens.functions.arithmetic import nan_to_null, divide
from quarterlens.operators.histories import Histories
from quarterlens.operators.series import (
    with_growth_rates,
    last_non_null,
    with_trailing_sums,
)

# Fallback expressions for metrics a company never reports. Applied in order, so later ones can use earlier results.
FALLBACKS = {
    "epsearningspershare": divide("netincome", "sharesoutstanding"),
    "ebitda": "netincome",
    "grossmargin": divide("grossprofit", "revenue"),
    "operatingmargin": divide("operatingincome", "revenue"),
    "currentratio": divide("totalcurrentassets", "totalcurrentliabilities"),
    "longtermdebt": "totalliabilities",
    "debtequityratio": divide("longtermdebt", "shareholderequity"),
}

TRAILING_TOTALS = {
    "eps_ttm": "epsearningspershare",
    "revenue_ttm": "revenue",
    "ebitda_ttm": "ebitda",
}

# Statements report amounts and share counts in millions; prices are in currency units.
_MILLION = double(1e6)

# Graham's limits for a defensive investor: 15 times earnings and 1.5 times book value.
_GRAHAM_FACTOR = double(22.5)


def impute(
    reports: DataFrame, histories: Histories, fallbacks: Mapping[str, str] = FALLBACKS
) -> DataFrame:
    """Impute missing values per company for the metrics in ``fallbacks``.

    If the company ever reports the metric, nulls are forward-filled and leading nulls become 0. Otherwise,
    every report uses the fallback, a SQL expression over that report's metrics or just ``"0"``.
    """

    def fill_missing(df: DataFrame, window: WindowSpec) -> DataFrame:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        non_null_counts = {
            f"_reported_{name}": F.count(name).over(unbounded_window)
            for name in fallbacks
        }
        df = df.withColumns(
            {
                **non_null_counts,
                **{name: last_non_null(name, window) for name in fallbacks},
            }
        )
        for name, fallback in fallbacks.items():
            df = with_sql_columns(
                df,
                **{name: f"IF(_reported_{name} > 0, coalesce({name}, 0D), {fallback})"},
            )
        return df.drop(*non_null_counts)

    return histories.apply(reports, fill_missing, filled=list(fallbacks))


def with_growth(
    reports: DataFrame, histories: Histories, metrics: Sequence[str]
) -> DataFrame:
    """Add each metric's growth rates at lags of one and four reports."""
    return histories.apply(
        reports,
        lambda df, window: with_growth_rates(df, metrics, window),
        filled=metrics,
    )


def with_trailing_totals(reports: DataFrame, histories: Histories) -> DataFrame:
    """Add earnings per share, revenue and EBITDA summed over the company's last four reports."""
    return histories.apply(
        reports, lambda df, window: with_trailing_sums(df, TRAILING_TOTALS, window)
    )


def enterprise_value(balance_scale: float) -> str:
    """Return SQL for market cap plus liabilities less cash, with both balance sheet items multiplied by ``balance_scale``."""
    scale = double(balance_scale)
    return nan_to_null(
        f"market_cap + totalliabilities * {scale} - cashonhand * {scale}"
    )


def with_valuation(priced_reports: DataFrame, balance_scale: float = 1.0) -> DataFrame:
    """Add market cap, enterprise value and valuation multiples. Requires ``close`` and the trailing totals.

    The stored features combine liabilities and cash in millions with a market cap in currency units,
    which leaves enterprise value close to market cap. Pass ``balance_scale=1e6`` for consistent units.
    """
    df = with_sql_columns(
        priced_reports,
        market_cap=nan_to_null(f"sharesoutstanding * close * {_MILLION}"),
    )
    return with_sql_columns(
        with_sql_columns(df, enterprise_value=enterprise_value(balance_scale)),
        trailing_pe=divide("close", "eps_ttm"),
        price_sales=f"{divide('market_cap', 'revenue_ttm')} / {_MILLION}",
        price_book=divide("close", "bookvaluepershare"),
        ev_revenue=f"{divide('enterprise_value', 'revenue_ttm')} / {_MILLION}",
        ev_ebitda=f"{divide('enterprise_value', 'ebitda_ttm')} / {_MILLION}",
        revenue_per_share=divide("revenue", "sharesoutstanding"),
    )


def with_graham_number(priced_reports: DataFrame) -> DataFrame:
    """Add the Graham number and its ratio to ``close``; both are 0 unless earnings and book value are positive."""
    graham_expr = f"IF(eps_ttm > 0 AND bookvaluepershare > 0, sqrt({_GRAHAM_FACTOR} * eps_ttm * bookvaluepershare), 0D)"
    ratio_expr = f"IF(graham_number = 0, 0D, {divide('graham_number', 'close')})"
    return with_sql_columns(
        with_sql_columns(priced_reports, graham_number=graham_expr),
        graham_to_price=ratio_expr,
    )


def keep_first_report_per_quarter(panel: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep only each company's first report in each calendar quarter."""
    lagged = panel.withColumn("_previous", F.lag("quarter").over(window))
    return lagged.filter("NOT (quarter <=> _previous)").drop("_previous")


def key_statistics(
    panel: DataFrame, histories: Histories, trends: DataFrame | None = None
) -> DataFrame:
    """Build the model input: keys, outcomes and all features, with one row per ticker and quarter.

    Extra reports within a quarter contribute to growth and trailing totals before they are dropped. Trend flags
    are joined from ``trends``. Omit it if the panel already has the flags, which avoids an extra shuffle.
    """

    def compute_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = with_trailing_sums(
            with_growth_rates(df, YEARLY_GROWTH_METRICS, window),
            TRAILING_TOTALS,
            window,
        )
        return keep_first_report_per_quarter(df, window)

    df = impute(panel.filter("ticker IS NOT NULL"), histories)
    df = with_graham_number(
        with_valuation(
            histories.apply(df, compute_window_features, filled=YEARLY_GROWTH_METRICS)
        )
    )
    if trends is not None:
        df = df.join(
            trends.select("ticker", "quarter", *TREND_FLAGS),
            ["ticker", "quarter"],
            "left",
        )
    return df.selectExpr(*KEYSTATS_COLUMNS).fillna(0, list(TREND_FLAGS))
