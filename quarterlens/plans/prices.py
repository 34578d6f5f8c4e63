"""Jobs that process daily stock and index prices."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import MOVING_AVERAGES
from quarterlens.functions import with_sql_columns
from quarterlens.functions.dates import quarter_number, utc_midnight
from quarterlens.operators import prices, sheets
from quarterlens.operators.events import compute_event_returns, build_report_events
from quarterlens.operators.panel import price_outcomes
from quarterlens.operators.picks import compute_pick_list_returns
from quarterlens.operators.profiling import estimate_price_coverage
from quarterlens.operators.risk import compute_pick_list_risk
from quarterlens.operators.series import with_rolling_means
from quarterlens.operators.trends import detect_crossovers, compute_quarter_end_trends
from quarterlens.plans.inputs import (
    Market,
    compute_input_version,
    compute_quote_bucket_count,
    read_loads,
)
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.exports import write_sheets
from quarterlens.sources.stages import store, write_stage
from quarterlens.sources.storage import checkpoint, job_folder
from quarterlens.sources.tables import read_index_bars, read_table
from quarterlens.sources.versioned import KeyedTable

_START_OF_2023 = utc_midnight(date(2023, 1, 1))
_START_OF_2024 = utc_midnight(date(2024, 1, 1))

# Download batches in arrival order; the 2023 batch is late-arriving data.
BATCH_FILTERS = {
    "through-2022": f"fetched_at < {_START_OF_2023}",
    "from-2024": f"fetched_at >= {_START_OF_2024}",
    "late-2023": f"fetched_at >= {_START_OF_2023} AND fetched_at < {_START_OF_2024}",
}


def ingest_stock_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one forward-filled daily price series per listed ticker, aligned to a shared calendar.

    Overwrites ``prices`` and writes the companies with no price data to ``unpriced``.
    """
    market = Market(spark, data_dir, settings)
    output_dir = job_folder(spark, "ingest_stock_prices", settings)
    prices_df = store(market.daily_prices(), output_dir / "prices")
    write_stage(
        prices.find_unpriced_companies(market.universe, prices_df).drop("reason"),
        output_dir / "unpriced",
    )
    return prices_df


def ingest_index_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the index fund's bars for the study period to the benchmark CSV and read them back."""
    bars_df = read_index_bars(spark, data_dir, settings).orderBy("date")
    return store(
        bars_df,
        job_folder(spark, "ingest_index_prices", settings) / "index_prices",
        "csv",
    )


def missing_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the companies with no downloaded prices and the reason for each."""
    return Market(spark, data_dir, settings).unpriced()


def stale_price_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count forward-filled days per ticker, since filling makes a halted or delisted stock look flat."""
    market = Market(spark, data_dir, settings)
    return prices.count_filled_days(market.quotes, market.calendar)


def trading_day_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute price coverage per trading day, since one spurious bar adds a day to the calendar for all tickers.

    Such a day shifts every moving average and, at quarter end, leaves that quarter without an index price.
    """
    market = Market(spark, data_dir, settings)
    return prices.compute_daily_coverage(market.quotes, market.index_bars)


def stack_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine all listed tickers' daily series into one table, with a placeholder row for each unpriced ticker."""
    market = Market(spark, data_dir, settings)
    return prices.with_placeholders(market.daily_prices(), market.unpriced())


def quarter_end_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample daily bars to each ticker's quarter-end price, joined to the index price for the same date."""
    return Market(spark, data_dir, settings).quarter_prices()


def index_beaters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the stocks that outperform the index over the next four quarters, using only price data."""
    return price_outcomes(
        quarter_end_prices(spark, data_dir, settings), settings.outperformance
    )


def moving_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 15-, 50- and 200-day moving averages for each ticker and trading day."""
    daily_prices_df = Market(spark, data_dir, settings).daily_prices()
    return with_rolling_means(
        daily_prices_df, "close", MOVING_AVERAGES, prices.ticker_window()
    )


def trend_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each ticker's moving averages and five trend signals at every quarter end."""
    market = Market(spark, data_dir, settings)
    return compute_quarter_end_trends(market.quotes, market.calendar)


def trend_crossovers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect daily crossovers in each ticker's five trend signals, which quarter-end flags do not capture.

    Uses bucketed quotes stored in ``settings.market_dir``, falling back to the job's own ``market`` directory.
    """
    market_dir = (
        settings.market_dir
        or (job_folder(spark, "trend_crossovers", settings) / "market").path
    )
    return detect_crossovers(
        moving_averages(spark, data_dir, replace(settings, market_dir=market_dir))
    )


def realized_returns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    index_column: str = "close",
) -> DataFrame:
    """Compare each saved pick list's realized return over the following year with the index return."""
    market = Market(spark, data_dir, settings)
    closes_df = prices.align_to_quarter_ends(market.closes(), market.calendar)
    return compute_pick_list_returns(
        _read_pick_lists(spark, data_dir), closes_df, market.index_bars, index_column
    )


def pick_list_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each saved pick list's drawdown, volatility and beta from daily values over its holding year."""
    market = Market(spark, data_dir, settings)
    index_bars_df = read_table(spark, data_dir, "index_bars")
    quotes_df = market.quotes
    if not settings.market_dir:
        quotes_df = quotes_df.repartition(
            compute_quote_bucket_count(market.universe, settings), "ticker"
        )
    return compute_pick_list_risk(
        _read_pick_lists(spark, data_dir), quotes_df, market.calendar, index_bars_df
    )


def report_event_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each stock's excess return over the index before and after each report became available.

    A backtest that buys at quarter end has look-ahead bias: it earns ``excess_before`` before the report is available.
    """
    market = Market(spark, data_dir, settings)
    index_bars_df = read_table(spark, data_dir, "index_bars")
    events_df = build_report_events(read_loads(spark, data_dir), market.universe)
    return compute_event_returns(
        events_df, market.quotes, market.calendar, index_bars_df
    )


def upsert_price_bars(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    deliveries: Mapping[str, str] = BATCH_FILTERS,
) -> DataFrame:
    """Upsert daily bars from batches that may contain duplicates and corrections or arrive out of order.

    ``deliveries`` maps each batch name to the SQL predicate that selects it. The latest fetch of each
    bar is kept regardless of arrival order, and a rerun resumes from the first uncommitted batch.
    The table is partitioned by quarter, so a batch reads and rewrites only the affected partitions.
    """
    bars_df = read_table(spark, data_dir, "price_bars")
    version = compute_input_version(spark, data_dir, settings, "price_bars")
    table_dir = job_folder(spark, "upsert_price_bars", settings) / "bars"
    table = KeyedTable(
        table_dir,
        bars_df.schema,
        quarter_number("date"),
        keys=["ticker", "date"],
        order=["fetched_at"],
    )
    for batch_name, condition in deliveries.items():
        table.upsert(f"{batch_name}-{version}", bars_df.filter(condition))
    return table.read()


def export_price_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    width: int = sheets.SHEET_WIDTH,
) -> DataFrame:
    """Export adjusted closes as date-by-ticker CSV ``sheets`` of at most ``width`` tickers each."""
    output_dir = job_folder(spark, "export_price_matrix", settings)
    quotes_df = checkpoint(Market(spark, data_dir, settings).quotes)
    layout = sheets.sheet_layout(prices.get_priced_tickers(quotes_df), width)
    matrix_df = store(sheets.pivot_sheets(quotes_df, layout), output_dir / "matrix")
    write_sheets(sheets.sheet_lines(matrix_df, layout), output_dir / "sheets")
    return matrix_df


def unpivot_price_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide price files with differing headers into one long-format price table."""
    return sheets.unpivot_sheets(read_table(spark, data_dir, "price_sheets"))


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and ticker-day counts in the raw downloads, per quarter and overall."""
    return estimate_price_coverage(read_table(spark, data_dir, "price_bars"))


def _read_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_sql_columns(
        read_table(spark, data_dir, "pick_lists"),
        tickers="transform(tickers, ticker -> upper(ticker))",
    )
