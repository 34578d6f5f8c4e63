"""Transform downloaded bars into daily and quarterly price series on a shared trading calendar.

Three schemas are used throughout:

* ``quotes_df``: ``ticker, date, close``, one row per day on which the ticker has a bar. The close is
  adjusted for dividends and may be null.
* ``calendar_df``: one row per trading ``date`` with its index ``day``, the total count ``days``, its
  ``quarter`` and ``is_quarter_end``. It has at most one row per day of the study period, so it is
  always safe to broadcast.
* ``closes_df``: ``ticker, quarter, close``, the latest price as of each quarter end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.dates import (
    date_literal,
    quarter_number_to_label,
    quarter_label_to_number,
    quarter_label,
    quarter_number,
)
from quarterlens.operators.dedupe import deduplicate
from quarterlens.operators.series import forward_fill

# Sentinel date for the placeholder row of a listed ticker with no prices.
PLACEHOLDER_DATE = date(1900, 1, 1)


def ticker_window(order: str = "date") -> WindowSpec:
    """Return a window partitioned by ticker and sorted by ``order``."""
    return Window.partitionBy("ticker").orderBy(order)


def get_listed_tickers(universe_df: DataFrame) -> DataFrame:
    """Return the listed companies' tickers, uppercased to match the downloaded price data."""
    return universe_df.selectExpr("upper(ticker) AS ticker")


def filter_listed(df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is in the universe."""
    # Spark would push a semi-join below an aggregate in only some branches, preventing shuffle reuse.
    return df.join(get_listed_tickers(universe_df).distinct(), "ticker")


def get_latest_quotes(bars_df: DataFrame) -> DataFrame:
    """Return the most recently fetched adjusted close for each ticker and date, even if it is null."""
    # Downstream joins imply this filter. Applying it here keeps their subplans identical, allowing shuffle reuse.
    valid_bars_df = bars_df.filter("ticker IS NOT NULL AND date IS NOT NULL")
    quotes_df = valid_bars_df.selectExpr(
        "ticker", "date", "adj_close AS close", "fetched_at"
    )
    return deduplicate(quotes_df, ["ticker", "date"], ["fetched_at"]).drop("fetched_at")


def build_trading_calendar(quotes_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Build a calendar of all dates on which a listed ticker has a quote; a quarter ends on its last such date.

    Each ticker's dates are first packed into 64-day bitmasks to keep the join with the universe small. Days with
    and without a price get separate masks. This keeps ``close`` referenced, so column pruning does not give this
    branch its own scan, and Spark reuses the shuffle that other consumers of the quotes already need.
    """
    bitmask_template = (
        "bit_or(IF(close IS {}, shiftleft(1L, unix_date(date) & 63), 0L))"
    )
    bucketed_df = with_sql_columns(quotes_df, word="shiftright(unix_date(date), 6)")
    bitmasks_df = aggregate_by(
        bucketed_df,
        ["ticker", "word"],
        priced=bitmask_template.format("NOT NULL"),
        empty=bitmask_template.format("NULL"),
    )
    set_bits_df = (
        aggregate_by(
            filter_listed(bitmasks_df, universe_df),
            ["word"],
            mask="bit_or(priced | empty)",
        )
        .selectExpr("word", "mask", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(mask, bit) = 1")
    )
    date_array_df = aggregate_by(
        set_bits_df,
        [],
        dates="sort_array(collect_list(date_from_unix_date(64 * word + bit)))",
    )
    return date_array_df.selectExpr(
        "dates", "posexplode(dates) AS (day, date)"
    ).selectExpr(
        "date",
        "day",
        "size(dates) AS days",
        f"{quarter_label('date')} AS quarter",
        f"NOT ({quarter_number('date')} <=> {quarter_number('get(dates, day + 1)')}) AS is_quarter_end",
    )


def compute_daily_coverage(quotes_df: DataFrame, index_bars_df: DataFrame) -> DataFrame:
    """Count tickers with and without a price per trading day, and flag whether it is ``thin`` or has an index close.

    A day is thin if its price count is less than half of the highest daily count in its quarter.
    """
    daily_counts_df = aggregate_by(
        quotes_df, ["date"], priced="count(close)", empty="count_if(close IS NULL)"
    )
    return with_index_close(
        with_sql_columns(daily_counts_df, quarter=quarter_label("date")), index_bars_df
    ).selectExpr(
        "date",
        "quarter",
        "priced",
        "empty",
        "date = max(date) OVER (PARTITION BY quarter) AS is_quarter_end",
        "2 * priced < max(priced) OVER (PARTITION BY quarter) AS thin",
        "index_close IS NOT NULL AS has_index",
    )


def with_index_close(df: DataFrame, index_bars_df: DataFrame) -> DataFrame:
    """Add ``index_close``, the adjusted index close on each row's exact ``date``. The index has one bar per day."""
    index_closes_df = F.broadcast(
        index_bars_df.selectExpr("date", "adj_close AS index_close")
    )
    return df.join(index_closes_df, "date", "left").select(*df.columns, "index_close")


def get_index_levels(calendar_df: DataFrame, index_bars_df: DataFrame) -> DataFrame:
    """Return ``date, day, level``: the adjusted index close as of each trading day. Both inputs have one row per date."""
    joined_df = calendar_df.select("date", "day").join(
        index_bars_df.selectExpr("date", "adj_close AS level"), "date", "full"
    )
    return forward_fill(joined_df, ["level"], Window.orderBy("date")).filter(
        "day IS NOT NULL"
    )


def build_price_spans(quotes_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return ``ticker, first_day, last_day, close``: the range of trading days over which each price is valid.

    A ticker's spans cover the whole calendar, starting with a null close if it was listed late.
    A ticker with no prices has no spans.
    """
    priced_df = quotes_df.filter("close IS NOT NULL").join(
        F.broadcast(calendar_df.select("date", "day", "days")), "date"
    )
    return _build_spans(priced_df, "day", "0", "days - 1", order="date").toDF(
        "ticker", "first_day", "last_day", "close"
    )


def daily_prices(quotes_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return ``ticker, date, close`` for every priced ticker and trading date, with gaps forward-filled.

    The spans are exploded after the last shuffle, so the filled rows are never shuffled.
    """
    daily_df = build_price_spans(quotes_df, calendar_df).selectExpr(
        "ticker", "explode(sequence(first_day, last_day)) AS day", "close"
    )
    return daily_df.join(F.broadcast(calendar_df.select("day", "date")), "day").select(
        "ticker", "date", "close"
    )


def count_filled_days(quotes_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Count the trading days with observed and with forward-filled prices for each priced ticker."""
    spans_df = with_sql_columns(
        build_price_spans(quotes_df, calendar_df),
        carried="IF(close IS NULL, NULL, last_day - first_day)",
    )
    return aggregate_by(
        spans_df,
        ["ticker"],
        days_before_listing="min(first_day) FILTER (WHERE close IS NOT NULL)",
        priced_days="int(count(close))",
        zero_prices="int(count_if(close = 0))",
        carried_days="int(sum(carried))",
        longest_carry="max(carried)",
        days_since_last_price="max_by(carried, first_day)",
    )


def get_quarterly_closes(
    quotes_df: DataFrame, first_quarter: str, last_quarter: str
) -> DataFrame:
    """Return each priced ticker's close for every quarter from ``first_quarter`` to ``last_quarter``, inclusive.

    The close is null before the first price, and the last price is forward-filled after a delisting.
    """
    priced_df = with_sql_columns(
        quotes_df.filter("close IS NOT NULL"), number=quarter_number("date")
    )
    latest_closes_df = aggregate_by(
        priced_df, ["ticker", "number"], close="max_by(close, date)"
    )
    spans_df = _build_spans(
        latest_closes_df,
        "number",
        quarter_label_to_number(string(first_quarter)),
        quarter_label_to_number(string(last_quarter)),
    )
    quarterly_df = spans_df.selectExpr(
        "ticker", "explode(sequence(first, last)) AS number", "close"
    )
    return quarterly_df.selectExpr(
        "ticker", f"{quarter_number_to_label('number')} AS quarter", "close"
    )


def align_to_quarter_ends(closes_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add each quarter's last trading day as ``date``, dropping quarters with no trading days."""
    quarter_ends_df = F.broadcast(
        calendar_df.filter("is_quarter_end").select("quarter", "date")
    )
    return closes_df.join(quarter_ends_df, "quarter").select(
        "ticker", "quarter", "date", "close"
    )


def get_priced_tickers(quotes_df: DataFrame) -> DataFrame:
    """Return the distinct tickers with at least one non-null close."""
    return quotes_df.filter("close IS NOT NULL").select("ticker").distinct()


def find_unpriced_companies(universe_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Return the listed companies with no prices, and the ``reason``: no bars, or only null closes."""
    coverage_df = aggregate_by(
        quotes_df, ["ticker"], prices="count(close)"
    ).withColumnRenamed("ticker", "symbol")
    return (
        universe_df.join(coverage_df, F.expr("upper(ticker) = symbol"), "left")
        .filter("coalesce(prices, 0) = 0")
        .selectExpr(
            "ticker",
            "source_name",
            "IF(prices IS NULL, 'no_bars', 'only_nulls') AS reason",
        )
    )


def with_placeholders(prices_df: DataFrame, unpriced_df: DataFrame) -> DataFrame:
    """Append one ``placeholder`` row per unpriced company to the daily prices, and add ``year`` and ``quarter``."""
    placeholders_df = with_sql_columns(
        get_listed_tickers(unpriced_df),
        date=date_literal(PLACEHOLDER_DATE),
        close="0D",
        placeholder="true",
    )
    combined_df = with_sql_columns(prices_df, placeholder="false").unionByName(
        placeholders_df
    )
    result_df = with_sql_columns(
        combined_df, year="year(date)", quarter=quarter_label("date")
    )
    return result_df.select("ticker", "date", "year", "quarter", "close", "placeholder")


def _build_spans(
    priced_df: DataFrame,
    period_col: str,
    start_expr: str,
    end_expr: str,
    order: str | None = None,
) -> DataFrame:
    """Return ``ticker, first, last, close``, where each price is valid from its period until the next price's period.

    ``order`` may name another column that increases with ``period_col``, so that an existing sort can be reused.
    """
    window = ticker_window(order or period_col)
    lead_lag_df = priced_df.withColumns(
        {
            "_next": F.lead(period_col).over(window),
            "_previous": F.lag(period_col).over(window),
        }
    )
    price_span = f"struct(greatest({period_col}, {start_expr}) AS first, least(_next - 1, {end_expr}) AS last, close)"
    pre_listing_span = f"struct({start_expr} AS first, least({period_col} - 1, {end_expr}) AS last, double(NULL) AS close)"
    spans_df = lead_lag_df.selectExpr(
        "ticker",
        f"inline(IF(_previous IS NULL, array({pre_listing_span}, {price_span}), array({price_span})))",
    )
    return spans_df.filter("first <= last")
