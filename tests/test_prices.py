"""Tests for price jobs on a small dataset with corrections, gaps, a late listing and a delisting."""

from datetime import timedelta
from pathlib import Path

import pytest

from quarterlens import Settings
from quarterlens.plans import prices, prices_sql
from tests.builders import make_bar, index_bar, quarter_end
from tests.support import (
    INF,
    assert_matches_sql,
    assert_rows,
    collect_column,
    day,
    read_rows,
    collect_records,
    run_sql,
    write_tables,
)

UNIVERSE = [
    ("old", "OLD CO"),
    ("NEW", "NEW, LTD."),
    ("NUL", "NULLS"),
    ("gone", "NO BARS"),
]
BARS = [
    make_bar("OLD", "2002-12-31", 9.0),
    make_bar("OLD", "2020-03-30", 1.0),
    make_bar("OLD", "2020-03-30", 1.0),
    make_bar("OLD", "2020-03-31", 2.0, fetched="2021-01-01"),
    make_bar("OLD", "2020-03-31", None, fetched="2022-01-01"),
    make_bar("NEW", "2020-09-29", 0.0),
    make_bar("NEW", "2024-10-31", 9.0),
    make_bar("NUL", "2020-09-30", None),
    make_bar("STRAY", "2020-06-30", 9.0),
]
CALENDAR = [
    day(text) for text in ("2020-03-30", "2020-03-31", "2020-09-29", "2020-09-30")
]


@pytest.fixture
def market(tmp_path) -> str:
    index_bars = [index_bar("2020-03-31", 100.0), index_bar("2020-09-29", 110.0)]
    return write_tables(
        tmp_path / "data", universe=UNIVERSE, price_bars=BARS, index_bars=index_bars
    )


def test_price_ingestion_forward_fills_writes_output_and_is_idempotent(
    spark, market, lasting
):
    expected = [("OLD", date, 1.0) for date in CALENDAR] + list(
        zip(["NEW"] * 4, CALENDAR, [None, None, 0.0, 0.0])
    )
    for _ in range(2):
        assert_rows(prices.ingest_stock_prices(spark, market, lasting), expected)
    unpriced = read_rows(Path(lasting.output_dir, "ingest_stock_prices", "unpriced"))
    assert sorted(row["ticker"] for row in unpriced) == ["NUL", "gone"]


def test_ticker_file_and_dates_come_from_settings(spark, market, tmp_path):
    ticker_file = tmp_path / "tickers.csv"
    ticker_file.write_text(
        'symbol,search name\nstray,"STRAY ""NEW"", LTD."\nNONE,"A, B"\n'
    )
    settings = Settings(ticker_file=str(ticker_file), price_end=day("2020-07-01"))
    assert_rows(
        prices.ingest_stock_prices(spark, market, settings),
        [("STRAY", day("2020-06-30"), 9.0)],
    )
    assert_rows(
        prices.missing_tickers(spark, market, settings), [("NONE", "A, B", "no_bars")]
    )


def test_missing_tickers_get_placeholder_rows(spark, market):
    assert_rows(
        prices.missing_tickers(spark, market),
        [("NUL", "NULLS", "only_nulls"), ("gone", "NO BARS", "no_bars")],
    )
    assert_rows(
        prices.stack_prices(spark, market).filter("placeholder"),
        [
            (ticker, day("1900-01-01"), 1900, "1900Q1", 0.0, True)
            for ticker in ("NUL", "GONE")
        ],
    )


def test_trading_calendar_includes_all_bar_dates_for_listed_tickers(spark, market):
    coverage_df = prices.trading_day_coverage(spark, market).drop("quarter")
    priced_day = (1, 0, False, False)
    unpriced_quarter_end = (0, 1, True, True)
    expected = [
        (*priced_day, False),
        (*unpriced_quarter_end, True),
        (*priced_day, True),
        (*unpriced_quarter_end, False),
    ]
    assert_rows(
        coverage_df, [(date, *counts) for date, counts in zip(CALENDAR, expected)]
    )


def test_crossover_requires_both_series_on_previous_day(spark, tmp_path):
    closes = [*range(1, 17), 1, 1, 99]
    dates = [day("2020-01-01") + timedelta(days) for days in range(len(closes))]
    bars = [
        make_bar("A", str(date), float(close)) for date, close in zip(dates, closes)
    ]
    crossovers_df = prices.trend_crossovers(
        spark, write_tables(tmp_path, universe=[("A", "A")], price_bars=bars)
    )
    signal = "close_above_ma15"
    assert_rows(
        crossovers_df,
        [("A", dates[16], signal, "down", 1.0), ("A", dates[18], signal, "up", 99.0)],
    )


def test_quarter_end_uses_last_trading_day_and_joins_index_on_exact_date(spark, market):
    assert_rows(
        prices.quarter_end_prices(spark, market),
        [
            ("OLD", "2020Q1", CALENDAR[1], 1.0, 100.0),
            ("OLD", "2020Q3", CALENDAR[3], 1.0, None),
            ("NEW", "2020Q1", CALENDAR[1], None, 100.0),
            ("NEW", "2020Q3", CALENDAR[3], 0.0, None),
        ],
    )


def test_stale_prices_are_counted(spark, market):
    assert_rows(
        prices.stale_price_audit(spark, market),
        [("OLD", 0, 1, 0, 3, 3, 3), ("NEW", 2, 1, 1, 1, 1, 1)],
    )


def test_constant_price_sets_no_trend_flags(spark, tmp_path):
    dates = [str(day("2020-01-01") + timedelta(days=i)) for i in range(366)]
    bars = [make_bar("UP", date, 1.0 + i) for i, date in enumerate(dates)]
    bars += [make_bar("FLAT", date, 0.1) for date in dates[:300]] + [
        make_bar("LATE", dates[-3], 30.0)
    ]
    data_dir = write_tables(
        tmp_path,
        universe=[(ticker, ticker) for ticker in ("UP", "FLAT", "LATE")],
        price_bars=bars,
    )
    trends_df = prices.trend_flags(spark, data_dir)
    assert_matches_sql(trends_df, data_dir, prices_sql.QUARTER_END_TRENDS)
    assert_rows(
        trends_df.filter("quarter = '2020Q4'").drop("quarter", "date"),
        [
            ("UP", 366.0, 359.0, 341.5, 266.5, 1, 1, 1, 1, 1),
            ("FLAT", 0.1, 0.1, 0.1, 0.1, 0, 0, 0, 0, 0),
            ("LATE", 30.0, 6.0, 1.8, 0.45, 1, 1, 1, 1, 1),
        ],
    )


def test_realized_returns_handle_null_duplicate_unpriced_and_too_recent_picks(
    spark, tmp_path
):
    start = str(quarter_end(19))
    end = str(quarter_end(23))
    closes = {
        "A": (10.0, 15.0),
        "B": (10.0, 0.0),
        "FREE": (0.0, 1.0),
        "NIL": (0.0, 0.0),
    }
    data_dir = write_tables(
        tmp_path,
        universe=[(ticker, ticker) for ticker in closes],
        price_bars=[
            make_bar(ticker, date, price)
            for ticker, pair in closes.items()
            for date, price in zip((start, end), pair)
        ],
        index_bars=[
            index_bar(start, 50.0, close=100.0),
            index_bar(end, 60.0, close=110.0),
        ],
        pick_lists=[
            (1, "2019Q4", ["A", "a", None, "B", "NIL", "UNKNOWN"]),
            (2, "2019Q4", ["FREE"]),
            (3, "2019Q4", None),
            (4, "2020Q4", ["A"]),
        ],
    )
    expected = [
        (1, "2019Q4", 4, 2, -0.25, 0.1),
        (2, "2019Q4", 1, 1, INF, 0.1),
        (3, "2019Q4", 0, 0, None, 0.1),
    ]
    assert_rows(
        prices.realized_returns(spark, data_dir),
        [*expected, (4, "2020Q4", 1, 0, None, None)],
    )
    with_dividends_df = prices.realized_returns(
        spark, data_dir, index_column="adj_close"
    )
    assert collect_column(with_dividends_df, "index_return", "list_id")[
        0
    ] == pytest.approx(0.2)


def test_price_matrix_export_round_trips(spark, sample, lasting, tmp_path):
    matrix_df = prices.export_price_matrix(spark, sample, lasting, width=20)
    files = sorted(
        Path(lasting.output_dir, "export_price_matrix", "sheets").glob("sheet=*/*.csv")
    )
    csv_texts = [file.read_text() for file in files]
    assert len(csv_texts) == matrix_df.select("sheet").distinct().count() == 3
    for text in csv_texts:
        header, *lines = text.splitlines()
        assert header.startswith("Date,") and lines == sorted(lines)
        assert {line.count(",") for line in lines} == {header.count(",")}

    unpivoted_df = prices.unpivot_price_sheets(
        spark, write_tables(tmp_path / "sheets", price_sheets=enumerate(csv_texts))
    )
    expected_sql = f"SELECT ticker, date, adj_close AS close FROM ({prices_sql.LISTED_BARS}) WHERE adj_close IS NOT NULL"
    assert_matches_sql(unpivoted_df.drop("sheet_id").dropna(), sample, expected_sql)


def test_unpivot_uses_latest_sheet_per_ticker(spark, tmp_path):
    sheets = [
        (1, "Date,A,B\r\n2024-01-02,1,2\r\n\r\n2024-01-03,x,4\r\n"),
        (2, "Date,B\n2024-01-04,"),
        (3, "Date"),
    ]
    assert_rows(
        prices.unpivot_price_sheets(spark, write_tables(tmp_path, price_sheets=sheets)),
        [
            ("A", day("2024-01-02"), 1.0, 1),
            ("A", day("2024-01-03"), None, 1),
            ("B", day("2024-01-04"), None, 2),
        ],
    )


def test_bar_upserts_are_resumable_order_independent_and_idempotent(
    spark, tmp_path, lasting
):
    latest_bar = make_bar("A", "2020-01-02", None, fetched="2024-01-01T00:00:00")
    older_bars = [
        make_bar("A", "2020-01-02", 1.0, fetched=ts)
        for ts in ("2022-12-31T23:59:59", "2023-12-31T23:59:59")
    ]
    data_dir = write_tables(
        tmp_path / "data", price_bars=[latest_bar, *older_bars, *older_bars]
    )
    first_batch = dict(list(prices.BATCH_FILTERS.items())[:1])
    assert_rows(
        prices.upsert_price_bars(spark, data_dir, lasting, first_batch), older_bars[:1]
    )
    assert_rows(prices.upsert_price_bars(spark, data_dir, lasting), [latest_bar])
    assert len(list(Path(lasting.output_dir).glob("*/bars/commits/*.json"))) == 3
    assert_rows(
        prices.upsert_price_bars(
            spark, data_dir, lasting, {"everything-again": "true"}
        ),
        [latest_bar],
    )


def test_coverage_is_zero_when_all_prices_are_null(spark, tmp_path):
    data_dir = write_tables(tmp_path, price_bars=[make_bar("A", "2020-01-02", None)])
    assert_rows(prices.approx_price_coverage(spark, data_dir), [("all", 0, 0, 0)])


def test_coverage_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, sample, tmp_path
):
    exact = {
        row["quarter"]: row
        for row in run_sql(sample, prices_sql.EXACT_PRICE_COVERAGE).to_pylist()
    }
    coverage_df = prices.approx_price_coverage(spark, sample)
    estimated = {row["quarter"]: row for row in collect_records(coverage_df)}
    assert estimated.keys() == exact.keys()
    for quarter, row in estimated.items():
        assert row["bars"] == exact[quarter]["bars"]
        for metric in ("tickers", "ticker_days"):
            assert row[metric] == pytest.approx(exact[quarter][metric], rel=0.03)

    bars_df = spark.read.parquet(f"{sample}/price_bars.parquet")
    bars_df.union(bars_df).repartition(5).write.parquet(
        str(tmp_path / "price_bars.parquet")
    )
    assert_rows(
        prices.approx_price_coverage(spark, str(tmp_path)).drop("bars"),
        coverage_df.drop("bars").collect(),
    )
