"""Test reports and audits against hand-calculated results on small inputs. The HTML pages are synthetic."""

import math
from statistics import stdev

import pytest

from quarterlens.plans import (
    datasets,
    evaluation,
    portfolio,
    prices,
    prices_sql,
    statements,
)
from quarterlens.streaming import bars, crawl, scores
from tests.builders import (
    make_bar,
    grid_html,
    index_bar,
    make_keystats_row,
    load,
    make_page,
    page_html,
    run,
    score,
)
from tests.support import (
    INF,
    assert_matches_sql,
    assert_rows,
    day,
    utc_timestamp,
    write_tables,
)

MARCH, JUNE = "2023-03-31", "2023-06-30"


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory) -> str:
    """Write three backtest runs and return the data directory.

    Run 1 has two true positives, one row in each other confusion matrix cell, a duplicate from a retry
    and an unlabeled row. Run 3 failed and has no predictions.
    """
    true_positive = {**score(1, "A", 0, True, 0.9, 0.3, 0.1), "price_book": 4.0}
    rows = [
        *(
            true_positive,
            true_positive,
            {**score(1, "B", 0, True, 0.7, 0.5, 0.1), "price_book": 2.0},
        ),
        *(
            score(1, "C", 0, False, 0.6, -0.2, 0.1),
            score(1, "D", 0, True, 0.5, 0.4, 0.2),
        ),
        *(
            score(1, "E", 0, False, 0.1, 0.0, 0.0),
            score(1, "F", 0, None, 0.8, None, None),
        ),
        *(score(2, "A", 0, True, 0.7, 0.5, 0.1), score(2, "B", 0, True, 0.2, 0.3, 0.1)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        predictions=rows,
        backtest_runs=map(run, (1, 2, 3)),
    )


def test_confusion_matrix(spark, runs):
    run_1 = [
        (1, True, True, 2, 2 / 3),
        (1, True, False, 1, 1 / 3),
        (1, False, True, 1, 0.5),
        (1, False, False, 1, 0.5),
    ]
    run_2 = [
        (2, True, True, 1, 0.5),
        (2, True, False, 1, 0.5),
        (2, False, True, 0, None),
        (2, False, False, 0, None),
    ]
    assert_rows(evaluation.confusion_matrix(spark, runs), run_1 + run_2)


def test_class_profile(spark, runs):
    profile_df = evaluation.class_profile(spark, runs).filter(
        "run_id = 1 AND measure IN ('price_book', 'label', 'p1')"
    )
    assert_rows(
        profile_df,
        [(1, "price_book", None, 3.0), (1, "label", 0.5, 2 / 3), (1, "p1", 0.3, 0.75)],
    )


def test_pooled_returns(spark, runs):
    assert_rows(
        portfolio.pooled_returns(spark, runs),
        [(1, 3, 2, 0.2, 0.1, 0.2, 0.1), (2, 1, 1, 0.5, 0.1, 0.3, 0.1)],
    )


def test_pick_threshold_sweep(spark, runs):
    sweep_df = evaluation.pick_threshold_sweep(spark, runs).filter(
        "run_id = 1 AND cutoff_percent IN (45, 50, 70, 90)"
    )
    expected = [
        (45, 4, 0.75, 1.0, 0.125),
        (50, 3, 2 / 3, 2 / 3, 0.1),
        (70, 1, 1.0, 1 / 3, 0.2),
    ]
    assert_rows(sweep_df.drop("run_id"), [*expected, (90, 0, None, 0.0, None)])


def test_compare_run_settings(spark, runs):
    assert_rows(
        evaluation.compare_run_settings(spark, runs),
        [("sorted", 0.2, 100, -1, 1, 2, 3, 2, 2.0, 7 / 12, 0.25)],
    )


def test_consensus_picks(spark, runs):
    assert_rows(portfolio.consensus_picks(spark, runs), [("A", "2015Q1", 2, 2, 0.8)])


def test_stream_run_quality(spark, runs):
    expected = [
        (1, 6, 4, 1, 2, 1, 1, 1, 0.6, 2 / 3),
        (2, 2, 1, 0, 1, 0, 1, 0, 0.5, 1.0),
    ]
    assert_rows(scores.stream_run_quality(spark, runs), expected)


def test_top_picks(spark, tmp_path):
    rows = [score(1, ticker, 0, True, 0.6, 0.3, 0.1) for ticker in "aZCBBA"]
    rows += [score(1, "Y", 0, None, 0.9, None), score(1, "N", 1, True, 0.4)]
    data_dir = write_tables(tmp_path, predictions=rows)
    picks_df = portfolio.top_picks(spark, data_dir).select(
        "rank", "ticker", "excess_return"
    )
    assert_rows(
        picks_df,
        [(1, "Y", None), (2, "A", 0.2), (3, "B", 0.2), (4, "C", 0.2), (5, "Z", 0.2)],
    )


def test_ingest_index_prices(spark, tmp_path):
    in_range = [
        (day("2003-01-01"), 0.1, 0.3, 0.05, 0.1 + 0.2, 1e-7, 2**40),
        (day("2024-10-30"), *[None] * 6),
    ]
    rows = [*in_range, index_bar("2002-12-31", 1.0), index_bar("2024-10-31", 1.0)]
    assert (
        sorted(
            prices.ingest_index_prices(
                spark, write_tables(tmp_path, index_bars=rows)
            ).collect()
        )
        == in_range
    )


def test_null_profile(spark, tmp_path):
    overrides = [
        {"close": None, "price_book": None},
        {"price_book": None},
        {"price_book": -INF},
        *[{}] * 7,
    ]
    data_dir = write_tables(
        tmp_path,
        keystats=[
            make_keystats_row("A", i, **values) for i, values in enumerate(overrides)
        ],
    )
    profile_df = datasets.null_profile(spark, data_dir).filter(
        "column_name IN ('close', 'price_book', 'ticker')"
    )
    expected = [
        ("close", 10, 1, 0, 0.1, True),
        ("price_book", 10, 2, 1, 0.2, False),
        ("ticker", 10, 0, 0, 0.0, True),
    ]
    assert_rows(profile_df, expected)


def test_metric_catalog(spark, tmp_path):
    pages = [
        make_page(
            1,
            "A",
            "balance-sheet",
            grid_html(
                [JUNE], {"Cash On Hand": [1], "Cash-on-hand": [2], "R&amp;D": [3]}
            ),
        ),
        make_page(
            2, "A", "balance-sheet", grid_html([JUNE], {"Cash On Hand": [1], "": [4]})
        ),
        make_page(3, "B", None, grid_html([JUNE], {"Revenue": [1]})),
    ]
    catalog_df = statements.metric_catalog(
        spark, write_tables(tmp_path, statement_pages=pages)
    ).drop("statement")
    cash_row = ("cashonhand", ["Cash On Hand", "Cash-on-hand"], 2, 1, True)
    assert_rows(
        catalog_df, [cash_row, ("randd", ["R&D"], 1, 1, False), ("", [""], 1, 1, False)]
    )


def test_stream_crawl_health(spark, tmp_path):
    valid_html = grid_html([JUNE], {"Revenue": [1]})
    statement = "balance-sheet"
    fetches = [
        (None, valid_html),
        (statement, None),
        (statement, "Not found"),
        (statement, page_html("[]", [])),
        (statement, valid_html),
    ]
    pages = [
        make_page(page_id, "A", *fetch, fetched="2024-11-01T10:59:59")
        for page_id, fetch in enumerate(fetches)
    ]
    data_dir = write_tables(
        tmp_path,
        statement_pages=[
            *pages,
            make_page(9, "A", statement, valid_html, "2024-11-01T11:00"),
        ],
    )
    expected = [
        (utc_timestamp("2024-11-01T10:00"), 5, 1, 2, 1, 1),
        (utc_timestamp("2024-11-01T11:00"), 1, 0, 0, 0, 1),
    ]
    assert_rows(crawl.stream_crawl_health(spark, data_dir), expected)


def test_stream_quarter_end_prices(spark, tmp_path):
    q1_bars = [
        make_bar("A", MARCH, None, "2025-01-01"),
        make_bar("A", MARCH, 2.0),
        make_bar("A", "2023-03-30", 1.0, "2026-01-01"),
    ]
    tables = {
        "universe": [("a", "A")],
        "index_bars": [index_bar(MARCH, 50.0), index_bar(JUNE, 60.0)],
    }
    data_dir = write_tables(
        tmp_path,
        price_bars=[
            *q1_bars,
            make_bar("A", "2023-06-29", 3.0),
            make_bar("B", JUNE, 9.0),
        ],
        **tables,
    )
    prices_df = bars.stream_quarter_end_prices(spark, data_dir).drop("fetched_at")
    assert_rows(
        prices_df,
        [
            ("A", "2023Q1", day(MARCH), None, 50.0),
            ("A", "2023Q2", day("2023-06-29"), 3.0, None),
        ],
    )


def test_pick_list_risk(spark, tmp_path):
    # Portfolio values are 1, 1.5, 0.75 and 1.5; index returns are +10%, 0 and +20%.
    dates = [
        "2020-03-30",
        "2020-03-31",
        "2020-06-01",
        "2020-12-01",
        "2021-03-31",
        "2021-04-01",
    ]
    closes = {
        "A": [1, 10, 20, 5, 20, 99],
        "B": [4, None, None, None, None, 1],
        "LATE": [None, None, 1, 1, 1, 1],
    }
    data_dir = write_tables(
        tmp_path,
        universe=[(ticker, ticker) for ticker in closes],
        price_bars=[
            make_bar(ticker, date, close)
            for ticker, series in closes.items()
            for date, close in zip(dates, series)
        ],
        index_bars=map(index_bar, dates, [100.0, None, 110.0, None, 132.0]),
        pick_lists=[
            (1, "2020Q1", ["a", "A", "B", "LATE", None]),
            (2, "2020Q3", ["A"]),
            (3, "2020Q1", None),
        ],
    )
    volatility = stdev([0.5, -0.5, 1.0]) * math.sqrt(252)
    assert_rows(
        prices.pick_list_risk(spark, data_dir),
        [(1, "2020Q1", 2, 4, 1.5, 0.5, volatility, 7.5)],
    )


def test_pick_list_risk_partition_count_scales_with_holdings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quarterlens.operators.risk._HOLDINGS_PER_TASK", 5)
    monkeypatch.setattr("quarterlens.operators.risk._HOLDINGS_PER_PART", 2)
    dates = ["2020-03-31", "2020-06-30", "2020-12-01", "2021-03-31", "2021-06-30"]
    tickers = list("ABCDE")
    data_dir = write_tables(
        tmp_path,
        universe=zip(tickers, tickers),
        price_bars=[
            make_bar(ticker, date, float(ord(ticker) * (i + 2) % 7))
            for ticker in tickers
            for i, date in enumerate(dates)
        ],
        index_bars=map(index_bar, dates, [100.0, 90.0, 110.0, 115.0, 132.0]),
        pick_lists=[
            (size, f"2020Q{1 + size % 2}", tickers[:size]) for size in range(1, 6)
        ],
    )
    risk_df = prices.pick_list_risk(spark, data_dir)
    assert_matches_sql(risk_df, data_dir, prices_sql.PICK_LIST_RISK)
    assert risk_df.rdd.getNumPartitions() == 3


def test_factor_screen(spark, tmp_path):
    # Centered ranks are -2, -2, 0, 0, 1.5, 2.5 for price_book and -2.5, -1.5, -0.5, 0.5, 2.5, 1.5 for fwd_return.
    pairs = [(0.0, 0.1), (-0.0, 0.2), (1.0, 0.3), (1.0, 0.4), (2.0, 0.6), (3.0, 0.5)]
    rows = [
        make_keystats_row(f"T{i}", 0, price_book=x, fwd_return=y)
        for i, (x, y) in enumerate(pairs)
    ]
    screen_df = datasets.factor_screen(
        spark, write_tables(tmp_path, keystats=rows)
    ).drop("quarter", "examples")
    expected = [
        ("price_book", 15.5 / math.sqrt(16.5 * 17.5), 2, 0.55, 2, 0.15),
        ("market_cap", None, 6, 0.35, 6, 0.35),
    ]
    assert_rows(screen_df.filter("feature IN ('price_book', 'market_cap')"), expected)
