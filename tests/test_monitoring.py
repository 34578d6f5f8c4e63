"""Tests for report validation, event returns and feature drift against hand-computed results."""

import math
from datetime import timedelta
from pathlib import Path

import pytest
from quarterlens.operators.drift import measure_drift
from quarterlens.plans import prices
from tests.builders import make_bar, index_bar, load
from tests.support import assert_rows, day, write_tables

LOADS = [
    load(
        "SOUND",
        "2022-12-31",
        totalassets=102.2,
        totalliabilities=60,
        shareholderequity=40,
    ),
    load(
        "OFF",
        "2022-12-31",
        totalassets=102.3,
        totalliabilities=60,
        shareholderequity=40,
    ),
    load(
        "TWICE",
        "2023-03-31",
        revenue=10,
        grossprofit=5,
        grossmargin=5,
        operatingincome=1,
        operatingmargin=-10,
    ),
    load(
        "NO DIVISOR",
        "2023-03-31",
        revenue=0,
        grossprofit=5,
        grossmargin=50,
        currentratio="NaN",
    ),
    load(
        "MENDED",
        "2023-03-31",
        "2023-05-01",
        netincome=4,
        sharesoutstanding=2,
        epsearningspershare=20,
    ),
    load(
        "MENDED",
        "2023-03-31",
        "2023-06-01",
        netincome=4,
        sharesoutstanding=2,
        epsearningspershare=2,
    ),
]
EXPECTED_VERDICTS = [
    ("SOUND", 1, [], "published"),
    ("OFF", 1, ["totalassets"], "quarantined"),
    ("TWICE", 2, ["grossmargin", "operatingmargin"], "quarantined"),
    ("NO DIVISOR", 0, [], "published"),
    ("MENDED", 1, [], "published"),
]


def test_entry_date_is_first_trading_day_after_report_is_available(spark, tmp_path):
    # Every other day is a trading day: 1, 3, ... 19 January. The close on the 7th is null.
    dates = [str(day("2020-01-01") + timedelta(2 * i)) for i in range(10)]
    closes = [10.0, 0.0, 20.0, None, 30.0, 30.0, 30.0, 30.0, 50.0, 60.0]
    data_dir = write_tables(
        tmp_path,
        universe=[("a", "A"), ("B", "UNPRICED")],
        price_bars=[make_bar("A", *quote) for quote in zip(dates, closes)],
        index_bars=[
            index_bar("2002-12-30", 100.0),
            index_bar("2020-01-06", 110.0),
            index_bar("2020-01-07", None),
        ],
        fundamentals=[
            load("A", "2020-01-02", "2020-01-05T23:30"),
            load("A", "2020-01-02", "2020-01-12", revenue=1),
            load("A", "2019-12-01", "2019-12-02"),
            load("A", "2020-01-03", "2020-01-12"),
            load("A", "2020-01-19", "2020-01-02"),
            load("UNPRICED", "2020-01-02"),
            load("UNLISTED", "2020-01-02"),
        ],
    )
    events_df = prices.report_event_returns(spark, data_dir)
    assert_rows(
        events_df.selectExpr(
            "day(date)", "day(entry_date)", "excess_before", "excess_5"
        ),
        [
            (2, 7, 20 / 10 - 1.1, 50 / 20 - 1),
            (1, 1, None, 30 / 10 - 1.1),
            (3, 13, None, None),
            (19, None, None, None),
        ],
    )


def test_drift_deduplicates_quantiles_and_includes_empty_last_bin(frame):
    def psi(baseline_counts: list[int], recent_counts: list[int]) -> float:
        proportions = (
            [(n + 0.5) / (sum(counts) + 0.5 * len(counts)) for n in counts]
            for counts in (baseline_counts, recent_counts)
        )
        return sum((a - b) * math.log(a / b) for a, b in zip(*proportions))

    baseline_df = frame("x DOUBLE", zip([0.0] * 6 + [1.0] * 4))
    quarters = {
        "same": [-0.0] * 6 + [1.0] * 4,
        "between": [0.5, 0.5],
        "above": [1.0, 7.0],
        "empty": [],
    }
    recent_df = frame(
        "quarter STRING, x DOUBLE",
        [(name, x) for name, values in quarters.items() for x in values],
    )
    expected = [
        ("same", "x", 10, 10, 0.0, 0.0),
        ("between", "x", 10, 2, psi([6, 4, 0], [0, 2, 0]), 0.6),
        ("above", "x", 10, 2, psi([6, 4, 0], [0, 1, 1]), 0.6),
    ]
    assert_rows(measure_drift(baseline_df, recent_df, list(quarters), ["x"]), expected)
    assert_rows(
        measure_drift(baseline_df, recent_df.filter("x = 0.5"), ["between"], ["x"]),
        expected[1:2],
    )
    assert (
        measure_drift(baseline_df.limit(0), recent_df, list(quarters), ["x"]).collect()
        == []
    )
