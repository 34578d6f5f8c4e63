"""Tests for report store jobs and derived features against hand-computed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterlens import Settings
from quarterlens.columns import KEYSTATS_COLUMNS
from quarterlens.plans import features, features_sql
from tests.builders import make_bar, make_load_history, index_bar, load, quarter_end
from tests.support import (
    INF,
    assert_matches_sql,
    assert_rows,
    assert_same,
    collect_column,
    day,
    read_rows,
    read_versioned,
    collect_records,
    write_tables,
)

MARCH, JUNE = "2023-03-31", "2023-06-30"

# A value that is reloaded in a different format, restated, and then reverted.
RESTATED = [
    load("AB-C", MARCH, "2023-05-01", revenue="1", ebitda="NaN"),
    load("AB-C", MARCH, "2023-05-01", revenue="1", ebitda="NaN"),
    load("AB-C", MARCH, "2023-06-01", revenue="1.0", ebitda=""),
    load("AB-C", MARCH, "2023-07-01", revenue="2"),
    load("AB-C", MARCH, "2023-08-01", revenue="1"),
]


def test_imputation(spark, tmp_path):
    partial_eps_loads = make_load_history(
        "GAPS",
        epsearningspershare=[None, 2, None, 4],
        netincome=[9] * 4,
        sharesoutstanding=[1] * 4,
    )
    missing_eps_loads = make_load_history(
        "NEVER",
        netincome=[10, None, -1],
        sharesoutstanding=[5, 5, 0],
        totalliabilities=[60, 0, 1],
        shareholderequity=[30, 0, 4],
    )
    imputed_df = features.impute_fundamentals(
        spark,
        write_tables(tmp_path, fundamentals=partial_eps_loads + missing_eps_loads),
    )
    assert collect_column(imputed_df, "epsearningspershare", "source_name", "date") == [
        0,
        2,
        2,
        4,
        2,
        None,
        -INF,
    ]
    assert collect_column(
        imputed_df.filter("source_name = 'NEVER'"), "debtequityratio", "date"
    ) == [2, None, 0.25]


@pytest.mark.parametrize(
    ("eps", "price", "graham"),
    [(0.5, 10.0, (15, 1.5)), (-0.5, 0.0, (0, 0)), (0.5, 0.0, (15, INF))],
)
def test_graham_number(spark, tmp_path, eps, price, graham):
    loads = make_load_history(
        "A", epsearningspershare=[eps] * 4, bookvaluepershare=[5] * 4
    )
    data_dir = write_tables(
        tmp_path,
        fundamentals=loads,
        universe=[("A", "A")],
        price_bars=[make_bar("A", "2015-01-02", price)],
    )
    latest_row = collect_records(features.graham_screen(spark, data_dir), "date")[-1]
    assert_same((latest_row["graham_number"], latest_row["graham_to_price"]), graham)


def test_valuation_uses_the_last_price_even_after_the_study_period(spark, tmp_path):
    metrics = {"sharesoutstanding": 10, "totalliabilities": 30, "cashonhand": 10}
    loads = [load("A CO", date, **metrics) for date in ("2002-12-31", "2026-03-31")] + [
        load("A", JUNE, **metrics)
    ]
    data_dir = write_tables(
        tmp_path,
        fundamentals=loads,
        universe=[("a", "A CO")],
        price_bars=[make_bar("A", MARCH, 5.0)],
    )
    valuation_df = features.valuation_metrics(spark, data_dir)
    assert_rows(
        valuation_df.select(
            "date", "market_cap", "enterprise_value", "enterprise_value_scaled"
        ),
        [
            (day("2002-12-31"), None, None, None),
            (day(JUNE), None, None, None),
            (day("2026-03-31"), 5e7, 5e7 + 20, 7e7),
        ],
    )


def test_keystats_are_computed_before_deduplicating_by_quarter(spark, tmp_path, folder):
    loads = [
        *make_load_history("A", revenue=[1, 4, 4, 4, 4]),
        load("A", "2015-03-31", "2024-02-01", revenue=2),
    ]
    quarter_ends = [str(quarter_end(i)) for i in range(5)]
    data_dir = write_tables(
        tmp_path / "data",
        fundamentals=loads,
        universe=[("A", "A")],
        price_bars=[
            make_bar("A", date, 10.0 * (i + 1)) for i, date in enumerate(quarter_ends)
        ],
        index_bars=[index_bar(date, 100.0) for date in quarter_ends],
    )
    keystats_df = features.build_keystats(
        spark, data_dir, Settings(cutoff=quarter_end(0), output_dir=folder.path)
    )
    assert_rows(
        keystats_df.filter("quarter < '2015Q3'").select(
            "quarter", "split", "fwd_return", "revenue_qoq"
        ),
        [("2015Q1", "in_sample", 3.0, None), ("2015Q2", "out_of_sample", None, 1.0)],
    )
    for split, expected_count in (("in_sample", 1), ("out_of_sample", 4)):
        stored_rows = read_rows(Path(folder.path, "build_keystats", split))
        # The output is partitioned by year, so that column comes last when the schema is inferred.
        assert len(stored_rows) == expected_count and list(stored_rows[0]) == sorted(
            KEYSTATS_COLUMNS, key="year".__eq__
        )


def test_panel_refresh_matches_full_rebuild_and_is_idempotent(
    spark, sample, lasting, folder
):
    panel_dir = folder / "refresh_quarterly_panel/panel"
    for _ in range(2):
        features.refresh_quarterly_panel(spark, sample, lasting)
        (table_name,) = panel_dir.names()
        assert len((panel_dir / table_name / "commits").names()) == 2
    assert_matches_sql(
        read_versioned(panel_dir / table_name), sample, features_sql.QUARTERLY_PANEL
    )


def test_panel_refresh_detects_price_corrections(spark, tmp_path, lasting):
    loads = [
        *make_load_history("A", revenue=[1] * 4),
        load("A", str(quarter_end(4)), "2024-08-01"),
    ]
    for price in (15.0, 20.0):
        bars = [
            make_bar("A", str(quarter_end(0)), 10.0),
            make_bar("A", str(quarter_end(4)), price),
        ]
        data_dir = write_tables(
            tmp_path / "data",
            fundamentals=loads,
            universe=[("A", "A")],
            price_bars=bars,
        )
        assert_rows(
            features.refresh_quarterly_panel(spark, data_dir, lasting).select(
                "date", "change", "fwd_return"
            ),
            [
                (quarter_end(0), "revised", price / 10 - 1),
                (quarter_end(4), "added", None),
            ],
        )


def test_panel_refresh_skips_reading_prices_when_inputs_are_unchanged(
    spark, tmp_path, lasting, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", fundamentals=[load("A", MARCH, "2024-08-01")]
    )
    expected = features.refresh_quarterly_panel(spark, data_dir, lasting).collect()
    monkeypatch.setattr(features, "Market", None)
    assert (
        features.refresh_quarterly_panel(spark, data_dir, lasting).collect()
        == expected
        != []
    )
