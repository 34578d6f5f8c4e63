"""Price jobs read the bars once. With stored quotes they read none, skip a shuffle and notice new bars."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterlens import Settings
from quarterlens.plans import features, features_sql, inputs, prices, prices_sql
from quarterlens.session import map_concurrently
from quarterlens.sources.bucketed import get_or_create_bucketed_table
from quarterlens.sources.stages import get_or_create_shared_stage
from quarterlens.sources.tables import read_price_bars
from tests.builders import make_bar, index_bar
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    executed_plan,
    write_tables,
)

MARCH, JUNE = "2023-03-31", "2023-06-30"
JOBS = {
    prices.quarter_end_prices: prices_sql.QUARTER_END_PRICES,
    prices.missing_tickers: prices_sql.MISSING_TICKERS,
    prices.trend_flags: prices_sql.QUARTER_END_TRENDS,
    features.build_quarterly_panel: features_sql.QUARTERLY_PANEL,
    features.build_keystats: features_sql.KEY_STATISTICS,
}
BAR_READER_JOBS = (
    *JOBS,
    prices.ingest_stock_prices,
    prices.stale_price_audit,
    prices.trading_day_coverage,
    prices.stack_prices,
    prices.index_beaters,
    prices.moving_averages,
    prices.trend_crossovers,
    prices.realized_returns,
    prices.pick_list_risk,
    prices.report_event_returns,
    prices.export_price_matrix,
    features.refresh_quarterly_panel,
    features.valuation_metrics,
    features.graham_screen,
)
WINDOW_JOBS = (
    prices.moving_averages,
    prices.trend_crossovers,
    prices.trend_flags,
    prices.index_beaters,
)
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def sharing(tmp_path_factory) -> Settings:
    return Settings(market_dir=str(tmp_path_factory.mktemp("market")))


@pytest.mark.parametrize(
    "config", [{}, NO_BROADCAST_CONFIG], ids=["small ticker list", "large ticker list"]
)
def test_every_job_reads_each_bar_once(spark, sample, monkeypatch, config):
    data = str(Path(sample).with_name("sf0.001"))
    tallies = [spark.sparkContext.accumulator(0) for _ in BAR_READER_JOBS]

    def counted_bars(spark, data_dir, settings):
        bars = read_price_bars(spark, data_dir, settings)
        tally = tallies[settings.seed]
        return bars.mapInArrow(
            lambda batches: (tally.add(len(batch)) or batch for batch in batches),
            bars.schema,
        )

    def run(number: int) -> None:
        BAR_READER_JOBS[number](spark, data, Settings(seed=number)).write.format(
            "noop"
        ).mode("append").save()

    monkeypatch.setattr(inputs, "read_price_bars", counted_bars)
    with configured(spark, config):
        map_concurrently(spark, run, range(len(BAR_READER_JOBS)))
    bars = read_price_bars(spark, data).count()
    scans = {
        job.__name__: tally.value / bars for job, tally in zip(BAR_READER_JOBS, tallies)
    }
    assert scans == dict.fromkeys(scans, 1)


@pytest.mark.parametrize("job", WINDOW_JOBS, ids=lambda job: job.__name__)
def test_no_shuffle_lies_between_stored_quotes_and_a_tickers_windows(
    spark, sample, sharing, job
):
    with configured(spark, NO_BROADCAST_CONFIG):
        plan = executed_plan(job(spark, sample, sharing))
    assert "Bucketed: true" in plan and re.search(r"windowspecdefinition\(ticker", plan)
    assert "- Exchange " not in plan


def test_stored_quotes_reach_their_window_without_a_sort(spark, sample, sharing):
    plan = executed_plan(inputs.Market(spark, sample, sharing).daily_prices())
    assert "Window" in plan and "Sort " not in plan


def test_a_bucketed_copy_keeps_its_layout_in_a_session_that_does_not_know_it(
    spark, folder
):
    rows = spark.range(500).selectExpr("string(id % 50) AS key", "-id AS step")
    for file in get_or_create_bucketed_table(
        rows, folder, ["key", "step"], buckets=3
    ).inputFiles():
        stored = pq.read_table(file.removeprefix("file://"))
        assert stored == stored.sort_by([("key", "ascending"), ("step", "ascending")])
    for table in spark.catalog.listTables(pattern="quarterlens_*"):
        spark.sql(f"DROP TABLE {table.name}")
    found = get_or_create_bucketed_table(
        rows.limit(0), folder, ["key", "step"], buckets=7
    )
    assert len(found.inputFiles()) == 3
    assert "SelectedBucketsCount: 1 out of 3" in executed_plan(
        found.filter("key = '7'").groupBy("key").count()
    )
    assert_rows(found.groupBy("key").count(), [(str(key), 10) for key in range(50)])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_give_their_usual_rows_without_reading_the_bars(
    spark, untidy_sample, sharing, job
):
    rows = job(spark, untidy_sample, sharing)
    assert rows.inputFiles() and not any(
        "price_bars" in file for file in rows.inputFiles()
    )
    assert_matches_sql(rows, untidy_sample, JOBS[job])


def test_quotes_are_stored_again_only_when_bars_or_period_change(spark, tmp_path):
    market = tmp_path / "market"
    bars = [make_bar("A", MARCH, 1.0), make_bar("A", JUNE, 2.0)]
    others = {"universe": [("A", "A")], "index_bars": [index_bar(MARCH, 100.0)]}
    data = write_tables(tmp_path, price_bars=bars, **others)

    def check(closes, copies, **period):
        found = prices.quarter_end_prices(
            spark, data, Settings(market_dir=str(market), **period)
        )
        assert_rows(found.select("close"), [(close,) for close in closes])
        assert len(list(market.glob("*/quotes/*"))) == copies

    check([1.0, 2.0], copies=1)
    check([1.0, 2.0], copies=1)
    write_tables(
        tmp_path,
        price_bars=[*bars, make_bar("A", JUNE, 3.0, fetched="2024-11-02")],
        **others,
    )
    check([1.0, 3.0], copies=2)
    check([1.0], copies=3, price_end=date(2023, 4, 1))


def test_a_longer_ticker_list_gets_more_buckets(spark, tmp_path):
    universe = [(f"T{number}", f"T{number}") for number in range(5000)]
    data = write_tables(
        tmp_path, universe=universe, price_bars=[make_bar("T1", MARCH, 1.0)]
    )
    prices.trend_crossovers(spark, data, Settings(market_dir=str(tmp_path / "market")))
    assert [
        copy.name.partition("-")[0] for copy in tmp_path.glob("market/*/quotes/*")
    ] == ["16"]


def test_a_copy_that_was_left_unfinished_is_neither_read_nor_removed(spark, folder):
    # A made-up remnant of a write that stopped halfway.
    remnant = folder / "0" / "part-0.parquet"
    remnant.write_text("cut off")
    assert_rows(get_or_create_shared_stage(spark.range(2), folder), [(0,), (1,)])
    assert remnant.exists()
