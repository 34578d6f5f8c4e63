"""Test that streaming jobs match batch results despite out-of-order data, crashes and restarts."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterlens.plans import prices as price_jobs
from quarterlens.plans import selection
from quarterlens.sources.schemas import INPUT_TABLES
from quarterlens.sources.storage import Location
from quarterlens.streaming import bars, crawl, loads, results_sql, scores
from tests.builders import (
    make_bar,
    make_company_pages,
    make_keystats_row,
    load,
    make_page,
    make_synthetic_keystats,
)
from tests.support import (
    INF,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    collect_column,
    day,
    collect_records,
    write_tables,
)

STREAMS = {
    crawl.stream_crawl_health: ("statement_pages", results_sql.CRAWL_HEALTH),
    crawl.stream_ingest_statements: (
        "statement_pages",
        results_sql.CURRENT_CRAWLED_REPORTS,
    ),
    loads.stream_new_reports: ("fundamentals", results_sql.NEW_REPORTS),
    bars.stream_quarter_end_prices: ("price_bars", results_sql.LAST_BARS_OF_QUARTERS),
    bars.stream_trend_signals: ("price_bars", results_sql.LATEST_TRENDS),
    scores.stream_run_quality: ("predictions", results_sql.RUN_QUALITY),
}


class LandingZone:
    """A data directory where one table receives part files incrementally; the rest are symlinked from ``source``."""

    def __init__(self, folder: Path, source: str, table_name: str):
        self.data_dir = str(folder)
        self._table = folder / f"{table_name}.parquet"
        self._table.mkdir(parents=True)
        for name in INPUT_TABLES.keys() - {table_name}:
            (folder / f"{name}.parquet").symlink_to(Path(source, f"{name}.parquet"))

    def deliver(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self._table / f"part-{len(list(self._table.iterdir()))}.parquet"
        )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_recovers_from_crash_with_out_of_order_data(
    spark, untidy_sample, tmp_path, lasting, monkeypatch, job
):
    table_name, reference_sql = STREAMS[job]
    rows = pq.read_table(Path(untidy_sample, f"{table_name}.parquet"))
    *initial_batches, last_batch = (
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(rows)), 3
        )
    )
    landing = LandingZone(tmp_path / "data", untidy_sample, table_name)
    for batch in initial_batches:
        landing.deliver(batch)
    write_text = Location.write_text

    def commit_then_crash(location: Location, text: str) -> None:
        write_text(location, text)
        raise InterruptedError(
            "stopped after the table's commit and before the stream's"
        )

    if job is loads.stream_new_reports:
        job(spark, landing.data_dir, lasting)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after"
        ):
            patch.setattr(Location, "write_text", commit_then_crash)
            job(spark, landing.data_dir, lasting)

    landing.deliver(last_batch)
    assert_matches_sql(
        job(spark, landing.data_dir, lasting), untidy_sample, reference_sql
    )
    assert not spark.streams.active


def test_streams_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    for job, (_, reference_sql) in STREAMS.items():
        assert_matches_sql(job(spark, data_dir), data_dir, reference_sql)


def test_single_file_is_processed_exactly_once_in_multiple_micro_batches(
    spark, sample, lasting, folder
):
    for _ in range(2):
        assert_matches_sql(
            loads.stream_new_reports(spark, sample, lasting),
            sample,
            results_sql.NEW_REPORTS,
        )
        assert (folder / "stream_new_reports/progress/reports/commits").names() == [
            "0",
            "1",
            "2",
        ]


def test_single_file_source_must_be_append_only(spark, tmp_path, lasting):
    rows = [load("A", "2023-03-31", revenue=1), load("B", "2023-03-31", revenue=2)]
    for count in (1, 2):
        data_dir = write_tables(tmp_path / "data", fundamentals=rows[:count])
        assert (
            sorted(
                collect_column(
                    loads.stream_new_reports(spark, data_dir, lasting), "source_name"
                )
            )
            == ["A", "B"][:count]
        )
    with pytest.raises(ValueError, match="lost rows"):
        loads.stream_new_reports(
            spark, write_tables(tmp_path / "data", fundamentals=rows[1:]), lasting
        )


def test_upsert_detects_rewritten_part_file_of_same_size(spark, tmp_path, lasting):
    part_file = tmp_path / "data/price_bars.parquet/part-0.parquet"
    file_sizes = set()
    part_file.parent.mkdir(parents=True)
    for price, fetched_at in ((1.5, "2024-11-01"), (2.5, "2024-11-02")):
        pq.write_table(
            arrow_table("price_bars", [make_bar("A", "2024-01-02", price, fetched_at)]),
            part_file,
            compression="none",
        )
        file_sizes.add(part_file.stat().st_size)
        assert collect_column(
            price_jobs.upsert_price_bars(spark, str(tmp_path / "data"), lasting),
            "close",
        ) == [price]
    assert len(file_sizes) == 1


def test_daily_batches_neither_read_nor_rewrite_historical_partitions(
    spark, tmp_path, lasting, monkeypatch
):
    landing = LandingZone(
        tmp_path / "data", write_tables(tmp_path / "static"), "price_bars"
    )
    historical_bars = [
        make_bar("A", str(day("2020-01-01") + timedelta(days=2 * i)), 1.0)
        for i in range(300)
    ]
    landing.deliver(arrow_table("price_bars", historical_bars))
    price_jobs.upsert_price_bars(spark, landing.data_dir, lasting)
    bars.stream_trend_signals(spark, landing.data_dir, lasting)

    # Corrupt the historical files so that any attempt to read them fails.
    output_dir = Path(lasting.output_dir)
    files = [
        *output_dir.glob("*/bars/**/*.parquet"),
        *output_dir.glob("*/archive/**/*.parquet"),
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file in original_contents:
        file.write_bytes(b"junk")
    dates = [f"2024-01-{i:02d}" for i in range(1, 21)]
    for date in dates:
        landing.deliver(arrow_table("price_bars", [make_bar("A", date, 11.0)]))
    monkeypatch.setattr("quarterlens.streaming.runner._MAX_FILES_PER_BATCH", 1)
    assert collect_column(
        bars.stream_trend_signals(spark, landing.data_dir, lasting), "ma200"
    ) == [2.0]
    batch_filters = {date: f"date = '{date}'" for date in dates}
    price_jobs.upsert_price_bars(spark, landing.data_dir, lasting, batch_filters)

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) == 2 * 7
    assert (
        price_jobs.upsert_price_bars(
            spark, landing.data_dir, lasting, batch_filters
        ).count()
        == 320
    )


def test_trailing_window_is_backfilled_from_archive_after_many_retractions(
    spark, tmp_path, lasting
):
    landing = LandingZone(
        tmp_path / "data", write_tables(tmp_path / "static"), "price_bars"
    )
    dates = [str(day("2020-01-01") + timedelta(days=i)) for i in range(300)]
    corrected_bar = make_bar("A", dates[60], 260.0, "2025-01-01")
    steps = (
        ([make_bar("A", date, float(i)) for i, date in enumerate(dates)], 199.5),
        ([corrected_bar], 199.5),
        ([make_bar("A", date, None, "2025-01-01") for date in dates[250:]], 150.5),
    )
    for batch, expected_ma200 in steps:
        landing.deliver(arrow_table("price_bars", batch))
        assert collect_column(
            bars.stream_trend_signals(spark, landing.data_dir, lasting), "ma200"
        ) == [expected_ma200]


def test_only_trailing_window_of_long_history_is_cached(
    spark, tmp_path, lasting, monkeypatch
):
    landing = LandingZone(
        tmp_path / "data", write_tables(tmp_path / "static"), "price_bars"
    )
    dates = [str(day("2020-01-01") + timedelta(days=i)) for i in range(600)]
    price_bars = [
        make_bar("A", date, price, f"2024-0{price:.0f}-01")
        for date in dates
        for price in (1.0, 2.0)
    ]
    landing.deliver(arrow_table("price_bars", price_bars))
    df_class, row_counts = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df, original=df_class.persist: row_counts.append(df.count())
        or original(df),
    )
    assert collect_column(
        bars.stream_trend_signals(spark, landing.data_dir, lasting), "ma200"
    ) == [2.0]
    assert max(row_counts) == 220


def test_numerically_equal_reports_are_deduplicated(spark, tmp_path):
    variants = [
        {"revenue": "0", "ebitda": "NaN"},
        {"revenue": "-0.0", "ebitda": ""},
        {"revenue": "0.00"},
    ]
    rows = [
        load("A", "2023-03-31", f"202{year}-06-01", **metrics)
        for year, metrics in enumerate(variants, 3)
    ]
    reports_df = loads.stream_new_reports(
        spark, write_tables(tmp_path, fundamentals=rows)
    )
    assert_rows(reports_df.select("revenue", "ebitda"), [(0.0, None)])


def test_corrections_can_retract_prices(spark, tmp_path, lasting):
    landing = LandingZone(
        tmp_path / "data", write_tables(tmp_path / "static"), "price_bars"
    )
    price_bars = [make_bar("A", f"2020-01-{i:02d}", float(i)) for i in range(1, 17)]
    landing.deliver(
        arrow_table("price_bars", [*price_bars, make_bar("B", "2020-01-01", 1.0)])
    )
    assert collect_column(
        bars.stream_trend_signals(spark, landing.data_dir, lasting), "ma15", "ticker"
    ) == [9.0, None]

    retractions = [
        make_bar("A", "2020-01-16", None, "2025-01-01"),
        make_bar("B", "2020-01-01", None, "2025-01-01"),
    ]
    landing.deliver(
        arrow_table(
            "price_bars",
            [*retractions, make_bar("A", "2020-01-15", 99.0, fetched="2020-01-15")],
        )
    )
    signals_df = bars.stream_trend_signals(spark, landing.data_dir, lasting)
    assert_rows(
        signals_df.select("ticker", "date", "close", "ma15"),
        [("A", day("2020-01-15"), 15.0, 8.0)],
    )


def test_moving_average_spans_long_trading_halt(spark, tmp_path, lasting):
    landing = LandingZone(
        tmp_path / "data", write_tables(tmp_path / "static"), "price_bars"
    )
    dates = [str(day("2020-01-01") + timedelta(days=i)) for i in range(200)]
    landing.deliver(
        arrow_table(
            "price_bars",
            [
                make_bar("A", "2005-01-03", 201.0),
                *(make_bar("A", date, 1.0) for date in dates),
            ],
        )
    )
    assert collect_column(
        bars.stream_trend_signals(spark, landing.data_dir, lasting), "ma200"
    ) == [1.0]
    landing.deliver(
        arrow_table("price_bars", [make_bar("A", dates[100], None, "2025-01-01")])
    )
    assert collect_column(
        bars.stream_trend_signals(spark, landing.data_dir, lasting), "ma200"
    ) == [2.0]


def test_newer_page_removes_report_date_only_if_parseable(spark, tmp_path, lasting):
    landing = LandingZone(
        tmp_path / "data",
        write_tables(tmp_path / "static", universe=[("A", "A")]),
        "statement_pages",
    )
    june, march = "2023-06-30", "2023-03-31"
    pages = make_company_pages(1, "A", [june, march])
    newer = [
        make_company_pages(5, "A", [june], "2025-01-01")[0],
        make_page(9, "A", "balance-sheet", None, "2025-01-01"),
    ]
    disjoint = make_company_pages(10, "A", [march], "2025-01-01")[1:2]
    for batch, expected_dates in (
        (pages[:3], []),
        (pages[3:], [march, june]),
        (newer, [june]),
        (disjoint, []),
    ):
        landing.deliver(arrow_table("statement_pages", batch))
        reports_df = crawl.stream_ingest_statements(spark, landing.data_dir, lasting)
        assert collect_column(reports_df, "date", "date") == list(
            map(day, expected_dates)
        )
    quarantined_df = spark.read.parquet(
        f"{lasting.output_dir}/stream_ingest_statements/unreadable_pages"
    )
    assert_rows(quarantined_df.select("page_id", "reason"), [(9, "no_payload")])


def test_scoring_reuses_model_after_restart(spark, tmp_path, lasting):
    settings = replace(lasting, trees=10)
    landing = LandingZone(
        tmp_path / "data", write_tables(tmp_path / "static"), "keystats"
    )
    recent_rows = [
        make_keystats_row("EARLY", 36, price_book=-1.0, cashonhand=0.0),
        make_keystats_row("GAPPY", 36, revenue_yoy=None),
    ]
    landing.deliver(
        arrow_table("keystats", [*make_synthetic_keystats(10), *recent_rows])
    )
    stream_picks_df = (
        scores.stream_stock_scores(spark, landing.data_dir, settings)
        .filter("picked")
        .select("quarter", "ticker")
    )
    batch_picks_df = selection.select_stocks(
        spark, landing.data_dir, settings
    ).selectExpr("quarter", "explode(tickers)")
    assert_rows(stream_picks_df, batch_picks_df.collect())

    conflicting_examples = [
        make_keystats_row(f"NEW{i}", 0, price_book=-1.0) for i in range(500)
    ]
    equivalent_row = make_keystats_row(
        "LATE", 36, price_book=-1.0, cashonhand=INF, fwd_return=None
    )
    landing.deliver(arrow_table("keystats", [*conflicting_examples, equivalent_row]))
    scored_rows = collect_records(
        scores.stream_stock_scores(spark, landing.data_dir, settings)
    )
    by_ticker = {
        row["ticker"]: (row["complete"], row["p1"], row["picked"])
        for row in scored_rows
    }
    assert len(scored_rows) == 4 * 10 + 3
    assert by_ticker["LATE"] == by_ticker["EARLY"] and by_ticker["GAPPY"] == (
        False,
        None,
        None,
    )


def test_incomplete_copy_of_single_file_is_neither_streamed_nor_deleted(
    spark, sample, lasting, folder
):
    # Simulate a partial file left by an interrupted write.
    (folder / "stream_run_quality/arrivals/remnant.parquet").write_text("cut off")
    data_dir = str(Path(sample).with_name("sf0.001"))
    assert_matches_sql(
        scores.stream_run_quality(spark, data_dir, lasting),
        data_dir,
        results_sql.RUN_QUALITY,
    )
    (partial_file,) = Path(folder.path).glob("*/_arrivals.replaced/*/remnant.parquet")
    assert partial_file.read_text() == "cut off"
