"""Resumable end-to-end research pipeline, from crawled pages and price bars to scored stocks.

Each stage is persisted under a digest of the inputs and settings it depends on. Completed stages
are reused, so a run resumes after an interruption and recomputes only the stages a change affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns
from quarterlens.operators.examples import EXAMPLE_KEY, candidates
from quarterlens.operators.features import key_statistics
from quarterlens.operators.histories import get_max_history_length
from quarterlens.operators.panel import quarterly_panel
from quarterlens.operators.prices import build_trading_calendar, with_index_close
from quarterlens.operators.reports import COMPANY_HISTORIES, deduplicate_reports
from quarterlens.operators.statements import crawled_reports
from quarterlens.operators.trends import compute_quarter_end_trends
from quarterlens.plans.inputs import (
    Market,
    digest,
    compute_input_version,
    get_scoring_quarters,
    compute_price_version,
    read_loads,
    read_pages,
    build_tuned_spec,
)
from quarterlens.plans.selection import fit_selection_forest
from quarterlens.session import run_concurrently
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.stages import read_or_build_stage
from quarterlens.sources.storage import job_folder
from quarterlens.sources.tables import read_settings


def research_run_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings | str = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on crawled pages and price bars, and score stocks for the four latest quarters.

    ``settings`` may also be the path of a JSON settings file. The stages are ``reports``,
    ``prices``, ``trends``, ``panel``, ``keystats`` and ``picks``.
    """
    if not isinstance(settings, Settings):
        settings = read_settings(spark, settings)
    folder = job_folder(spark, "research_run", settings)
    market = Market(spark, data_dir, settings)
    digests = _compute_stage_digests(spark, data_dir, settings)

    def run_stage(name: str, schema: str, build: Callable[[], DataFrame]) -> DataFrame:
        return read_or_build_stage(folder / name / digests[name], schema, build)

    def run_report_branch() -> DataFrame:
        return run_stage(
            "reports",
            schemas.REPORTS,
            lambda: _reports(spark, data_dir, market.universe, settings),
        )

    def run_price_branch() -> DataFrame:
        prices = run_stage("prices", schemas.QUOTES, lambda: market.quotes)
        calendar = build_trading_calendar(prices, market.universe)
        return run_stage(
            "trends",
            schemas.TRENDS,
            lambda: compute_quarter_end_trends(prices, calendar),
        )

    reports, trends = run_concurrently(spark, run_report_branch, run_price_branch)
    histories = COMPANY_HISTORIES.sized_for(
        get_max_history_length(reports, COMPANY_HISTORIES.keys)
    )

    def build_panel() -> DataFrame:
        quarter_prices = with_index_close(
            trends.select("ticker", "quarter", "date", "close"), market.index_bars
        )
        return quarterly_panel(
            reports, histories, market.universe, quarter_prices, settings.outperformance
        )

    panel = run_stage("panel", schemas.PANEL, build_panel)
    keystats = run_stage(
        "keystats", schemas.KEYSTATS, lambda: key_statistics(panel, histories, trends)
    )
    return run_stage("picks", schemas.PICKS, lambda: _compute_picks(keystats, settings))


def _reports(
    spark: SparkSession, data_dir: str, universe: DataFrame, settings: Settings
) -> DataFrame:
    """Return the deduplicated stored reports, adding the crawl as the latest load if ``read_statements`` is set."""
    loads = read_loads(spark, data_dir)
    if settings.read_statements:
        crawl_loaded_at = loads.selectExpr(
            "timestamp_micros(unix_micros(max(loaded_at)) + 1)"
        ).scalar()
        crawl = crawled_reports(read_pages(spark, data_dir), universe)
        loads = loads.unionByName(
            crawl.withColumn("loaded_at", F.coalesce(crawl_loaded_at, "as_of")).drop(
                "as_of"
            )
        )
    return deduplicate_reports(loads)


def _compute_picks(keystats: DataFrame, settings: Settings) -> DataFrame:
    forest = fit_selection_forest(keystats, settings)
    scored = with_sql_columns(
        forest.score(candidates(keystats, get_scoring_quarters(settings))),
        train_rows=f"{forest.train_rows}L",
    )
    valid_scores = scored.filter("train_rows > 0")
    return valid_scores.selectExpr(
        *EXAMPLE_KEY, "date", "close", "train_rows", "p1", "prediction AS picked"
    )


def _compute_stage_digests(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, str]:
    crawl_tables = ("statement_pages", "universe") if settings.read_statements else ()
    reports = compute_input_version(
        spark, data_dir, settings, "fundamentals", *crawl_tables
    )
    prices = compute_price_version(spark, data_dir, settings)
    panel = digest(reports, prices, settings.outperformance)
    picks = digest(panel, settings.cutoff, build_tuned_spec(settings))
    return {
        "reports": reports,
        "prices": prices,
        "trends": prices,
        "panel": panel,
        "keystats": panel,
        "picks": picks,
    }
