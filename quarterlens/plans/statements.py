"""Jobs that process crawled statement pages and scraped grids."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import METRICS
from quarterlens.functions import with_sql_columns
from quarterlens.functions.text import report_key
from quarterlens.operators import figures, statements, tokens
from quarterlens.operators.reports import (
    REPORT_KEY,
    diff_reports,
    get_latest_reports,
    find_new_or_changed_reports,
)
from quarterlens.plans.inputs import (
    CRAWLS,
    get_ingested_reports_table,
    compute_input_version,
    read_loads,
    read_pages,
)
from quarterlens.session import run_concurrently
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.exports import write_company_folders
from quarterlens.sources.stages import read_or_build_stage, store, write_stage
from quarterlens.sources.storage import Location, checkpoint, job_folder
from quarterlens.sources.tables import read_table, read_universe
from quarterlens.sources.versioned import VersionedTable, hash_partition_expr
from quarterlens.sources.wide import WideReports


def ingest_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the crawl into one numeric row per listed company and report date, and persist the rows.

    New or changed reports are appended to ``fundamentals`` in a single commit, so a restart
    neither drops nor duplicates a company, even if the crawl has grown since. Also writes
    ``unreadable_pages``, ``company_status`` and one CSV folder per company under ``companies``.
    """
    folder = job_folder(spark, "ingest_statements", settings)
    universe = read_universe(spark, data_dir, settings)
    pages = checkpoint(read_pages(spark, data_dir))
    crawl = checkpoint(statements.crawled_reports(pages, universe).drop("as_of"))
    table = get_ingested_reports_table(folder, settings)
    reports = crawl.selectExpr(
        *REPORT_KEY, f"{report_key(*REPORT_KEY)} AS date_ticker", *METRICS
    )
    new_loads = with_sql_columns(
        find_new_or_changed_reports(get_latest_reports(table.read()), reports),
        loaded_at="current_timestamp()",
    )
    run_concurrently(
        spark,
        lambda: table.append(
            _get_crawl_batch_name(spark, data_dir, settings, CRAWLS[0]), new_loads
        ),
        lambda: write_company_folders(crawl, folder / "companies"),
        lambda: write_stage(
            statements.unreadable_pages(pages), folder / "unreadable_pages"
        ),
        lambda: write_stage(
            statements.audit_companies(universe, pages), folder / "company_status"
        ),
    )
    return reports


def extract_statement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored page into long-format rows of metric, report date and value."""
    return statements.statement_facts(
        statements.statement_rows(read_pages(spark, data_dir))
    )


def audit_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether the crawl found each listed company and returned usable statements for it."""
    return statements.audit_companies(
        read_universe(spark, data_dir, settings), read_pages(spark, data_dir)
    )


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crawled metrics, their title variants and coverage, and whether ``fundamentals`` includes them."""
    return statements.catalog_metrics(read_pages(spark, data_dir))


def lost_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report dates dropped when the four statements are deduplicated and joined, with the reasons."""
    return statements.lost_dates(
        statements.statement_rows(statements.newest_pages(read_pages(spark, data_dir)))
    )


def merge_crawl_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest crawl into the ``reports`` table and return every added or changed metric value.

    Each crawl's change log is written under ``changes`` before the upsert is committed. The job is
    idempotent: rerunning it with the same crawl and fundamentals returns the existing change log.
    """
    folder = job_folder(spark, "merge_crawl_changes", settings)
    batch_name = _get_crawl_batch_name(
        spark, data_dir, settings, "fundamentals", CRAWLS[0]
    )
    table = _upsert_store_into_table(
        _read_latest_reports(spark, data_dir), data_dir, folder / "reports", settings
    )
    crawl = statements.crawled_reports(
        read_pages(spark, data_dir), read_universe(spark, data_dir, settings)
    )
    crawl = checkpoint(crawl.drop("as_of"))
    changes = diff_reports(table.read(), crawl)
    changes = read_or_build_stage(
        folder / "changes" / batch_name, changes.schema, lambda: changes
    )
    table.replace(batch_name, crawl, crawl.select(*REPORT_KEY))
    return changes


def evolve_fundamentals_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    crawls: Sequence[str] = CRAWLS[:1],
) -> DataFrame:
    """Write and return a wide table of current reports, evolving its schema to include every crawled metric.

    The table, under ``wide``, starts with the ``fundamentals`` metrics. New metrics in a crawl are added as
    columns, which are null for the companies and dates that do not report them. The same reports are stored
    as maps under ``figures``, for jobs that process all metrics without referencing them by name.
    """
    folder = job_folder(spark, "evolve_fundamentals_schema", settings)
    return _build_wide_reports(spark, data_dir, folder, settings, crawls).read()


def fundamentals_column_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge both crawls into the wide table, and return each column's coverage and the load that added it.

    This shows which newly added metrics have enough history to be used as features.
    """
    wide_table = _build_wide_reports(
        spark,
        data_dir,
        job_folder(spark, "fundamentals_column_history", settings),
        settings,
        CRAWLS,
    )
    coverage = wide_table.metrics().join(
        figures.compute_column_coverage(wide_table.read()), "column_name", "left"
    )
    return coverage.fillna(0, ["reports", "companies"])


def crawled_metric_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the value and growth of every metric in ``fundamentals`` or any crawl to ``features``, in long format.

    Each crawl's reports overwrite earlier ones for the same company and date. A metric is forward-filled
    once pages stop reporting it, and growth lags are measured in reports, not calendar time.
    """
    folder = job_folder(spark, "crawled_metric_growth", settings)
    table = _get_figures_table(folder, settings)
    for _, batch_name, load_reports in _iter_report_batches(
        spark, data_dir, settings, CRAWLS
    ):
        if not table.has(batch_name):
            table.replace(
                batch_name, load_reports(), load_reports().select(*REPORT_KEY)
            )
    return store(figures.compute_metric_growth(table.read()), folder / "features")


def group_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the numeric cells of scraped grids by their preceding header."""
    return tokens.group_figures_by_header(read_table(spark, data_dir, "grid_tokens"))


def parse_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped tokens such as 25M, -1.5B, >0 and N/A into numeric values."""
    return tokens.parse_figures(read_table(spark, data_dir, "grid_tokens").distinct())


def _get_crawl_batch_name(
    spark: SparkSession, data_dir: str, settings: Settings, *tables: str
) -> str:
    return (
        f"crawl-{compute_input_version(spark, data_dir, settings, *tables, 'universe')}"
    )


def _read_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_reports(read_loads(spark, data_dir)).drop("loaded_at")


def _upsert_store_into_table(
    latest_reports: DataFrame, data_dir: str, folder: Location, settings: Settings
) -> VersionedTable:
    """Return a table keyed by company and date, upserting the latest reports whenever ``fundamentals`` has changed."""
    table = VersionedTable(
        folder,
        latest_reports.schema,
        hash_partition_expr("source_name", settings.table_buckets),
    )
    version = compute_input_version(folder.spark, data_dir, settings, "fundamentals")
    table.replace(
        f"store-{version}", latest_reports, latest_reports.select(*REPORT_KEY)
    )
    return table


def _get_figures_table(folder: Location, settings: Settings) -> VersionedTable:
    return VersionedTable(
        folder / "figures",
        schemas.FIGURES,
        hash_partition_expr("source_name", settings.table_buckets),
    )


def _build_wide_reports(
    spark: SparkSession,
    data_dir: str,
    folder: Location,
    settings: Settings,
    crawls: Sequence[str],
) -> WideReports:
    map_table = _get_figures_table(folder, settings)
    wide_table = WideReports(folder / "wide", settings.table_buckets)
    for source_table, batch_name, load_reports in _iter_report_batches(
        spark, data_dir, settings, crawls
    ):
        if not (map_table.has(batch_name) and wide_table.has(batch_name)):
            upsert_maps = partial(
                map_table.replace,
                batch_name,
                load_reports(),
                load_reports().select(*REPORT_KEY),
            )
            run_concurrently(
                spark,
                upsert_maps,
                partial(wide_table.merge, batch_name, source_table, load_reports()),
            )
    return wide_table


def _iter_report_batches(
    spark: SparkSession, data_dir: str, settings: Settings, crawls: Sequence[str]
) -> Iterator[tuple[str, str, Callable[[], DataFrame]]]:
    """Yield the source table, batch name and a lazy, cached report loader for ``fundamentals`` and then each crawl.

    A crawl's batch name also depends on all preceding inputs, so it is merged again when any of them changes.
    """

    @cache
    def load_reports(source_table: str) -> DataFrame:
        if source_table not in crawls:
            return checkpoint(
                figures.to_metric_map(_read_latest_reports(spark, data_dir))
            )
        universe = read_universe(spark, data_dir, settings)
        return checkpoint(
            statements.crawled_figures(
                read_pages(spark, data_dir, source_table), universe
            )
        )

    tables = ["fundamentals"]
    yield tables[
        0
    ], f"store-{compute_input_version(spark, data_dir, settings, *tables)}", partial(
        load_reports, tables[0]
    )
    for crawl in crawls:
        tables.append(crawl)
        yield crawl, _get_crawl_batch_name(spark, data_dir, settings, *tables), partial(
            load_reports, crawl
        )
