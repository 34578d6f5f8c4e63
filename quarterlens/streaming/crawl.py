"""Streaming jobs that process pages from a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import METRICS, STATEMENTS
from quarterlens.functions import with_sql_columns, string, aggregate_by
from quarterlens.functions.dates import quarter_number, utc_date, utc_hour
from quarterlens.operators import statements
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.storage import job_folder
from quarterlens.sources.tables import read_universe
from quarterlens.sources.versioned import KeyedTable, hash_partition_expr
from quarterlens.streaming.runner import (
    build_append_writer,
    run_available_now,
    for_each_batch,
    stream_table,
)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monitor a running crawl with hourly counts of failed searches, error pages and malformed payloads."""
    job_dir = job_folder(spark, "stream_crawl_health", settings)
    pages = statements.parse_pages(
        stream_table(spark, data_dir, "statement_pages", job_dir)
    )
    hourly_counts = aggregate_by(
        with_sql_columns(pages, hour_start=utc_hour("fetched_at")),
        ["hour_start"],
        pages="count(*)",
        **{state: f"count_if(state = '{state}')" for state in statements.PAGE_STATES},
    )
    partition_expr = quarter_number(utc_date("hour_start"))
    # An hour's page count only increases, so its latest version is the one with the most pages.
    table = KeyedTable(
        job_dir / "health",
        hourly_counts.schema,
        partition_expr,
        keys=["hour_start"],
        order=["pages"],
    )
    run_available_now(job_dir, health=for_each_batch(hourly_counts, table.upsert))
    return table.read()


def stream_ingest_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the joined ``reports`` table as each company's four statement pages arrive at different times.

    Streaming state holds the latest usable page per company and statement. Each micro-batch rebuilds
    only the companies it has pages for. The table stores all of a company's reports in one row,
    so a newer page can also remove a report date. A second query quarantines pages without
    financial data in ``unreadable_pages``.
    """
    job_dir = job_folder(spark, "stream_ingest_statements", settings)
    universe = read_universe(spark, data_dir, settings)
    pages = statements.parse_pages(
        stream_table(spark, data_dir, "statement_pages", job_dir)
    )
    page_struct = (
        f"struct({', '.join(statements.PAGE_ORDER)}, statement, objects, dates)"
    )
    latest_page_exprs = ", ".join(
        f"max(IF(statement = {string(name)}, {page_struct}, NULL))"
        for name in STATEMENTS
    )
    companies = aggregate_by(
        statements.usable_pages(pages),
        ["source_name"],
        pages=f"array({latest_page_exprs})",
    )
    partition_expr = hash_partition_expr("source_name", settings.table_buckets)
    table = KeyedTable(
        job_dir / "reports",
        schemas.REPORTS_BY_COMPANY,
        partition_expr,
        keys=["source_name"],
        order=["fetches"],
    )

    def filter_complete_listed_companies(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("forall(pages, page -> page IS NOT NULL)").join(
            universe, "source_name", "left_semi"
        )

    def upsert_reports(batch: str, batch_df: DataFrame) -> None:
        table.upsert(batch, _reports_by_company(batch_df))

    run_available_now(
        job_dir,
        reports=for_each_batch(
            companies, upsert_reports, reduce=filter_complete_listed_companies
        ),
        unreadable_pages=build_append_writer(
            statements.unreadable_pages(pages), job_dir / "unreadable_pages"
        ),
    )
    return table.read().selectExpr("source_name", "inline(reports)")


def _reports_by_company(companies: DataFrame) -> DataFrame:
    """Return each company's joined ``reports`` and their source ``fetches``, a monotonically increasing version."""
    joined = statements.join_statements(
        statements.statement_rows(companies.selectExpr("source_name", "inline(pages)"))
    )
    reports = aggregate_by(
        joined,
        ["source_name"],
        reports=f"collect_list(struct(date, as_of, {', '.join(METRICS)}))",
    )
    fetches = companies.selectExpr(
        "source_name", "arrays_zip(pages.fetched_at, pages.page_id) AS fetches"
    )
    return fetches.join(reports, "source_name", "left")
