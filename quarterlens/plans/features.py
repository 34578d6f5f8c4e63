"""Jobs that build the quarterly panel and the features from reports and prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import (
    METRICS,
    MOVING_AVERAGES,
    TREND_FLAGS,
    VALUATION_FEATURES,
)
from quarterlens.functions import with_sql_columns, string
from quarterlens.functions.dates import quarter_label
from quarterlens.operators import features
from quarterlens.operators.examples import split_by_cutoff
from quarterlens.operators.histories import Histories
from quarterlens.operators.panel import (
    PANEL_KEY,
    panel_changes,
    quarterly_panel,
    with_market_data,
)
from quarterlens.operators.prices import with_index_close
from quarterlens.operators.reports import (
    find_changed_companies,
    deduplicate_reports,
    split_loads,
)
from quarterlens.operators.series import GROWTH_LAGS
from quarterlens.operators.trends import compute_quarter_end_trends
from quarterlens.plans.inputs import (
    Market,
    digest,
    compute_input_version,
    compute_price_version,
    read_loads,
    read_reports,
)
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.stages import (
    BY_YEAR,
    repartition_by_year,
    store,
    materialize_splits,
)
from quarterlens.sources.storage import checkpoint, job_folder
from quarterlens.sources.versioned import VersionedTable, hash_partition_expr

# The UTC date on which the stored panel was built.
PANEL_BUILT_ON = date(2024, 7, 1)


def build_quarterly_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join reports to quarter-end stock and index prices, add one-year forward returns and write the ``panel``.

    The output is partitioned by year and sorted by date.
    """
    market = Market(spark, data_dir, settings)
    reports, histories = read_reports(spark, data_dir, settings)
    panel = quarterly_panel(
        reports,
        histories,
        market.universe,
        market.quarter_prices(),
        settings.outperformance,
    )
    sorted_panel = panel.orderBy("year", "date", "source_name", "loaded_at")
    return store(
        sorted_panel,
        job_folder(spark, "build_quarterly_panel", settings) / "panel",
        partition_by=BY_YEAR,
    )


def refresh_quarterly_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: date = PANEL_BUILT_ON,
) -> DataFrame:
    """Incrementally refresh the stored ``panel`` with the loads since a date and return the changed rows.

    A new report only affects its own company's outcomes, so rebuilding just the companies with changed
    reports is equivalent to a full rebuild. Changes to prices or settings affect every company and
    create a new table alongside the old one.
    """
    table_key = digest(
        compute_price_version(spark, data_dir, settings), settings.outperformance, since
    )
    folder = (
        job_folder(spark, "refresh_quarterly_panel", settings) / "panel" / table_key
    )
    table = VersionedTable(
        folder,
        schemas.PANEL,
        hash_partition_expr("source_name", settings.table_buckets),
    )
    version = compute_input_version(spark, data_dir, settings, "fundamentals")
    if not table.has(version):
        market, (reports, histories) = Market(spark, data_dir, settings), read_reports(
            spark, data_dir
        )
        quarter_prices = checkpoint(market.quarter_prices())

        def build_panel(report_subset: DataFrame) -> DataFrame:
            return quarterly_panel(
                report_subset,
                histories,
                market.universe,
                quarter_prices,
                settings.outperformance,
            )

        initial_loads, _ = split_loads(read_loads(spark, data_dir), since)
        table.append("start", build_panel(deduplicate_reports(initial_loads)))
        changed_companies = checkpoint(find_changed_companies(table.read(), reports))
        table.replace(
            version,
            build_panel(reports.join(changed_companies, "source_name", "left_semi")),
            changed_companies,
        )
    return panel_changes(table.read_after("start"), table.read())


def build_keystats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 55-column model input from raw reports and prices; write ``in_sample`` and ``out_of_sample``.

    Both are partitioned by year, so scoring the latest quarters can prune older partitions.
    """
    market, (reports, histories) = Market(spark, data_dir, settings), read_reports(
        spark, data_dir, settings
    )
    keystats = checkpoint(
        compute_keystats(market, reports, histories, settings.outperformance)
    )
    splits = {
        name: repartition_by_year(df)
        for name, df in split_by_cutoff(keystats, settings.cutoff).items()
    }
    return materialize_splits(
        splits, job_folder(spark, "build_keystats", settings), partition_by=BY_YEAR
    )


def compute_keystats(
    market: Market, reports: DataFrame, histories: Histories, threshold: float
) -> DataFrame:
    """Compute the model input for all periods. Trends include quarter-end closes, so one join adds prices and flags."""
    trends = compute_quarter_end_trends(market.quotes, market.calendar)
    quarter_ends = with_index_close(trends.drop(*MOVING_AVERAGES), market.index_bars)
    panel = quarterly_panel(
        reports,
        histories,
        market.universe,
        quarter_ends,
        threshold,
        carried=list(TREND_FLAGS),
    )
    return features.key_statistics(panel, histories)


def impute_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in seven key metrics from each company's history or from related metrics."""
    return features.impute(*read_reports(spark, data_dir)).select(
        *PANEL_KEY, *features.FALLBACKS
    )


def metric_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year growth of every metric for each report."""
    growth_columns = (
        f"{metric}_{suffix}" for metric in METRICS for suffix in GROWTH_LAGS
    )
    return features.with_growth(*read_reports(spark, data_dir), METRICS).selectExpr(
        *PANEL_KEY, *growth_columns
    )


def trailing_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum earnings per share, revenue and EBITDA over each company's last four reports."""
    return features.with_trailing_totals(*read_reports(spark, data_dir)).select(
        *PANEL_KEY, *features.TRAILING_TOTALS
    )


def valuation_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute market cap, enterprise value and valuation multiples for each report at its quarter-end price.

    The model features use ``enterprise_value``, which leaves liabilities and cash in
    millions. ``enterprise_value_scaled`` is the amount in currency units.
    """
    valuations = features.with_valuation(
        _read_priced_reports(spark, data_dir, settings)
    )
    valuations = with_sql_columns(
        valuations, enterprise_value_scaled=features.enterprise_value(balance_scale=1e6)
    )
    value_columns = ("market_cap", "enterprise_value", "enterprise_value_scaled")
    ratio_columns = (name for name in VALUATION_FEATURES if name not in value_columns)
    return valuations.select(
        *PANEL_KEY, "ticker", "close", *value_columns, *ratio_columns
    )


def graham_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each report's Graham number with its quarter-end price to identify undervalued stocks."""
    screened = features.with_graham_number(
        _read_priced_reports(spark, data_dir, settings)
    )
    return screened.select(
        *PANEL_KEY, "ticker", "close", "eps_ttm", "graham_number", "graham_to_price"
    )


def _read_priced_reports(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read reports with trailing totals and the ``close`` as of quarter end, including those after the study period."""
    market, (reports, histories) = Market(spark, data_dir, settings), read_reports(
        spark, data_dir
    )
    totals = features.with_trailing_totals(reports, histories)
    price_quarter = f"least({quarter_label('date')}, {string(market.last_quarter)})"
    return with_market_data(
        with_sql_columns(totals, quarter=price_quarter),
        histories,
        market.universe,
        market.closes(),
    )
