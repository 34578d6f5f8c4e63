"""Input readers and preparation helpers shared across jobs."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import OUTCOMES
from quarterlens.functions.dates import QUARTERS_PER_YEAR, quarter_of
from quarterlens.models.forest import ForestSpec
from quarterlens.operators import prices
from quarterlens.operators.evaluation import deduplicate_scores
from quarterlens.operators.examples import (
    EXAMPLE_KEY,
    build_labelled_examples,
    replace_outliers_with_zero,
)
from quarterlens.operators.histories import Histories, get_max_history_length
from quarterlens.operators.reports import (
    COMPANY_HISTORIES,
    build_company_histories,
    deduplicate_reports,
    parse_loads,
)
from quarterlens.operators.splits import split_chronologically, train_and_test
from quarterlens.operators.statements import parse_pages
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.bucketed import get_or_create_bucketed_table
from quarterlens.sources.stages import read_stage, get_or_create_shared_stage
from quarterlens.sources.storage import Location, checkpoint
from quarterlens.sources.tables import (
    read_index_bars,
    read_price_bars,
    read_table,
    read_universe,
    table_path,
)
from quarterlens.sources.versioned import VersionedTable, hash_partition_expr

# The tables of crawled pages, oldest first.
CRAWLS = ("statement_pages", "later_pages")

# Fraction of quarters or rows held out for testing.
TEST_SIZE = 0.2
LONG_TEST_SIZE = 0.3

# Ticker-days (listed tickers x days in the study period) per task. Bounds both its quotes and its gap-filled rows.
_TICKER_DAYS_PER_BUCKET = 2_500_000


class Market:
    """Market data for the study period: listed companies, quotes, trading calendar and index bars.

    Price bars are scanned once per plan because the calendar reuses the shuffle that deduplicates them. If
    ``settings.market_dir`` is set, they are scanned once for all jobs. Quotes are then stored bucketed by
    ticker and sorted by date, so per-ticker window functions need no shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.universe = read_universe(spark, data_dir, settings)
        self.index_bars = read_index_bars(spark, data_dir, settings)
        # Deduplicate first so that a frequently refetched ticker cannot skew the join or a bucket.
        latest_quotes = prices.get_latest_quotes(
            read_price_bars(spark, data_dir, settings)
        )
        self.quotes = prices.filter_listed(latest_quotes, self.universe)
        if settings.market_dir:
            folder = Location(spark, settings.market_dir) / compute_price_version(
                spark, data_dir, settings
            )
            num_buckets = compute_quote_bucket_count(self.universe, settings)
            self.quotes = get_or_create_bucketed_table(
                self.quotes, folder / "quotes", ["ticker", "date"], num_buckets
            )
            self.calendar = get_or_create_shared_stage(
                prices.build_trading_calendar(self.quotes, self.universe),
                folder / "calendar",
            )
        else:
            self.calendar = prices.build_trading_calendar(latest_quotes, self.universe)
        self.first_quarter = quarter_of(settings.price_start)
        self.last_quarter = quarter_of(settings.price_end - timedelta(days=1))

    def daily_prices(self) -> DataFrame:
        """Return the gap-filled close for each priced ticker and trading day."""
        return prices.daily_prices(self.quotes, self.calendar)

    def unpriced(self) -> DataFrame:
        """Return the listed companies that have no prices, with the reason."""
        return prices.find_unpriced_companies(self.universe, self.quotes)

    def closes(self) -> DataFrame:
        """Return each priced ticker's latest price as of each quarter end in the study period."""
        return prices.get_quarterly_closes(
            self.quotes, self.first_quarter, self.last_quarter
        )

    def quarter_prices(self) -> DataFrame:
        """Return quarter-end stock and index closes for the quarters that have trading days."""
        return prices.with_index_close(
            prices.align_to_quarter_ends(self.closes(), self.calendar), self.index_bars
        )


def compute_quote_bucket_count(universe: DataFrame, settings: Settings) -> int:
    """Return the number of ticker buckets, scaled to keep bucket size bounded as the universe grows."""
    ticker_days = universe.count() * (settings.price_end - settings.price_start).days
    return max(settings.quote_buckets, math.ceil(ticker_days / _TICKER_DAYS_PER_BUCKET))


def digest(*parts: object) -> str:
    """Return a truncated SHA-256 hex digest of the given values."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_input_version(
    spark: SparkSession, data_dir: str, settings: Settings, *tables: str
) -> str:
    """Return a fingerprint of the input tables' files, used to avoid reprocessing unchanged inputs."""
    overrides = {"universe": settings.ticker_file}
    paths = (overrides.get(name) or table_path(data_dir, name) for name in tables)
    return digest(*(Location(spark, path).fingerprint() for path in paths))


def compute_price_version(
    spark: SparkSession, data_dir: str, settings: Settings
) -> str:
    """Return a fingerprint of the input files and date range that a :class:`Market` depends on."""
    input_version = compute_input_version(
        spark, data_dir, settings, "universe", "price_bars", "index_bars"
    )
    return digest(input_version, settings.price_start, settings.price_end)


def read_pages(spark: SparkSession, data_dir: str, crawl: str = CRAWLS[0]) -> DataFrame:
    """Read and parse the pages of a crawl."""
    return parse_pages(read_table(spark, data_dir, crawl))


def get_ingested_reports_table(folder: Location, settings: Settings) -> VersionedTable:
    """Return the versioned table of report loads that ``ingest_statements`` writes to its folder."""
    return VersionedTable(
        folder / "fundamentals",
        schemas.REPORTS,
        hash_partition_expr("source_name", settings.table_buckets),
    )


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the ``fundamentals`` table and parse them into typed columns."""
    return parse_loads(read_table(spark, data_dir, "fundamentals"))


def read_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, Histories]:
    """Return the deduplicated reports, including restatements, and their windowing strategy.

    Reads the ``fundamentals`` table and, if ``settings.reports_dir`` is set, the reports ingested there.
    """
    fundamentals = read_table(spark, data_dir, "fundamentals")
    loads = parse_loads(fundamentals)
    if not settings.reports_dir:
        return deduplicate_reports(loads), build_company_histories(fundamentals)
    folder = Location(spark, settings.reports_dir)
    if not (folder / "fundamentals").exists():
        raise FileNotFoundError(f"no reports were ingested into {folder.path}")
    reports = checkpoint(
        deduplicate_reports(
            loads.union(
                get_ingested_reports_table(folder, settings)
                .read()
                .select(loads.columns)
            )
        )
    )
    return reports, COMPANY_HISTORIES.sized_for(
        get_max_history_length(reports, COMPANY_HISTORIES.keys)
    )


def read_keystats(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the key statistics from ``settings.keystats_dir`` if set, otherwise from the input table."""
    if not settings.keystats_dir:
        return read_table(spark, data_dir, "keystats")
    folder = Location(spark, settings.keystats_dir)
    in_sample, out_of_sample = (
        read_stage(folder / split, schemas.KEYSTATS)
        for split in ("in_sample", "out_of_sample")
    )
    return in_sample.unionByName(out_of_sample)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the scored test rows of past backtests."""
    return deduplicate_scores(read_table(spark, data_dir, "predictions"))


def read_examples(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read, clean and label the in-sample key statistics."""
    keystats = read_keystats(spark, data_dir, settings)
    return replace_outliers_with_zero(
        build_labelled_examples(keystats, settings.cutoff, settings.outperformance)
    )


def prepare_model_input(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select and checkpoint the model columns, since cleaning reads every column and training scans repeatedly."""
    return checkpoint(
        examples.selectExpr(*EXAMPLE_KEY, "date", "year", "label", *OUTCOMES, *features)
    )


def read_train_and_test(
    spark: SparkSession, data_dir: str, settings: Settings, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, holding out the latest 20% of quarters for testing."""
    examples = prepare_model_input(read_examples(spark, data_dir, settings), features)
    return train_and_test(split_chronologically(examples, TEST_SIZE))


def build_tuned_spec(settings: Settings) -> ForestSpec:
    """Build the shallow forest spec that performed best in tuning, with the configured tree count, seed and limits."""
    limits = {
        "max_train_rows": settings.max_train_rows,
        "partitions": settings.fit_partitions,
    }
    return ForestSpec(
        trees=settings.trees, seed=settings.seed, max_bins=settings.max_bins, **limits
    )


def get_scoring_quarters(settings: Settings) -> list[str]:
    """Return the four quarters after the cutoff, whose outcomes are not yet known."""
    return [
        quarter_of(settings.cutoff, offset)
        for offset in range(1, QUARTERS_PER_YEAR + 1)
    ]
