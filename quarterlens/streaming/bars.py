"""Streaming jobs for daily bars and their corrections. All state lives in the persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.dates import quarter_label, quarter_number
from quarterlens.operators.dedupe import deduplicate
from quarterlens.operators.prices import filter_listed, with_index_close
from quarterlens.operators.trends import MAX_MOVING_AVERAGE_DAYS, compute_latest_trends
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.storage import checkpoint, job_folder
from quarterlens.sources.tables import read_table, read_universe
from quarterlens.sources.versioned import (
    KeyedTable,
    VersionedTable,
    hash_partition_expr,
)
from quarterlens.streaming.runner import (
    cached,
    run_available_now,
    for_each_batch,
    for_each_file_batch,
    stream_table,
)

# Recent prices retained per ticker: the longest moving average window plus a buffer for retracted prices.
_TAIL_PRICES = MAX_MOVING_AVERAGE_DAYS + 20

# All per-ticker windows use this spec so that they share one shuffle and one sort.
_LATEST_FIRST_SPEC = "PARTITION BY ticker ORDER BY date DESC, fetched_at DESC"
_RUNNING_WINDOW = f"OVER ({_LATEST_FIRST_SPEC} ROWS UNBOUNDED PRECEDING)"
_FULL_TICKER_WINDOW = f"OVER ({_LATEST_FIRST_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_WITHIN_HORIZON = "horizon IS NULL OR date >= horizon"


def stream_quarter_end_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the last bar of each quarter for every ticker in the universe as bars and corrections arrive."""
    job_dir = job_folder(spark, "stream_quarter_end_prices", settings)
    bars = stream_table(spark, data_dir, "price_bars", job_dir).selectExpr(
        "ticker",
        f"{quarter_label('date')} AS quarter",
        "date",
        "fetched_at",
        "adj_close AS close",
    )
    universe = read_universe(spark, data_dir, settings)
    index_bars = read_table(spark, data_dir, "index_bars")
    keys = ["ticker", "quarter"]
    order = ["date", "fetched_at"]
    partition_expr = hash_partition_expr("ticker", settings.table_buckets)
    table = KeyedTable(
        job_dir / "quarter_ends",
        with_index_close(bars, index_bars).schema,
        partition_expr,
        keys,
        order,
    )

    def get_quarter_end_bars(batch_df: DataFrame) -> DataFrame:
        return with_index_close(
            filter_listed(deduplicate(batch_df, keys, order), universe), index_bars
        )

    run_available_now(
        job_dir,
        quarter_ends=for_each_batch(bars, table.upsert, reduce=get_quarter_end_bars),
    )
    return table.read()


def stream_trend_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each ticker's latest moving averages and trend flags, handling late and corrected bars.

    Each micro-batch updates ``tails`` (recent quotes) and ``signals`` for its tickers, and upserts into
    an ``archive`` partitioned by quarter. A correction can retract a price, which moves an older one
    into the averaging window. The full archive is scanned only when that leaves a tail too short.
    """
    job_dir = job_folder(spark, "stream_trend_signals", settings)
    bars = stream_table(spark, data_dir, "price_bars", job_dir).selectExpr(
        "ticker", "date", "adj_close AS close", "fetched_at"
    )
    partition_expr = hash_partition_expr("ticker", settings.table_buckets)
    keys, order = ["ticker", "date"], ["fetched_at"]
    archive = KeyedTable(
        job_dir / "archive", bars.schema, quarter_number("date"), keys, order
    )
    tails = VersionedTable(job_dir / "tails", _init_tails(bars).schema, partition_expr)
    signals = VersionedTable(job_dir / "signals", schemas.LATEST_TRENDS, partition_expr)

    def process_batch(batch: str, batch_df: DataFrame) -> None:
        archive.upsert(batch, batch_df)
        # The upsert deduplicated refetched bars, so at most one new quote per ticker and date enters the windows.
        quotes = archive.read_written(batch)
        tickers = checkpoint(quotes.select("ticker").distinct())
        with cached(
            _trim_tails(_upsert_tails(tails.read_matching(tickers), quotes))
        ) as (recent_quotes, _):
            price_counts = aggregate_by(
                recent_quotes.filter("horizon IS NOT NULL"),
                ["ticker"],
                prices="count(close)",
            )
            with cached(price_counts.filter(f"prices < {MAX_MOVING_AVERAGE_DAYS}")) as (
                to_backfill,
                backfill_count,
            ):
                if backfill_count:
                    backfilled = _trim_tails(
                        _init_tails(
                            archive.read().join(to_backfill, "ticker", "left_semi")
                        )
                    )
                    recent_quotes = recent_quotes.join(
                        to_backfill, "ticker", "left_anti"
                    ).unionByName(backfilled)
                tails.replace(batch, recent_quotes, tickers)
        signals.replace(
            batch, compute_latest_trends(tails.read_matching(tickers)), tickers
        )

    run_available_now(job_dir, tails=for_each_file_batch(bars, process_batch))
    return signals.read()


def _init_tails(quotes: DataFrame) -> DataFrame:
    """Add a null ``horizon``, the cutoff date from which a tail retains all quotes. Null means the full history."""
    return with_sql_columns(quotes, horizon="date(NULL)")


def _upsert_tails(tails: DataFrame, new_quotes: DataFrame) -> DataFrame:
    exprs = {
        "horizon": f"max(horizon) {_FULL_TICKER_WINDOW}",
        "replaced": f"date <=> lag(date) OVER ({_LATEST_FIRST_SPEC})",
    }
    flagged_df = with_sql_columns(tails.unionByName(_init_tails(new_quotes)), **exprs)
    return flagged_df.filter("NOT replaced").filter(_WITHIN_HORIZON).drop("replaced")


def _trim_tails(tails: DataFrame) -> DataFrame:
    ranked_df = with_sql_columns(tails, age=f"count(close) {_RUNNING_WINDOW}")
    recent_df = ranked_df.filter(f"age <= {_TAIL_PRICES}")
    horizon_expr = f"greatest(horizon, max(IF(age = {_TAIL_PRICES}, date, NULL)) {_FULL_TICKER_WINDOW})"
    return (
        with_sql_columns(recent_df, horizon=horizon_expr)
        .filter(_WITHIN_HORIZON)
        .drop("age")
    )
