"""Jobs that analyze picks and portfolios across all past backtest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import ledger, picks
from quarterlens.operators.luck import PermutationTestConfig, run_permutation_test
from quarterlens.plans.inputs import read_scores
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.tables import read_table


def picks_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's picks per quarter with their equal-weight return and the index return."""
    return picks.compute_quarterly_picks(read_scores(spark, data_dir))


def pooled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average stock and index returns of each run's picked and unpicked rows."""
    return picks.compute_pooled_returns(read_scores(spark, data_dir))


def backtest_luck_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a permutation test of each backtest run against the same number of random picks per quarter."""
    return run_permutation_test(
        read_scores(spark, data_dir), PermutationTestConfig(settings.seed)
    )


def top_picks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Select the top ``count`` picks per run and quarter by predicted probability."""
    return picks.select_top_picks(read_scores(spark, data_dir), count)


def consensus_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stocks picked by a majority of backtest runs in each quarter."""
    return picks.select_consensus_picks(read_scores(spark, data_dir))


def portfolio_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarterly ledger of each run's model and index portfolios, net of commission and tax."""
    return ledger.build_contribution_ledger(_read_ledger_input(spark, data_dir))


def portfolio_ledger_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the portfolio ledger at cost basis to avoid double-counting reinvested gains."""
    return ledger.build_cost_basis_ledger(_read_ledger_input(spark, data_dir))


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's contributed capital, annualized model and index growth, and outperformance."""
    return ledger.summarize_performance(_read_ledger_input(spark, data_dir))


def _read_ledger_input(spark: SparkSession, data_dir: str) -> DataFrame:
    account_terms_df = read_table(spark, data_dir, "backtest_runs").select(
        "run_id", *ledger.ACCOUNT_TERMS
    )
    return picks.compute_quarterly_returns(read_scores(spark, data_dir)).join(
        account_terms_df, "run_id"
    )
