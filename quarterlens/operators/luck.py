"""Permutation test that compares each backtest with random portfolios of the same size in the same quarters.

A random portfolio samples, without replacement, as many rows from each quarter as the run picked.
The mean and standard deviation of the null distribution are computed analytically. The p-value is
estimated from seeded Monte Carlo draws, in tasks that each hold a bounded block of a quarter's rows.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.arithmetic import EPSILON, snap_to_zero
from quarterlens.operators.evaluation import (
    EXCESS_RETURN,
    SCORED_KEY,
    filter_known_returns,
)
from quarterlens.operators.ordering import with_running_totals
from quarterlens.operators.skew import SALT, with_salt
from quarterlens.sources.storage import checkpoint

_QUARTER_KEY = ["run_id", "quarter"]


@dataclass(frozen=True)
class PermutationTestConfig:
    """Settings for sampling random portfolios.

    Attributes:
        seed: random seed.
        draws: portfolios sampled per run. The standard error of a p-value is at most 0.5 / sqrt(draws).
        block_rows: maximum rows of one quarter in a task's block.
    """

    seed: int
    draws: int = 2500
    block_rows: int = 4096

    def play(self, block: pa.Table) -> pa.Table:
        """Sample rows from one block of each of a run's quarters and return the total excess return per draw."""
        block = block.sort_by([("quarter", "ascending"), ("n_so_far", "ascending")])
        quarter_offsets = np.flatnonzero(
            (block["n_so_far"].to_numpy() - 1) % self.block_rows == 0
        )
        totals = np.zeros(self.draws)
        for first_row, excess_returns in zip(
            block.take(quarter_offsets).to_pylist(),
            np.split(block["excess"].to_numpy(), quarter_offsets[1:]),
        ):
            remaining_picks = self._share_of(first_row)
            rng = self._random(first_row, first_row["block"], first_row["block"] + 1)
            # Selection sampling: select each row with probability remaining_picks / remaining_rows.
            for remaining_rows, excess_return in zip(
                range(len(excess_returns), 0, -1), excess_returns
            ):
                is_selected = rng.random(self.draws) * remaining_rows < remaining_picks
                totals += is_selected * excess_return
                remaining_picks -= is_selected
        run_ids = pa.repeat(block["run_id"][0], self.draws)
        return pa.table(
            {"run_id": run_ids, "draw": np.arange(self.draws), "total": totals}
        )

    def _share_of(self, first_row: dict) -> np.ndarray:
        """Return, per draw, how many of the quarter's picks are allocated to the block starting at ``first_row``.

        The block range is bisected repeatedly, splitting the picks with a hypergeometric draw. Each split has
        its own seed, so all tasks compute the same allocation without coordination.
        """
        low = 0
        high = math.ceil(first_row["n_total"] / self.block_rows)
        pick_counts = np.full(self.draws, first_row["picks_total"])
        while high - low > 1:
            middle = (low + high) // 2
            upper_rows = (
                min(high * self.block_rows, first_row["n_total"])
                - middle * self.block_rows
            )
            lower_picks = self._random(first_row, low, high).hypergeometric(
                (middle - low) * self.block_rows, upper_rows, pick_counts
            )
            low, high, pick_counts = (
                (low, middle, lower_picks)
                if first_row["block"] < middle
                else (middle, high, pick_counts - lower_picks)
            )
        return pick_counts

    def _random(self, row: dict, low: int, high: int) -> np.random.Generator:
        quarter_hash = zlib.crc32(row["quarter"].encode())
        return np.random.default_rng(
            [self.seed % 2**64, row["run_id"] % 2**64, quarter_hash, low, high]
        )


def run_permutation_test(
    scored_df: DataFrame, config: PermutationTestConfig
) -> DataFrame:
    """Return ``mean_excess``, the null distribution's mean and standard deviation, and ``p_value`` per run with picks.

    Rows missing either return are skipped. A run's draws depend only on its own rows and the seed.
    """
    excess_df = filter_known_returns(scored_df).selectExpr(
        *SCORED_KEY, "prediction", f"{EXCESS_RETURN} AS excess"
    )
    # Number rows by salt and then by ticker to avoid shuffling a whole quarter to one task.
    salted_df = with_salt(
        with_sql_columns(excess_df, n="1L", picks="bigint(prediction)"), "ticker"
    )
    indexed_df = checkpoint(
        with_running_totals(
            salted_df, _QUARTER_KEY, "ticker", SALT, ["n", "picks"]
        ).filter("picks_total > 0")
    )

    # Each row costs thousands of draws, so fix the partition count rather than let Spark coalesce by data size.
    num_partitions = int(
        scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = with_sql_columns(
        indexed_df, block=f"(n_so_far - 1) DIV {config.block_rows}"
    ).repartition(num_partitions, "run_id", "block")
    partial_sums_df = blocks_df.groupBy("run_id", "block").applyInArrow(
        lambda block: config.play(block), "run_id BIGINT, draw BIGINT, total DOUBLE"
    )
    moments_df = _compute_null_distribution_moments(indexed_df)
    draws_df = aggregate_by(
        partial_sums_df, ["run_id", "draw"], total="sum(total)"
    ).join(moments_df, "run_id")
    result_df = aggregate_by(
        draws_df,
        moments_df.columns,
        p_value=f"avg(int(total / trades >= mean_excess - {EPSILON}))",
    )
    return with_sql_columns(
        result_df,
        **{
            name: snap_to_zero(name)
            for name in ("mean_excess", "chance_mean", "chance_sd")
        },
    )


def _compute_null_distribution_moments(df: DataFrame) -> DataFrame:
    """Compute each run's observed mean excess return and its null distribution's mean and standard deviation.

    Quarters are sampled independently, so the means and variances of their sums are additive.
    """
    quarterly_stats_df = aggregate_by(
        df,
        _QUARTER_KEY,
        n="count(*)",
        picks="sum(picks)",
        earned="sum(excess) FILTER (WHERE prediction)",
        mean="avg(excess)",
        variance="var_pop(excess)",
    )
    return aggregate_by(
        quarterly_stats_df,
        ["run_id"],
        trades="sum(picks)",
        mean_excess="sum(earned) / sum(picks)",
        chance_mean="sum(picks * mean) / sum(picks)",
        chance_sd="sqrt(sum(variance * picks * (n - picks) / greatest(n - 1, 1))) / sum(picks)",
    )
