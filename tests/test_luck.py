"""Tests for the permutation test against brute-force enumeration of all possible portfolios."""

import math
from itertools import combinations, product

import numpy as np
import pytest

from quarterlens.operators.luck import PermutationTestConfig, run_permutation_test
from quarterlens.plans import portfolio
from quarterlens.plans.inputs import read_scores
from tests.builders import score
from tests.support import assert_rows, assert_same, collect_records, write_tables

# Maps each run ID to a (picked, unpicked) pair of excess return lists per quarter.
RUNS = {
    1: [([0.3, 0.1], [0.2, -0.4, 0.0, 0.1, 0.5]), ([0.05], [0.0, 0.2]), ([], [9.0])],
    2: [([0.1, 0.2], []), ([-0.7], [])],
    3: [([0.1], [0.1, 0.1, -0.1])],
    -4: [
        ([-0.2, 0.0, 0.1, 0.1], [50.0, -0.3, -0.1, 0.2, 0.3, 0.0, 0.05]),
        ([0.4, 0.3], [0.2, 0.1, 0.35]),
    ],
}


def make_predictions(runs: dict) -> list[dict]:
    return [
        score(
            run_id,
            f"T{i}",
            quarter,
            None,
            float(i < len(picked)),
            excess_return + 0.5,
            0.5,
        )
        for run_id, quarters in runs.items()
        for quarter, (picked, unpicked) in enumerate(quarters)
        for i, excess_return in enumerate(picked + unpicked)
    ]


def brute_force_baseline_stats(quarters: list) -> tuple:
    observed = [excess_return for picked, _ in quarters for excess_return in picked]
    portfolios = product(
        *(combinations(picked + unpicked, len(picked)) for picked, unpicked in quarters)
    )
    means = np.array(
        [np.mean(sum(quarterly_returns, ())) for quarterly_returns in portfolios]
    )
    return (
        len(observed),
        np.mean(observed),
        means.mean(),
        means.std(),
        np.mean(means >= np.mean(observed) - 1e-9),
    )


@pytest.fixture(scope="module")
def listed(tmp_path_factory) -> str:
    null_returns = [
        score(1, "UNKNOWN", 0, True, 1.0, None),
        score(5, "T", 0, True, 1.0, 0.1, None),
    ]
    unpicked = score(6, "T", 0, True, 0.0)
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        predictions=[*make_predictions(RUNS) * 2, *null_returns, unpicked],
    )


@pytest.mark.parametrize("block_rows", [4096, 3, 1])
def test_statistics_match_brute_force_for_any_block_size(spark, listed, block_rows):
    results = run_permutation_test(
        read_scores(spark, listed),
        PermutationTestConfig(seed=1, draws=20_000, block_rows=block_rows),
    ).collect()
    assert {row.run_id for row in results} == RUNS.keys()
    for run_id, *stats, p_value in results:
        *expected_stats, exact_p = brute_force_baseline_stats(RUNS[run_id])
        assert_same(stats, expected_stats)
        assert abs(p_value - exact_p) <= 4 * math.sqrt(exact_p * (1 - exact_p) / 20_000)


def test_result_is_independent_of_other_runs_and_row_order(spark, listed, tmp_path):
    single_run_dir = write_tables(
        tmp_path, predictions=reversed(make_predictions({1: RUNS[1]}))
    )
    expected = (
        portfolio.backtest_luck_test(spark, listed).filter("run_id = 1").collect()
    )
    assert_rows(portfolio.backtest_luck_test(spark, single_run_dir), expected)


def test_multi_block_quarter_matches_hypergeometric_distribution(spark):
    num_rows = 20_000
    positives = 400
    picks = 100
    hits = 3
    keys = ("1L AS run_id", "string(id) AS ticker", "'2020Q1' AS quarter")
    returns = (f"double(id < {positives}) AS fwd_return", "0D AS index_fwd_return")
    prediction = f"id < {hits} OR id >= {num_rows - picks + hits} AS prediction"
    (result,) = collect_records(
        run_permutation_test(
            spark.range(num_rows).selectExpr(*keys, *returns, prediction),
            PermutationTestConfig(seed=2),
        )
    )
    lower_tail_count = sum(
        math.comb(positives, n) * math.comb(num_rows - positives, picks - n)
        for n in range(hits)
    )
    assert result["p_value"] == pytest.approx(
        1 - lower_tail_count / math.comb(num_rows, picks), abs=0.03
    )


def test_empty_predictions_return_no_rows(spark, tmp_path):
    assert portfolio.backtest_luck_test(spark, write_tables(tmp_path)).collect() == []
