"""Tests for evaluation metrics and portfolio accounting against hand-calculated results."""

import random

import numpy as np
import pytest

from quarterlens.plans import evaluation, evaluation_sql, portfolio
from tests.builders import run, score
from tests.support import (
    assert_quantiles,
    assert_rows,
    assert_same,
    collect_column,
    collect_records,
    run_sql,
    write_tables,
)


@pytest.fixture
def two_runs(tmp_path) -> str:
    """Write predictions where run 1 has TP=2, FN=2, FP=1 and TN=3, and run 2 has a single class."""
    cases = (
        [(True, 0.9)] * 2
        + [(True, 0.2)] * 2
        + [(False, 1.0)]
        + [(False, 0.2)] * 3
        + [(None, 0.9)]
    )
    rows = [score(1, f"T{i}", 0, *case) for i, case in enumerate(cases)]
    other_run_rows = [score(2, "A", 0, False, 0.0), score(3, "A", 0, None, 0.0)]
    return write_tables(tmp_path, predictions=[*rows, *rows[:3], *other_run_rows])


def test_classification_report(spark, two_runs):
    assert_rows(
        evaluation.classification_report(spark, two_runs).drop("f1"),
        [
            (1, "true", 2 / 3, 0.5, 4, 0.625),
            (1, "false", 0.6, 0.75, 4, 0.625),
            *(
                (1, scope, (2 / 3 + 0.6) / 2, 0.625, 8, 0.625)
                for scope in ("macro", "weighted")
            ),
            *((2, scope, 1.0, 1.0, 1, 1.0) for scope in ("false", "macro", "weighted")),
        ],
    )


def test_roc_handles_ties_and_single_class(spark, two_runs):
    assert_rows(
        evaluation.roc_auc(spark, two_runs),
        [(1, 4, 4, 0.625, 9 / 16), (2, 0, 1, None, None)],
    )
    assert_rows(
        evaluation.roc_curve(spark, two_runs)
        .filter("run_id = 1 AND score = 'p1'")
        .drop("run_id", "score"),
        [
            (0, None, 0.0, 0.0),
            (1, 1.0, 0.25, 0.0),
            (2, 0.9, 0.25, 0.5),
            (3, 0.2, 1.0, 1.0),
        ],
    )


def test_auc_matches_pairwise_comparison(spark, tmp_path):
    rng = random.Random(3)
    scores = [
        rng.choice([0.5 + rng.random() / 500, rng.random(), 0.5]) for _ in range(400)
    ]
    cases = [(rng.random() < 0.4, p1) for p1 in scores]
    data_dir = write_tables(
        tmp_path,
        predictions=[score(1, f"T{i}", 0, *case) for i, case in enumerate(cases)],
    )
    pairs = [
        (pos > neg) + (pos == neg) / 2
        for label_a, pos in cases
        if label_a
        for label_b, neg in cases
        if not label_b
    ]
    assert_same(
        collect_column(evaluation.roc_auc(spark, data_dir), "auc_p1"),
        [sum(pairs) / len(pairs)],
    )


def test_histogram_keeps_empty_bins_and_puts_probability_one_in_last_bin(
    spark, two_runs
):
    histogram_df = evaluation.prediction_histogram(spark, two_runs).filter("run_id = 1")
    assert collect_column(histogram_df, "p1_rows", "bin") == [
        0,
        0,
        5,
        0,
        0,
        0,
        0,
        0,
        0,
        4,
    ]


def test_approx_excess_return_quantiles_are_within_rank_tolerance(spark, untidy_sample):
    query = f"SELECT run_id, prediction, list(excess) AS excess FROM ({evaluation_sql.WITH_RETURNS}) GROUP BY ALL"
    groups = run_sql(untidy_sample, f"{query} ORDER BY run_id, prediction").to_pylist()
    estimates = collect_records(
        evaluation.approx_excess_return_quantiles(spark, untidy_sample),
        "run_id",
        "prediction",
    )
    for estimate, group in zip(estimates, groups, strict=True):
        assert_quantiles(estimate, np.array(group["excess"]))


def test_quarter_without_picks_falls_back_to_index(spark, tmp_path):
    rows = [
        score(1, "A", 0, True, 0.1, 9.0, 0.04),
        score(1, "B", 0, True, 0.1, 9.0, 0.06),
    ]
    rows.append(score(1, "UNKNOWN", 0, None, 0.9, None))
    picks_df = portfolio.picks_by_quarter(
        spark, write_tables(tmp_path, predictions=rows)
    )
    assert_rows(picks_df, [(1, "2015Q1", 2, [], 0.05, 0.05)])


@pytest.mark.parametrize(
    ("gain", "proceeds", "value"),
    [(0.1, 10756.0175625, 22699.12751859375), (-0.1, 8955.05625, 20902.668609375)],
)
def test_gains_are_taxed_and_losses_are_not(spark, tmp_path, gain, proceeds, value):
    rows = [score(1, "A", quarter, True, 0.9, gain) for quarter in range(5)]
    data_dir = write_tables(tmp_path, predictions=rows, backtest_runs=[run(1)])
    ledger = collect_records(
        portfolio.portfolio_ledger(spark, data_dir).filter("strategy = 'model'"),
        "quarter",
    )
    assert_same(
        [row["book_value"] for row in ledger], [9975, 12967.5, 15960, 18952.5, value]
    )
    assert_same([row["proceeds"] for row in ledger], [0, 0, 0, 0, proceeds])
    assert collect_column(
        portfolio.performance_summary(spark, data_dir), "outperformance"
    ) == [None]


def test_cost_basis_does_not_double_count_gains(spark, tmp_path):
    rows = [score(1, "A", quarter, True, 0.9, 0.1) for quarter in range(9)]
    data_dir = write_tables(
        tmp_path, predictions=rows, backtest_runs=[run(1, 100.0, 0.0, 0.0, 0.0), run(2)]
    )
    predicate = "strategy = 'model' AND quarter = '2017Q1'"
    assert_same(
        collect_column(
            portfolio.portfolio_ledger(spark, data_dir).filter(predicate), "book_value"
        ),
        [131],
    )
    assert_same(
        collect_column(
            portfolio.portfolio_ledger_cost_basis(spark, data_dir).filter(predicate),
            "book_value",
        ),
        [121],
    )
    assert_rows(
        portfolio.performance_summary(spark, data_dir),
        [(1, 9, 9, 100.0, 131.0, 100.0, 1.0, 0.31, 0.0, 31.0)],
    )
