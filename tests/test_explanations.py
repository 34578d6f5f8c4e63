"""Tests for Shapley values and challenger models against reference implementations and held-out data."""

import math
from dataclasses import replace
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from quarterlens.columns import BACKTEST_FEATURES, SELECTION_FEATURES
from quarterlens.models.forest import ForestSpec, fit_forest
from quarterlens.models.node_tables import LEAF
from quarterlens.models.shapley import compute_contributions
from quarterlens.models.trees import collect_forest_nodes, node_table
from quarterlens.plans import backtests, modelling, selection
from quarterlens.plans.inputs import read_examples, read_train_and_test
from quarterlens.settings import DEFAULTS
from tests.builders import make_keystats_row, make_synthetic_keystats
from tests.support import (
    assert_rows,
    assert_same,
    collect_column,
    read_rows,
    collect_records,
    write_tables,
)


def brute_force_shapley(nodes, values: list[float]) -> list[tuple[float, float]]:
    """Return (Shapley value, baseline) for each feature by enumerating all feature subsets."""

    def expected_prediction(node: int, coalition: frozenset) -> float:
        if nodes.feature[node] == LEAF:
            return nodes.p1[node]
        children = nodes.left[node], nodes.right[node]
        if nodes.feature[node] in coalition:
            return expected_prediction(
                children[int(values[nodes.feature[node]] > nodes.threshold[node])],
                coalition,
            )
        return (
            sum(
                nodes.samples[child] * expected_prediction(child, coalition)
                for child in children
            )
            / nodes.samples[node]
        )

    @cache
    def payoff(coalition: frozenset) -> float:
        return float(
            np.mean([expected_prediction(root, coalition) for root in nodes.roots])
        )

    def shapley_value(feature: int) -> float:
        others = set(range(len(values))) - {feature}
        coalitions = [
            frozenset(subset)
            for size in range(len(values))
            for subset in combinations(others, size)
        ]
        return sum(
            (payoff(s | {feature}) - payoff(s)) / math.comb(len(others), len(s))
            for s in coalitions
        ) / len(values)

    return [
        (shapley_value(feature), payoff(frozenset())) for feature in range(len(values))
    ]


def reference_logistic_regression(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression (C=1) with Newton's method and return test probabilities."""
    scaled = ((rows - train.mean(axis=0)) / train.std(axis=0) for rows in (train, test))
    x_train, x_test = (np.column_stack([rows, np.ones(len(rows))]) for rows in scaled)
    weights = np.zeros(x_train.shape[1])
    penalty = np.diag([*[1.0] * train.shape[1], 0.0])
    for _ in range(50):
        p1 = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * p1 * (1 - p1)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (p1 - labels) + penalty @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))


@pytest.mark.parametrize(("depth", "kept"), [(2, "true"), (9, "true"), (3, "label")])
def test_contributions_match_brute_force_shapley(spark, sample, depth, kept):
    features = [*BACKTEST_FEATURES[:4], "close_above_ma15"]
    train_df, test_df = read_train_and_test(spark, sample, DEFAULTS, features)
    forest = fit_forest(
        train_df.where(kept),
        features,
        ForestSpec(trees=3, max_depth=depth, min_split=30),
    )
    input_df = test_df.orderBy("ticker", "quarter").limit(12)
    node_arrays = collect_forest_nodes(spark, forest)
    expected = [
        (row["ticker"], row["quarter"], name, float(row[name]), *attribution)
        for row in collect_records(input_df)
        for name, attribution in zip(
            features, brute_force_shapley(node_arrays, [row[name] for name in features])
        )
    ]
    with node_table(spark, forest) as nodes:
        actual_df = compute_contributions(nodes, forest, input_df)
        assert_rows(
            actual_df.select(
                "ticker", "quarter", "feature", "value", "contribution", "baseline"
            ),
            expected,
        )


def test_contributions_sum_to_stock_selection_scores(spark, untidy_sample):
    explanations = selection.explain_picks(spark, untidy_sample).toArrow().to_pandas()
    candidates = explanations.groupby(["quarter", "ticker"])
    assert set(candidates["feature"].agg(frozenset)) == {frozenset(SELECTION_FEATURES)}
    residuals = (
        candidates["baseline"].first()
        + candidates["contribution"].sum()
        - candidates["p1"].first()
    )
    assert residuals.abs().max() < 1e-9
    (baseline,) = set(explanations["baseline"])
    assert baseline == pytest.approx(
        np.mean(collect_column(read_examples(spark, untidy_sample, DEFAULTS), "label")),
        abs=0.01,
    )
    for row in collect_records(selection.select_stocks(spark, untidy_sample)):
        quarter_pdf = explanations[explanations["quarter"] == row["quarter"]]
        assert (
            len(quarter_pdf),
            sorted(set(quarter_pdf["ticker"][quarter_pdf["picked"]])),
        ) == (9 * row["candidates"], row["tickers"])


def test_challenger_scores_and_metrics_match_reference_models(spark, sample, lasting):
    scores = (
        backtests.challenger_models(spark, sample, lasting)
        .orderBy("ticker", "quarter")
        .toArrow()
        .to_pandas()
    )
    features = list(BACKTEST_FEATURES)
    split = read_train_and_test(spark, sample, DEFAULTS, features)
    train, test = (
        df.orderBy("ticker", "quarter").toArrow().to_pandas() for df in split
    )
    expected = reference_logistic_regression(
        train[features].to_numpy(), train["label"].to_numpy(), test[features].to_numpy()
    )
    assert np.abs(scores["logistic_p1"] - expected).max() < 1e-3 and set(
        scores["train_rows"]
    ) == {len(train)}
    assert_same(
        list(scores["forest_p1"]),
        collect_column(
            modelling.forest_scores(spark, sample), "p1", "ticker", "quarter"
        ),
    )

    comparison = {
        row["model"]: row
        for row in read_rows(Path(lasting.output_dir, "challenger_models/comparison"))
    }
    for name in backtests.CANDIDATE_MODELS:
        picked = scores[f"{name}_p1"] > 0.5
        metrics = (
            picked.sum(),
            (picked == scores["label"]).mean(),
            scores["label"][picked].sum() / max(picked.sum(), 1),
        )
        assert [
            comparison[name][metric] for metric in ("trades", "accuracy", "precision")
        ] == pytest.approx(metrics)
    (scenario,) = collect_records(
        backtests.compare_scenarios(
            spark, sample, scenarios={3: backtests.STANDARD_SCENARIOS[3]}
        )
    )
    assert_same(
        *(
            [row["auc"], row["outperformance"]]
            for row in (comparison["forest"], scenario)
        )
    )


def test_network_learns_nonlinear_boundary_and_no_model_leaks_test_data(
    spark, lasting, tmp_path
):
    def run_challengers(name: str, rows: list[dict]) -> list[dict]:
        data_dir = write_tables(tmp_path / name, keystats=rows)
        return collect_records(
            backtests.challenger_models(spark, data_dir, replace(lasting, trees=5)),
            "ticker",
            "quarter",
        )

    synthetic_rows = make_synthetic_keystats()
    rows = [
        {**row, "fwd_return": float(abs(row["price_book"]) < 0.67), "cashonhand": 0.1}
        for row in synthetic_rows
    ]
    scores = run_challengers("plain", rows)
    logistic_accuracy, network_accuracy = (
        np.mean([(row[name] > 0.5) == row["label"] for row in scores])
        for name in ("logistic_p1", "network_p1")
    )
    assert logistic_accuracy < 0.7 and network_accuracy > 0.9
    *inliers, outlier = run_challengers(
        "outlier",
        [*reversed(rows), make_keystats_row("Z", 34, price_book=1e9, cashonhand=-1e9)],
    )
    assert inliers == scores and 0 <= outlier["network_p1"] <= 1


def test_challenger_models_return_no_rows_for_single_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, keystats=[make_keystats_row("A", quarter) for quarter in range(10)]
    )
    assert backtests.challenger_models(spark, data_dir).collect() == []
