"""Tests for forests whose trees are too large for MLlib. All test data is synthetic."""

import threading
from dataclasses import replace

import numpy as np
import pytest

from quarterlens.models.forest import (
    Forest,
    ForestSpec,
    fit_forest,
    fit_leaf_sizes,
    training_rows,
)
from quarterlens.models.growing import grow_trees
from quarterlens.models.node_tables import LEAF
from quarterlens.models.trees import collect_forest_nodes
from quarterlens.models.tuning import ParamGrid, evaluate_pruned_forests, search_grid
from quarterlens.plans.backtests import STANDARD_SCENARIOS, Scenario, compare_scenarios
from quarterlens.streaming.runner import build_append_writer, run_available_now
from tests.builders import make_synthetic_keystats
from tests.exact_forest import fit_predict_exact_forest
from tests.support import (
    assert_rows,
    assert_same,
    collect_column,
    collect_records,
    write_tables,
)
from tests.test_forest import FEATURES, predict_probabilities, reference_forest_predict

SPEC = ForestSpec(trees=30, max_depth=14, min_leaf=2, min_split=5)


def make_examples(spark, start_id: int, num_rows: int):
    features = (f"hash(id, {i}) / 2e9 AS {name}" for i, name in enumerate(FEATURES))
    df = spark.range(start_id, start_id + num_rows).selectExpr(
        "string(id) AS ticker", "'2020Q1' AS quarter", *features
    )
    return df.selectExpr(
        "*",
        f"{FEATURES[0]} + {FEATURES[1]} * {FEATURES[2]} > hash(ticker) / 3e9 AS label",
    )


@pytest.fixture(scope="module")
def split(spark):
    return make_examples(spark, 0, 9000), make_examples(spark, 9000, 200)


@pytest.fixture(scope="module")
def forest(split) -> Forest:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("quarterlens.models.forest.RandomForestRegressor", None)
        return fit_forest(split[0], FEATURES, SPEC)


def test_large_trees_respect_limits_and_match_reference_traversal(spark, forest, split):
    nodes = collect_forest_nodes(spark, forest)
    is_split = nodes.feature != LEAF
    assert (len(nodes.roots), nodes.samples.min(), nodes.samples[is_split].min()) == (
        30,
        2,
        5,
    )
    assert list(nodes.samples[nodes.roots]) == pytest.approx([9000] * 30, rel=0.05)
    assert (
        nodes.samples[nodes.left[is_split]] + nodes.samples[nodes.right[is_split]]
        == nodes.samples[is_split]
    ).all()
    rows = collect_records(split[1], "ticker", "quarter")
    assert_same(
        predict_probabilities(forest, split[1]),
        [reference_forest_predict(nodes, row, 14, 5, 30) for row in rows],
    )


def test_large_trees_are_close_to_reference_forest(split):
    train, test = (df.orderBy("ticker").toArrow().to_pandas() for df in split)
    params = {"trees": 100, "max_depth": 14, "min_leaf": 1, "min_split": 200}
    x_train = train[FEATURES].to_numpy()
    x_test = test[FEATURES].to_numpy()
    expected, importances = fit_predict_exact_forest(
        x_train, train["label"].to_numpy(), x_test, **params
    )
    forest = fit_forest(split[0], FEATURES, ForestSpec(**params))
    assert (
        not forest.groves
        and np.abs(predict_probabilities(forest, split[1]) - expected).mean() < 0.03
    )
    assert forest.importances() == pytest.approx(
        dict(zip(FEATURES, importances)), abs=0.02
    )


def test_trees_are_independent_of_task_size_and_partitioning(spark, split, monkeypatch):
    spec = replace(SPEC, trees=3)
    expected = collect_forest_nodes(spark, fit_forest(split[0], FEATURES, spec))
    monkeypatch.setattr("quarterlens.models.growing._BRANCH_ROWS", 2000)
    monkeypatch.setattr("quarterlens.models.growing._BLOCK_ROWS", 2500)
    actual = collect_forest_nodes(
        spark, fit_forest(split[0].repartition(3), FEATURES, spec)
    )
    assert all(map(np.array_equal, expected, actual))


def test_large_node_without_valid_split_becomes_leaf(spark, split, monkeypatch):
    monkeypatch.setattr("quarterlens.models.growing._BRANCH_ROWS", 2000)
    forest = fit_forest(
        split[0].selectExpr("*", "1 AS flat"), ["flat"], replace(SPEC, trees=2)
    )
    assert list(collect_forest_nodes(spark, forest).p1) == pytest.approx(
        [0.5, 0.5], abs=0.03
    )
    assert forest.importances() == {"flat": 0.0}


def test_duplicate_and_null_keys_do_not_affect_scores(forest, split):
    null_key_df = split[1].selectExpr("string(NULL) AS ticker", *split[1].columns[1:])
    scores = collect_column(forest.score(null_key_df.union(null_key_df)), "p1", "p1")
    assert scores == sorted(2 * predict_probabilities(forest, split[1]))


def test_saved_large_forest_streaming_scores_match_batch(spark, forest, split, folder):
    forest.save(folder / "model")
    split[1].write.parquet((folder / "rows").path)
    stream_df = spark.readStream.schema(split[1].schema).parquet((folder / "rows").path)
    run_available_now(
        folder,
        scores=build_append_writer(
            Forest.load(folder / "model").score(stream_df), folder / "scores"
        ),
    )
    assert_rows(
        spark.read.parquet((folder / "scores").path), forest.score(split[1]).collect()
    )


def test_unpruned_scenarios_train_on_all_rows_without_mllib(
    spark, tmp_path, lasting, monkeypatch
):
    monkeypatch.setattr("quarterlens.models.forest.RandomForestRegressor", None)
    data_dir = write_tables(tmp_path, keystats=make_synthetic_keystats(200))
    unpruned = {n: STANDARD_SCENARIOS[n] for n in (1, 2)}
    results = collect_records(
        compare_scenarios(spark, data_dir, replace(lasting, trees=20), unpruned)
    )
    assert [(row["train_rows"], row["test_rows"]) for row in results] == [
        (5600, 1400)
    ] * 2
    assert all(row["auc"] > 0.9 and row["outperformance"] > 0 for row in results)


def test_grid_is_evaluated_on_large_forest_without_saving_it(
    spark, forest, split, monkeypatch
):
    nodes = collect_forest_nodes(spark, forest)
    rows = collect_records(split[1])
    monkeypatch.setattr(Forest, "save", None)
    results = evaluate_pruned_forests(
        forest, split[1], ParamGrid((3, 14), (5, 400), (2,), (7, 30))
    ).collect()
    assert len(results) == 8
    for *params, accuracy in results:
        assert_same(
            accuracy,
            np.mean(
                [
                    (reference_forest_predict(nodes, row, *params) > 0.5 + 1e-12)
                    == row["label"]
                    for row in rows
                ]
            ),
        )


@pytest.mark.parametrize("branch_rows", [65_536, 2000])
def test_fit_leaf_sizes_matches_separate_fits(spark, split, monkeypatch, branch_rows):
    # A minimum leaf size of 45% of the rows diverges from the other sizes near the root.
    spec = replace(SPEC, trees=3)
    leaf_sizes = (4, 1, 0.45, 2)
    separate_fits = [
        fit_forest(split[0], FEATURES, replace(spec, min_leaf=size))
        for size in leaf_sizes
    ]
    monkeypatch.setattr("quarterlens.models.growing._BRANCH_ROWS", branch_rows)
    monkeypatch.setattr("quarterlens.models.growing._DRAWS_PER_TASK", 7000)
    joint_fits = fit_leaf_sizes(
        training_rows(split[0], FEATURES, spec), FEATURES, spec, leaf_sizes
    )
    for expected, actual in zip(separate_fits, joint_fits, strict=True):
        assert actual.spec == expected.spec
        assert (
            actual.grown.orderBy("tree").collect()
            == expected.grown.orderBy("tree").collect()
        )


def test_large_node_below_min_split_becomes_leaf(spark, split, monkeypatch):
    monkeypatch.setattr("quarterlens.models.growing._BRANCH_ROWS", 2000)
    nodes = collect_forest_nodes(
        spark, fit_forest(split[0], FEATURES, replace(SPEC, trees=2, min_split=8000))
    )
    assert list(nodes.feature != LEAF) == list(nodes.samples >= 8000)


def test_grid_search_trains_once_per_fold_for_all_leaf_sizes(split, monkeypatch):
    row_counts = []

    def spy_grow_trees(df, num_rows, *args):
        row_counts.append(num_rows)
        return grow_trees(df, num_rows, *args)

    monkeypatch.setattr("quarterlens.models.forest.grow_trees", spy_grow_trees)
    train_df = split[0].selectExpr("*", "DATE'2020-03-31' AS date")
    accuracies = search_grid(
        train_df, FEATURES, ParamGrid((10,), (2,), (1, 2, 4), (6,)), SPEC
    )
    assert row_counts == [6000] * 3
    assert len(set(accuracies.values())) == 3 and min(accuracies.values()) > 0.7


def test_scenario_fit_is_not_blocked_by_another_holdout_split(
    spark, tmp_path, lasting, monkeypatch
):
    fit_started = threading.Event()

    def blocking_split(scenario, *args, original=Scenario.train_and_test):
        assert scenario.split != "random" or fit_started.wait(120)
        return original(scenario, *args)

    def signal_and_fit(scenario, *args, original=Scenario.fit_on):
        fit_started.set()
        return original(scenario, *args)

    monkeypatch.setattr(Scenario, "train_and_test", blocking_split)
    monkeypatch.setattr(Scenario, "fit_on", signal_and_fit)
    scenarios = {
        1: Scenario("random", max_depth=2),
        2: Scenario("quarters", 0.4, max_depth=2),
    }
    data_dir = write_tables(tmp_path, keystats=make_synthetic_keystats(20))
    results = collect_records(
        compare_scenarios(spark, data_dir, replace(lasting, trees=2), scenarios),
        "scenario",
    )
    assert [(row["train_rows"], row["test_rows"]) for row in results] == [
        (560, 140),
        (420, 280),
    ]
