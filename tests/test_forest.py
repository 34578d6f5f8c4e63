"""Tests for the random forest: parity with a reference implementation and invariants that the jobs rely on."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from quarterlens.columns import BACKTEST_FEATURES
from quarterlens.models.explain import with_shuffled_values
from quarterlens.models.forest import Forest, ForestSpec, fit_forest
from quarterlens.models.node_tables import LEAF
from quarterlens.models.trees import collect_forest_nodes
from quarterlens.models.tuning import ParamGrid, evaluate_pruned_forests
from quarterlens.plans.inputs import read_train_and_test, build_tuned_spec
from quarterlens.plans.modelling import forest_tree_audit, grid_search_forest
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.storage import shared_folder
from tests.exact_forest import fit_predict_exact_forest
from tests.support import assert_rows, assert_same, collect_column, collect_records

FEATURES = list(BACKTEST_FEATURES)
SMALL_SPEC = ForestSpec(trees=5)


@pytest.fixture(scope="module")
def split(spark, sample):
    return read_train_and_test(spark, sample, DEFAULTS, FEATURES)


@pytest.fixture(scope="module")
def deep_forest(split) -> Forest:
    """Fit a forest as two sub-forests to exercise the batching used for deeper trees."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("quarterlens.models.forest._GROVE_LEAVES", 1)
        return fit_forest(
            split[0],
            FEATURES,
            ForestSpec(trees=31, max_depth=9, min_leaf=1, min_split=2),
        )


def predict_probabilities(forest: Forest, df) -> list[float]:
    return collect_column(forest.score(df), "p1", "ticker", "quarter")


def reference_forest_predict(
    nodes, row: dict, max_depth: int, min_split: int, num_trees: int
) -> float:
    tree_predictions = []
    for node in nodes.roots[:num_trees]:
        for _ in range(max_depth):
            if nodes.feature[node] != LEAF and nodes.samples[node] >= min_split:
                goes_left = row[FEATURES[nodes.feature[node]]] <= nodes.threshold[node]
                node = nodes.left[node] if goes_left else nodes.right[node]
        tree_predictions.append(nodes.p1[node])
    return float(np.mean(tree_predictions))


def test_scores_and_importances_are_close_to_reference_forest(split):
    train, test = (
        df.orderBy("ticker", "quarter").toArrow().to_pandas() for df in split
    )
    # Two 100-tree reference forests already differ by 0.025, so a stable baseline needs many more trees.
    x_train = train[FEATURES].to_numpy()
    x_test = test[FEATURES].to_numpy()
    expected, importances = fit_predict_exact_forest(
        x_train, train["label"].to_numpy(), x_test, trees=1000
    )
    forest = fit_forest(split[0], FEATURES)
    actual = np.array(predict_probabilities(forest, split[1]))
    assert np.abs(actual - expected).mean() < 0.03
    assert ((actual > 0.5) == (expected > 0.5)).mean() > 0.9
    assert [forest.importances()[name] for name in FEATURES] == pytest.approx(
        list(importances), abs=0.05
    )


def test_fit_is_independent_of_partitioning_and_row_order(split):
    train_df, test_df = split
    repartitioned_df = train_df.repartition(3).sortWithinPartitions("price_book")
    assert predict_probabilities(
        fit_forest(train_df, FEATURES, SMALL_SPEC), test_df
    ) == predict_probabilities(
        fit_forest(repartitioned_df, FEATURES, SMALL_SPEC), test_df
    )


@pytest.mark.parametrize(
    ("kept", "p1"), [("label", 1.0), ("NOT label", 0.0), ("false", 0.0)]
)
def test_single_class_or_empty_training_set_gives_constant_scores(split, kept, p1):
    forest = fit_forest(split[0].where(kept), FEATURES, SMALL_SPEC)
    assert set(predict_probabilities(forest, split[1])) == {p1}
    assert set(forest.importances().values()) == {0.0}


def test_min_leaf_accepts_fraction_of_rows(spark, split):
    forest = fit_forest(
        split[0],
        FEATURES,
        ForestSpec(trees=3, max_depth=None, min_leaf=0.1, min_split=2),
    )
    assert collect_forest_nodes(spark, forest).samples.min() >= 0.1 * forest.train_rows


def make_noisy_examples(spark, num_rows: int):
    features = (f"double(hash(id, {i})) AS {name}" for i, name in enumerate(FEATURES))
    keys = ("string(id) AS ticker", "'2020Q1' AS quarter")
    return spark.range(num_rows).selectExpr(*keys, "id % 97 = 0 AS label", *features)


def test_unpruned_trees_keep_single_row_leaves_on_large_input(spark):
    spec = ForestSpec(trees=1, max_depth=None, min_leaf=1, min_split=2, partitions=4)
    assert (
        collect_forest_nodes(
            spark, fit_forest(make_noisy_examples(spark, 70_000), FEATURES, spec)
        ).samples.min()
        == 1
    )


def test_max_train_rows_samples_deterministically_but_counts_and_scores_all_rows(spark):
    examples_df = make_noisy_examples(spark, 20_000)
    spec = ForestSpec(trees=3, max_train_rows=1000)
    forest, refitted_forest = (
        fit_forest(df, FEATURES, spec)
        for df in (examples_df, examples_df.repartition(3))
    )
    nodes = collect_forest_nodes(spark, forest)
    assert forest.train_rows == 20_000 and list(
        nodes.samples[nodes.roots]
    ) == pytest.approx([1000] * 3, rel=0.15)
    scores = predict_probabilities(forest, examples_df)
    assert len(scores) == 20_000 and scores == predict_probabilities(
        refitted_forest, examples_df
    )


def test_tuned_forest_has_min_leaf_size_of_two(spark, split):
    assert (
        collect_forest_nodes(
            spark, fit_forest(split[0], FEATURES, ForestSpec(trees=20))
        ).samples.min()
        == 2
    )


def test_tuned_forest_has_min_split_size_of_five(spark, split):
    tuned, unpruned = (
        fit_forest(split[0], FEATURES, ForestSpec(min_split=size)) for size in (5, 4)
    )
    tuned_nodes, unpruned_nodes = (
        collect_forest_nodes(spark, forest) for forest in (tuned, unpruned)
    )
    assert [
        nodes.samples[nodes.feature != LEAF].min()
        for nodes in (tuned_nodes, unpruned_nodes)
    ] == [5, 4]
    rows = collect_records(split[0], "ticker", "quarter")
    assert_same(
        predict_probabilities(tuned, split[0]),
        [reference_forest_predict(unpruned_nodes, row, 5, 5, 100) for row in rows],
    )
    assert predict_probabilities(tuned, split[0]) != predict_probabilities(
        unpruned, split[0]
    )
    assert tuned.importances() != unpruned.importances()


@pytest.mark.parametrize(
    ("spec", "steps"),
    [
        (replace(SMALL_SPEC, min_split=4), []),
        (replace(SMALL_SPEC, max_depth=1), ["write"]),
        (replace(SMALL_SPEC, min_split=300), ["write", "read"]),
    ],
    ids=["implied by the leaves", "nothing to cut", "cut"],
)
def test_pruning_saves_at_most_once_and_reloads_only_changed_models(
    split, monkeypatch, spec, steps
):
    calls = []

    def make_spy(name: str):
        original = getattr(RandomForestRegressionModel, name)
        return lambda *args: calls.append(name) or original(*args)

    for name in ("write", "read"):
        monkeypatch.setattr(RandomForestRegressionModel, name, make_spy(name))
    fit_forest(split[0], FEATURES, spec)
    assert calls == steps


def test_higher_max_bins_gives_finer_threshold(spark):
    keys = ("string(id) AS ticker", "'2020Q1' AS quarter")
    examples_df = spark.range(6000).selectExpr(
        *keys, "double(id % 300) AS x", "id % 300 > 41 AS label"
    )
    specs = (
        replace(build_tuned_spec(Settings(trees=3, max_bins=bins)), max_depth=1)
        for bins in (32, 300)
    )
    coarse, fine = (
        collect_forest_nodes(spark, fit_forest(examples_df, ["x"], spec))
        for spec in specs
    )
    assert set(fine.threshold[fine.roots]) == {41.5} and 41.5 not in coarse.threshold


def test_audit_reports_stats_for_every_saved_tree(spark, sample, lasting, folder):
    audit_df = forest_tree_audit(spark, sample, lasting)
    nodes = collect_forest_nodes(spark, Forest.load(folder / "forest_tree_audit/model"))
    expected = []
    for tree, node_ids in enumerate(
        np.split(np.arange(len(nodes.p1)), nodes.roots[1:])
    ):
        splits = node_ids[nodes.feature[node_ids] != LEAF]
        leaves = node_ids[nodes.feature[node_ids] == LEAF]
        counts = (
            nodes.samples[node_ids[0]],
            len(leaves),
            np.isin(nodes.p1[leaves], (0, 1)).sum(),
        )
        min_samples = (nodes.samples[splits].min(), nodes.samples[leaves].min())
        expected.append((tree, *counts, len(set(nodes.feature[splits])), *min_samples))
    assert_rows(audit_df, expected)
    assert len(expected) == 100 and min(collect_column(audit_df, "smallest_split")) == 5


def test_saved_best_model_matches_validated_pruned_forest(
    spark, sample, split, lasting, folder
):
    grid = ParamGrid(max_depth=(8,), min_split=(10,), min_leaf=(1,), trees=(9,))
    grid_search_forest(spark, sample, lasting, grid)
    best_model = Forest.load(folder / "grid_search_forest/model")
    unpruned_nodes = collect_forest_nodes(
        spark, fit_forest(split[0], FEATURES, ForestSpec(9, 8, min_leaf=1, min_split=2))
    )
    rows = collect_records(split[1], "ticker", "quarter")
    pruned, unpruned = (
        [reference_forest_predict(unpruned_nodes, row, 8, min_split, 9) for row in rows]
        for min_split in (10, 2)
    )
    assert_same(predict_probabilities(best_model, split[1]), pruned)
    assert pruned != unpruned and (
        best_model.spec.min_split,
        best_model.spec.min_leaf,
    ) == (10, 1)
    assert not [
        name for name in shared_folder(spark).names() if name.startswith("nodes-")
    ]


def test_load_returns_latest_saved_forest_with_its_features(deep_forest, split, folder):
    assert not Forest.is_saved(folder)
    Forest(("other",), SMALL_SPEC, 0, ()).save(folder)
    deep_forest.save(folder)
    loaded = Forest.load(folder)
    assert (loaded.features, loaded.spec, len(loaded.groves)) == (
        BACKTEST_FEATURES,
        deep_forest.spec,
        2,
    )
    assert predict_probabilities(loaded, split[1]) == predict_probabilities(
        deep_forest, split[1]
    )


@pytest.mark.parametrize(("trees", "block_rows"), [(25, 50_000), (4, 100)])
def test_pruned_forest_accuracy_matches_reference_traversal(
    spark, deep_forest, split, monkeypatch, trees, block_rows
):
    monkeypatch.setattr("quarterlens.models.trees._TREES_PER_TASK", trees)
    monkeypatch.setattr("quarterlens.models.trees._ROWS_PER_TASK", block_rows)
    nodes = collect_forest_nodes(spark, deep_forest)
    rows = collect_records(split[1], "ticker", "quarter")
    assert_same(
        [reference_forest_predict(nodes, row, 9, 2, 31) for row in rows],
        predict_probabilities(deep_forest, split[1]),
    )
    results = evaluate_pruned_forests(
        deep_forest, split[1], ParamGrid((2, 9), (2, 40), (1,), (7, 31))
    ).collect()
    assert len(results) == 8
    for *params, accuracy in results:
        assert_same(
            accuracy,
            np.mean(
                [
                    (reference_forest_predict(nodes, row, *params) > 0.5)
                    == row["label"]
                    for row in rows
                ]
            ),
        )


def test_pruned_forest_evaluation_does_not_collect_or_broadcast_nodes(
    spark, deep_forest, split, monkeypatch
):
    df_class, collected = type(split[1]), []

    def spy_collect(df, original=df_class.collect):
        collected.append(original(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", spy_collect)
    for target, name in (
        (df_class, "toArrow"),
        (df_class, "toPandas"),
        (type(spark.sparkContext), "broadcast"),
    ):
        monkeypatch.setattr(target, name, None)
    evaluate_pruned_forests(deep_forest, split[1], ParamGrid())
    assert list(map(len, collected)) == [1]


def test_each_repeat_is_a_distinct_permutation_of_all_rows(spark):
    df = spark.range(200).selectExpr(
        "string(id) AS ticker", "'2020Q1' AS quarter", "id AS x"
    )
    shuffled = collect_records(with_shuffled_values(df, ["x"], repeats=3, seed=1))
    for repeat in (1, 2, 3):
        pairs = [
            (row["x"], row["donated"]["x"])
            for row in shuffled
            if row["repeat"] == repeat
        ]
        assert [sorted(values) for values in zip(*pairs)] == [list(range(200))] * 2
        assert abs(np.corrcoef(*zip(*pairs))[0, 1]) < 0.25
    assert len(Counter((row["x"], row["donated"]["x"]) for row in shuffled)) > 580
