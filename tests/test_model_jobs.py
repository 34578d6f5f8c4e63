"""Test that model jobs recover a synthetic signal on held-out rows: stocks with negative ``price_book`` outperform."""

from dataclasses import replace
from pathlib import Path

import pytest

from quarterlens import Settings
from quarterlens.columns import BACKTEST_FEATURES
from quarterlens.models import forest
from quarterlens.models.forest import Forest
from quarterlens.models.tuning import ParamGrid
from quarterlens.plans import backtests, modelling, portfolio, selection
from quarterlens.plans.backtests import Scenario
from quarterlens.session import map_concurrently
from tests.builders import index_bar, make_keystats_row, make_synthetic_keystats, run
from tests.support import (
    INF,
    assert_rows,
    assert_same,
    collect_column,
    read_rows,
    collect_records,
    write_tables,
)

NUM_COMPANIES = 40
TRAIN_ROWS = 28 * NUM_COMPANIES
TEST_ROWS = 7 * NUM_COMPANIES
SYNTHETIC_KEYSTATS = make_synthetic_keystats(NUM_COMPANIES)
INCOMPLETE_KEYSTATS = [
    make_keystats_row("GAPPY", quarter, price_book=-1.0, revenue_yoy=None)
    for quarter in (0, 34, 36)
]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rows = [
        {**SYNTHETIC_KEYSTATS[0], "cashonhand": INF},
        *SYNTHETIC_KEYSTATS[1:],
        *INCOMPLETE_KEYSTATS,
    ]
    return write_tables(tmp_path_factory.mktemp("planted"), keystats=rows)


@pytest.fixture
def settings(lasting) -> Settings:
    return replace(lasting, trees=20)


def expected_outperformers(quarter: str) -> list[str]:
    return [
        row["ticker"]
        for row in SYNTHETIC_KEYSTATS
        if row["quarter"] == quarter and row["price_book"] < 0
    ]


def test_holdout_scores_are_accurate_and_independent_of_test_labels(
    spark, planted, settings, tmp_path
):
    scores = collect_records(
        modelling.forest_scores(spark, planted, settings), "ticker", "quarter"
    )
    assert len(scores) == TEST_ROWS
    assert sum(row["prediction"] == row["label"] for row in scores) > 0.9 * TEST_ROWS

    rows = read_rows(f"{planted}/keystats.parquet")
    altered = [
        {**row, "fwd_return": -row["fwd_return"]} if row["year"] >= 2022 else row
        for row in reversed(rows)
    ]
    rescored_df = modelling.forest_scores(
        spark, write_tables(tmp_path / "altered", keystats=altered), settings
    )
    assert collect_column(rescored_df, "p1", "ticker", "quarter") == [
        row["p1"] for row in scores
    ]


def test_cross_validation(spark, planted, settings):
    folds = collect_records(
        modelling.cross_validate_forest(spark, planted, settings), "fold"
    )
    assert [fold["fold_rows"] for fold in folds] == [TEST_ROWS // 5] * 5
    assert (
        max(fold["positives"] for fold in folds)
        - min(fold["positives"] for fold in folds)
        <= 1
    )
    assert_same(
        folds[0]["mean_accuracy"], sum(fold["correct"] for fold in folds) / TEST_ROWS
    )
    assert folds[0]["mean_accuracy"] > 0.9


def test_walk_forward_trains_only_on_years_with_known_outcomes(
    spark, settings, tmp_path
):
    rows = [
        make_keystats_row(ticker, 4 * year, fwd_return=float(year == 0))
        for ticker in "AB"
        for year in (0, 1, 2, 4)
    ]
    scores_df = modelling.walk_forward_scores(
        spark, write_tables(tmp_path / "data", keystats=rows), settings
    )
    assert_rows(
        scores_df.select("year", "train_rows").distinct(), [(2017, 2), (2019, 6)]
    )
    assert collect_column(scores_df, "p1", "year")[:2] == [1.0, 1.0]
    assert collect_column(scores_df, "prediction", "year") == [True, True, False, False]


def test_impurity_and_permutation_importance_rank_signal_first(
    spark, planted, settings
):
    by_impurity = collect_records(
        modelling.impurity_importance(spark, planted, settings), "rank"
    )
    assert (by_impurity[0]["feature"], len(by_impurity)) == ("price_book", 47)
    assert_same(sum(row["importance"] for row in by_impurity), 1)

    best, *others = collect_records(
        modelling.permutation_importance(spark, planted, settings), "rank"
    )
    assert (best["feature"], best["test_rows"], len(others)) == (
        "price_book",
        TEST_ROWS,
        7,
    )
    assert_same(best["importance"], sum(best["drops"]) / 5)
    assert best["base_accuracy"] - best["importance"] == pytest.approx(0.5, abs=0.06)
    assert all(abs(row["importance"]) < 0.03 for row in others)


def test_tree_segment_counts_match_split_rules(spark, planted, settings):
    nodes = {
        (row["tree"], row["path"]): row
        for row in collect_records(modelling.tree_segments(spark, planted, settings))
    }
    assert {tree for tree, _ in nodes} == set(range(10)) and max(
        len(path) for _, path in nodes
    ) == 3
    train_rows = [
        {**SYNTHETIC_KEYSTATS[0], "cashonhand": 0.0},
        *(row for row in SYNTHETIC_KEYSTATS[1:] if row["year"] < 2022),
    ]
    for (tree, path), node in nodes.items():
        node_rows = train_rows
        for depth in range(1, len(path)):
            rule = nodes[tree, path[:depth]]
            node_rows = [
                row
                for row in node_rows
                if (row[rule["feature"]] <= rule["threshold"]) == (path[depth] == "L")
            ]
        assert (node["node_rows"], node["positives"]) == (
            len(node_rows),
            sum(row["price_book"] < 0 for row in node_rows),
        )
        assert_same(node["share"], len(node_rows) / TRAIN_ROWS)


def test_feature_sweep_refits_on_top_ranked_features(spark, planted, settings):
    fits = collect_records(
        modelling.feature_sweep(spark, planted, settings, counts=(3, 1)), "n_features"
    )
    assert [fit["features"] for fit in fits] == [
        fits[-1]["features"][:count] for count in (1, 3, 47)
    ]
    assert fits[0]["features"] == ["price_book"] and fits[0]["auc"] > 0.95
    assert {(fit["train_rows"], fit["test_rows"]) for fit in fits} == {
        (TRAIN_ROWS, TEST_ROWS)
    }
    assert (
        len(read_rows(Path(settings.output_dir, "feature_sweep", "confusion_matrix")))
        == 3 * 4
    )


def test_feature_sweep_samples_training_rows_once(
    spark, planted, settings, monkeypatch
):
    capped_settings = replace(settings, trees=3, max_train_rows=500)
    original_sample = forest._sample
    calls = []
    monkeypatch.setattr(
        forest, "_sample", lambda *args: calls.append(args[1]) or original_sample(*args)
    )
    expected = collect_records(
        modelling.feature_sweep(spark, planted, capped_settings, counts=(3,)),
        "n_features",
    )
    assert calls == [TRAIN_ROWS]
    monkeypatch.setattr(modelling, "training_rows", lambda examples, *_: examples)
    assert (
        collect_records(
            modelling.feature_sweep(spark, planted, capped_settings, counts=(3,)),
            "n_features",
        )
        == expected
    )


def test_recursive_feature_elimination_retains_signal_feature(spark, planted, settings):
    subsets = collect_records(
        modelling.recursive_feature_elimination(
            spark, planted, settings, counts=(3, 2, 1)
        ),
        "n_features",
    )
    assert (subsets[0]["features"], subsets[0]["dropped"]) == (["price_book"], None)
    for smaller, larger in zip(subsets, subsets[1:]):
        assert sorted([*smaller["features"], larger["dropped"]]) == larger["features"]
    assert [row for row in subsets if row["is_best"]] == [
        max(subsets, key=lambda row: row["auc"])
    ]


def test_preset_without_signal_is_no_better_than_chance(spark, planted, settings):
    presets = {"blind": ["cashonhand", "market_cap"], "sighted": BACKTEST_FEATURES}
    no_signal, with_signal = collect_records(
        modelling.compare_feature_presets(spark, planted, settings, presets), "preset"
    )
    assert no_signal["auc"] < 0.6 and with_signal["auc"] > 0.9
    assert_same(
        with_signal["mean_excess"],
        (0.25 * with_signal["tp"] - 0.15 * with_signal["fp"])
        / (with_signal["tp"] + with_signal["fp"]),
    )


def test_grid_search_saves_best_model(spark, planted, settings, folder):
    grid = ParamGrid(
        max_depth=(1, 6), min_split=(2, 10**6), min_leaf=(2,), trees=(1, 21)
    )
    results = collect_records(
        modelling.grid_search_forest(spark, planted, settings, grid)
    )
    (best,) = [result for result in results if result["is_best"]]
    assert (
        len(results) == 8
        and best["mean_accuracy"]
        == max(result["mean_accuracy"] for result in results)
        > 0.95
    )
    assert all(
        result["mean_accuracy"] < 0.6
        for result in results
        if result["min_split"] == 10**6
    )
    saved_model = Forest.load(folder / "grid_search_forest/model")
    assert (saved_model.spec.max_depth, saved_model.spec.trees) == (
        best["max_depth"],
        best["trees"],
    )
    assert saved_model.train_rows == TRAIN_ROWS


def test_backtest_matches_ledger_built_from_saved_predictions(
    spark, planted, settings, tmp_path
):
    result_df = backtests.backtest_forest(spark, planted, settings)
    quarters = collect_records(result_df, "quarter")
    assert (
        len(quarters) == 11
        and quarters[-1]["model_value"] > quarters[-1]["index_value"]
    )
    assert all(
        len(set(row["tickers"]) ^ set(expected_outperformers(row["quarter"]))) <= 4
        for row in quarters
    )

    output_dir = Path(settings.output_dir, "backtest_forest")
    assert (
        all(read_rows(table) for table in output_dir.iterdir())
        and len(list(output_dir.iterdir())) == 14
    )
    run_dir = write_tables(
        tmp_path / "run",
        predictions=read_rows(output_dir / "predictions"),
        backtest_runs=[run(1)],
    )
    ledger_df = portfolio.portfolio_ledger(spark, run_dir).filter("strategy = 'model'")
    assert_rows(
        result_df.select("quarter", "model_value"),
        ledger_df.select("quarter", "book_value").collect(),
    )


def test_standard_scenarios(spark, planted, settings):
    results = collect_records(
        backtests.compare_scenarios(spark, planted, settings), "scenario"
    )
    assert [(row["train_rows"], row["test_rows"]) for row in results] == [
        (1120, 280)
    ] * 3 + [(960, 440)]
    assert all(row["auc"] > 0.9 and row["outperformance"] > 0 for row in results)
    assert (
        len(read_rows(Path(settings.output_dir, "compare_scenarios", "predictions")))
        == 3 * 280 + 440
    )


def test_standard_variants_are_predictive_only_with_signal_feature(
    spark, planted, settings
):
    results = {
        row["variant"]: row
        for row in collect_records(
            backtests.compare_forest_variants(spark, planted, settings)
        )
    }
    assert results.keys() == backtests.FOREST_VARIANTS.keys()
    for name, variant in backtests.FOREST_VARIANTS.items():
        if "price_book" in variant.features:
            assert results[name]["auc"] > 0.9 and results[name]["outperformance"] > 0
        else:
            assert results[name]["auc"] < 0.6


def test_variants_support_different_splits_and_features(spark, planted, settings):
    variants = {
        "embargo": Scenario(
            "quarters", embargo_quarters=4, max_depth=2, features=["price_book"]
        ),
        "tail": Scenario(
            "tail", 0.25, max_depth=2, trees=3, features=["price_book", "revenue_yoy"]
        ),
    }
    results_df = backtests.compare_forest_variants(spark, planted, settings, variants)
    assert_rows(
        results_df.select("variant", "train_rows", "test_rows"),
        [("embargo", 960, 280), ("tail", 1050, 350)],
    )


def test_variants_with_same_holdout_reuse_split(spark, planted, settings, monkeypatch):
    original_split = backtests.splits.split_randomly
    test_sizes = []
    monkeypatch.setattr(
        backtests.splits,
        "split_randomly",
        lambda *args: test_sizes.append(args[1]) or original_split(*args),
    )
    variants = {
        f"depth {depth}": Scenario(max_depth=depth, trees=2) for depth in (1, 2)
    }
    results_df = backtests.compare_forest_variants(spark, planted, settings, variants)
    assert collect_column(results_df, "test_rows") == [280, 280] and test_sizes == [0.2]


def test_selection_lists_every_requested_quarter(spark, planted, settings):
    picks_df = selection.select_stocks(spark, planted, settings, ["2024Q1", "2031Q1"])
    populated, empty = collect_records(picks_df, "quarter")
    assert (populated["train_rows"], populated["candidates"]) == (
        TRAIN_ROWS + TEST_ROWS,
        NUM_COMPANIES,
    )
    assert (
        populated["tickers"] == sorted(populated["tickers"])
        and len(set(populated["tickers"]) ^ set(expected_outperformers("2024Q1"))) <= 2
    )
    assert (empty["candidates"], empty["picks"], empty["tickers"]) == (0, 0, [])


def test_replay_computes_one_year_return_across_decade_boundary(
    spark, settings, tmp_path
):
    signal_by_ticker = {"UP": -1.0, "HALTED": -1.0, "UNPRICED": -1.0, "PASSED": 1.0}
    data_dir = write_tables(
        tmp_path / "data",
        keystats=[
            make_keystats_row(ticker, n, price_book=x, fwd_return=-x)
            for ticker, x in signal_by_ticker.items()
            for n in range(20)
        ],
        price_sheets=[
            (1, "Date,UP\n2019-09-30,1\n2020-09-30,99"),
            (
                2,
                "Date,UP,HALTED,PASSED\n2019-09-27,10,10,10\n2020-09-30,16,,1\n2020-10-01,99,99,99",
            ),
        ],
        index_bars=[
            index_bar("2019-09-30", 1.0, close=100.0),
            index_bar("2020-09-29", 2.0, close=105.0),
        ],
    )
    replay_df = selection.replay_selection(
        spark, data_dir, settings, "2019Q3", ["price_book"]
    )
    assert_rows(replay_df, [("2019Q3", 4, ["HALTED", "UNPRICED", "UP"], 0.3, 0.05)])


def test_jobs_return_expected_row_counts_without_training_examples(
    spark, settings, tmp_path
):
    expected_counts = {
        modelling.forest_scores: 0,
        modelling.cross_validate_forest: 5,
        modelling.walk_forward_scores: 0,
        modelling.impurity_importance: 47,
        modelling.permutation_importance: 8,
        modelling.tree_segments: 0,
        modelling.forest_tree_audit: 0,
        modelling.feature_sweep: 11,
        modelling.recursive_feature_elimination: 10,
        modelling.compare_feature_presets: 4,
        modelling.grid_search_forest: 81,
        backtests.backtest_forest: 0,
        backtests.compare_scenarios: 4,
        backtests.challenger_models: 0,
        selection.select_stocks: 4,
        selection.explain_picks: 0,
        selection.replay_selection: 1,
    }
    data_dir = write_tables(tmp_path / "data", keystats=INCOMPLETE_KEYSTATS)
    assert map_concurrently(
        spark,
        lambda job: len(job(spark, data_dir, settings).collect()),
        expected_counts,
    ) == list(expected_counts.values())
