"""Backtests: train a random forest, buy its picks from the test set and benchmark them against the index.

Reports are priced at their own quarter end, before they were published, and the last training
outcomes overlap the test period. This look-ahead bias makes the results optimistic.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import (
    BACKTEST_FEATURES,
    FEATURES,
    INTUITIVE_FEATURES,
    SELECTION_FEATURES,
)
from quarterlens.functions import with_sql_columns, double, aggregate_by
from quarterlens.models import explain
from quarterlens.models.challengers import ScalingStats, fit_logistic, fit_network
from quarterlens.models.forest import Forest, fit_forest
from quarterlens.models.validation import cross_validate
from quarterlens.operators import evaluation, ledger, picks, splits
from quarterlens.operators.examples import EXAMPLE_KEY
from quarterlens.plans.inputs import (
    LONG_TEST_SIZE,
    TEST_SIZE,
    prepare_model_input,
    read_examples,
    read_train_and_test,
    build_tuned_spec,
)
from quarterlens.session import run_concurrently, map_concurrently
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.stages import store, materialize_tables, write_stage
from quarterlens.sources.storage import Location, job_folder
from quarterlens.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class Scenario:
    """A backtest's train/test split and forest hyperparameters. The defaults apply no pruning.

    ``split`` holds out the latest ``quarters``, a ``random`` sample of rows, or the ``tail`` of the
    rows in chronological order. ``trees`` overrides the number of trees in the settings.
    """

    split: Literal["quarters", "random", "tail"] = "random"
    test_size: float = TEST_SIZE
    max_depth: int | None = None
    min_leaf: float = 1
    min_split: int = 2
    trees: int | None = None
    features: Sequence[str] = BACKTEST_FEATURES
    embargo_quarters: int = 0

    @property
    def holdout(self) -> tuple[str, float, int]:
        """The split parameters. Scenarios with equal values share the same training and test sets."""
        return self.split, self.test_size, self.embargo_quarters

    def fit(self, examples: DataFrame, settings: Settings) -> tuple[Forest, DataFrame]:
        """Fit a forest on this scenario's training set and return it with the test set."""
        train, test = self.train_and_test(examples, settings)
        return self.fit_on(train, settings), test

    def train_and_test(
        self, examples: DataFrame, settings: Settings
    ) -> tuple[DataFrame, DataFrame]:
        """Split the examples into this scenario's training and test sets."""
        splitters = {
            "quarters": lambda: splits.split_chronologically(
                examples, self.test_size, self.embargo_quarters
            ),
            "random": lambda: splits.split_randomly(
                examples, self.test_size, settings.seed
            ),
            "tail": lambda: splits.split_off_tail(examples, self.test_size),
        }
        train, test = splits.train_and_test(splitters[self.split]())
        return train, test.select(*examples.columns)

    def fit_on(self, train: DataFrame, settings: Settings) -> Forest:
        """Fit this scenario's forest on all rows of ``train``."""
        pruning_params = {
            "max_depth": self.max_depth,
            "min_leaf": self.min_leaf,
            "min_split": self.min_split,
        }
        spec = replace(
            build_tuned_spec(settings),
            trees=self.trees or settings.trees,
            **pruning_params,
        )
        return fit_forest(train, self.features, spec)


STANDARD_SCENARIOS = {
    1: Scenario("random"),
    2: Scenario("quarters"),
    3: Scenario("quarters", max_depth=5, min_leaf=2, min_split=5),
    4: Scenario("quarters", LONG_TEST_SIZE, max_depth=5, min_leaf=2, min_split=5),
}

# Variants of scenario 1, one change at a time: a depth limit, fewer trees, larger leaves or different features.
FOREST_VARIANTS = {
    "depth 3": Scenario(max_depth=3),
    "depth 4": Scenario(max_depth=4),
    "depth 6": Scenario(max_depth=6),
    "25 trees": Scenario(trees=25),
    "leaves of 1%": Scenario(min_leaf=0.01),
    "intuitive features, depth 5": Scenario(features=INTUITIVE_FEATURES, max_depth=5),
    "intuitive features": Scenario(features=INTUITIVE_FEATURES),
    "selection features": Scenario(features=SELECTION_FEATURES),
}

# The models compared by :func:`challenger_models`.
CANDIDATE_MODELS = ("forest", "logistic", "network")


def backtest_forest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scenario: Scenario = STANDARD_SCENARIOS[4],
) -> DataFrame:
    """Train on early quarters, pick stocks in later ones and track that portfolio against the index.

    Returns the picks, returns and book values per test quarter. Writes the scored rows as
    ``predictions`` and a table for each report on model quality, feature importance and performance.
    """
    output_dir = job_folder(spark, "backtest_forest", settings)
    forest, test = scenario.fit(
        prepare_model_input(
            read_examples(spark, data_dir, settings), scenario.features
        ),
        settings,
    )
    scored = store(
        with_sql_columns(forest.score(test), run_id="1L"), output_dir / "predictions"
    )
    outcome_counts = evaluation.count_outcomes(scored)
    returns = _build_ledger_input(scored, settings)
    reports = materialize_tables(
        output_dir,
        cross_validation=lambda: cross_validate(test, forest.features, forest.spec),
        top_by_permutation=lambda: explain.top_features(
            explain.rank_by_permutation(forest, test)
        ),
        top_by_impurity=lambda: explain.top_features(
            explain.rank_by_impurity(spark, forest)
        ),
        confusion_matrix=lambda: evaluation.build_confusion_matrix(outcome_counts),
        class_report=lambda: evaluation.compute_class_metrics(outcome_counts),
        roc_curve=lambda: evaluation.compute_roc_points(scored),
        roc_auc=lambda: evaluation.compute_roc_auc(scored),
        score_histogram=lambda: evaluation.compute_score_histogram(scored),
        class_profile=lambda: evaluation.compute_class_means(scored, forest.features),
        pooled_returns=lambda: picks.compute_pooled_returns(scored),
        performance=lambda: ledger.summarize_performance(returns),
        picks=lambda: picks.compute_quarterly_picks(scored),
        ledger=lambda: ledger.build_contribution_ledger(returns),
    )
    book_values = aggregate_by(
        reports["ledger"],
        ["quarter"],
        model_value="max(book_value) FILTER (WHERE strategy = 'model')",
        index_value="max(book_value) FILTER (WHERE strategy = 'index')",
    )
    quarterly_picks = (
        reports["picks"]
        .drop("run_id")
        .withColumnRenamed("stock_return", "model_return")
    )
    return quarterly_picks.join(book_values, "quarter").orderBy("quarter")


def compare_scenarios(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scenarios: Mapping[int, Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Run several backtests and compare their classification quality and portfolio outperformance.

    Writes the ``predictions``, ``picks`` and ``ledger`` of all scenarios, keyed by ``run_id``.
    """
    output_dir = job_folder(spark, "compare_scenarios", settings)
    return _run_scenarios(
        read_examples(spark, data_dir, settings), scenarios, settings, output_dir
    )


def compare_forest_variants(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    variants: Mapping[str, Scenario] = FOREST_VARIANTS,
) -> DataFrame:
    """Compare how pruning and feature sets affect a backtest's trades, classification quality and outperformance.

    Writes the same tables as :func:`compare_scenarios`, with the variants numbered from 1.
    """
    output_dir = job_folder(spark, "compare_forest_variants", settings)
    scenarios = dict(enumerate(variants.values(), 1))
    results = _run_scenarios(
        read_examples(spark, data_dir, settings), scenarios, settings, output_dir
    )
    return create_local_dataframe(
        spark, enumerate(variants, 1), "scenario INT, variant STRING"
    ).join(results, "scenario")


def challenger_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a logistic regression, a neural network and the tuned forest, and score the held-out quarters with each.

    Writes these ``scores`` and a ``comparison`` of each model's trades, accuracy, precision, ROC AUCs and
    portfolio outperformance. The scores are empty unless the training set contains both classes.
    """
    output_dir = job_folder(spark, "challenger_models", settings)
    features = BACKTEST_FEATURES
    train, test = read_train_and_test(spark, data_dir, settings, features)
    scaling = ScalingStats.of(train, features)
    probability_columns = [f"{name}_p1" for name in CANDIDATE_MODELS]
    if scaling.two_classes:
        models = run_concurrently(
            spark,
            lambda: fit_forest(train, features, build_tuned_spec(settings)),
            lambda: fit_logistic(train, scaling),
            lambda: fit_network(train, scaling, settings.seed),
        )
        for model, column in zip(models, probability_columns):
            test = model.with_probability(test, column)
    else:
        test = with_sql_columns(
            test.limit(0), **dict.fromkeys(probability_columns, "0D")
        )
    scores = store(
        with_sql_columns(
            test.drop("split", *features), train_rows=f"{scaling.train_rows}L"
        ),
        output_dir / "scores",
    )
    write_stage(_compare_candidate_models(scores, settings), output_dir / "comparison")
    return scores.select(*EXAMPLE_KEY, "label", "train_rows", *probability_columns)


def _compare_candidate_models(scores: DataFrame, settings: Settings) -> DataFrame:
    run_structs = ", ".join(
        f"struct({run_id}L AS run_id, {name}_p1 AS p1)"
        for run_id, name in enumerate(CANDIDATE_MODELS)
    )
    scored = with_sql_columns(
        scores.selectExpr("*", f"inline(array({run_structs}))"), prediction="p1 > 0.5D"
    )
    return (
        create_local_dataframe(
            scores.sparkSession,
            enumerate(CANDIDATE_MODELS),
            "run_id BIGINT, model STRING",
        )
        .join(evaluation.count_outcomes(scored), "run_id")
        .join(evaluation.compute_roc_auc(scored), "run_id")
        .join(
            ledger.summarize_performance(_build_ledger_input(scored, settings)),
            "run_id",
        )
        .selectExpr(
            "model",
            "trades",
            f"{evaluation.ACCURACY} AS accuracy",
            f"{evaluation.PRECISION} AS precision",
            "auc",
            "auc_p1",
            "outperformance",
        )
    )


def _run_scenarios(
    examples: DataFrame,
    scenarios: Mapping[int, Scenario],
    settings: Settings,
    output_dir: Location,
) -> DataFrame:
    spark = examples.sparkSession
    used_features = [
        name
        for name in FEATURES
        if any(name in scenario.features for scenario in scenarios.values())
    ]
    examples = prepare_model_input(examples, used_features)
    run_ids_by_holdout: dict[tuple, list[int]] = {}
    for run_id, scenario in scenarios.items():
        run_ids_by_holdout.setdefault(scenario.holdout, []).append(run_id)

    def run_holdout(run_ids: list[int]) -> dict[int, tuple[Forest, DataFrame]]:
        """Run scenarios as soon as their shared split is ready, since a random split is slower than the others."""
        train, test = scenarios[run_ids[0]].train_and_test(examples, settings)

        def fit_and_score(run_id: int) -> tuple[Forest, DataFrame]:
            forest = scenarios[run_id].fit_on(train, settings)
            return forest, forest.score(test)

        return dict(zip(run_ids, map_concurrently(spark, fit_and_score, run_ids)))

    results = ChainMap(
        *map_concurrently(spark, run_holdout, run_ids_by_holdout.values())
    )
    ordered_results = {run_id: results[run_id] for run_id in scenarios}
    scored_runs = (
        with_sql_columns(scores, run_id=f"{run_id}L")
        for run_id, (_, scores) in ordered_results.items()
    )
    scored = store(
        reduce(DataFrame.unionByName, scored_runs), output_dir / "predictions"
    )
    returns = _build_ledger_input(scored, settings)
    materialize_tables(
        output_dir,
        picks=lambda: picks.compute_quarterly_picks(scored),
        ledger=lambda: ledger.build_contribution_ledger(returns),
    )

    train_sizes = [
        (run_id, forest.train_rows) for run_id, (forest, _) in ordered_results.items()
    ]
    return (
        create_local_dataframe(spark, train_sizes, "run_id BIGINT, train_rows BIGINT")
        .join(evaluation.count_outcomes(scored), "run_id", "left")
        .join(ledger.summarize_performance(returns), "run_id", "left")
        .selectExpr(
            "int(run_id) AS scenario",
            "train_rows",
            "coalesce(tp + fp + fn + tn, 0) AS test_rows",
            "coalesce(trades, 0) AS trades",
            "auc",
            "outperformance",
        )
    )


def _build_ledger_input(scored: DataFrame, settings: Settings) -> DataFrame:
    account_terms = {
        name: double(getattr(settings, name)) for name in ledger.ACCOUNT_TERMS
    }
    return with_sql_columns(picks.compute_quarterly_returns(scored), **account_terms)
