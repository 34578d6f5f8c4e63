"""Jobs that train, validate, explain and tune random forests on the stored key statistics.

Unless stated otherwise, each job trains the tuned forest on the early quarters and tests it on the
latest 20%.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from quarterlens.columns import BACKTEST_FEATURES, FEATURE_PRESETS, FEATURES, OUTCOMES
from quarterlens.functions import with_sql_columns
from quarterlens.models import explain
from quarterlens.models.forest import (
    Forest,
    ForestSpec,
    fit_forest,
    score_with_forests,
    training_rows,
)
from quarterlens.models.trees import summarize_trees
from quarterlens.models.tuning import TUNED_SETTINGS, ParamGrid, search_grid
from quarterlens.models.validation import cross_validate, walk_forward
from quarterlens.models.votes import errors_by_leaf_size
from quarterlens.operators.evaluation import (
    CELL_COUNTS,
    compute_class_metrics,
    build_confusion_matrix,
    count_outcomes,
)
from quarterlens.operators.examples import EXAMPLE_KEY
from quarterlens.plans.inputs import (
    prepare_model_input,
    read_examples,
    read_train_and_test,
    build_tuned_spec,
)
from quarterlens.session import map_concurrently
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources import schemas
from quarterlens.sources.stages import store, materialize_tables
from quarterlens.sources.storage import checkpoint, job_folder
from quarterlens.sources.tables import create_local_dataframe

# The sizes of the reduced feature sets, largest first.
FEATURE_COUNTS = range(15, 5, -1)


def forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save a ``model``, reload it and write its ``predictions`` for the held-out quarters."""
    output_dir = job_folder(spark, "forest_scores", settings)
    train_df, test_df = read_train_and_test(
        spark, data_dir, settings, BACKTEST_FEATURES
    )
    fit_forest(train_df, BACKTEST_FEATURES, build_tuned_spec(settings)).save(
        output_dir / "model"
    )
    scored_df = Forest.load(output_dir / "model").score(test_df)
    predictions_df = scored_df.select(
        *EXAMPLE_KEY, "date", "label", *OUTCOMES, "prediction", "p0", "p1"
    )
    return store(predictions_df, output_dir / "predictions")


def cross_validate_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run five-fold cross-validation on the test period to check the stability of a forest's accuracy."""
    _, test_df = read_train_and_test(spark, data_dir, settings, BACKTEST_FEATURES)
    return cross_validate(test_df, BACKTEST_FEATURES, build_tuned_spec(settings))


def walk_forward_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a walk-forward backtest, refitting yearly on rows with already realized returns to avoid label leakage."""
    examples_df = prepare_model_input(
        read_examples(spark, data_dir, settings), BACKTEST_FEATURES
    )
    scored_df = walk_forward(examples_df, BACKTEST_FEATURES, build_tuned_spec(settings))
    return scored_df.select(
        *EXAMPLE_KEY, "year", "train_rows", "label", "p1", "prediction"
    )


def impurity_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all features by impurity-based importance in a fitted forest."""
    train_df, _ = read_train_and_test(spark, data_dir, settings, FEATURES)
    forest = fit_forest(train_df, FEATURES, build_tuned_spec(settings))
    return with_sql_columns(
        explain.rank_by_impurity(spark, forest), top_five="rank <= 5"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the drop in test accuracy when each feature is permuted."""
    train_df, test_df = read_train_and_test(
        spark, data_dir, settings, BACKTEST_FEATURES
    )
    return explain.rank_by_permutation(
        fit_forest(train_df, BACKTEST_FEATURES, build_tuned_spec(settings)), test_df
    )


def tree_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the training data segments defined by the top splits of a forest's first ten trees."""
    train_df, _ = read_train_and_test(spark, data_dir, settings, BACKTEST_FEATURES)
    return explain.measure_segments(
        fit_forest(train_df, BACKTEST_FEATURES, build_tuned_spec(settings)), train_df
    )


def forest_tree_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the tuned forest as ``model`` and summarize each tree's structure to identify rules with low support.

    Sizes are bootstrap sample counts. They come from the saved nodes, so they describe the model later jobs load.
    """
    model_dir = job_folder(spark, "forest_tree_audit", settings) / "model"
    train_df, _ = read_train_and_test(spark, data_dir, settings, BACKTEST_FEATURES)
    fit_forest(train_df, BACKTEST_FEATURES, build_tuned_spec(settings)).save(model_dir)
    return summarize_trees(Forest.read_nodes(model_dir))


def leaf_size_errors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    spec: ForestSpec | None = None,
) -> DataFrame:
    """Compute a forest's error by leaf size on the held-out quarters, to help tune its minimum node sizes.

    A ``test_error`` far above ``claimed_error`` means that leaves of that size are overfitting. The
    forest uses the tuned spec by default and is saved as ``model``.
    """
    model_dir = job_folder(spark, "leaf_size_errors", settings) / "model"
    train_df, test_df = read_train_and_test(
        spark, data_dir, settings, BACKTEST_FEATURES
    )
    forest = fit_forest(train_df, BACKTEST_FEATURES, spec or build_tuned_spec(settings))
    forest.save(model_dir)
    return errors_by_leaf_size(Forest.read_nodes(model_dir), forest, test_df)


def feature_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    counts: Sequence[int] = FEATURE_COUNTS,
) -> DataFrame:
    """Rank all features once, then refit and evaluate on the top N features for each N in ``counts``.

    Writes a ``confusion_matrix`` and a ``class_report`` for every fit.
    """
    train_df, test_df = read_train_and_test(spark, data_dir, settings, FEATURES)
    sampled_df = training_rows(train_df, FEATURES, build_tuned_spec(settings))
    full_forest = fit_forest(sampled_df, FEATURES, build_tuned_spec(settings))
    ranking = list(full_forest.importances())
    reduced_forests = map_concurrently(
        spark,
        lambda count: fit_forest(sampled_df, ranking[:count], full_forest.spec),
        counts,
    )
    forests = {
        len(forest.features): forest for forest in (full_forest, *reduced_forests)
    }
    metrics_df = checkpoint(_evaluate_forests(test_df, forests))
    materialize_tables(
        job_folder(spark, "feature_sweep", settings),
        confusion_matrix=lambda: build_confusion_matrix(metrics_df).withColumnRenamed(
            "run_id", "n_features"
        ),
        class_report=lambda: compute_class_metrics(metrics_df).withColumnRenamed(
            "run_id", "n_features"
        ),
    )
    feature_sets = [(count, ranking[:count]) for count in forests]
    results_df = metrics_df.select(
        "n_features", "train_rows", "test_rows", "test_positives", "tp", "fp", "auc"
    )
    return create_local_dataframe(
        spark, feature_sets, "n_features INT, features ARRAY<STRING>"
    ).join(results_df, "n_features")


def recursive_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    counts: Sequence[int] = FEATURE_COUNTS,
) -> DataFrame:
    """Repeatedly drop the least important feature and refit, then flag the feature set with the best test AUC."""
    train_df, test_df = read_train_and_test(spark, data_dir, settings, FEATURES)
    sampled_df = training_rows(train_df, FEATURES, build_tuned_spec(settings))
    ranking = list(
        fit_forest(sampled_df, FEATURES, build_tuned_spec(settings)).importances()
    )
    forests, steps = {}, []
    for count in counts:
        selected_features = sorted(ranking[:count])
        forests[count] = fit_forest(
            sampled_df, selected_features, build_tuned_spec(settings)
        )
        ranking = list(forests[count].importances())
        steps.append(
            (count, selected_features, None if count == counts[-1] else ranking[-1])
        )
    metrics = {
        row.n_features: row for row in _evaluate_forests(test_df, forests).collect()
    }
    best_count = max(counts, key=lambda count: (metrics[count].auc or 0, -count))
    return create_local_dataframe(
        spark,
        [
            (
                count,
                *step,
                metrics[count].test_rows,
                metrics[count].auc,
                count == best_count,
            )
            for count, *step in steps
        ],
        "n_features INT, features ARRAY<STRING>, dropped STRING, test_rows BIGINT, auc DOUBLE, is_best BOOLEAN",
    )


def compare_feature_presets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    presets: Mapping[str, Sequence[str]] = FEATURE_PRESETS,
) -> DataFrame:
    """Compare the manually selected feature sets with the full set on the latest quarters."""
    train_df, test_df = read_train_and_test(spark, data_dir, settings, FEATURES)
    forests = map_concurrently(
        spark,
        lambda features: fit_forest(train_df, features, build_tuned_spec(settings)),
        presets.values(),
    )
    presets_df = create_local_dataframe(
        spark, enumerate(presets), "run_id BIGINT, preset STRING"
    )
    metrics_df = _evaluate_forests(test_df, dict(enumerate(forests))).join(
        presets_df, "run_id"
    )
    return metrics_df.select(
        "preset",
        "n_features",
        "test_rows",
        "test_positives",
        "tp",
        "fp",
        "auc",
        "mean_excess",
    )


def grid_search_forest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Tune forest hyperparameters by grid search with three-fold cross-validation on the training set.

    The best model is refitted on the full training set and saved, with its hyperparameters, as ``model``.
    """
    train_df, _ = read_train_and_test(spark, data_dir, settings, BACKTEST_FEATURES)
    output_dir = job_folder(spark, "grid_search_forest", settings)
    results_df = store(
        run_grid_search(train_df, BACKTEST_FEATURES, grid, settings),
        output_dir / "results",
    )
    best_spec = grid_point_to_spec(results_df.filter("is_best").first(), settings)
    fit_forest(train_df, BACKTEST_FEATURES, best_spec).save(output_dir / "model")
    return results_df


def run_grid_search(
    train_df: DataFrame, features: Sequence[str], grid: ParamGrid, settings: Settings
) -> DataFrame:
    """Return the cross-validated accuracy of every grid point, with exactly one row flagged ``is_best``."""
    accuracies = search_grid(train_df, features, grid, build_tuned_spec(settings))
    row_count = train_df.count()
    grid_points = [
        (
            *(getattr(spec, name) for name in TUNED_SETTINGS),
            row_count,
            accuracy,
            rank == 0,
        )
        for rank, (spec, accuracy) in enumerate(accuracies.items())
    ]
    return create_local_dataframe(
        train_df.sparkSession, grid_points, schemas.GRID_RESULTS
    )


def grid_point_to_spec(grid_point: Row, settings: Settings) -> ForestSpec:
    """Build a forest spec from a row returned by :func:`run_grid_search`."""
    return replace(
        build_tuned_spec(settings),
        **{name: grid_point[name] for name in TUNED_SETTINGS},
    )


def _evaluate_forests(test_df: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Return each forest's feature count, training size and test outcome counts, using its key as ``run_id``."""
    runs_df = create_local_dataframe(
        test_df.sparkSession,
        [
            (run_id, len(forest.features), forest.train_rows)
            for run_id, forest in forests.items()
        ],
        "run_id BIGINT, n_features INT, train_rows BIGINT",
    )
    counts = runs_df.join(
        count_outcomes(score_with_forests(test_df, forests)), "run_id", "left"
    ).fillna(0, list(CELL_COUNTS))
    return with_sql_columns(
        counts, test_rows="tp + fp + fn + tn", test_positives="tp + fn"
    )
