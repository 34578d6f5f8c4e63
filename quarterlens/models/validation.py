"""Out-of-sample validation of random forests. Each function fits its models concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns
from quarterlens.models.forest import Forest, ForestSpec, fit_forest
from quarterlens.operators.splits import assign_folds
from quarterlens.session import map_concurrently
from quarterlens.sources.tables import create_local_dataframe

# Outcomes take a year to observe, so on 1 January the latest fully labelled year is the year before last.
OUTCOME_LAG_YEARS = 2


def cross_validate(
    examples: DataFrame, features: Sequence[str], spec: ForestSpec, num_folds: int = 5
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the per-fold and mean accuracy."""
    spark = examples.sparkSession
    folds_df = assign_folds(examples, num_folds)

    def evaluate_fold(fold: int) -> tuple:
        forest = fit_forest(folds_df.filter(f"fold <> {fold}"), features, spec)
        scored = forest.score(folds_df.filter(f"fold = {fold}"))
        counts = scored.selectExpr(
            "count(*)", "count_if(label)", "count_if(prediction = label)"
        )
        row_count, positives, correct = counts.first()
        return (
            fold,
            row_count,
            positives,
            correct,
            correct / row_count if row_count else None,
        )

    results = map_concurrently(spark, evaluate_fold, range(num_folds))
    accuracies = [accuracy for *_, accuracy in results if accuracy is not None]
    return create_local_dataframe(
        spark,
        [(*result, fmean(accuracies) if accuracies else None) for result in results],
        "fold INT, fold_rows BIGINT, positives BIGINT, correct BIGINT, accuracy DOUBLE, mean_accuracy DOUBLE",
    )


def walk_forward(
    examples: DataFrame, features: Sequence[str], spec: ForestSpec
) -> DataFrame:
    """Score each year's examples with a forest trained on the outcomes known at the start of that year.

    Adds ``train_rows`` and the score columns. Years without training data are skipped.
    """
    years = sorted(year for (year,) in examples.select("year").distinct().collect())

    def score_year(year: int) -> DataFrame:
        forest = fit_forest(
            examples.filter(f"year <= {year - OUTCOME_LAG_YEARS}"), features, spec
        )
        return _score_with_train_size(forest, examples.filter(f"year = {year}"))

    # Start with the largest training sets to avoid stragglers.
    test_years = [
        year for year in reversed(years) if year - OUTCOME_LAG_YEARS >= years[0]
    ]
    empty_df = _score_with_train_size(
        Forest(tuple(features), spec, 0, ()), examples.limit(0)
    )
    return reduce(
        DataFrame.unionByName,
        map_concurrently(examples.sparkSession, score_year, test_years),
        empty_df,
    )


def _score_with_train_size(forest: Forest, df: DataFrame) -> DataFrame:
    return with_sql_columns(forest.score(df), train_rows=f"{forest.train_rows}L")
