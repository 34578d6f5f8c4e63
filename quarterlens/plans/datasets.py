"""Jobs that profile, clean and split the stored key statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import (
    BACKTEST_FEATURES,
    FEATURES,
    OUTCOMES,
    SELECTION_FEATURES,
)
from quarterlens.functions import with_sql_columns
from quarterlens.operators import splits
from quarterlens.operators.drift import measure_drift
from quarterlens.operators.examples import (
    EXAMPLE_KEY,
    candidates,
    build_cleaning_report,
    split_by_cutoff,
    replace_outliers_with_zero,
)
from quarterlens.operators.factors import screen_factors
from quarterlens.operators.profiling import profile_features, profile_nulls
from quarterlens.plans.inputs import (
    LONG_TEST_SIZE,
    TEST_SIZE,
    get_scoring_quarters,
    read_examples,
    read_keystats,
)
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.stages import materialize_splits
from quarterlens.sources.storage import job_folder


def keystats_stage_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the key statistics losslessly as date-ordered ``in_sample`` and ``out_of_sample`` CSV files."""
    samples = split_by_cutoff(read_keystats(spark, data_dir, settings), settings.cutoff)
    sorted_samples = {
        name: df.orderBy(*splits.TIME_ORDER) for name, df in samples.items()
    }
    return materialize_splits(
        sorted_samples, job_folder(spark, "keystats_stage_files", settings), "csv"
    )


def null_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values per key-statistics column and flag the columns complete enough to keep."""
    return profile_nulls(read_keystats(spark, data_dir, settings))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feature's distribution to identify outliers before training."""
    return profile_features(read_keystats(spark, data_dir, settings), FEATURES)


def training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and label the in-sample key statistics for model training."""
    return read_examples(spark, data_dir, settings)


def factor_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate, per quarter, how well each individual feature ranks stocks by next year's excess return."""
    return screen_factors(read_examples(spark, data_dir, settings), FEATURES)


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each feature's drift from the training set for every quarter after the cutoff.

    A population stability index (``psi``) above 0.25 is commonly considered significant drift.
    """
    out_of_sample = split_by_cutoff(
        read_keystats(spark, data_dir, settings), settings.cutoff
    )["out_of_sample"]
    quarters = splits.collect_distinct_quarters(out_of_sample)
    cleaned_candidates = replace_outliers_with_zero(candidates(out_of_sample, quarters))
    return measure_drift(
        read_examples(spark, data_dir, settings), cleaned_candidates, quarters, FEATURES
    )


def scoring_slice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quarters: Sequence[str] | None = None,
) -> DataFrame:
    """Prepare scoring input for quarters with unknown outcomes. Defaults to the four quarters after the cutoff."""
    scoring_candidates = candidates(
        read_keystats(spark, data_dir, settings),
        quarters or get_scoring_quarters(settings),
    )
    return scoring_candidates.select(
        *EXAMPLE_KEY, "date", *OUTCOMES, *SELECTION_FEATURES
    )


def cleaning_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the class balance and the number of rows dropped or modified by cleaning, per in-sample quarter."""
    in_sample = split_by_cutoff(
        read_keystats(spark, data_dir, settings), settings.cutoff
    )["in_sample"]
    return build_cleaning_report(in_sample, BACKTEST_FEATURES, settings.outperformance)


def split_chronological(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign whole quarters to the training or test set, holding out the latest 20% or 30%."""
    examples = read_examples(spark, data_dir, settings).select(*EXAMPLE_KEY)
    quarters = splits.collect_distinct_quarters(examples)
    return with_sql_columns(
        examples,
        quarter_index=splits.quarter_index(quarters),
        split_20=splits.chronological_split_sql(quarters, TEST_SIZE),
        split_30=splits.chronological_split_sql(quarters, LONG_TEST_SIZE),
    )


def split_random(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out a reproducible random 20% of the examples for testing."""
    examples = read_examples(spark, data_dir, settings).select(*EXAMPLE_KEY, "date")
    return splits.split_randomly(examples, TEST_SIZE, settings.seed)


def split_tail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out exactly the last 20% of the examples in chronological order, without randomization."""
    examples = read_examples(spark, data_dir, settings).select(*EXAMPLE_KEY, "date")
    return splits.split_off_tail(examples, TEST_SIZE).drop("test_rows")


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, folds: int = 5
) -> DataFrame:
    """Assign the examples to stratified cross-validation folds, without randomization."""
    examples = read_examples(spark, data_dir, settings).select(
        *EXAMPLE_KEY, "date", "label"
    )
    return splits.assign_folds(examples, folds).drop("date")
