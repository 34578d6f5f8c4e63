"""Jobs that evaluate stored backtest predictions across all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import BACKTEST_FEATURES
from quarterlens.functions import with_sql_columns
from quarterlens.operators import evaluation
from quarterlens.operators.profiling import compute_quantiles
from quarterlens.plans.inputs import read_scores
from quarterlens.sources.tables import read_table

EXCESS_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by true and predicted class, with proportions normalized by true class."""
    return evaluation.build_confusion_matrix(
        evaluation.count_outcomes(read_scores(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy for every run, per class and averaged."""
    return evaluation.compute_class_metrics(
        evaluation.count_outcomes(read_scores(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC points for both predicted classes and probabilities."""
    return evaluation.compute_roc_points(read_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's area under the ROC curve for both predicted classes and probabilities."""
    return evaluation.compute_roc_auc(read_scores(spark, data_dir))


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each run's predicted classes and probabilities over ten equal-width bins."""
    return evaluation.compute_score_histogram(read_scores(spark, data_dir))


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature means of picked and unpicked stocks in every run."""
    return evaluation.compute_class_means(
        read_scores(spark, data_dir), BACKTEST_FEATURES
    )


def pick_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's trade count, precision, recall and mean excess return at each probability threshold."""
    return evaluation.sweep_thresholds(read_scores(spark, data_dir))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count, AUC and excess return of past runs by split settings and forest hyperparameters."""
    return evaluation.aggregate_metrics_by_settings(
        read_table(spark, data_dir, "backtest_runs"), read_scores(spark, data_dir)
    )


def approx_excess_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of excess return for picked and unpicked stocks in each run."""
    returns = with_sql_columns(
        evaluation.filter_known_returns(read_scores(spark, data_dir)),
        excess=evaluation.EXCESS_RETURN,
    )
    return compute_quantiles(
        returns, ["run_id", "prediction"], "excess", EXCESS_QUANTILES
    ).drop("lowest", "highest")
