"""Logistic regression and a small neural network as baselines for the forest, both fitted by MLlib on all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import double
from quarterlens.operators.examples import EXAMPLE_KEY

_ROWS_PER_TASK = 10_000
_SCALE_DIGITS = 9

_COLUMN_PARAMS = {
    "featuresCol": "_inputs",
    "labelCol": "_label",
    "probabilityCol": "_probabilities",
    "predictionCol": "",
    "rawPredictionCol": "",
}


@dataclass(frozen=True)
class ScalingStats:
    """Training set statistics: the row count, whether both classes are present, and the feature scaling.

    ``inputs`` holds one SQL expression per feature that standardizes it by its training mean and standard deviation.
    """

    train_rows: int
    two_classes: bool
    inputs: tuple[str, ...]

    @classmethod
    def of(cls, train_df: DataFrame, features: Sequence[str]) -> ScalingStats:
        """Compute the statistics in one pass. Features that are constant in the training set always scale to 0."""
        stat_exprs = (
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in features
        )
        count, two_classes, *stats = train_df.selectExpr(
            "count(*)", "min(label) < max(label)", *stat_exprs
        ).first()
        return cls(
            count,
            bool(two_classes),
            tuple(_standardize(name, *stat) for name, stat in zip(features, stats)),
        )


@dataclass(frozen=True)
class Challenger:
    """A fitted classifier and the SQL expressions for its input features."""

    inputs: tuple[str, ...]
    model: Model

    def with_probability(self, df: DataFrame, output_col: str = "p1") -> DataFrame:
        """Add the positive-class probability. Features must not be null."""
        scored = self.model.transform(_with_input_vector(df, self.inputs))
        return scored.withColumn(output_col, vector_to_array("_probabilities")[1]).drop(
            "_inputs", "_probabilities"
        )


def fit_logistic(train_df: DataFrame, scaling: ScalingStats) -> Challenger:
    """Fit a logistic regression that minimizes the total log loss plus half the squared L2 norm of the weights.

    MLlib uses the mean loss, so the regularization parameter is divided by the row count.
    """
    estimator = LogisticRegression(
        regParam=1 / scaling.train_rows, standardization=False, **_COLUMN_PARAMS
    )
    return _fit(estimator, train_df, scaling.inputs, scaling.train_rows)


def fit_network(
    train_df: DataFrame,
    scaling: ScalingStats,
    seed: int,
    hidden_units: int = 8,
    max_iter: int = 60,
) -> Challenger:
    """Fit a network with one sigmoid hidden layer using L-BFGS, limiting iterations to avoid overfitting.

    Inputs first pass through a fixed inverse hyperbolic sine transform. Financial ratios are
    heavy-tailed and would otherwise saturate the hidden units.
    """
    layers = [len(scaling.inputs), hidden_units, 2]
    estimator = MultilayerPerceptronClassifier(
        layers=layers, seed=seed, maxIter=max_iter, **_COLUMN_PARAMS
    )
    return _fit(
        estimator,
        train_df,
        tuple(f"asinh({expr})" for expr in scaling.inputs),
        scaling.train_rows,
    )


def _standardize(name: str, mean: float, stddev: float) -> str:
    """Build SQL for a feature's z-score.

    The statistics are rounded because their last digits depend on row order, and a network would amplify that noise.
    """
    if not stddev:
        return "0D"
    decimals = _SCALE_DIGITS - math.ceil(math.log10(stddev))
    return f"({name} - {double(round(mean, decimals))}) / {double(round(stddev, decimals))}"


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    input_exprs: tuple[str, ...],
    num_rows: int,
) -> Challenger:
    """Fit the estimator on rows repartitioned and sorted by key, so the result is independent of input order."""
    partitioned = train_df.repartition(
        math.ceil(num_rows / _ROWS_PER_TASK), *EXAMPLE_KEY
    ).sortWithinPartitions(*EXAMPLE_KEY)
    vectors = _with_input_vector(partitioned, input_exprs).selectExpr(
        "_inputs", "double(label) AS _label"
    )
    return Challenger(input_exprs, estimator.fit(vectors))


def _with_input_vector(df: DataFrame, input_exprs: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_inputs", array_to_vector(F.expr(f"array({', '.join(input_exprs)})"))
    )
