"""Score document quality with regularized quadratic discriminant analysis (QDA) on text statistics.

Each class is modeled as a Gaussian. Moments are pre-aggregated per partition, so all labeled documents are used
while only one small matrix per class is collected to the driver. Covariances are shrunk and factorized once. The
score is the posterior probability, computed from the difference between the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import aggregate_by
from quarterlens.llm.batches import map_texts, sigmoid
from quarterlens.llm.tables import checkpoint_and_free_shuffles
from quarterlens.llm.text_counts import count_lines, sum_by_text, count_repeated_words

_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor of the covariance, and log prior-weighted peak density."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def factored(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> Gaussian:
        """Build a Gaussian, factorizing the covariance once so that scoring is a matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(factor.diagonal()).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by both classes."""
        return self.log_scale - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.75, shrinkage: float = 0.1
) -> DataFrame:
    """Fit on documents with a ``label`` of 0 or 1 and return ``doc_id`` and ``score`` for every row.

    The score is the probability of label 1 and depends only on the text; null is treated as empty. Texts are read
    once. Duplicate rows are counted separately, and other columns are ignored. If either class has no examples, every
    row gets the add-one smoothed proportion of label 1. Empty input gives empty output. Task memory is about
    30 times the size of the longest text.
    """
    features_df = checkpoint_and_free_shuffles(
        docs.select(
            "doc_id", map_texts(text_statistics, "array<double>").alias("statistics")
        )
    )
    train_df = features_df.join(
        labels.select("doc_id", "label").filter("label IN (0, 1)"), "doc_id"
    )
    negative_class, positive_class = fit_class_gaussians(train_df, pooling, shrinkage)

    def score_batch(statistics: pa.Array) -> pa.Array:
        features = _to_matrix(statistics)
        return pa.array(
            sigmoid(
                positive_class.log_density(features)
                - negative_class.log_density(features)
            )
        )

    return features_df.select(
        "doc_id", F.arrow_udf(score_batch, "double")("statistics").alias("score")
    )


def fit_class_gaussians(
    train_df: DataFrame, pooling: float, shrinkage: float
) -> list[Gaussian]:
    """Fit a regularized Gaussian to ``statistics`` for each ``label``, 0 and 1 (Friedman, JASA 1989).

    Each class covariance is shrunk toward the mean of both covariances by ``pooling``, then toward
    its own diagonal by ``shrinkage``.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be from 0 to 1")
    partial_moments = train_df.select("label", "statistics").mapInArrow(
        _compute_moments, "cell BIGINT, moment DOUBLE"
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_index, moment in aggregate_by(
        partial_moments, ["cell"], moment="sum(moment)"
    ).collect():
        moments.flat[flat_index] = moment
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return [
            Gaussian.factored(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES), prior)
            for prior in priors
        ]

    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covs = (1 - pooling) * class_covs + pooling * class_covs.mean(axis=0)
    shrunk_covs = (1 - shrinkage) * pooled_covs + (
        shrinkage * pooled_covs + _VARIANCE_FLOOR
    ) * np.eye(_NUM_FEATURES)
    return [Gaussian.factored(*params) for params in zip(means, shrunk_covs, priors)]


def text_statistics(texts: list[bytes]) -> list[np.ndarray]:
    """Return a feature vector per text, with log sizes and arcsine square root ratios to make them closer to Gaussian."""
    totals = sum_by_text(*count_lines(texts), len(texts))
    word_lists = [text.split() for text in texts]
    num_words, num_chars, num_lines = (
        np.maximum(count, 1)
        for count in (totals.words, totals.word_chars, totals.lines)
    )
    sizes = [totals.words, totals.word_chars / num_words, totals.words / num_lines]
    char_class_counts = (
        totals.symbols,
        totals.stops,
        totals.exclamations,
        totals.capitals,
        totals.digits,
        totals.other_marks,
    )
    ratios = [
        *(count / num_chars for count in char_class_counts),
        totals.echoes / num_words,
        totals.finished_lines / num_lines,
        totals.repeated_lines / num_lines,
        np.array([count_repeated_words(words) for words in word_lists]) / num_words,
        np.array([len(set(words)) for words in word_lists]) / num_words,
    ]
    return list(np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T)


_NUM_FEATURES = len(text_statistics([b""])[0])


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, statistics) per class, giving the count, the sums and the second moments."""
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    flat_indices = np.flatnonzero(moments)
    yield pa.record_batch({"cell": flat_indices, "moment": moments.flat[flat_indices]})


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
