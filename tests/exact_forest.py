"""A slow reference random forest with exhaustive split search, used to validate the distributed implementation."""

from __future__ import annotations

import math

import numpy as np


def fit_predict_exact_forest(
    features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    trees=100,
    max_depth=5,
    min_leaf=2,
    min_split=5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a forest and return each test row's positive-class probability and each feature's Gini importance."""
    rng = np.random.default_rng(0)
    num_rows, num_features = features.shape
    probability = np.zeros(len(test_features))
    importance = np.zeros(num_features)

    def weighted_gini(positives, total):
        return 2 * positives * (total - positives) / total

    def find_best_split(
        rows: np.ndarray, weights: np.ndarray, feature: int
    ) -> tuple[float, int, float]:
        rows = rows[np.argsort(features[rows, feature])]
        values = features[rows, feature]
        total = weights[rows].cumsum()
        positives = (weights * labels)[rows].cumsum()
        left_gini = weighted_gini(positives[:-1], total[:-1])
        right_gini = weighted_gini(
            positives[-1] - positives[:-1], total[-1] - total[:-1]
        )
        left_counts = np.arange(1, len(rows))
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(left_counts, len(rows) - left_counts) >= min_leaf
        )
        gains = np.where(
            is_valid,
            weighted_gini(positives[-1], total[-1]) - left_gini - right_gini,
            0,
        )
        best = gains.argmax()
        return gains[best], feature, values[best : best + 2].mean()

    def grow_tree(
        rows: np.ndarray,
        test_rows: np.ndarray,
        depth: int,
        weights: np.ndarray,
        gains: np.ndarray,
    ) -> None:
        if depth < max_depth and len(rows) >= min_split:
            candidate_features = rng.choice(
                num_features, math.isqrt(num_features), replace=False
            )
            gain, feature, threshold = max(
                find_best_split(rows, weights, feature)
                for feature in candidate_features
            )
            if gain > 1e-12:
                gains[feature] += gain
                for compare in (np.less_equal, np.greater):
                    child_test_rows = test_rows[
                        compare(test_features[test_rows, feature], threshold)
                    ]
                    grow_tree(
                        rows[compare(features[rows, feature], threshold)],
                        child_test_rows,
                        depth + 1,
                        weights,
                        gains,
                    )
                return
        probability[test_rows] += (
            np.average(labels[rows], weights=weights[rows]) / trees
        )

    for _ in range(trees):
        weights, gains = np.bincount(
            rng.integers(num_rows, size=num_rows), minlength=num_rows
        ), np.zeros(num_features)
        grow_tree(
            np.flatnonzero(weights), np.arange(len(test_features)), 0, weights, gains
        )
        importance += gains / (gains.sum() or 1)
    return probability, importance / (importance.sum() or 1)
