"""Exact Shapley values of a forest's scores, computed on executors from its stored nodes.

The value of a feature coalition is the expected score when splits on those features follow the row and all
other splits take both branches, weighted by their training rows. A leaf contributes a product with one factor
per feature: an indicator that the row is within the leaf's bounds if the feature is in the coalition, and
otherwise the fraction of training rows that are (the cover). The Shapley value of a product is the integral of
its gradient as all factors move linearly from the cover to the indicator. The integrand is a polynomial, so
Gauss-Legendre quadrature with a few points is exact, and no coalitions are enumerated.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from quarterlens.functions import string
from quarterlens.models.forest import Forest
from quarterlens.models.node_tables import LEAF
from quarterlens.models.trees import TreeNodes, sum_over_trees

# Target number of array elements (rows times leaves times features) per batch.
_CELL_BATCH_SIZE = 1 << 16


def compute_contributions(nodes: DataFrame, forest: Forest, df: DataFrame) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``value``, its ``contribution`` and the ``baseline``.

    The baseline and a row's contributions sum to its score. ``nodes`` is the forest's node table, and ``df``
    must be unique on ``ticker`` and ``quarter``.
    """
    sum_cols = [f"_sum_{i}" for i in range(len(forest.features))]
    sums_df = sum_over_trees(nodes, forest, df, _shapley_sums, [*sum_cols, "_root_sum"])
    structs_sql = ", ".join(
        f"struct({string(name)} AS feature, double({name}) AS value, {sum_col} / {forest.spec.trees} AS contribution)"
        for name, sum_col in zip(forest.features, sum_cols)
    )
    return sums_df.selectExpr(
        *df.columns,
        f"inline(array({structs_sql}))",
        f"_root_sum / {forest.spec.trees} AS baseline",
    )


def _shapley_sums(first_tree: int, nodes: TreeNodes, values: np.ndarray) -> np.ndarray:
    """Sum each row's per-feature Shapley values over these trees. The last column is the sum of their baselines."""
    leaves = np.flatnonzero(nodes.feature == LEAF)
    low, high, cover = (
        bounds[leaves] for bounds in _compute_node_regions(nodes, values.shape[1])
    )
    # Features not on a leaf's path have factor 1, so keep only the maximum number of features on any path.
    path_features = np.argsort(cover, axis=1)[
        :, : max((cover < 1).sum(axis=1).max(), 1)
    ]
    low, high, cover = (
        np.take_along_axis(bounds, path_features, axis=1)[..., None]
        for bounds in (low, high, cover)
    )
    points, weights = np.polynomial.legendre.leggauss(
        math.ceil(path_features.shape[1] / 2)
    )

    columns = np.ascontiguousarray(values.T)
    sums = np.zeros(values.shape[::-1])
    batch_size = max(_CELL_BATCH_SIZE // (len(values) * path_features.shape[1]), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(leaves), batch_size)
    ):
        batch_values = columns[path_features[batch]]
        delta = ((batch_values > low[batch]) & (batch_values <= high[batch])) - cover[
            batch
        ]
        mean_gradient = np.zeros_like(delta)
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = cover[batch] + point * delta
            mean_gradient += weight * factors.prod(axis=1, keepdims=True) / factors
        leaf_values = (
            path_features[batch] == np.arange(len(columns))[:, None, None]
        ) * nodes.p1[leaves[batch], None]
        sums += np.tensordot(leaf_values, delta * mean_gradient)
    return np.column_stack([sums.T, np.full(len(values), nodes.p1[nodes.roots].sum())])


def _compute_node_regions(
    nodes: TreeNodes, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower bound, upper bound and cover (fraction of training rows retained) per node and feature."""
    low, high, cover = (
        np.full((len(nodes.p1), num_features), initial)
        for initial in (-np.inf, np.inf, 1.0)
    )
    level = nodes.roots
    while len(parents := level[nodes.feature[level] != LEAF]):
        feature = nodes.feature[parents]
        threshold = nodes.threshold[parents]
        left = nodes.left[parents]
        right = nodes.right[parents]
        for children in (left, right):
            low[children], high[children], cover[children] = (
                low[parents],
                high[parents],
                cover[parents],
            )
            cover[children, feature] *= nodes.samples[children] / nodes.samples[parents]
        high[left, feature] = np.minimum(high[left, feature], threshold)
        low[right, feature] = np.maximum(low[right, feature], threshold)
        level = np.concatenate([left, right])
    return low, high, cover
