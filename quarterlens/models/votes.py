"""Statistics on per-tree votes. MLlib only exposes their average, so executors traverse the stored tree nodes."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.models.forest import Forest
from quarterlens.models.node_tables import LEAF
from quarterlens.models.trees import TreeNodes, sum_over_trees

# Count, sum and sum of squares of the votes (powers 0, 1 and 2).
_MOMENTS = ("visits", "votes", "squares")


def with_vote_spread(nodes: DataFrame, forest: Forest, df: DataFrame) -> DataFrame:
    """Add ``trees_for``, the number of trees voting positive, and the ``standard_error`` of each row's score.

    Trees are trained independently, so the standard error measures variation across random seeds. It does not
    capture variation across training sets, and is null for a single tree. ``nodes`` must belong to ``forest``,
    and ``df`` must be unique on ``ticker`` and ``quarter``.
    """
    num_trees = forest.spec.trees
    vote_stats = sum_over_trees(
        nodes, forest, df, _sum_vote_stats, ["_ayes", "_votes", "_squares"]
    )
    variance = f"try_divide(greatest(_squares - _votes * _votes / {num_trees}, 0), {num_trees - 1})"
    spread_exprs = (
        "int(_ayes) AS trees_for",
        f"sqrt({variance} / {num_trees}) AS standard_error",
    )
    return vote_stats.selectExpr(*df.columns, *spread_exprs)


def errors_by_leaf_size(
    nodes: DataFrame, forest: Forest, test_df: DataFrame
) -> DataFrame:
    """Compute prediction error for ``leaves`` bucketed by training sample count, ``min_draws`` to ``max_draws``.

    Buckets start at powers of two. ``visits`` counts one leaf per tree for each test row. ``test_error`` is the mean
    squared error of the votes against ``label``, and ``claimed_error`` is the expected error if each leaf's training
    positive rate were the true probability. Both are null for buckets that no test row reaches.
    """
    leaf_buckets = nodes.filter(f"feature = {LEAF}").selectExpr(
        "length(bin(samples)) AS bits"
    )
    buckets = range(1, (leaf_buckets.selectExpr("max(bits)").first()[0] or 1) + 1)
    moment_cols = [f"_{name}_{bits}" for bits in buckets for name in _MOMENTS]
    moments = sum_over_trees(
        nodes,
        forest,
        test_df,
        partial(_sum_moments_by_leaf_size, len(buckets)),
        moment_cols,
    )

    def bucket_struct_sql(bits: int) -> str:
        return f"struct({bits} AS bits, {', '.join(f'_{name}_{bits} AS {name}' for name in _MOMENTS)})"

    errors = aggregate_by(
        moments.selectExpr(
            "label", f"inline(array({', '.join(map(bucket_struct_sql, buckets))}))"
        ),
        ["bits"],
        visits="bigint(sum(visits))",
        claimed_error="try_divide(sum(votes - squares), sum(visits))",
        test_error="try_divide(sum(squares + IF(label, visits - 2 * votes, 0)), sum(visits))",
    )
    bucket_stats = (
        aggregate_by(leaf_buckets, ["bits"], leaves="count(*)")
        .join(errors, "bits", "left")
        .fillna(0, ["visits"])
    )
    with_bounds = with_sql_columns(
        bucket_stats,
        min_draws="shiftleft(1L, bits - 1)",
        max_draws="shiftleft(1L, bits) - 1",
    )
    return with_bounds.select(
        "min_draws", "max_draws", "leaves", "visits", "claimed_error", "test_error"
    )


def _find_leaf_indices(nodes: TreeNodes, values: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in each tree, using a vectorized level-by-level traversal."""
    node_indices = np.tile(nodes.roots, (len(values), 1))
    while (is_internal := nodes.feature[node_indices] != LEAF).any():
        goes_left = (
            np.take_along_axis(values, nodes.feature[node_indices], axis=1)
            <= nodes.threshold[node_indices]
        )
        node_indices = np.where(
            is_internal,
            np.where(goes_left, nodes.left[node_indices], nodes.right[node_indices]),
            node_indices,
        )
    return node_indices


def _sum_vote_stats(
    first_tree: int, nodes: TreeNodes, values: np.ndarray
) -> np.ndarray:
    votes = nodes.p1[_find_leaf_indices(nodes, values)]
    return np.column_stack(
        [(votes > 0.5).sum(axis=1), votes.sum(axis=1), np.square(votes).sum(axis=1)]
    )


def _sum_moments_by_leaf_size(
    classes: int, first_tree: int, nodes: TreeNodes, values: np.ndarray
) -> np.ndarray:
    """Return the ``_MOMENTS`` of each row's votes per leaf-size bucket. ``classes`` is the number of buckets."""
    leaf_indices = _find_leaf_indices(nodes, values)
    _, bits = np.frexp(np.maximum(nodes.samples[leaf_indices], 1))
    flat_indices = (classes * np.arange(len(values))[:, None] + bits - 1).ravel()
    votes = nodes.p1[leaf_indices].ravel()
    sums = [
        np.bincount(flat_indices, votes**power, classes * len(values))
        for power in range(len(_MOMENTS))
    ]
    return np.column_stack(sums).reshape(len(values), -1)
