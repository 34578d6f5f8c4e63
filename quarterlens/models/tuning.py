"""Grid search over forest hyperparameters with stratified cross-validation.

Only the minimum leaf size changes which splits a tree chooses. A lower depth limit or a larger minimum
split size just stops the same tree earlier, and a smaller forest is a prefix of a larger one.
So one forest is fitted per leaf size and fold, with the other hyperparameters at their least restrictive, and
every grid point is evaluated by pruning it: 9 fits instead of 243 for the default grid. When the trees are large,
the forests of a fold are grown together, from a single shuffle of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product

import numpy as np
from pyspark.sql import DataFrame

from quarterlens.functions.arithmetic import EPSILON
from quarterlens.models.forest import Forest, ForestSpec, fit_leaf_sizes, training_rows
from quarterlens.models.node_tables import LEAF, pack_trees
from quarterlens.models.trees import TreeNodes, node_table, sum_over_packed_trees
from quarterlens.operators.splits import assign_folds
from quarterlens.session import map_concurrently
from quarterlens.sources.tables import create_local_dataframe

TUNED_SETTINGS = ("max_depth", "min_split", "min_leaf", "trees")

# Limit concurrency because MLlib holds each forest in memory during training.
_MAX_CONCURRENT_FITS = 3

# Traversing a tree for a row costs far less than shuffling the row's votes for every pruning configuration.
_BATCHES_PER_TASK = 4


@dataclass(frozen=True)
class ParamGrid:
    """Candidate values for each hyperparameter."""

    max_depth: tuple[int, ...] = (5, 10, 15)
    min_split: tuple[int, ...] = (2, 5, 10)
    min_leaf: tuple[int, ...] = (1, 2, 4)
    trees: tuple[int, ...] = (50, 100, 200)

    def points(self, base_spec: ForestSpec) -> list[ForestSpec]:
        """Return a copy of ``base_spec`` per combination, ordered by depth, leaf size, split size and tree count."""
        return [
            replace(
                base_spec,
                max_depth=depth,
                min_leaf=min_leaf,
                min_split=min_split,
                trees=num_trees,
            )
            for depth, min_leaf, min_split, num_trees in sorted(
                product(self.max_depth, self.min_leaf, self.min_split, self.trees)
            )
        ]

    def cuts(self) -> list[tuple[int, int, int]]:
        """Return the ``(max_depth, min_split, trees)`` combinations, which can all be evaluated by pruning one forest."""
        return sorted(set(product(self.max_depth, self.min_split, self.trees)))


def search_grid(
    examples_df: DataFrame,
    features: Sequence[str],
    grid: ParamGrid,
    base_spec: ForestSpec,
    num_folds: int = 3,
) -> dict[ForestSpec, float | None]:
    """Return the mean cross-validation accuracy of each grid point, best first, with ties in grid order."""
    spark = examples_df.sparkSession
    folds_df = assign_folds(examples_df, num_folds)
    largest_spec = replace(
        base_spec, trees=max(grid.trees), max_depth=max(grid.max_depth), min_split=2
    )
    train_dfs = [folds_df.filter(f"fold <> {fold}") for fold in range(num_folds)]
    train_sets = map_concurrently(
        spark, lambda df: training_rows(df, features, largest_spec), train_dfs
    )
    fit_jointly = all(
        train_set.give_large_trees(largest_spec) for train_set in train_sets
    )
    fits = list(
        product(
            [grid.min_leaf] if fit_jointly else [(size,) for size in grid.min_leaf],
            range(num_folds),
        )
    )

    def evaluate_fold(fold: int, forest: Forest) -> dict[ForestSpec, float]:
        rows = evaluate_pruned_forests(
            forest, folds_df.filter(f"fold = {fold}"), grid
        ).collect()
        return {
            replace(
                forest.spec, max_depth=depth, min_split=min_split, trees=num_trees
            ): accuracy
            for depth, min_split, num_trees, accuracy in rows
        }

    def fit_and_evaluate(
        fit: tuple[Sequence[int], int],
    ) -> list[dict[ForestSpec, float]]:
        leaf_sizes, fold = fit
        forests = fit_leaf_sizes(train_sets[fold], features, largest_spec, leaf_sizes)
        return map_concurrently(
            spark, lambda forest: evaluate_fold(fold, forest), forests
        )

    results = list(
        chain(
            *map_concurrently(
                spark,
                fit_and_evaluate,
                fits,
                len(fits) if fit_jointly else _MAX_CONCURRENT_FITS,
            )
        )
    )
    mean_accuracies = {}
    for spec in grid.points(base_spec):
        accuracies = [result[spec] for result in results if spec in result]
        mean_accuracies[spec] = (
            sum(accuracies) / len(accuracies) if accuracies else None
        )
    return dict(sorted(mean_accuracies.items(), key=lambda item: -(item[1] or 0)))


def evaluate_pruned_forests(
    forest: Forest, test_df: DataFrame, grid: ParamGrid
) -> DataFrame:
    """Return the test ``accuracy`` of the forest pruned to each ``max_depth``, ``min_split`` and ``trees``.

    MLlib can only score whole trees, so the forest is stored and each task evaluates a few of its trees on a
    block of rows. Only one accuracy per pruning configuration is collected.
    """
    spark = test_df.sparkSession
    vote_cols = {f"votes_{i}": config for i, config in enumerate(grid.cuts())}
    # EPSILON makes a tied vote a negative prediction, regardless of summation order.
    accuracy_exprs = [
        f"avg(int(({name} > {num_trees} / 2 + {EPSILON}) = label))"
        for name, (_, _, num_trees) in vote_cols.items()
    ]
    with ExitStack() as stack:
        trees_df = (
            pack_trees(stack.enter_context(node_table(spark, forest)))
            if forest.grown is None
            else forest.grown
        )
        batch_fn = partial(_sum_pruned_votes, grid.cuts())
        votes_df = sum_over_packed_trees(
            trees_df,
            forest,
            test_df,
            batch_fn,
            list(vote_cols),
            batches_per_task=_BATCHES_PER_TASK,
        )
        (accuracies,) = votes_df.selectExpr(*accuracy_exprs).collect()
    results = [
        (*config, accuracy)
        for config, accuracy in zip(grid.cuts(), accuracies)
        if accuracy is not None
    ]
    return create_local_dataframe(
        spark, results, "max_depth INT, min_split INT, trees INT, accuracy DOUBLE"
    )


def _sum_pruned_votes(
    cuts: list[tuple[int, int, int]],
    first_tree: int,
    nodes: TreeNodes,
    values: np.ndarray,
) -> np.ndarray:
    """Sum these trees' probabilities per row and pruning configuration.

    A row's leaf in the unpruned tree determines its vote under every configuration.
    """
    limits = sorted({(depth, min_split) for depth, min_split, _ in cuts})
    votes = _compute_pruned_node_votes(nodes, *np.transpose(limits))
    last_tree = first_tree + len(nodes.roots) - 1
    sums = np.zeros((len(values), len(cuts)))
    running_sums = np.zeros((len(values), len(limits)))
    for tree, leaves in enumerate(nodes.leaves(values), first_tree):
        running_sums += votes.take(leaves, axis=0)
        for i, (depth, min_split, num_trees) in enumerate(cuts):
            if tree == min(num_trees - 1, last_tree):
                sums[:, i] = running_sums[:, limits.index((depth, min_split))]
    return sums


def _compute_pruned_node_votes(
    nodes: TreeNodes, max_depths: np.ndarray, min_splits: np.ndarray
) -> np.ndarray:
    """Return each node's vote per pair of limits: that of its highest ancestor pruned to a leaf, or else its own."""
    votes = nodes.p1[:, None].repeat(len(max_depths), axis=1)
    level = nodes.roots
    depth = 0
    while len(level := level[nodes.feature[level] != LEAF]):
        is_pruned = (nodes.samples[level, None] < min_splits) | (depth >= max_depths)
        parent_votes = votes.take(level, axis=0)
        for side in (children := [nodes.left[level], nodes.right[level]]):
            votes[side] = np.where(is_pruned, parent_votes, nodes.p1[side, None])
        level, depth = np.concatenate(children), depth + 1
    return votes
