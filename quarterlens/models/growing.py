"""Distributed training of deep trees on large datasets, without collecting the forest in one process.

MLlib sends a histogram per node and task, and keeps every node in one process, which stalls once a forest has
millions of nodes. Here only the large nodes near the roots are split that way, from histograms that Spark
aggregates over blocks of rows. The rows are then shuffled to the branches (subtrees) below, and each branch is
grown in one task. A row is shuffled to a task once, however many of that task's branches sampled it.

A node is identified by its path: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``. Bootstrap
weights come from a hash of the row key and candidate features from a hash of the node path, so the trees do not
depend on partitioning.

Forests that differ only in minimum leaf size are grown together. They share a node, with its rows and histograms,
until its best split violates the minimum leaf size of some of them. Only then are its rows copied.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.models.node_tables import LEAF, pack_table, unpack
from quarterlens.sources.storage import checkpoint

if TYPE_CHECKING:
    from quarterlens.models.forest import ForestSpec

# One row per tree: its packed nodes and its feature importances (normalized impurity decrease).
GROWN_TREE_SCHEMA = "tree INT, packed BINARY, importances ARRAY<DOUBLE>"

# Maximum rows per branch that a task loads, and the target number of rows per block.
_BRANCH_ROWS = 65_536
_BLOCK_ROWS = 25_000

# Target workload per task (rows times trees), processed one branch at a time.
_DRAWS_PER_TASK = 2_000_000

# As in MLlib, bin edges are quantiles of this many rows, or of the bin count squared if that is larger.
_QUANTILE_ROWS = 10_000

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class _Node(NamedTuple):
    """A node shared by the forests in ``[first, stop)``, which are indexed by ascending minimum leaf size.

    Rows whose bin for ``feature`` is at most ``bin`` go left. The fields may also be arrays, with one entry per node.
    """

    path: int
    first: int
    stop: int
    samples: float
    positives: float
    feature: int
    bin: int

    @classmethod
    def leaves(cls, *fields: np.ndarray) -> _Node:
        """Create leaf nodes from all fields except ``feature`` and ``bin``."""
        fields = np.atleast_1d(*fields)
        return cls(
            *fields, np.full(len(fields[0]), LEAF), np.zeros(len(fields[0]), int)
        )

    @classmethod
    def chained(cls, chunks: Sequence[Sequence]) -> _Node:
        return cls(*map(np.hstack, zip(*chunks)))

    def take(self, indices: np.ndarray) -> _Node:
        return _Node(*(values[indices] for values in self))


class _Splits(NamedTuple):
    """The nodes of a level with their best splits, and the weighted sample and positive counts that go left.

    A node that later forests split differently is repeated at the end. ``forks`` lists these nodes per forest.
    """

    nodes: _Node
    left: np.ndarray
    left_true: np.ndarray
    forks: list[np.ndarray]

    def children(self) -> _Node:
        """Return both children of every node. The entries for a leaf are placeholders."""
        path, first, stop, samples, positives, _, _ = self.nodes
        field_pairs = ((2 * path, 2 * path + 1), (first, first), (stop, stop))
        field_pairs += (
            (self.left, samples - self.left),
            (self.left_true, positives - self.left_true),
        )
        return _Node.leaves(*(np.column_stack(pair).ravel() for pair in field_pairs))


class _Block(NamedTuple):
    """Binned rows as a feature-major matrix, and the row hashes (``tickets``) that seed bootstrap sampling."""

    cells: np.ndarray
    tickets: np.ndarray


class _BaggedRows(NamedTuple):
    """Sampled rows: their index in the block (``places``), bootstrap weight (``draws``) and current node (``at``)."""

    places: np.ndarray
    draws: np.ndarray
    at: np.ndarray

    def within(
        self, node_ids: np.ndarray, num_nodes: int, first_id: int = 0
    ) -> _BaggedRows:
        """Filter to the rows at ``node_ids``, renumbering those nodes from ``first_id``."""
        id_map = np.full(num_nodes, -1)
        id_map[node_ids] = np.arange(first_id, first_id + len(node_ids))
        new_ids = id_map.take(self.at)
        selected = np.flatnonzero(new_ids >= 0)
        return _BaggedRows(
            self.places.take(selected),
            self.draws.take(selected),
            new_ids.take(selected),
        )


class _SharedTree(NamedTuple):
    """A tree whose top nodes are identical in the forests in ``[first, stop)``."""

    tree: int
    first: int
    stop: int


# Per shared tree: its top nodes by path, and the paths of the large nodes that are still to be split.
_TopNodes = dict[_SharedTree, dict[int, _Node]]
_LargeNodes = dict[_SharedTree, set[int]]

# The task that grows each branch, keyed by shared tree and path.
_TaskAssignments = dict[tuple[_SharedTree, int], int]


def grow_trees(
    df: DataFrame,
    num_rows: int,
    features: Sequence[str],
    spec: ForestSpec,
    leaf_sizes: Sequence[int],
) -> list[DataFrame]:
    """Train one forest per minimum leaf size and return each as a :data:`GROWN_TREE_SCHEMA` DataFrame.

    ``df`` must have ``num_rows`` rows with the feature columns, a 0/1 ``_label`` and a random ``_ticket``.
    """
    sizes = tuple(sorted(set(leaf_sizes)))
    num_blocks = math.ceil(num_rows / _BLOCK_ROWS)
    grower = _TreeGrower(spec, sizes, _compute_bin_edges(df, features, spec.max_bins))
    by_block = (
        with_sql_columns(df, _block=f"int(pmod(_ticket, {num_blocks}))")
        .repartitionById(num_blocks, "_block")
        .groupBy("_block")
    )
    binned_df = checkpoint(
        by_block.applyInArrow(
            lambda block: grower.binned(block, features), "packed BINARY"
        )
    )

    top_nodes: _TopNodes = {
        _SharedTree(tree, 0, len(sizes)): {} for tree in range(spec.trees)
    }
    large_nodes = (
        {shared_tree: {1} for shared_tree in top_nodes}
        if num_rows > _BRANCH_ROWS
        else {}
    )
    while large_nodes:
        large_nodes = _split_large_nodes(binned_df, grower, top_nodes, large_nodes)

    num_tasks = max(
        math.ceil(num_rows * spec.trees / _DRAWS_PER_TASK), spec.partitions or 1
    )
    branch_keys = [
        (shared_tree, path)
        for shared_tree in sorted(top_nodes)
        for path in _branch_paths(top_nodes[shared_tree])
    ]
    assignments: _TaskAssignments = {
        key: i * num_tasks // len(branch_keys) for i, key in enumerate(branch_keys)
    }
    parts_df = binned_df.mapInArrow(
        partial(grower.task_parts, top_nodes, assignments), "task INT, packed BINARY"
    )
    by_task = parts_df.repartitionById(num_tasks, "task").groupBy("task")
    branches_df = by_task.applyInArrow(
        lambda parts: grower.branches(parts, top_nodes, assignments),
        "tree INT, packed BINARY",
    )
    by_tree = branches_df.repartition(num_tasks, "tree").groupBy("tree")
    forests_df = checkpoint(
        by_tree.applyInArrow(
            lambda tree: grower.joined(tree, top_nodes),
            f"{GROWN_TREE_SCHEMA}, forest BIGINT",
        )
    )
    return [
        forests_df.filter(f"forest = {sizes.index(size)}").drop("forest")
        for size in leaf_sizes
    ]


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> np.ndarray:
    """Return each feature's upper bin edges: midpoints between adjacent values, padded with infinity."""
    sample = (
        df.orderBy("_ticket")
        .limit(max(_QUANTILE_ROWS, num_bins**2))
        .select(*features)
        .toArrow()
    )
    edges = np.full((len(features), num_bins), np.inf)
    for feature_edges, column in zip(edges, sample.columns):
        values, counts = np.unique(column.to_numpy().astype(float), return_counts=True)
        quantiles = np.searchsorted(
            counts.cumsum(), np.arange(1, num_bins) * len(sample) / num_bins
        )
        lower = (
            np.unique(quantiles.clip(max=len(values) - 2))
            if len(values) > num_bins
            else np.arange(len(values) - 1)
        )
        feature_edges[: len(lower)] = values[lower] / 2 + values[lower + 1] / 2
    return edges


def _split_large_nodes(
    binned_df: DataFrame,
    grower: _TreeGrower,
    top_nodes: _TopNodes,
    large_nodes: _LargeNodes,
) -> _LargeNodes:
    """Split one level of large nodes, add them to ``top_nodes`` in place, and return the children that are still large.

    A shared tree whose forests choose different splits is replaced by one entry per range of forests that agree.
    """
    schema = "tree INT, first BIGINT, stop BIGINT, path BIGINT, counts ARRAY<DOUBLE>"
    partial_counts_df = binned_df.mapInArrow(
        partial(grower.crowded_counts, top_nodes, large_nodes), schema
    )
    sum_expr = "aggregate(collect_list(counts), array(0D), (sums, more) -> zip_with(sums, more, (a, b) -> nvl(a, 0) + b))"
    levels: dict[_SharedTree, list] = {shared_tree: [] for shared_tree in large_nodes}
    for *shared_tree, path, counts in aggregate_by(
        partial_counts_df, [*_SharedTree._fields, "path"], counts=sum_expr
    ).collect():
        levels[_SharedTree(*shared_tree)] += grower.crowded_splits(
            _SharedTree(*shared_tree), path, np.array(counts)
        )
    children: _LargeNodes = {}
    for shared_tree, level in levels.items():
        nodes_by_path = top_nodes.pop(shared_tree)
        for first, stop in pairwise(
            sorted({shared_tree.stop, *(node.first for node, _ in level)})
        ):
            splits = [
                (node, paths)
                for node, paths in level
                if node.first <= first < node.stop
            ]
            top_nodes[_SharedTree(shared_tree.tree, first, stop)] = nodes_by_path | {
                node.path: node for node, _ in splits
            }
            children[_SharedTree(shared_tree.tree, first, stop)] = {
                path for _, paths in splits for path in paths
            }
    return {shared_tree: paths for shared_tree, paths in children.items() if paths}


def _branch_paths(nodes_by_path: dict[int, _Node], path: int = 1) -> list[int]:
    """Return the paths of the branch roots and leaves where a tree's top nodes end, from left to right."""
    if path not in nodes_by_path or nodes_by_path[path].feature == LEAF:
        return [path]
    return _branch_paths(nodes_by_path, 2 * path) + _branch_paths(
        nodes_by_path, 2 * path + 1
    )


@dataclass(frozen=True)
class _TreeGrower:
    """The training steps that tasks run, each on one block, branch or tree.

    Each row has one cell per feature, encoded as ``2 * bin + label``. Cells are stored in feature-major order.
    """

    spec: ForestSpec
    leaf_rows: tuple[int, ...]
    edges: np.ndarray

    def binned(self, block: pa.Table, features: Sequence[str]) -> pa.Table:
        bins = np.array(
            [
                np.searchsorted(edges, block[name].to_numpy())
                for name, edges in zip(features, self.edges)
            ]
        )
        cells = (2 * bins + block["_label"].to_numpy().astype(np.uint8)).astype(
            self._cell_type
        )
        return pa.table({"packed": [_serialize_arrays(*cells, block["_ticket"])]})

    def crowded_counts(
        self, top_nodes: _TopNodes, large_nodes: _LargeNodes, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        """Yield the bootstrap-weighted and unweighted histograms for each block and large node."""
        for block in _iter_blocks(batches):
            records = []
            for shared_tree, path, rows in self._drawn(
                block,
                {shared_tree: top_nodes[shared_tree] for shared_tree in large_nodes},
            ):
                if path in large_nodes[shared_tree]:
                    candidates, size = (
                        self.tried_features(shared_tree.tree, np.array([path]))[:, 0],
                        2 * self.spec.max_bins,
                    )
                    columns = [
                        block.cells[feature].take(rows.places).astype(int)
                        for feature in candidates
                    ]
                    counts = [
                        [np.bincount(column, weights, size) for column in columns]
                        for weights in (rows.draws, None)
                    ]
                    records.append(
                        _to_record_batch(
                            **shared_tree._asdict(),
                            path=path,
                            counts=np.swapaxes(counts, 1, 2).ravel(),
                        )
                    )
            if records:
                yield from pa.Table.from_batches(records).combine_chunks().to_batches()

    def crowded_splits(
        self, shared_tree: _SharedTree, path: int, counts: np.ndarray
    ) -> Iterator[tuple[_Node, list[int]]]:
        """Yield each distinct split of a large node across forests, with the paths of children that are still large."""
        weighted_counts, row_counts = counts.reshape(2, self.spec.max_bins, 2, -1, 1)
        level = _Node.leaves(
            path,
            shared_tree.first,
            shared_tree.stop,
            weighted_counts[:, :, 0].sum(),
            weighted_counts[:, 1, 0].sum(),
        )
        candidates = self.tried_features(shared_tree.tree, level.path)
        nodes = (
            self.best_splits(level, candidates, weighted_counts).nodes
            if self._may_split(level).all()
            else level
        )
        for node in map(_Node, *(field.tolist() for field in nodes)):
            sides = np.split(
                row_counts[:, :, candidates[:, 0] == node.feature], [node.bin + 1]
            )
            yield node, [
                child
                for child, side in enumerate(sides, 2 * path)
                if side.sum() > _BRANCH_ROWS
            ]

    def task_parts(
        self, top_nodes: _TopNodes, assignments: _TaskAssignments, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        """Yield, per block and task, the rows that the task's branches sampled. Large leaves are final and need none."""
        for block in _iter_blocks(batches):
            for task, branches in groupby(
                self._drawn(block, top_nodes), lambda branch: assignments[branch[:2]]
            ):
                is_needed = np.zeros(len(block.tickets), bool)
                for shared_tree, path, rows in branches:
                    if path not in top_nodes[shared_tree]:
                        is_needed[rows.places] = True
                packed = _serialize_arrays(
                    *block.cells.compress(is_needed, axis=1), block.tickets[is_needed]
                )
                yield pa.record_batch(
                    {"task": pa.array([task], pa.int32()), "packed": [packed]}
                )

    def branches(
        self, parts: pa.Table, top_nodes: _TopNodes, assignments: _TaskAssignments
    ) -> pa.Table:
        """Grow a task's branches and return their nodes, recomputing each bootstrap sample from the task's rows."""
        task = parts["task"][0].as_py()
        block = _Block(*map(np.hstack, zip(*_iter_blocks([parts]))))
        task_top_nodes = {
            shared_tree: top_nodes[shared_tree]
            for (shared_tree, _), assigned in assignments.items()
            if assigned == task
        }
        records = []
        for shared_tree, path, rows in self._drawn(block, task_top_nodes):
            if assignments[shared_tree, path] == task:
                nodes = (
                    b""
                    if path in top_nodes[shared_tree]
                    else _serialize_arrays(
                        *self._finished(shared_tree, path, block.cells, rows)
                    )
                )
                records.append(_to_record_batch(shared_tree.tree, packed=nodes))
        return pa.Table.from_batches(records)

    def joined(self, branches: pa.Table, top_nodes: _TopNodes) -> pa.Table:
        """Assemble one tree per forest from its top nodes and branches."""
        tree, records = branches["tree"][0].as_py(), []
        branch_nodes = [
            _deserialize_arrays(packed)
            for packed in branches["packed"].to_pylist()
            if packed
        ]
        for shared_tree in (
            shared_tree for shared_tree in top_nodes if shared_tree.tree == tree
        ):
            nodes = _Node.chained([*top_nodes[shared_tree].values(), *branch_nodes])
            for forest in range(shared_tree.first, shared_tree.stop):
                node_ids = np.flatnonzero(
                    (nodes.first <= forest) & (forest < nodes.stop)
                )
                packed, importances = self._laid_out(
                    nodes.take(node_ids[nodes.path[node_ids].argsort()])
                )
                records.append(
                    _to_record_batch(
                        tree, packed=packed, importances=importances, forest=forest
                    )
                )
        return pa.Table.from_batches(records)

    def tried_features(self, tree: int, paths: np.ndarray) -> np.ndarray:
        """Sample ``sqrt(num_features)`` candidate split features for each node, with one column per node."""
        num_features = len(self.edges)
        hashes = _splitmix64(
            (paths * num_features + np.arange(num_features)[:, None]).astype(np.uint64)
            + self._salt(tree)
        )
        return hashes.argsort(axis=0)[: math.isqrt(num_features)]

    def best_splits(
        self, level: _Node, candidates: np.ndarray, histograms: np.ndarray
    ) -> _Splits:
        """For each node in a level, find the valid split that reduces Gini impurity most, if any reduces it."""
        for bin_index in range(1, self.spec.max_bins):
            histograms[bin_index] += histograms[bin_index - 1]
        node_ids = np.arange(len(level.path))
        negatives = histograms[:-1, 0]
        positives = histograms[:-1, 1]
        left, left_positives = (
            counts.reshape(-1, len(node_ids))
            for counts in (negatives + positives, positives)
        )
        right = level.samples - left
        gains = (
            left_positives * level.samples - left * level.positives
        ) ** 2 / np.maximum(left * right, 1)
        smaller_child = np.minimum(left, right, out=right)
        leaf_sizes = np.array(self.leaf_rows, float)

        def select_best(nodes: np.ndarray | slice, min_leaf: np.ndarray) -> np.ndarray:
            valid_gains = gains[:, nodes] * (smaller_child[:, nodes] >= min_leaf)
            return np.where(
                valid_gains.max(axis=0) > 0, valid_gains.argmax(axis=0), LEAF
            )

        # A split remains optimal as the minimum leaf size increases, until one of its children is too small.
        choices = np.tile(
            select_best(slice(None), leaf_sizes[level.first]), (len(leaf_sizes), 1)
        )
        forks, first_forests = [], [level.first]
        for forest in range(1, len(leaf_sizes)):
            too_small = (choices[forest] != LEAF) & (
                smaller_child[choices[forest], node_ids] < leaf_sizes[forest]
            )
            if len(forked := np.flatnonzero(too_small & (forest < level.stop))):
                choices[forest:, forked] = select_best(forked, leaf_sizes[forest])
                forks.append(forked)
                first_forests.append(np.full(len(forked), forest))
        node_ids, first = np.concatenate([node_ids, *forks]), np.concatenate(
            first_forests
        )
        nodes, choice = level.take(node_ids), choices[first, node_ids]
        is_split, (last_bin, candidate_index) = choice != LEAF, np.divmod(
            choice.clip(min=0), len(candidates)
        )
        stop = np.minimum(
            nodes.stop,
            leaf_sizes.searchsorted(
                np.where(is_split, smaller_child[choice, node_ids], np.inf), "right"
            ),
        )
        feature = np.where(is_split, candidates[candidate_index, node_ids], LEAF)
        nodes = nodes._replace(first=first, stop=stop, feature=feature, bin=last_bin)
        return _Splits(
            nodes, left[choice, node_ids], left_positives[choice, node_ids], forks
        )

    @property
    def _cell_type(self) -> np.dtype:
        return np.min_scalar_type(2 * self.spec.max_bins)

    def _finished(
        self, shared_tree: _SharedTree, path: int, cells: np.ndarray, rows: _BaggedRows
    ) -> _Node:
        """Grow a branch to its leaves, one whole level at a time.

        A split already gives the weighted counts of both children, so nodes that cannot be split need no histograms.
        """
        positives = (rows.draws * (cells[0].take(rows.places) & 1)).sum()
        level = _Node.leaves(
            path, shared_tree.first, shared_tree.stop, rows.draws.sum(), positives
        )
        exists, completed = np.array([True]), []
        while len(splittable := np.flatnonzero(exists & self._may_split(level))):
            if len(splittable) < len(exists):
                exists[splittable] = False
                completed.append(level.take(exists))
                level = level.take(splittable)
                rows = rows.within(splittable, len(exists))
            candidates = self.tried_features(shared_tree.tree, level.path)
            splits = self.best_splits(
                level, candidates, self._histograms(cells, rows, candidates)
            )
            completed.append(splits.nodes)
            level = splits.children()
            rows = _route_to_children(cells, rows, splits)
            exists = (splits.nodes.feature != LEAF).repeat(2)
        return _Node.chained([*completed, level.take(exists)])

    def _may_split(self, level: _Node) -> np.ndarray:
        min_samples = np.maximum(
            self.spec.min_split, 2 * np.take(self.leaf_rows, level.first)
        )
        is_impure = (0 < level.positives) & (level.positives < level.samples)
        return (
            is_impure
            & (level.samples >= min_samples)
            & (level.path < 2**self.spec.depth)
        )

    def _histograms(
        self, cells: np.ndarray, rows: _BaggedRows, candidates: np.ndarray
    ) -> np.ndarray:
        """Sum the rows' bootstrap weights by bin, label, candidate feature and node."""
        num_bins = self.spec.max_bins
        num_nodes = candidates.shape[1]
        counts = np.empty((num_bins, 2, *candidates.shape))
        for i, offsets in enumerate(candidates * cells.shape[1]):
            indices = offsets.take(rows.at)
            indices += rows.places
            indices[:] = cells.take(indices)
            indices *= num_nodes
            indices += rows.at
            counts[:, :, i] = np.bincount(
                indices, rows.draws, 2 * num_bins * num_nodes
            ).reshape(num_bins, 2, num_nodes)
        return counts

    def _laid_out(self, tree: _Node) -> tuple[bytes, np.ndarray]:
        """Return a tree's packed nodes and feature importances. The nodes must be sorted by path."""
        is_split = tree.feature != LEAF
        p1 = tree.positives / tree.samples
        left, right = (
            np.where(is_split, 2 * is_split.cumsum() - offset, LEAF).astype(np.int32)
            for offset in (1, 0)
        )
        impurity = tree.positives * (1 - p1)
        decrease = impurity - impurity[left] - impurity[right]
        gains = np.bincount(tree.feature[is_split], decrease[is_split], len(self.edges))
        nodes = {
            "feature": tree.feature.astype(np.int32),
            "threshold": np.where(is_split, self.edges[tree.feature, tree.bin], 0),
            "left": left,
            "right": right,
            "samples": tree.samples.astype(np.int64),
            "p1": p1,
        }
        return pack_table(pa.table(nodes)), gains / (gains.sum() or 1)

    def _drawn(
        self, block: _Block, top_nodes: _TopNodes
    ) -> Iterator[tuple[_SharedTree, int, _BaggedRows]]:
        """Yield a block's bootstrap sample for each branch, ordered by shared tree and then from left to right."""
        for shared_tree in sorted(top_nodes):
            hashes = (
                _splitmix64(
                    block.tickets.view(np.uint64) + self._salt(shared_tree.tree)
                )
                >> 48
            )
            nodes_by_path = top_nodes[shared_tree]
            weights = _POISSON_LOOKUP.take(hashes.view(np.int64))
            stack = [(1, np.flatnonzero(weights > 0))]
            while stack:
                path, indices = stack.pop()
                if path in nodes_by_path and nodes_by_path[path].feature != LEAF:
                    goes_right = (
                        block.cells[nodes_by_path[path].feature].take(indices)
                        > 2 * nodes_by_path[path].bin + 1
                    )
                    stack += [
                        (2 * path + 1, indices.compress(goes_right)),
                        (2 * path, indices.compress(~goes_right)),
                    ]
                else:
                    yield shared_tree, path, _BaggedRows(
                        indices,
                        weights.take(indices).astype(float),
                        np.zeros(len(indices), int),
                    )

    def _salt(self, tree: int) -> np.ndarray:
        return _splitmix64(
            np.array([((self.spec.seed << 24) + tree) % 2**64], np.uint64)
        )


def _route_to_children(
    cells: np.ndarray, rows: _BaggedRows, splits: _Splits
) -> _BaggedRows:
    """Route each row to a child node, copying the rows of nodes that forests split differently."""
    num_nodes = next_id = len(splits.left) - sum(map(len, splits.forks))
    copies = []
    for forked in splits.forks:
        copies.append(rows.within(forked, num_nodes, next_id))
        next_id += len(forked)
    indices, weights, node_ids = (
        map(np.concatenate, zip(rows, *copies)) if copies else rows
    )
    offsets = splits.nodes.feature * cells.shape[1]
    thresholds = (2 * splits.nodes.bin + 1).astype(cells.dtype)
    return _BaggedRows(
        indices,
        weights,
        2 * node_ids
        + (cells.take(offsets.take(node_ids) + indices) > thresholds.take(node_ids)),
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[_Block]:
    for packed in (packed for batch in batches for packed in batch["packed"]):
        *cells, row_hashes = _deserialize_arrays(packed.as_py())
        yield _Block(np.array(cells), row_hashes)


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned integers with SplitMix64."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)


def _to_record_batch(tree: int, **values: object) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "tree": pa.array([tree], pa.int32()),
            **{name: [value] for name, value in values.items()},
        }
    )


def _serialize_arrays(*columns: np.ndarray) -> bytes:
    return pack_table(pa.table({str(i): values for i, values in enumerate(columns)}))


def _deserialize_arrays(packed: bytes) -> list[np.ndarray]:
    return [column.to_numpy() for column in unpack(packed).columns]
