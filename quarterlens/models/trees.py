"""Inspect and evaluate a forest's trees. Executors read them from the node table stored with the model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.models.node_tables import LEAF, iter_tree_nodes, pack_trees
from quarterlens.operators.examples import EXAMPLE_KEY
from quarterlens.sources.storage import checkpoint, scratch_folder

if TYPE_CHECKING:
    from quarterlens.models.forest import Forest

# Trees and rows that one task of :func:`sum_over_trees` holds in memory at a time.
_TREES_PER_TASK = 25
_ROWS_PER_TASK = 50_000

# Packed bytes that a task deserializes at a time; the resulting arrays use many times more memory.
_BYTES_PER_BATCH = 400_000

# Levels to traverse before filtering out the rows that have reached a leaf.
_LEVELS_PER_BATCH = 5

# Fixed-point scale for votes, so that their sum does not depend on summation order.
_VOTE_SCALE = 720_720 * 2**20


class TreeNodes(NamedTuple):
    """Trees as flat arrays: ``roots`` has one entry per tree and the others one per node, identified by index.

    Rows whose ``feature`` is at most ``threshold`` go ``left``. A leaf's feature is ``LEAF``.
    ``samples`` counts the bootstrap samples that reached the node and ``p1`` is their fraction of positive labels.
    A node precedes its children.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    samples: np.ndarray
    p1: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, is_sorted: bool = False) -> TreeNodes:
        """Build from a node table, which must contain only complete trees."""
        table = (
            table
            if is_sorted
            else table.sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        columns = {name: table[name].to_numpy() for name in ("node", *cls._fields[1:])}
        roots = np.flatnonzero(columns["node"] == 0)
        offsets = np.arange(len(table)) - columns.pop("node")
        return cls(
            roots,
            **{
                **columns,
                "left": offsets + columns["left"],
                "right": offsets + columns["right"],
            },
        )

    @classmethod
    def of_packed(cls, trees: pa.Table) -> TreeNodes:
        """Build from a table of packed trees."""
        return cls.of(
            pa.concat_tables(iter_tree_nodes(trees.sort_by("tree"))), is_sorted=True
        )

    def walks(self, values: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths for a feature matrix: every row's node per level, until all reach a leaf."""
        is_leaf = self.feature == LEAF
        descend = self._descent(values)
        row_offsets = np.arange(len(values)) * values.shape[1]
        for root in self.roots:
            levels = [np.full(len(values), root)]
            while not is_leaf[(node_ids := levels[-1])].all():
                levels.append(descend(node_ids, row_offsets))
            yield levels

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every row's leaf per tree (the last level of :meth:`walks`), skipping rows once they reach a leaf."""
        is_split = self.feature != LEAF
        descend = self._descent(values)
        for root in self.roots:
            leaf_ids = np.full(len(values), root)
            active_rows = np.arange(len(values))
            while len(active_rows):
                node_ids = leaf_ids.take(active_rows)
                row_offsets = active_rows * values.shape[1]
                for _ in range(_LEVELS_PER_BATCH):
                    node_ids = descend(node_ids, row_offsets)
                leaf_ids[active_rows] = node_ids
                active_rows = active_rows.compress(is_split.take(node_ids))
            yield leaf_ids

    def _descent(
        self, values: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that moves rows down one level, given their nodes and flat offsets into ``values``."""
        is_leaf = self.feature == LEAF
        all_ids = np.arange(len(self.feature))
        children = np.column_stack(
            [np.where(is_leaf, all_ids, side) for side in (self.right, self.left)]
        ).ravel()
        feature = np.where(is_leaf, 0, self.feature).astype(int)
        flat_values = values.ravel()

        def descend(node_ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
            return children.take(
                2 * node_ids
                + (
                    flat_values.take(feature.take(node_ids) + row_offsets)
                    <= self.threshold.take(node_ids)
                )
            )

        return descend


@contextmanager
def node_table(spark: SparkSession, forest: Forest) -> Iterator[DataFrame]:
    """Yield a temporary node table for an unsaved forest. It is valid only inside the context."""
    with scratch_folder(spark, "nodes") as temp_dir:
        forest.save(temp_dir)
        yield forest.read_nodes(temp_dir)


def collect_forest_nodes(
    spark: SparkSession, forest: Forest, num_trees: int | None = None
) -> TreeNodes:
    """Collect all trees, or the first ``num_trees``, to the driver.

    The result is no larger than the model, whose size is bounded by ``max_train_rows``.
    """
    with node_table(spark, forest) as nodes:
        return TreeNodes.of(
            nodes.filter(
                f"tree < {forest.spec.trees if num_trees is None else num_trees}"
            ).toArrow()
        )


def summarize_trees(nodes: DataFrame) -> DataFrame:
    """Return each tree's bootstrap sample size, leaf and feature counts, and minimum samples per split and leaf."""
    split_filter = f"FILTER (WHERE feature <> {LEAF})"
    leaf_filter = f"FILTER (WHERE feature = {LEAF})"
    return aggregate_by(
        nodes,
        ["tree"],
        draws="max(samples)",
        leaves=f"count(*) {leaf_filter}",
        pure_leaves=f"count_if(p1 IN (0, 1)) {leaf_filter}",
        features_used=f"size(collect_set(feature) {split_filter})",
        smallest_split=f"min(samples) {split_filter}",
        smallest_leaf=f"min(samples) {leaf_filter}",
    )


def sum_over_trees(
    nodes: DataFrame,
    forest: Forest,
    df: DataFrame,
    batch_fn: Callable[[int, TreeNodes, np.ndarray], np.ndarray],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_cols``, each summed over the forest's trees. ``df`` must be unique on ``ticker`` and ``quarter``.

    Trees are partitioned into batches and rows into blocks, and each task processes one pair, so nothing is
    collected or broadcast. ``batch_fn`` receives the ID of a batch's first tree, the batch, and a block's
    feature matrix. It returns the batch's partial sums: a matrix with one column per output column.
    """
    return sum_over_packed_trees(pack_trees(nodes), forest, df, batch_fn, output_cols)


def sum_over_packed_trees(
    trees_df: DataFrame,
    forest: Forest,
    df: DataFrame,
    batch_fn: Callable[[int, TreeNodes, np.ndarray], np.ndarray],
    output_cols: Sequence[str],
    key_cols: Sequence[str] = EXAMPLE_KEY,
    batches_per_task: int = 1,
) -> DataFrame:
    """Like :func:`sum_over_trees`, but for packed trees (one row each). ``df`` must be unique on ``key_cols``.

    Rows and partial sums are shuffled once per task, so a cheap ``batch_fn`` benefits from more ``batches_per_task``.
    """
    features = list(forest.features)
    trees_per_task = _TREES_PER_TASK * batches_per_task
    num_batches = math.ceil(forest.spec.trees / trees_per_task)
    num_blocks = max(math.ceil(df.count() / _ROWS_PER_TASK), 1)

    def compute_partial_sums(batch: pa.Table, block: pa.Table) -> pa.Table:
        partial_sums = np.zeros((len(block), len(output_cols)))
        if len(batch) and len(block):
            values = _to_feature_matrix([block[name] for name in features])
            for first_tree, nodes in _iter_tree_batches(batch):
                partial_sums += batch_fn(first_tree, nodes, values)
        return pa.table(
            {
                **{name: block[name] for name in key_cols},
                **dict(zip(output_cols, partial_sums.T)),
            }
        )

    offset_expr = f"int(tree DIV {trees_per_task}) * {num_blocks}"
    block_expr = f"pmod(hash({', '.join(key_cols)}), {num_blocks})"
    trees_df = with_sql_columns(
        trees_df,
        _cell=f"explode(sequence({offset_expr}, {offset_expr} + {num_blocks - 1}))",
    )
    inputs_df = with_sql_columns(
        df.select(*key_cols, *features),
        _cell=f"explode(sequence({block_expr}, {num_batches * num_blocks - 1}, {num_blocks}))",
    )
    # Use one partition per batch-block pair; Spark would otherwise coalesce them by size rather than compute cost.
    trees_df, inputs_df = (
        side.repartitionById(num_batches * num_blocks, "_cell").groupBy("_cell")
        for side in (trees_df, inputs_df)
    )
    schema = ", ".join(
        [
            df.select(*key_cols).schema.toDDL(),
            *(f"{name} DOUBLE" for name in output_cols),
        ]
    )
    partial_sums_df = trees_df.cogroup(inputs_df).applyInArrow(
        compute_partial_sums, schema
    )
    return df.join(
        aggregate_by(
            partial_sums_df,
            list(key_cols),
            **{name: f"sum({name})" for name in output_cols},
        ),
        list(key_cols),
    )


def with_mean_vote(
    trees_df: DataFrame, forest: Forest, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the mean vote of the packed trees as ``output_col``. The rows need no unique key.

    A streaming DataFrame cannot be partitioned into blocks, so the trees are broadcast instead.
    """
    mean_expr = f"_votes / {_VOTE_SCALE * forest.spec.trees}"
    if df.isStreaming:
        broadcast_trees = df.sparkSession.sparkContext.broadcast(
            trees_df.select("tree", "packed").toArrow()
        )

        def compute_votes(*columns: pa.Array) -> pa.Array:
            values = _to_feature_matrix(columns)
            starts = range(0, len(broadcast_trees.value), _TREES_PER_TASK)
            batches = (
                TreeNodes.of_packed(broadcast_trees.value.slice(start, _TREES_PER_TASK))
                for start in starts
            )
            return pa.array(
                sum(_sum_votes(0, nodes, values) for nodes in batches)[:, 0]
            )

        votes_df = df.withColumn(
            "_votes", F.arrow_udf(compute_votes, "double")(*forest.features)
        )
    else:
        indexed_df = checkpoint(
            with_sql_columns(df, _row="monotonically_increasing_id()")
        )
        votes_df = sum_over_packed_trees(
            trees_df, forest, indexed_df, _sum_votes, ["_votes"], ["_row"]
        )
    return with_sql_columns(votes_df, **{output_col: mean_expr}).drop("_row", "_votes")


def _iter_tree_batches(trees: pa.Table) -> Iterator[tuple[int, TreeNodes]]:
    """Unpack trees in small batches to limit memory use, yielding each batch with the ID of its first tree."""
    order = trees["tree"].to_numpy().argsort()
    batch_size = min(
        math.ceil(_BYTES_PER_BATCH * len(trees) / trees.nbytes), _TREES_PER_TASK
    )
    for start in range(0, len(trees), batch_size):
        batch = pa.concat_tables(
            trees.slice(i, 1) for i in order[start : start + batch_size]
        )
        yield batch["tree"][0].as_py(), TreeNodes.of_packed(batch)


def _sum_votes(first_tree: int, nodes: TreeNodes, values: np.ndarray) -> np.ndarray:
    votes = np.rint(nodes.p1 * _VOTE_SCALE)
    return sum(votes.take(leaves) for leaves in nodes.leaves(values))[:, None]


def _to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns]).astype(float)
