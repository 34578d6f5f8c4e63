"""Link 64-bit fingerprints within a small Hamming distance, using a Gray-order hierarchical index.

When sorted by Gray rank, neighbouring fingerprints share most of their leading bits. Each index node stores
masks of the bits that are 1, and those that are 0, in every fingerprint below it. These masks only gain bits
with depth, so the differences between two nodes accumulate, and once they exceed the maximum distance, the
whole pair of subtrees is pruned. See Tang et al., EDBT 2015.

Spark traverses the upper levels with joins, down to pages of bounded size, and tasks traverse the rest. A
dense cluster of similar fingerprints just fills more pages. To keep the search local in a large corpus, each
fingerprint is indexed under several bit permutations: when split into ``max_distance + key_blocks`` blocks,
two near duplicates match in ``key_blocks`` of them, and one permutation puts those first, as its key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.llm.components import EDGE_SCHEMA, merge, build_star_edges
from quarterlens.llm.tables import (
    num_partitions,
    checkpoint_and_free_shuffles,
    repartition_for_compute,
)
from quarterlens.operators.ordering import assign_row_index

_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_MAX_KEY_BITS = 40
_MAX_BLOCKS = 32
_PAIR_BATCH_SIZE = 8192
_ENTRIES_PER_TASK = 1 << 19

# Estimated cost of sorting and storing one index entry, in fingerprint comparisons.
_ENTRY_COST = 200


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int | None = None,
    page_size: int = 4096,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as the near-duplicate graph.

    Near duplicates differ in at most ``max_distance`` bits. Each page pair emits a spanning forest rather than
    all matching pairs, so a dense cluster produces few edges. The components do not depend on the last two
    arguments: more ``key_blocks`` make the index larger and the search faster. By default, ``key_blocks``
    is chosen from the row count.
    """
    min_key_blocks = 2 if key_blocks is None else key_blocks
    if max_distance < 0 or not 1 <= min_key_blocks <= _MAX_BLOCKS - max_distance:
        raise ValueError(
            f"max_distance must be at least 0, key_blocks at least 1 and their sum at most {_MAX_BLOCKS}"
        )
    row_count = fingerprints.count()
    key_blocks = key_blocks or choose_key_blocks(row_count, max_distance)
    num_blocks = max_distance + key_blocks
    width = _block_bits(max_distance, key_blocks)
    keys = list(combinations(range(num_blocks), key_blocks))
    distinct = repartition_for_compute(
        fingerprints.select("fingerprint").distinct(),
        num_partitions(row_count * len(keys), _ENTRIES_PER_TASK),
    )
    pages, page_count = _build_pages(distinct, keys, num_blocks, width, page_size)

    pairs = _find_candidate_page_pairs(pages.drop("members"), page_count, max_distance)
    pairs = pairs.join(
        pages.selectExpr("node AS first", "bit_order", "members AS first_members"),
        "first",
    )
    pairs = pairs.join(
        pages.selectExpr("node AS second", "members AS second_members"), "second"
    )
    key_masks = [sum((2**width - 1) << block * width for block in key) for key in keys]

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bit_order, first, second in zip(*batch.columns):
                mask = np.uint64(key_masks[bit_order.as_py()])
                yield from _link_pages(
                    first.values.to_numpy(),
                    second.values.to_numpy(),
                    mask,
                    max_distance,
                )

    return pairs.select("bit_order", "first_members", "second_members").mapInArrow(
        search_page_pairs, EDGE_SCHEMA
    )


def choose_key_blocks(row_count: int, max_distance: int) -> int:
    """Return the number of key blocks (at least two) that is cheapest to index and search ``row_count`` fingerprints.

    Each entry is compared with those that share its key, so a fixed key size would make the search quadratic at scale.
    """

    def estimate_cost(key_blocks: int) -> float:
        entries_per_key = row_count / 2 ** (
            key_blocks * _block_bits(max_distance, key_blocks)
        )
        return comb(max_distance + key_blocks, key_blocks) * (
            _ENTRY_COST + entries_per_key
        )

    return min(range(2, _MAX_BLOCKS - max_distance + 1), key=estimate_cost)


def _block_bits(max_distance: int, key_blocks: int) -> int:
    return min(64 // (max_distance + key_blocks), _MAX_KEY_BITS // key_blocks)


def _build_pages(
    distinct: DataFrame,
    keys: Sequence[Sequence[int]],
    num_blocks: int,
    width: int,
    page_size: int,
) -> tuple[DataFrame, int]:
    """Return the index pages in Gray order, each with its shared bits and key range, and an upper bound on page ids."""
    permutations = ", ".join(
        _permute_blocks([*key, *sorted(set(range(num_blocks)) - set(key))], width)
        for key in keys
    )
    entries = distinct.selectExpr(
        "fingerprint", f"posexplode(array({permutations})) AS (bit_order, rank)"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = with_sql_columns(
            entries, rank=f"rank ^ shiftrightunsigned(rank, {shift})"
        )
    indexed = assign_row_index(entries, ["bit_order", "rank"])

    key = f"shiftleft(bigint(bit_order), {_MAX_KEY_BITS}) + shiftright(rank, {64 - width * len(keys[0])})"
    pages = aggregate_by(
        with_sql_columns(indexed.rows, node=f"row_index DIV {page_size} + bit_order"),
        ["node", "bit_order"],
        ones="bit_and(fingerprint)",
        zeros="bit_and(~fingerprint)",
        low=f"min({key})",
        high=f"max({key})",
        members="sort_array(collect_list(struct(row_index, fingerprint))).fingerprint",
    )
    return checkpoint_and_free_shuffles(pages), indexed.total // page_size + len(keys)


def _permute_blocks(order: Sequence[int], width: int) -> str:
    """Return SQL that puts the fingerprint's blocks in ``order``, most significant first, with leftover bits last."""
    shifted_blocks = [
        f"shiftleft(shiftrightunsigned(fingerprint, {block * width}) & {2**width - 1}L, {64 - position * width})"
        for position, block in enumerate(order, start=1)
    ]
    leftover_bits = (
        [f"shiftrightunsigned(fingerprint, {len(order) * width})"]
        if len(order) * width < 64
        else []
    )
    return " | ".join(shifted_blocks + leftover_bits)


def _find_candidate_page_pairs(
    pages: DataFrame, page_count: int, max_distance: int
) -> DataFrame:
    """Traverse the index top-down to find the page pairs (``first``, ``second``) that may contain near duplicates."""
    may_match = (
        "a.node <= b.node AND a.high >= b.low"
        f" AND bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}"
    )
    pages_per_node = 1
    while pages_per_node * _UPPER_FANOUT < page_count:
        pages_per_node *= _UPPER_FANOUT
    root = f"node DIV {pages_per_node * _UPPER_FANOUT}"
    pairs = pages.selectExpr(f"{root} AS first", f"{root} AS second").distinct()
    while pages_per_node:
        aggregations = {
            "ones": "bit_and(ones)",
            "zeros": "bit_and(zeros)",
            "low": "min(low)",
            "high": "max(high)",
        }
        nodes = aggregate_by(
            with_sql_columns(pages, node=f"node DIV {pages_per_node}"),
            ["node"],
            **aggregations,
        )
        for parent, child in (("first", "a"), ("second", "b")):
            children = nodes.select(
                F.expr(f"node DIV {_UPPER_FANOUT} AS {parent}"),
                F.struct("*").alias(child),
            )
            pairs = pairs.join(children, parent)
        pairs = pairs.filter(may_match).selectExpr(
            "a.node AS first", "b.node AS second"
        )
        pages_per_node //= _UPPER_FANOUT
    return pairs


def _link_pages(
    first: np.ndarray, second: np.ndarray, key_mask: np.uint64, max_distance: int
) -> list[pa.RecordBatch]:
    """Find near-duplicate edges between two pages by traversing both trees together, depth first to bound memory."""
    depth = 1
    while _LOWER_FANOUT**depth < max(len(first), len(second)):
        depth += 1
    trees = _build_page_tree(first, depth), _build_page_tree(second, depth)
    nodes, node_indices = np.unique(
        np.concatenate([first, second]), return_inverse=True
    )
    roots = np.arange(len(nodes))

    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = (
            trees[0][level][:, a, :, None],
            trees[1][level][:, b, None, :],
        )
        differences = a_ones & b_zeros | a_zeros & b_ones
        parent, i, j = np.nonzero(
            (differences & key_mask == 0)
            & (np.bitwise_count(differences) <= max_distance)
        )
        a, b = a[parent] * _LOWER_FANOUT + i, b[parent] * _LOWER_FANOUT + j
        if level + 1 == depth:
            roots = merge(roots, node_indices[a], node_indices[len(first) + b])
        else:
            batch_starts = range(0, len(a), _PAIR_BATCH_SIZE)
            stack += [
                (
                    level + 1,
                    a[start : start + _PAIR_BATCH_SIZE],
                    b[start : start + _PAIR_BATCH_SIZE],
                )
                for start in batch_starts
            ]
    return build_star_edges(nodes, roots).to_batches()


def _build_page_tree(page: np.ndarray, depth: int) -> list[np.ndarray]:
    """Return the masks of shared ones and zeros for each level, top-down, indexed by parent and child.

    Padding leaves differ from every fingerprint.
    """
    masks = np.full((2, _LOWER_FANOUT**depth), -1, np.int64)
    masks[:, : len(page)] = page, ~page
    levels = []
    for _ in range(depth):
        levels.insert(0, masks.view(np.uint64).reshape(2, -1, _LOWER_FANOUT))
        masks = np.bitwise_and.reduce(levels[0], axis=2)
    return levels
