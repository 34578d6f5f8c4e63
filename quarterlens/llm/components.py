"""Find the connected components of an edge list of any size using star contraction (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.llm.tables import (
    num_partitions,
    checkpoint_and_free_shuffles,
    with_group_min_max,
)

EDGE_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(links: DataFrame, task_links: int = 200_000) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, set each node's ``root`` to the smallest node in its component.

    Component roots have no output row. Each iteration connects a node's larger neighbors to the smallest node in its
    neighborhood, then contracts about ``task_links`` edges per task. A path of n nodes takes about log n iterations.
    """
    links = checkpoint_and_free_shuffles(links.distinct())
    while True:
        symmetric_edges = links.unionByName(
            links.selectExpr("root AS node", "node AS root")
        )
        degrees = aggregate_by(
            symmetric_edges,
            ["node"],
            down="count_if(root < node)",
            up="count_if(root > node)",
        )
        num_edges, num_unconverged = degrees.selectExpr(
            "sum(down)", "count_if(down > 1 OR down = 1 AND up > 0)"
        ).first()
        if not num_unconverged:
            return links
        neighbors = with_group_min_max(
            symmetric_edges, ["node"], "root", smallest=(F.min, "root")
        )
        large_star_edges = neighbors.filter("root > node").selectExpr(
            "root AS node", "least(node, smallest) AS root"
        )
        edges_by_task = with_sql_columns(
            large_star_edges,
            part=f"pmod(xxhash64(node), {num_partitions(num_edges, task_links)})",
        ).groupBy("part")
        links = checkpoint_and_free_shuffles(
            edges_by_task.applyInArrow(_contract_edges, EDGE_SCHEMA).distinct()
        )


def merge(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over the ``src``-``dst`` index pairs. ``roots`` maps each index to the smallest in its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to the smallest node in its set. ``nodes`` must be sorted ascending."""
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    return build_star_edges(
        nodes, merge(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    )
