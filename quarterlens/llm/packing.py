"""Pack document pieces into as few training sequences as possible using a grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size, each with a representative length distribution.
Several islands evolve packings of each pool in separate tasks. Between epochs, a shuffle migrates each
island's best packing to its neighbour. The search uses only lengths; token ids are shuffled once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, identifier, aggregate_by
from quarterlens.llm.genetic import Island
from quarterlens.llm.tables import (
    num_partitions,
    checkpoint_and_free_shuffles,
    repartition_for_compute,
    materialize_columnar,
)

_PACKING_SCHEMA = "pool BIGINT, island INT, elite BOOLEAN, cost ARRAY<BIGINT>, lengths ARRAY<INT>, bins ARRAY<INT>"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of the genetic search.

    Attributes:
        pool_pieces: average number of pieces per pool. Bounds task memory; each pool wastes about
            half a sequence.
        islands: number of populations per pool.
        population: number of packings retained per island; must be at least two.
        epochs: number of evolution rounds, with a migration between consecutive rounds.
        offspring: number of crossovers per island and epoch.
        seed: seed for all random operations.
    """

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    offspring: int = 32
    seed: int = 137


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Every row, including each duplicate, is placed exactly once, and sequences are filled contiguously from
    offset 0. No pool uses more sequences than best-fit decreasing would. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns are preserved. A ``length`` outside 1 to ``capacity``
    raises an error. Empty input produces empty output.
    """
    passthrough_columns = [
        f"piece.{identifier(name)}"
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    indexed_pieces = materialize_columnar(
        pieces.selectExpr(
            "monotonically_increasing_id() AS piece_id", "struct(*) AS piece"
        )
    )
    checked_length = f"IF(piece.length BETWEEN 1 AND {capacity}, piece.length, raise_error('length must be 1 to {capacity}'))"
    placements = _compute_placements(
        indexed_pieces.selectExpr(
            "piece_id", f"CAST({checked_length} AS INT) AS length"
        ),
        capacity,
        config,
    )
    return indexed_pieces.join(
        checkpoint_and_free_shuffles(placements), "piece_id"
    ).selectExpr(*passthrough_columns, "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and each piece's document id and offset."""
    grouped = aggregate_by(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return grouped.selectExpr(
        "sequence_id",
        f"{ids_expr} AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def evolve_pools(
    pools: DataFrame, pool_count: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the final packings for each ``pool`` and ``island``, flagging each island's best as ``elite``.

    Each pool's ``lengths`` must be sorted in descending order.
    """
    packings = with_sql_columns(pools, bins="CAST(NULL AS ARRAY<INT>)")
    target_islands = f"sequence(0, {config.islands - 1})"
    for epoch in range(config.epochs):
        assigned = with_sql_columns(packings, island=f"explode({target_islands})")
        partitioned = repartition_for_compute(
            assigned, pool_count * config.islands, "pool", "island"
        )
        packings = partitioned.groupBy("pool", "island").applyInArrow(
            _make_island_evolver(capacity, config, epoch), _PACKING_SCHEMA
        )
        target_islands = (
            f"IF(elite, array(island, (island + 1) % {config.islands}), array(island))"
        )
    return packings


def _compute_placements(
    lengths: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    pool_count = num_partitions(lengths.count(), config.pool_pieces)
    pooled = with_sql_columns(
        lengths, pool=f"pmod(xxhash64(piece_id, {config.seed}), {pool_count})"
    )
    pools = aggregate_by(
        pooled,
        ["pool"],
        items="sort_array(collect_list(struct(length, piece_id)), false)",
    )

    packings = evolve_pools(
        pools.selectExpr("pool", "items.length AS lengths"),
        pool_count,
        capacity,
        config,
    )
    best_packings = aggregate_by(
        packings.filter("elite"), ["pool"], bins="min_by(bins, struct(cost, island))"
    )

    binned = pools.join(best_packings, "pool").selectExpr(
        "pool", "inline(arrays_zip(items, bins))"
    )
    bin_window = "OVER (PARTITION BY pool, bins ORDER BY items.piece_id ROWS UNBOUNDED PRECEDING)"
    return binned.selectExpr(
        "items.piece_id",
        f"first(items.piece_id) {bin_window} AS sequence_id",
        f"sum(items.length) {bin_window} - items.length AS offset",
    )


def _make_island_evolver(capacity: int, config: SearchConfig, epoch: int):
    """Return a function that evolves one island for one epoch.

    The RNG depends only on the seed, epoch, pool and island, so task retries are deterministic.
    """

    def evolve_island(packings: pa.Table) -> pa.Table:
        pool_id, island_id, lengths = (
            packings[name][0] for name in ("pool", "island", "lengths")
        )
        rng = np.random.default_rng(
            [config.seed, epoch, pool_id.as_py(), island_id.as_py()]
        )
        island = Island(lengths.values.to_numpy(), capacity, rng)
        previous_packings = [
            bins.values.to_numpy() for bins in packings["bins"].drop_null()
        ]
        parents = sorted(previous_packings, key=np.ndarray.tobytes) or island.founders(
            config.population
        )
        fittest = island.evolve(parents, config.population, config.offspring)
        return pa.table(
            {
                "pool": pa.repeat(pool_id, len(fittest)),
                "island": pa.repeat(island_id, len(fittest)),
                "elite": [rank == 0 for rank in range(len(fittest))],
                "cost": [island.cost(bins) for bins in fittest],
                "lengths": [island.lengths] * len(fittest),
                "bins": fittest,
            }
        )

    return evolve_island
